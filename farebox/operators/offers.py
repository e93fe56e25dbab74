"""Write operators and queries for offers (the passes on sale) and their prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.functions.guards import accepted, apply_guards, error, outcomes, rejected
from farebox.operators.batches import (
    SCHEMA_VIOLATION,
    handles,
    build_insert_change,
    filter_by_kind,
)
from farebox.operators.conform import conform_arguments
from farebox.operators.history import capture_price_changes
from farebox.plans.joins import lookup, mark_known
from farebox.plans.merges import (
    resolve_first_write_wins,
    get_latest_updates,
    resolve_last_write_wins,
)
from farebox.plans.scratch import materialize
from farebox.plans.windows import SlicedWindow, as_of, last_non_null
from farebox.tables import Change, Tables, project_to_table_schema

# The smallest price that rounds to 100,000,000.00 and overflows the price history.
# Changes to or from a price at or above this threshold fail.
PRICE_HISTORY_OVERFLOW_THRESHOLD = 99_999_999.995

UNKNOWN_OFFER = "unknown offer"


@handles("add_offer")
def ingest_offers(tables: Tables, requests: DataFrame) -> Change:
    """Insert offers, requiring a positive term and price, a valid zone range and a unique code."""
    guards = [
        rejected("duration_months <= 0", "term is not positive"),
        rejected("NOT (zone_from_known AND zone_to_known)", "unknown zone"),
        SCHEMA_VIOLATION,
        error("price <= 0", "price is not positive"),
        error("zone_to < zone_from", "zones are reversed"),
        error("taken", "code is taken"),
    ]
    candidates = conform_arguments(requests, "add_offer")
    for zone_column in ("zone_from", "zone_to"):
        candidates = mark_known(candidates, zone_column, tables.zone, "id")
    resolved = resolve_first_write_wins(
        candidates, "offer_code", tables.offer.select("code"), guards
    )
    return build_insert_change(
        "add_offer", materialize(resolved), "offer_code", "price"
    )


def _stored_prices(tables: Tables) -> DataFrame:
    return tables.offer.selectExpr("code AS offer_code", "price AS stored_price")


def _decide_price_updates(tables: Tables, updates: DataFrame) -> DataFrame:
    # No update can change a price to or from an overflowing value, so comparing with the stored
    # price is equivalent to comparing with the current one and avoids ordering the updates.
    overflows_history = f"price <> stored_price AND greatest(price, stored_price) >= {PRICE_HISTORY_OVERFLOW_THRESHOLD}"
    guards = [
        rejected("price <= 0", "price is not positive"),
        rejected("stored_price IS NULL", UNKNOWN_OFFER),
        error("price IS NULL", "price is missing"),
        error(overflows_history, "price is too large for the history"),
    ]
    return apply_guards(lookup(updates, _stored_prices(tables), "offer_code"), guards)


@handles("update_offer_price")
def set_offer_prices(tables: Tables, requests: DataFrame) -> Change:
    """Update each offer to its latest accepted price and record each actual change in the history."""
    resolved = resolve_last_write_wins(
        _decide_price_updates(tables, requests), "offer_code", "price"
    )
    final_prices = resolved.where("is_final").selectExpr(
        "offer_code AS code", "final_price"
    )
    offers = project_to_table_schema(
        "offer", tables.offer.join(final_prices, "code"), price="final_price"
    )
    return Change(
        outcomes(resolved, "offer_code", "price", "old_price", "final_price"),
        inserted={"offer_price_history": capture_price_changes(accepted(resolved))},
        updated={"offer": offers},
    )


def offer_price_at_signup(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the price as of each sign-up in a backlog, along with the final price used for billing.

    `price_seq` is the seq of the latest preceding update that actually changed the price.
    """
    updates = materialize(
        accepted(
            _decide_price_updates(
                tables, filter_by_kind(requests, "update_offer_price")
            )
        )
    )
    price_changes = (
        SlicedWindow(updates, ["offer_code"], ["seq"])
        .preceding(updates, previous=last_non_null("price"))
        .where("price <> coalesce(previous, stored_price)")
    )
    offers = _stored_prices(tables).join(
        get_latest_updates(updates, "offer_code", "price"), "offer_code", "left"
    )
    signups = filter_by_kind(requests, "add_subscription").select("seq", "offer_code")
    priced_signups = as_of(
        signups,
        price_changes,
        ["offer_code"],
        price=last_non_null("price"),
        price_seq=last_non_null("seq"),
    )
    return lookup(priced_signups, offers, "offer_code", "inner").selectExpr(
        "seq",
        "offer_code",
        "coalesce(price, stored_price) AS quoted_price",
        "price_seq",
        "coalesce(last_price, stored_price) AS final_price",
    )


def unsubscribed_offers(tables: Tables) -> DataFrame:
    """Return the names of offers that have no subscriptions in any status."""
    subscribed_codes = tables.subscription.selectExpr("offer_code AS code").distinct()
    unsubscribed = tables.offer.join(subscribed_codes, "code", "left_anti").selectExpr(
        "name AS offer"
    )
    return unsubscribed.orderBy(*tables.alphabetical("offer"))
