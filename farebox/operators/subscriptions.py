"""Subscription creation and status updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.guards import accepted, apply_guards, error, outcomes, rejected
from farebox.functions.text import is_in
from farebox.operators.batches import (
    UNKNOWN_TRAVELER,
    handles,
    build_insert_change,
    filter_by_kind,
    with_traveler,
)
from farebox.operators.history import capture_status_changes
from farebox.operators.offers import UNKNOWN_OFFER
from farebox.plans.joins import lookup, mark_known
from farebox.plans.merges import resolve_first_write_wins, resolve_last_write_wins
from farebox.plans.numbering import assign_ids
from farebox.plans.scratch import materialize
from farebox.plans.windows import as_of, total
from farebox.tables import Change, Tables, project_to_table_schema, union_all

STATUSES = ("Registered", "Pending", "Incomplete")
UNFINISHED_STATUSES = ("Pending", "Incomplete")

STATUS_GUARDS = [
    rejected(f"NOT {is_in('status', STATUSES)}", "unknown status"),
    rejected("stored_status IS NULL", "unknown subscription"),
    error("status IS NULL", "status is missing"),
]


def _signup_guards(has_unfinished: str):
    return [
        UNKNOWN_TRAVELER,
        rejected("NOT offer_code_known", UNKNOWN_OFFER),
        rejected(has_unfinished, "traveler has an unfinished subscription"),
        error("on_date IS NULL", "date is missing"),
    ]


def _check_signup_references(tables: Tables, signups: DataFrame) -> DataFrame:
    resolved = with_traveler(tables, signups).drop("email", "received_at")
    return mark_known(resolved, "offer_code", tables.offer, "code")


def _open(tables: Tables, validated: DataFrame) -> Change:
    with_ids = assign_ids(
        validated, ["seq"], tables.next_id("subscription"), where="outcome = 'ok'"
    )
    outcome_columns = "traveler_id", "offer_code", "id AS subscription_id"
    return build_insert_change("add_subscription", with_ids, *outcome_columns)


@handles("add_subscription")
def ingest_subscriptions(tables: Tables, requests: DataFrame) -> Change:
    """Create subscriptions for travelers who have no unfinished subscription.

    New subscriptions start as Incomplete, so a batch creates at most one per traveler.
    """
    signups = materialize(_check_signup_references(tables, requests))
    existing = tables.sifted("subscription", signups.select("traveler_id"))
    blocked_ids = existing.where(is_in("status", UNFINISHED_STATUSES)).select(
        "traveler_id"
    )
    return _open(
        tables,
        resolve_first_write_wins(
            signups, "traveler_id", blocked_ids, _signup_guards("taken")
        ),
    )


def resolve_status_updates(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Validate status updates and add `old_status`, `final_status` and subscription details."""
    stored = subscriptions.selectExpr(
        "id AS subscription_id", "traveler_id", "offer_code", "status AS stored_status"
    )
    validated = apply_guards(
        lookup(updates.drop("traveler_id"), stored, "subscription_id"), STATUS_GUARDS
    )
    return resolve_last_write_wins(validated, "subscription_id", "status")


def build_status_change(tables: Tables, resolved_updates: DataFrame) -> Change:
    """Build the subscription updates and history inserts for resolved status updates."""
    final = resolved_updates.where("is_final AND final_status <> stored_status")
    final = final.selectExpr("subscription_id AS id", "final_status")
    changed = tables.sifted("subscription", final.select("id")).join(final, "id")
    history = capture_status_changes(tables, accepted(resolved_updates))
    id_columns = "subscription_id", "traveler_id", "offer_code"
    return Change(
        outcomes(
            resolved_updates,
            *id_columns,
            "received_at",
            "status",
            "old_status",
            "final_status",
        ),
        inserted={"subscription_status_history": history},
        updated={
            "subscription": project_to_table_schema(
                "subscription", changed, status="final_status"
            )
        },
    )


@handles("update_status")
def set_subscription_status(tables: Tables, requests: DataFrame) -> Change:
    """Set each subscription to its last accepted status and record every status transition."""
    subscriptions = tables.sifted(
        "subscription", requests.selectExpr("subscription_id AS id")
    )
    return build_status_change(tables, resolve_status_updates(subscriptions, requests))


def status_summary(tables: Tables, updates: DataFrame) -> DataFrame:
    """Summarize every subscription's status transitions from `set_subscription_status` outcomes."""
    changes = (
        accepted(updates)
        .where("status <> old_status")
        .groupBy("subscription_id")
        .agg(
            expr("count(*) AS changes"), expr("max_by(received_at, seq) AS changed_at")
        )
    )
    current = tables.subscription.selectExpr("id AS subscription_id", "status")
    return current.join(changes, "subscription_id", "left").fillna(0, ["changes"])


def apply_signups_with_status_updates(
    tables: Tables, signups: DataFrame, resolved_updates: DataFrame
) -> Change:
    """Create subscriptions, accounting for interleaved updates that finish or reopen others.

    `level` is a traveler's running count of unfinished subscriptions, excluding this batch's
    sign-ups. It is 0 for the first successful sign-up and -1, -2, ... for later ones, each of which
    needs an update to offset the previous sign-up. The first valid sign-up at each of these levels
    therefore succeeds.
    """
    unfinished_counts = (
        tables.subscription.where(is_in("status", UNFINISHED_STATUSES))
        .groupBy("traveler_id")
        .agg(expr("count(*) AS stored"))
    )
    delta = f"int({is_in('status', UNFINISHED_STATUSES)}) - int({is_in('old_status', UNFINISHED_STATUSES)})"
    transitions = accepted(resolved_updates).where(f"{delta} <> 0")
    signups = lookup(
        _check_signup_references(tables, signups), unfinished_counts, "traveler_id"
    )
    with_slots = as_of(
        signups, transitions, ["traveler_id"], moved=total(delta)
    ).withColumn(
        "slot", expr("struct(traveler_id, coalesce(stored, 0) + moved AS level)")
    )
    guards = _signup_guards("slot.level > 0 OR taken")
    return _open(tables, resolve_first_write_wins(with_slots, "slot", None, guards))


@handles("add_subscription", "update_status")
def subscription_lifecycle(tables: Tables, requests: DataFrame) -> Change:
    """Apply sign-ups and status updates as one feed: finishing a subscription allows a new sign-up.

    Updates apply only to subscriptions that existed before the batch.
    """
    updates = resolve_status_updates(
        tables.subscription, filter_by_kind(requests, "update_status")
    )
    signup_change = apply_signups_with_status_updates(
        tables, filter_by_kind(requests, "add_subscription"), updates
    )
    status_change = build_status_change(tables, updates)
    all_outcomes = outcomes(
        union_all([signup_change.outcomes, status_change.outcomes]),
        "IF(outcome = 'ok', subscription_id, NULL) AS subscription_id",
    )
    return Change(
        all_outcomes,
        {**signup_change.inserted, **status_change.inserted},
        status_change.updated,
    )
