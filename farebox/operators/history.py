"""Change history for offer prices and subscription statuses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.money import round_double_to_cents
from farebox.plans.differences import prune_to_changed_ranges
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.plans.windows import SlicedWindow, last_non_null
from farebox.tables import Tables, project_to_table_schema, union_all


def capture_price_changes(updates: DataFrame) -> DataFrame:
    """Build history rows for applied updates (`offer_code`, `old_price`, `price`) that change a price.

    Prices are compared before rounding to cents, so a sub-cent change can log two equal values.
    """
    return project_to_table_schema(
        "offer_price_history",
        updates.where("NOT price <=> old_price"),
        modification_datetime="received_at",
        old_price=round_double_to_cents("old_price"),
        new_price=round_double_to_cents("price"),
    )


def capture_status_changes(tables: Tables, updates: DataFrame) -> DataFrame:
    """Build history rows for applied updates (`traveler_id`, `offer_code`, `old_status`, `status`).

    Each row records the offer code and the traveler's email, which is looked up if not provided.
    """
    changes = updates.where("NOT status <=> old_status")
    if "email" not in changes.columns:
        travelers = tables.sifted("traveler", changes.selectExpr("traveler_id AS id"))
        changes = lookup(
            changes, travelers.selectExpr("id AS traveler_id", "email"), "traveler_id"
        )
    return project_to_table_schema(
        "subscription_status_history",
        changes,
        user_email="email",
        subscription_code="offer_code",
        modification_datetime="received_at",
        new_status="status",
    )


def diff_price_snapshots(
    before: Tables, after: Tables, received_at: datetime
) -> DataFrame:
    """Derive history rows from two offer snapshots when the individual updates are unavailable."""
    old = before.offer.selectExpr("code AS offer_code", "price AS old_price")
    new = after.offer.selectExpr(
        "code AS offer_code", "price", _received_at_sql(received_at)
    )
    return capture_price_changes(old.join(new, "offer_code"))


def diff_status_snapshots(
    before: Tables, after: Tables, received_at: datetime
) -> DataFrame:
    """Derive history rows from two subscription snapshots. New subscriptions are not logged.

    The snapshots are compared by digest, and only the id ranges that differ are joined.
    """
    old, new = prune_to_changed_ranges(
        before.subscription, after.subscription, "id", ["status"]
    )
    old = old.selectExpr("id", "traveler_id", "offer_code", "status AS old_status")
    new = new.selectExpr("id", "status", _received_at_sql(received_at))
    changes = materialize(old.join(new, "id").where("NOT status <=> old_status"))
    return capture_status_changes(after, changes)


def _received_at_sql(received_at: datetime) -> str:
    return f"TIMESTAMP_NTZ '{received_at.isoformat()}' AS received_at"


def offer_price_log(tables: Tables) -> DataFrame:
    """Return the price history in chronological order."""
    return tables.offer_price_history.drop("archive_id").orderBy(
        "modification_datetime", "seq"
    )


def subscription_status_log(tables: Tables) -> DataFrame:
    """Return the status history in chronological order; `sub` is the offer code."""
    return tables.subscription_status_history.selectExpr(
        "seq",
        "user_email AS email",
        "subscription_code AS sub",
        "modification_datetime AS modification",
        "old_status",
        "new_status",
    ).orderBy("modification", "seq")


def audit_trail(tables: Tables) -> DataFrame:
    """Union both history tables, labeling each entry `price` or `status`."""
    prices = tables.offer_price_history.selectExpr("'price' AS history", "*")
    statuses = tables.subscription_status_history.selectExpr(
        "'status' AS history", "subscription_code AS offer_code", "*"
    )
    return union_all([prices, statuses]).selectExpr(
        "history",
        "offer_code",
        "user_email AS email",
        "modification_datetime AS modified_at",
        *(
            f"{prefix}_{column}"
            for column in ("price", "status")
            for prefix in ("old", "new")
        ),
    )


def subscription_status_periods(archive: DataFrame) -> DataFrame:
    """Return each archived status entry's validity interval and its `link` to the previous entry.

    The history has no subscription id, so entries are partitioned by email and offer; an entry with
    a null email gets its own partition. Entries are deduplicated first. `link` is `continues` if
    the old status matches the previous entry's new status, `opens` if it is Incomplete, and
    `broken` otherwise, which indicates missing or interleaved entries.
    """
    partition_columns = ["user_email", "subscription_code", "loner"]
    dedup_columns = [
        *partition_columns[:2],
        "modification_datetime",
        "old_status",
        "new_status",
    ]
    window_keys = {
        "loner": expr("IF(user_email IS NULL, id, NULL)"),
        "time_reversed": expr("TIMESTAMP_NTZ '2000-01-01' - modification_datetime"),
        "id_reversed": expr("~id"),
    }
    entries = (
        archive.groupBy(*dedup_columns)
        .agg(expr("min(id) AS id"))
        .withColumns(window_keys)
    )
    forward_window, reverse_window = (
        SlicedWindow(archive.withColumns(window_keys), partition_columns, order_columns)
        for order_columns in (
            ["modification_datetime", "id"],
            ["time_reversed", "id_reversed"],
        )
    )
    entries = forward_window.preceding(
        entries, previous=last_non_null("struct(new_status)")
    )
    return reverse_window.preceding(
        entries, valid_to=last_non_null("modification_datetime")
    ).selectExpr(
        "id AS entry_id",
        "user_email AS email",
        "subscription_code AS offer_code",
        "new_status AS status",
        "modification_datetime AS valid_from",
        "valid_to",
        """CASE WHEN old_status = previous.new_status THEN 'continues'
                WHEN old_status = 'Incomplete' THEN 'opens' ELSE 'broken' END AS link""",
    )
