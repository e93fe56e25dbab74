"""Jobs that load exports, the gate feed and raw backlog requests into a store."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farebox.functions.text import quoted
from farebox.operators.conform import conform_requests, list_violations
from farebox.operators.constraints import (
    TABLE_CONSTRAINTS,
    check_constraints,
    get_rejected_rows,
    split_valid_and_rejected,
)
from farebox.operators.history import audit_trail
from farebox.operators.journeys import validate_feed, drop_redelivered_journeys
from farebox.operators.offers import set_offer_prices
from farebox.operators.subscriptions import set_subscription_status
from farebox.plans.concurrency import run_concurrently
from farebox.plans.scratch import workspace
from farebox.schema import END_MONTH, TABLES
from farebox.sources.exports import (
    ARCHIVE_BY_TABLE,
    EXPORT_BY_TABLE,
    Exports,
    InvalidExport,
)
from farebox.sources.store import Store
from farebox.tables import Tables, union_all

FEED_QUARANTINE = "quarantine/journey_feed"
FEED_COPIES = "journey_feed_copies"
NONCONFORMING_QUARANTINE = "quarantine/misfits"


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name`, including empty tables."""
    rows_df = union_all(
        df.selectExpr(f"{quoted(name)} AS table_name", "1 AS n")
        for name, df in dfs.items()
    )
    names_expr = f"explode(array({', '.join(map(quoted, dfs))})) AS table_name"
    zeros_df = rows_df.sparkSession.range(1).selectExpr(names_expr, "0 AS n")
    return (
        rows_df.unionByName(zeros_df)
        .groupBy("table_name")
        .agg(expr("sum(n) AS row_count"))
    )


def _read_deduplicated_tables(
    exports: Exports, histories: bool
) -> dict[str, DataFrame]:
    exports.require(*dict.fromkeys(EXPORT_BY_TABLE.values()))
    tables = exports.tables(histories)
    return {name: tables[name] for name in TABLES} | {
        "journey": tables.journey.distinct()
    }


def load_tables(store: Store, exports: Exports, histories: bool = True) -> DataFrame:
    """Load all 15 tables from the exports, including invalid rows, and return their row counts.

    Only duplicate journeys are removed. All tables are written in one commit. Loading into an
    existing store resets it, discarding changes made since the last load. History tables come from
    the archives, and are empty if the archives are missing or `histories` is False.
    """
    store.reset(_read_deduplicated_tables(exports, histories))
    return row_counts({name: store.read(name) for name in TABLES})


def save_tables(tables: Tables, target: Exports) -> DataFrame:
    """Write a snapshot of the tables as new exports and return each export's row count."""
    target.write(tables)
    return row_counts(
        {name: target[name] for name in (EXPORT_BY_TABLE | ARCHIVE_BY_TABLE).values()}
    )


def restore_histories(source: Exports, target: Exports, store: Store) -> DataFrame:
    """Apply the backlog's price and status changes, then export and restore with the audit trail.

    The export is written atomically and is the only source for the store. If it already exists, a
    rerun skips to the restore. Returns the price and status histories read back from the store.
    """
    if not target.folder.exists():
        source.require("requests", *dict.fromkeys(EXPORT_BY_TABLE.values()))
        with workspace(store.spark):
            tables = source.tables(histories=True)
            operators = set_offer_prices, set_subscription_status
            tasks = [
                partial(operator, tables, source["requests"]) for operator in operators
            ]
            target.write(
                reduce(Tables.apply, run_concurrently(store.spark, tasks), tables)
            )
    load_tables(store, target)
    return audit_trail(store.tables())


def enforce_constraints(
    exports: Exports, store: Store, quarantine: Store, histories: bool = True
) -> DataFrame:
    """Load rows that satisfy all constraints and write the rest to `quarantine`, by table.

    A row is rejected as `missing`, `too_wide`, `check`, `orphan` or `duplicate`, and rows that
    reference a rejected row become orphans. The store is published only if the valid and rejected
    counts reconcile with the input and no violations remain. Returns each rejected row's table,
    key and verdict.

    Deduplicating journeys requires a full shuffle, so they are validated in the same pass and
    written once with their verdicts. The store reuses the staged files that hold the valid rows.
    """
    input_dfs = _read_deduplicated_tables(exports, histories)
    journeys_df = input_dfs.pop("journey")

    def verify_load(distinct_journey_count: int, written: Tables) -> None:
        dfs = {f"given {name}": df for name, df in input_dfs.items()}
        for name in TABLE_CONSTRAINTS:
            dfs[f"kept {name}"], dfs[f"refused {name}"] = written[
                name
            ], quarantine.read(name)
            dfs[f"faulty {name}"] = get_rejected_rows(name, written[name], written)
        counts = dict(row_counts(dfs).collect()) | {
            "given journey": distinct_journey_count
        }
        for name in TABLE_CONSTRAINTS:
            count_diff = (
                counts[f"given {name}"]
                - counts[f"kept {name}"]
                - counts[f"refused {name}"]
            )
            if count_diff or counts[f"faulty {name}"]:
                raise InvalidExport(
                    f"{name} cannot be sorted out; is one of its keys repeated?"
                )

    with workspace(store.spark):
        valid_tables, rejected_tables = split_valid_and_rejected(input_dfs)
        journeys_df = check_constraints("journey", journeys_df, valid_tables)
        with store.staging("journey", journeys_df, "verdict IS NULL") as (
            valid_journeys,
            journeys_df,
        ):
            quarantine.reset(
                rejected_tables | {"journey": journeys_df.where("verdict IS NOT NULL")}
            )
            store.reset(
                valid_tables | {"journey": valid_journeys},
                partial(verify_load, journeys_df.count()),
            )
    return union_all(
        quarantine.read(name).selectExpr(
            f"'{name}' AS table_name", "row_key", "verdict"
        )
        for name in TABLE_CONSTRAINTS
    )


def load_journey_feed(
    store: Store, feed_df: DataFrame, lookup_tables: Tables | None = None
) -> DataFrame:
    """Deduplicate a gate feed, store its valid journeys and quarantine the rest with a verdict.

    Travelers and stations come from `lookup_tables`, which defaults to the store's tables. Journeys
    already stored or quarantined are skipped, so a feed can be reloaded or overlap an earlier one.
    Returns every stored or quarantined journey with the number of copies in its first delivery.
    """
    new_df = validate_feed(lookup_tables or store.tables(), feed_df)
    existing_dfs = [
        store.read(name)
        for name in store.names()
        if name in ("journey", FEED_QUARANTINE)
    ]
    if existing_dfs:
        min_id, max_id = feed_df.selectExpr("min(id)", "max(id)").collect()[0]
        existing_in_range_df = union_all(existing_dfs).where(
            col("id").between(min_id, max_id)
        )
        new_df = drop_redelivered_journeys(new_df, existing_in_range_df)
    new_df = new_df.withColumn("end_month", expr(END_MONTH))
    with store.staging("journey", new_df, "verdict = 'stored'") as (
        valid_journeys,
        new_df,
    ):
        duplicates_df = new_df.where("verdict = 'stored' AND copies > 1")
        store.commit(
            {
                "journey": valid_journeys,
                FEED_COPIES: duplicates_df.select("id", "copies"),
                FEED_QUARANTINE: new_df.where("verdict <> 'stored'").drop("end_month"),
            }
        )
    stored_df = store.tables().distinct_journeys("start_month", "'stored' AS verdict")
    stored_df = stored_df.join(store.read(FEED_COPIES), "id", "left")
    return union_all([stored_df, store.read(FEED_QUARANTINE)]).selectExpr(
        "id AS journey_id", "start_month", "verdict", "coalesce(copies, 1) AS copies"
    )


def stage_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Stage a backlog's inserts as `conformed/<table>` and quarantine nonconforming rows.

    Overwrites previously staged data. Returns one row per value that violates the schema.
    """
    conformed = conform_requests(requests)
    staged_dfs = {f"conformed/{table}": df for table, df in conformed.rows.items()}
    store.commit(replaced={**staged_dfs, NONCONFORMING_QUARANTINE: conformed.flagged})
    return list_violations(store.read(NONCONFORMING_QUARANTINE))
