"""Streaming aggregations over the live gate feed.

The feed contains duplicates and rows that arrive weeks late. Both aggregates must be exact, so
there is no watermark: the state store retains every journey id (in RocksDB when run through
`inbox.run_file_stream`). Each micro-batch upserts only the aggregate rows that changed. These are
absolute values rather than deltas, so retrying a batch after a failure is idempotent.

Each function returns a writer to which the caller adds a checkpoint location and a trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from farebox.functions.dates import BILL_PERIOD, truncate_to_hour, period_of
from farebox.operators.pricing import ACCOUNT_KEY, STANDARD_TARIFF, Tariff
from farebox.operators.ridership import filter_known_stations
from farebox.plans.scratch import materialize, workspace
from farebox.schema import START_MONTH
from farebox.sources.store import Store
from farebox.tables import Tables

STATION_TRAFFIC = "station_traffic"
RIDE_CHARGE = "ride_charge"


def _upsert_each_batch(
    store: Store,
    table: str,
    totals_df: DataFrame,
    transform: Callable[[Tables, DataFrame], DataFrame],
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.refresh()
        with workspace(store.spark):
            store.commit(
                updated={table: transform(store.tables(), materialize(batch_df))}
            )
        store.compact(*store.fragmented())

    return totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def count_station_traffic(store: Store, feed: DataFrame) -> DataStreamWriter:
    """Maintain `station_traffic`: departures and arrivals per known station and clock hour."""
    unpivot_expr = """stack(2, start_station, start_time, true, end_station, end_time, false)
                    AS (station_id, time, is_departure)"""
    totals_df = (
        feed.drop("traveler_id")
        .dropDuplicates(["id"])
        .selectExpr(unpivot_expr)
        .where("station_id IS NOT NULL AND time IS NOT NULL")
        .groupBy("station_id", expr(f"{truncate_to_hour('time')} AS hour_start"))
        .agg(
            expr("count_if(is_departure) AS departures"),
            expr("count_if(NOT is_departure) AS arrivals"),
        )
    )

    def filter_batch(tables: Tables, batch_df: DataFrame) -> DataFrame:
        return filter_known_stations(tables, batch_df, "station_id")

    return _upsert_each_batch(store, STATION_TRAFFIC, totals_df, filter_batch)


def track_ride_charges(
    store: Store, feed: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataStreamWriter:
    """Maintain `ride_charge`: monthly charges per known traveler, before passes and discounts.

    `already_billed` flags months with rides that arrived after billing and will not be charged.
    """
    totals_df = (
        feed.select("id", "traveler_id", "start_time")
        .dropDuplicates(["id"])
        .groupBy("traveler_id", expr(f"{START_MONTH} AS month"))
        .agg(expr("count(*) AS rides"), expr("max(start_time) AS last_start"))
    )

    def compute_charges(tables: Tables, batch_df: DataFrame) -> DataFrame:
        # Use inner joins so Spark can broadcast a small batch and avoid shuffling the large tables.
        batch_df = batch_df.withColumn("period", expr(period_of("month")))
        bills = tables.billing.selectExpr(
            "traveler_id", f"{BILL_PERIOD} AS period", "1 AS bill"
        )
        billed_accounts = bills.join(
            batch_df.select(*ACCOUNT_KEY), ACCOUNT_KEY
        ).distinct()
        return (
            batch_df.join(
                tables.traveler.selectExpr("id AS traveler_id"), "traveler_id"
            )
            .join(billed_accounts, ACCOUNT_KEY, "left")
            .selectExpr(
                "traveler_id",
                "month",
                "rides",
                f"CAST({tariff.ride_charge()} AS double) AS ride_charge",
                "last_start",
                "bill IS NOT NULL AS already_billed",
            )
        )

    return _upsert_each_batch(store, RIDE_CHARGE, totals_df, compute_charges)
