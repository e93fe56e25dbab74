"""Streaming request processing. State lives in the store, so late requests are never dropped.

Each function returns a writer to which the caller adds a checkpoint location and a trigger.
A micro-batch is applied like any other batch. Replays are idempotent: if Spark retries a
micro-batch after a failure, requests that were already processed are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farebox.jobs.requests import apply_requests
from farebox.operators import billing, journeys, subscriptions
from farebox.operators.batches import WriteOperator, filter_by_kind
from farebox.sources.store import Store


def apply_stream(
    store: Store, operator: WriteOperator, requests: DataFrame, **options
) -> DataStreamWriter:
    """Apply a write operator to a stream of requests. Batches must arrive in `seq` order."""

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.refresh()
        apply_requests(store, operator, batch_df, **options)
        store.compact(*store.fragmented())

    return filter_by_kind(requests, *operator.kinds).writeStream.foreachBatch(
        apply_batch
    )


def admit_journeys(store: Store, requests: DataFrame) -> DataStreamWriter:
    """Ingest journeys, validating them against all stored journeys and quarantining rejects."""
    return apply_stream(store, journeys.ingest_journeys, requests)


def track_statuses(store: Store, requests: DataFrame) -> DataStreamWriter:
    """Apply status updates to subscriptions and record them in the status history."""
    return apply_stream(store, subscriptions.set_subscription_status, requests)


def record_payments(store: Store, requests: DataFrame) -> DataStreamWriter:
    """Mark bills as paid and quarantine unmatched payments. Payments may arrive out of order."""
    return apply_stream(store, billing.record_payments, requests)
