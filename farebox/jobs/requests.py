"""Apply batches of requests to a store with exactly-once semantics.

A batch's outcomes are committed together with its changes. The outcome tables therefore also
track which requests have been processed, and a restart or an overlapping batch skips those.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.guards import outcomes
from farebox.operators import (
    billing,
    contracts,
    emails,
    journeys,
    network,
    offers,
    services,
    subscriptions,
    travelers,
)
from farebox.operators.batches import WriteOperator, has_kind, filter_by_kind
from farebox.operators.pricing import STANDARD_TARIFF, Tariff
from farebox.operators.replay import replay_backlog
from farebox.plans.concurrency import run_concurrently
from farebox.plans.numbering import compute_range_boundaries
from farebox.plans.scratch import workspace
from farebox.session import freeing_shuffles
from farebox.sources.store import Store
from farebox.tables import Change, Tables, union_all
from farebox.totals import RIDES

OUTCOMES = "outcomes/"

ROLLOUT_STAGES = (
    (network.ingest_transport_types, network.ingest_zones),
    (network.ingest_stations, network.ingest_lines),
    (network.ingest_line_stops,),
)
ROLLOUT_OPERATORS = tuple(chain.from_iterable(ROLLOUT_STAGES))
# These also take `today` and, optionally, a `tariff`.
BILLING_OPERATORS = (
    billing.billing_backfill,
    billing.issue_bills,
    billing.settle_bills,
)
WRITE_OPERATORS = {
    operator.__name__: operator
    for operator in (
        *ROLLOUT_OPERATORS,
        travelers.ingest_travelers,
        offers.ingest_offers,
        offers.set_offer_prices,
        subscriptions.ingest_subscriptions,
        subscriptions.set_subscription_status,
        subscriptions.subscription_lifecycle,
        services.ingest_services,
        services.set_service_discounts,
        contracts.ingest_contracts,
        contracts.close_contracts,
        contracts.staff_lifecycle,
        emails.set_employee_emails,
        journeys.ingest_journeys,
        billing.record_payments,
        *BILLING_OPERATORS,
    )
}


def outcome_table(operator: WriteOperator) -> str:
    """Return the name of the operator's outcome table."""
    return OUTCOMES + operator.__name__


def rejected_requests_table(operator: WriteOperator) -> str:
    """Return the name of the table holding rejected requests and reasons for resubmission."""
    return f"quarantine/{operator.__name__}"


def refresh_ride_counts(store: Store) -> None:
    """Refresh a bucketed store's monthly ride counts so that billing need not scan journeys."""
    if store.buckets:
        store.update_totals(RIDES)


def _may_contain_outcomes(table_name: str, operator: WriteOperator) -> bool:
    """Return False if the table's operator is known to share no request kinds with `operator`."""
    other = WRITE_OPERATORS.get(table_name.removeprefix(OUTCOMES))
    return not (
        other and operator.kinds and set(other.kinds).isdisjoint(operator.kinds)
    )


def _filter_pending_requests(
    store: Store, operator: WriteOperator, requests: DataFrame
) -> DataFrame:
    requests = filter_by_kind(requests, *operator.kinds)
    names = (name for name in store.names() if name.startswith(OUTCOMES))
    outcome_dfs = [
        store.read(name) for name in names if _may_contain_outcomes(name, operator)
    ]
    if not outcome_dfs:
        return requests
    # Parquet statistics on both columns let the scan skip the files of older batches.
    min_seq = requests.agg(F.min("seq")).collect()[0][0]
    predicate = f"{has_kind(operator.kinds)} AND seq >= {min_seq or 0}"
    processed = union_all(df.where(predicate).select("seq") for df in outcome_dfs)
    # Most batches are entirely new, so skip the join, which would reshuffle them on every read.
    return (
        requests
        if processed.isEmpty()
        else requests.join(processed, "seq", "left_anti")
    )


def _answer(
    store: Store,
    tables: Tables,
    operator: WriteOperator,
    requests: DataFrame,
    **options,
) -> Change | None:
    """Return the operator's change with outcome and quarantine rows, or None if nothing is new."""
    pending = _filter_pending_requests(store, operator, requests)
    if outcome_table(operator) in store.names() and pending.isEmpty():
        return None
    change = operator(tables, pending, **options)
    rejected = change.outcomes.where("outcome <> 'ok'").select(
        "seq", "outcome", "reason"
    )
    audit_inserts = {
        outcome_table(operator): change.outcomes,
        rejected_requests_table(operator): pending.join(rejected, "seq"),
    }
    return replace(change, inserted={**change.inserted, **audit_inserts})


def apply_in_stages(
    store: Store,
    stages: Iterable[Iterable[WriteOperator]],
    requests: DataFrame,
    **options,
) -> None:
    """Apply several operators' pending requests in one commit.

    Operators within a stage run concurrently and see the changes from earlier stages. No two
    operators may write to the same table.
    """
    tables, inserted, updated = store.tables(), {}, {}
    with freeing_shuffles(store.spark), workspace(store.spark):
        for stage in stages:
            tasks = [
                partial(_answer, store, tables, op, requests, **options) for op in stage
            ]
            for change in filter(None, run_concurrently(store.spark, tasks)):
                if conflicts := {*change.inserted, *change.updated} & {
                    *inserted,
                    *updated,
                }:
                    raise ValueError(f"several operators write to {sorted(conflicts)}")
                tables = tables.apply(change)
                inserted |= change.inserted
                updated |= change.updated
        if inserted:
            store.commit(inserted, updated)


def apply_requests(
    store: Store, operator: WriteOperator, requests: DataFrame, **options
) -> DataFrame:
    """Apply the operator's pending requests in one commit and return its full outcome table.

    `options` are forwarded to the operator.
    """
    if operator in BILLING_OPERATORS:
        refresh_ride_counts(store)
    apply_in_stages(store, [[operator]], requests, **options)
    return store.read(outcome_table(operator))


def network_rollout(store: Store, requests: DataFrame) -> DataFrame:
    """Load a network extension: transport types and zones, then stations and lines, then stops.

    Each stage sees all rows accepted by earlier stages, regardless of request order. The five
    tables are committed atomically, so readers never see a partial extension. Returns the
    outcome of every request.
    """
    apply_in_stages(store, ROLLOUT_STAGES, requests)
    return union_all(
        outcomes(store.read(outcome_table(op))) for op in ROLLOUT_OPERATORS
    )


def replay_request_log(
    store: Store,
    requests: DataFrame,
    today: date,
    tariff: Tariff = STANDARD_TARIFF,
    installments: int = 1,
) -> DataFrame:
    """Replay a backlog of mixed request kinds in seq order and return one outcome per request.

    The backlog is committed in `installments` batches of roughly equal size. This does not affect
    the results but limits the work lost if the job is interrupted.
    """
    replay = partial(apply_requests, store, replay_backlog, today=today, tariff=tariff)
    for upper_bound in compute_range_boundaries(requests, "seq", installments):
        replay(requests.where(f"seq < {upper_bound}"))
    return replay(requests)
