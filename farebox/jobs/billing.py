"""Monthly billing and month-end close jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.guards import accepted
from farebox.functions.money import exact_sum
from farebox.jobs.requests import (
    apply_in_stages,
    apply_requests,
    refresh_ride_counts,
    outcome_table,
)
from farebox.operators import billing, journeys, offers, revenue, subscriptions
from farebox.operators.batches import WriteOperator, filter_by_kind
from farebox.operators.pricing import STANDARD_TARIFF, Tariff
from farebox.plans.scratch import workspace
from farebox.sources.store import Store
from farebox.tables import union_all
from farebox.totals import REVENUE

STATEMENTS = "billing_statements"

# Steps that must complete before a month is billed. They are independent of each other.
PRE_BILLING_STEPS = {
    "admit journeys": journeys.ingest_journeys,
    "change statuses": subscriptions.set_subscription_status,
    "change prices": offers.set_offer_prices,
}


def bill_month(
    store: Store, year: int, month: int, today: date, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Bill a completed month, skipping travelers already billed so an interrupted run can resume.

    Returns the bills issued by all runs for the month, with their rides, passes and discount.
    Bills rejected by the latest run are stored with their reasons in `rejected_bills_table`.
    """
    refresh_ride_counts(store)
    with workspace(store.spark):
        run = billing.monthly_billing_run(store.tables(), year, month, today, tariff)
        store.commit(
            {
                **run.inserted,
                STATEMENTS: accepted(run.outcomes).drop("outcome", "reason"),
            },
            replaced={
                rejected_bills_table(year, month): run.outcomes.where("outcome <> 'ok'")
            },
        )
    statements_df = store.read(STATEMENTS).where(
        f"bill_year = {year} AND bill_month = {month}"
    )
    return statements_df.drop("bill_year", "bill_month")


def rejected_bills_table(year: int, month: int) -> str:
    """Return the name of the quarantine table for a month's rejected bills."""
    return f"quarantine/bills/{year}-{month:02d}"


def close_month(
    store: Store,
    requests: DataFrame,
    year: int,
    month: int,
    today: date,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Close a month: ingest journeys, apply status and price changes, bill, settle and report.

    The job commits incrementally and each stage skips completed work, so it can be rerun after an
    interruption. The reports are stored as `close/<month>/monthly_revenue` and `.../unpaid_bills`.
    Returns the number of `items` and their total `amount` per stage and outcome, counting only the
    given requests and not those of earlier closes. The revenue report is incremental and reads
    only the bills issued since the last close.
    """
    billing.require_completed_month(year, month, today)
    apply_in_stages(store, [PRE_BILLING_STEPS.values()], requests)
    bills_df = bill_month(store, year, month, today, tariff)
    apply_requests(store, billing.settle_bills, requests, today=today, tariff=tariff)

    def read_batch_outcomes(operator: WriteOperator) -> DataFrame:
        request_keys_df = filter_by_kind(requests, *operator.kinds).select("seq")
        return store.read(outcome_table(operator)).join(
            request_keys_df, "seq", "left_semi"
        )

    stage_dfs = {
        **{
            stage: read_batch_outcomes(operator)
            for stage, operator in PRE_BILLING_STEPS.items()
        },
        "bill travelers": bills_df,
        "settle payments": read_batch_outcomes(billing.settle_bills),
    }
    store.update_totals(REVENUE)
    revenue_report = f"close/{year}-{month:02d}/monthly_revenue"
    unpaid_report = f"close/{year}-{month:02d}/unpaid_bills"
    store.commit(
        replaced={
            revenue_report: revenue.monthly_revenue(store.tables()),
            unpaid_report: revenue.unpaid_bills(store.tables()),
        }
    )
    stage_dfs["report revenue"] = store.read(revenue_report).selectExpr(
        "total AS amount"
    )
    stage_dfs["report unpaid"] = store.read(unpaid_report).selectExpr(
        "bill_amount AS amount"
    )

    numbered_dfs = (
        df.selectExpr(f"{step} AS step", f"'{stage}' AS stage", "*")
        for step, (stage, df) in enumerate(stage_dfs.items(), start=1)
    )
    return (
        union_all(numbered_dfs)
        .groupBy("step", "stage", expr("coalesce(outcome, 'ok') AS outcome"))
        .agg(expr("count(*) AS items"), expr(f"{exact_sum('amount')} AS amount"))
        .orderBy("step", "outcome")
    )
