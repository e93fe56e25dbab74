"""Issue and settle bills. No bill is issued for a month whose charges total zero."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.dates import (
    BILL_PERIOD,
    MONTH_OF_PERIOD,
    YEAR_OF_PERIOD,
    PeriodRange,
    billed_on_or_after,
    period,
)
from farebox.functions.guards import (
    Guard,
    accepted,
    apply_guards,
    error,
    ok,
    outcomes,
    rejected,
)
from farebox.functions.money import exact_sum
from farebox.operators.batches import UNKNOWN_TRAVELER, handles, with_traveler
from farebox.operators.pricing import (
    ACCOUNT_KEY,
    STANDARD_TARIFF,
    Tariff,
    price_accounts,
)
from farebox.plans.concurrency import run_concurrently
from farebox.plans.joins import materialize_bucketed_join, lookup
from farebox.plans.numbering import assign_ids
from farebox.plans.scratch import materialize
from farebox.tables import Change, Tables, project_to_table_schema, union_all

BILL_KEY = ["traveler_id", "bill_year", "bill_month"]
# Maximum months billed per pass over the travelers; a longer queue takes several passes.
MONTHS_PER_PASS = 120

MISSING_MONTH = ok("bill_year IS NULL OR bill_month IS NULL", "no month given")
INVALID_MONTH = error("bill_month NOT BETWEEN 1 AND 12", "month is not from 1 to 12")
# These guards mirror the billing table's check constraints.
INVALID_BILL_GUARDS = [
    error("discount NOT BETWEEN 0 AND 100", "discount is not from 0 to 100"),
    error("amount < 0", "amount is negative"),
]


class UnbillableMonth(ValueError):
    """Raised when a billing month is invalid or has not ended yet."""


def require_completed_month(year: int, month: int, today: date) -> None:
    """Raise UnbillableMonth unless the month is valid and precedes the month of `today`."""
    if not 1 <= month <= 12:
        raise UnbillableMonth(f"month {month} is not from 1 to 12")
    if (year, month) >= (today.year, today.month):
        raise UnbillableMonth(f"{year}-{month:02d} is not over on {today}")


def _incomplete_month_guard(today: date) -> Guard:
    return rejected(billed_on_or_after(today), "month is not over")


def issue_guards(today: date) -> list[Guard]:
    """Return the guards for requests to issue a bill. Apply them after `with_bill`."""
    return [
        UNKNOWN_TRAVELER,
        _incomplete_month_guard(today),
        rejected("billed", "month is already billed"),
        MISSING_MONTH,
        INVALID_MONTH,
        ok("bill_id IS NULL", "nothing to bill"),
    ]


def payment_guards(today: date) -> list[Guard]:
    """Return the payment guards to apply after `with_bill`. Existing bills skip month checks."""
    return [
        UNKNOWN_TRAVELER,
        rejected("billed AND amount = 0", "bill is for nothing"),
        ok("billed", "applied"),
        _incomplete_month_guard(today),
        MISSING_MONTH,
        INVALID_MONTH,
        ok("bill_id IS NULL", "nothing to bill"),
    ]


def billing_run_guards(today: date) -> list[Guard]:
    """Return the guards for requests to bill all travelers."""
    return [MISSING_MONTH, INVALID_MONTH, _incomplete_month_guard(today)]


def filter_billable(requests: DataFrame, today: date) -> DataFrame:
    """Filter requests to valid, completed months and add a `period` column."""
    with_period = requests.withColumn("period", expr(BILL_PERIOD))
    return with_period.where(f"period < {period(today.year, today.month)}")


def without_bill(
    bills: DataFrame, accounts: DataFrame, periods: PeriodRange
) -> DataFrame:
    """Return the accounts with no matching bill. All accounts must fall within `periods`."""
    year_filter = f"bill_year BETWEEN {periods.first // 12} AND {periods.last // 12}"
    billed = bills.where(year_filter).selectExpr(
        "traveler_id", f"{BILL_PERIOD} AS period"
    )
    billed_in_range = billed.where(f"period BETWEEN {periods.first} AND {periods.last}")
    return accounts.join(billed_in_range, ACCOUNT_KEY, "left_anti")


def _compute_unbilled_charges(
    tables: Tables, accounts: DataFrame, periods: PeriodRange, tariff: Tariff
) -> DataFrame:
    """Price the accounts and return those with a nonzero amount and no existing bill."""
    charges = price_accounts(tables, accounts, periods, tariff).where("amount <> 0")
    return without_bill(tables.billing, charges, periods)


def assign_bill_ids(
    tables: Tables, charges: DataFrame, *order_by: str, where: str = "true"
) -> DataFrame:
    """Add `bill_year` and `bill_month` to charges, and assign an `id` to those matching `where`."""
    if tables.bucketed:
        charges = materialize_bucketed_join(charges)
    return assign_ids(
        charges, order_by, tables.next_id("billing"), where=where
    ).withColumns(
        {"bill_year": expr(YEAR_OF_PERIOD), "bill_month": expr(MONTH_OF_PERIOD)}
    )


def to_bill_rows(issued: DataFrame, is_paid: str = "false") -> DataFrame:
    """Project charges with assigned ids to the billing table schema."""
    return project_to_table_schema(
        "billing", issued, is_paid=is_paid, discount_applied="discount"
    )


def monthly_billing_run(
    tables: Tables, year: int, month: int, today: date, tariff: Tariff = STANDARD_TARIFF
) -> Change:
    """Bill all travelers for a completed month, in id order, skipping those already billed.

    The change's outcomes list each bill with its charge breakdown. A bill with a negative amount or
    an out-of-range discount is an `error`, gets no id and is not stored.
    """
    require_completed_month(year, month, today)
    bill_period = period(year, month)
    accounts = tables.traveler.selectExpr(
        "id AS traveler_id", f"{bill_period}L AS period"
    )
    charges = _compute_unbilled_charges(
        tables, accounts, PeriodRange(bill_period, bill_period), tariff
    )
    validated = apply_guards(charges, INVALID_BILL_GUARDS)
    bills = assign_bill_ids(tables, validated, "traveler_id", where="outcome = 'ok'")
    report = bills.selectExpr(
        *BILL_KEY,
        "id AS bill_id",
        "rides",
        "passes",
        "discount",
        "amount",
        "outcome",
        "reason",
    )
    return Change(report, inserted={"billing": to_bill_rows(accepted(bills))})


def _summarize_runs(validated: DataFrame, issued: DataFrame) -> DataFrame:
    """Return each billing run's outcome with the count and total amount of the bills it issued."""
    totals = issued.groupBy("seq").agg(
        expr("count(*) AS new_bills"), expr(f"{exact_sum('amount')} AS total")
    )
    return outcomes(validated.join(totals, "seq", "left"), "new_bills", "total").fillna(
        0
    )


def iter_queued_accounts(
    travelers: DataFrame, runs: DataFrame
) -> Iterator[tuple[DataFrame, PeriodRange]]:
    """Pair every `traveler_id` with each `period` in the billable runs and its first run's `seq`.

    Periods are paginated. Always yields at least one page of accounts with its period range.
    """
    queue = runs.groupBy("period").agg(expr("min(seq) AS seq"))
    while True:
        page = queue.orderBy("period").take(MONTHS_PER_PASS)
        values_sql = ", ".join(f"({run.period}L, {run.seq}L)" for run in page)
        months_sql = f"inline(CAST(array({values_sql}) AS array<struct<period: bigint, seq: bigint>>))"
        periods = (
            PeriodRange(page[0].period, page[-1].period) if page else PeriodRange(0, 0)
        )
        yield travelers.selectExpr("traveler_id", months_sql), periods
        if len(page) < MONTHS_PER_PASS:
            return
        queue = queue.where(f"period > {periods.last}")


@handles("generate_bill")
def billing_backfill(
    tables: Tables, requests: DataFrame, today: date, tariff: Tariff = STANDARD_TARIFF
) -> Change:
    """Process queued billing runs. Only the first run for each month issues bills."""
    travelers = tables.traveler.selectExpr("id AS traveler_id")
    pages = iter_queued_accounts(travelers, filter_billable(requests, today))
    charges = union_all(
        _compute_unbilled_charges(tables, accounts, periods, tariff)
        for accounts, periods in pages
    )
    issued = assign_bill_ids(tables, charges, "seq", "traveler_id")
    report = _summarize_runs(apply_guards(requests, billing_run_guards(today)), issued)
    return Change(report, inserted={"billing": to_bill_rows(issued)})


def get_requested_bills(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the stored bills that the requests reference, materialized for downstream reuse."""
    keys = requests.select(*BILL_KEY).distinct()
    if tables.bucketed:
        return materialize_bucketed_join(
            tables.billing.join(materialize(keys), BILL_KEY, "left_semi")
        )
    candidates = tables.sifted("billing", requests.select(*BILL_KEY))
    return materialize(candidates.join(keys, BILL_KEY, "left_semi"))


def with_bill(
    stored: DataFrame, requests: DataFrame, issued: DataFrame | None = None
) -> DataFrame:
    """Add the `bill_id` and `amount` for each request's month, as of just after that request.

    `billed` indicates that the bill existed before the request. `issued` holds the bills created
    in this batch, each with the `seq` of the request that issued it.
    """
    bills = stored.groupBy(*BILL_KEY).agg(
        expr("min(id) AS _id"),
        expr("min_by(amount, id) AS _amount"),
        expr("bigint(NULL) AS _issuer"),
    )
    if issued is not None:
        issued_columns = "id AS _id", "amount AS _amount", "seq AS _issuer"
        bills = bills.unionByName(issued.selectExpr(*BILL_KEY, *issued_columns))
    return lookup(requests, bills, BILL_KEY).selectExpr(
        *requests.columns,
        "_id IS NOT NULL AND (_issuer >= seq) IS NOT TRUE AS billed",
        "IF(_issuer > seq, NULL, _id) AS bill_id",
        "IF(_issuer > seq, NULL, _amount) AS amount",
    )


def _with_payer(tables: Tables, requests: DataFrame) -> DataFrame:
    return materialize(with_traveler(tables, requests).drop("email"))


def _get_stored_and_missing_bills(
    tables: Tables, requests: DataFrame, today: date, tariff: Tariff
) -> tuple[DataFrame, DataFrame]:
    """Return the requested bills as (stored, new). Each new bill has its first request's `seq`."""
    billable = filter_billable(requests, today)
    tasks = (
        lambda: get_requested_bills(tables, requests),
        lambda: PeriodRange.spanned_by(billable),
    )
    stored, periods = run_concurrently(requests.sparkSession, tasks)
    accounts = (
        billable.where("traveler_id IS NOT NULL")
        .groupBy(*ACCOUNT_KEY)
        .agg(expr("min(seq) AS seq"))
    )
    # Most requested months are already billed, so few accounts remain to filter the journeys by.
    unbilled = materialize(without_bill(stored, accounts, periods))
    charges = price_accounts(tables, unbilled, periods, tariff, selective=True)
    return stored, assign_bill_ids(tables, charges.where("amount <> 0"), "seq")


@handles("add_bill")
def issue_bills(
    tables: Tables, requests: DataFrame, today: date, tariff: Tariff = STANDARD_TARIFF
) -> Change:
    """Issue bills to individual travelers for completed months that are not yet billed."""
    requests = _with_payer(tables, requests)
    stored, issued = _get_stored_and_missing_bills(tables, requests, today, tariff)
    validated = apply_guards(with_bill(stored, requests, issued), issue_guards(today))
    bill_details = issued.selectExpr("seq", "id AS bill_id", "amount", "discount")
    report = outcomes(validated).join(bill_details, "seq", "left")
    return Change(report, inserted={"billing": to_bill_rows(issued)})


def get_newly_paid_bills(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the unpaid bills that `payments` reference by `bill_id`, marked as paid."""
    paid_ids = payments.selectExpr("bill_id AS id").distinct()
    unpaid_bills = bills.where("is_paid IS NOT TRUE")
    return project_to_table_schema(
        "billing", unpaid_bills.join(paid_ids, "id", "left_semi"), is_paid="true"
    )


@handles("pay_bill")
def settle_bills(
    tables: Tables, requests: DataFrame, today: date, tariff: Tariff = STANDARD_TARIFF
) -> Change:
    """Mark bills as paid, first issuing any that are missing. Payments are idempotent."""
    requests = _with_payer(tables, requests)
    stored, issued = _get_stored_and_missing_bills(tables, requests, today, tariff)
    validated = apply_guards(with_bill(stored, requests, issued), payment_guards(today))
    payment_columns = (
        f"IF(outcome = 'ok', {column}, NULL) AS {column}"
        for column in ("bill_id", "amount")
    )
    report = materialize(outcomes(validated, *payment_columns))
    return Change(
        report,
        inserted={"billing": to_bill_rows(issued, is_paid="true")},
        updated={"billing": get_newly_paid_bills(stored, report)},
    )


@handles("pay_bill")
def record_payments(tables: Tables, requests: DataFrame) -> Change:
    """Mark stored bills as paid without issuing new ones, so payment order does not matter."""
    guards = [
        UNKNOWN_TRAVELER,
        rejected("NOT billed", "no such bill"),
        rejected("amount = 0", "bill is for nothing"),
    ]
    requests = _with_payer(tables, requests)
    stored = get_requested_bills(tables, requests)
    validated = apply_guards(with_bill(stored, requests), guards)
    paid_bill_id_sql = "IF(outcome = 'ok', bill_id, NULL) AS bill_id"
    report = materialize(outcomes(validated, paid_bill_id_sql, "received_at"))
    return Change(report, updated={"billing": get_newly_paid_bills(stored, report)})


def payment_summary(tables: Tables, payments: DataFrame) -> DataFrame:
    """Return every bill's payment count and first payment time from `record_payments` outcomes."""
    payment_stats = (
        accepted(payments)
        .groupBy("bill_id")
        .agg(expr("count(*) AS payments"), expr("min(received_at) AS first_paid_at"))
    )
    bills = tables.billing.selectExpr("id AS bill_id", "is_paid")
    return bills.join(payment_stats, "bill_id", "left").fillna(0, ["payments"])
