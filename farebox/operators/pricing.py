"""Compute each traveler's monthly charge: rides plus passes, minus the staff discount."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.dates import PeriodRange, first_period_on_or_after, period_of
from farebox.functions.money import as_double, round_to_cents, apply_discount, split_sum
from farebox.operators.services import service_discounts
from farebox.operators.subscribers import registered_passes
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.plans.sieves import BloomFilter
from farebox.tables import Tables
from farebox.totals import RIDES

# An account is one traveler in one billing month.
ACCOUNT_KEY = ["traveler_id", "period"]
# The pricing input tables that grow over time, mapped to their traveler id column.
PAYER_COLUMN_BY_TABLE = {
    "journey": "traveler_id",
    "subscription": "traveler_id",
    "contract": "employee_id",
}
COVERS_PERIOD = "period >= first_period AND (period > last_period) IS NOT TRUE"
# If several contracts apply, use the latest start date and break ties by highest id.
CONTRACT_PRECEDENCE = "struct(date_start, id)"
# Up to this many months, exploding the full range is cheaper than joining to the requested ones.
SMALL_PERIOD_COUNT = 24


@dataclass(frozen=True)
class Tariff:
    """Pricing rules for monthly charges.

    Every journey costs the flat `ride_price`, even for pass holders. By default every Registered
    subscription is charged every month, even outside its term. With `active_passes_only`, a
    subscription is charged only if its term covers the first day of the month.
    """

    ride_price: Decimal = Decimal(10)
    active_passes_only: bool = False

    def ride_charge(self, rides: str = "rides") -> str:
        return f"{Decimal(str(self.ride_price)):f}BD * {rides}"


STANDARD_TARIFF = Tariff()


def monthly_rides(tables: Tables, periods: PeriodRange) -> DataFrame:
    """Count `rides` per account: all journeys that start in the month, including faulty ones."""
    if (partial_counts := tables.partial_sums(RIDES)) is not None:
        return RIDES.merged(
            partial_counts.where(f"period BETWEEN {periods.first} AND {periods.last}")
        )
    period_filter = periods.journey_filter(in_feed=tables.repeated_journeys)
    return RIDES.merged(tables.distinct_journeys(*RIDES.terms, where=period_filter))


def with_covered_periods(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Add the first and last period whose first day falls between `start` and `end`, inclusive."""
    return intervals.selectExpr(
        "*",
        f"{first_period_on_or_after(start)} AS first_period",
        f"{period_of(end)} AS last_period",
    )


def _expand_to_periods(
    intervals: DataFrame, accounts: DataFrame, periods: PeriodRange
) -> DataFrame:
    """Expand each interval to one row per covered `period`, including at least those in `accounts`."""
    if periods.last - periods.first < SMALL_PERIOD_COUNT:
        all_periods = expr(f"explode(sequence({periods.first}L, {periods.last}L))")
        return intervals.withColumn("period", all_periods).where(COVERS_PERIOD)
    account_keys = materialize(accounts.select(*ACCOUNT_KEY).distinct())
    return lookup(intervals, account_keys, "traveler_id", "inner").where(COVERS_PERIOD)


def _get_account_discounts(
    tables: Tables, accounts: DataFrame, periods: PeriodRange
) -> DataFrame:
    contracts = tables.contract.withColumnRenamed("employee_id", "traveler_id")
    contracts = lookup(contracts, service_discounts(tables), "service_name", "inner")
    intervals = with_covered_periods(contracts, "date_start", "date_end")
    return (
        _expand_to_periods(intervals, accounts, periods)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            expr(
                f"max_by(struct(service_name, discount), {CONTRACT_PRECEDENCE}) AS granted"
            )
        )
        .select(*ACCOUNT_KEY, "granted.*")
    )


def pass_totals(
    passes: DataFrame, key: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Sum `price` per key into a decimal total (`passes`) and an overflow total (`outsized`)."""
    totals = passes.groupBy(*key).agg(*map(expr, split_sum("price", copies)))
    return totals.toDF(*key, "passes", "outsized")


def with_amounts(accounts: DataFrame, tariff: Tariff) -> DataFrame:
    """Compute `passes`, `gross`, `waived` and `amount` from `rides`, `discount` and `pass_totals`."""
    discounted_overflow = "outsized * (nullif(100D - coalesce(discount, 0), 0) / 100)"
    amount_exprs = {
        "passes": as_double("passes", "outsized"),
        "gross": as_double("gross", "outsized"),
        "waived": as_double(
            "gross - amount", "outsized * (nullif(discount, 0) / 100D)"
        ),
        "amount": as_double("amount", discounted_overflow),
    }
    return (
        accounts.withColumns(
            {
                "rides": expr("coalesce(rides, 0)"),
                "passes": expr(round_to_cents("coalesce(passes, 0)")),
            }
        )
        .withColumn("gross", expr(round_to_cents(f"{tariff.ride_charge()} + passes")))
        .withColumn("amount", expr(apply_discount("gross", "discount")))
        .withColumns({name: expr(sql) for name, sql in amount_exprs.items()})
        .drop("outsized")
    )


def price_accounts(
    tables: Tables,
    accounts: DataFrame,
    periods: PeriodRange,
    tariff: Tariff = STANDARD_TARIFF,
    selective: bool = False,
) -> DataFrame:
    """Compute the charges for `accounts`, which must fall within `periods`.

    Adds `rides`, `service_name`, `discount` (null for non-staff) and the `with_amounts` columns.
    Each input is aggregated to one row per account before joining, which prevents fan-out between
    journeys and subscriptions and avoids skew from shared passes.

    Set `selective` when pricing a small fraction of all accounts. A Bloom filter then drops other
    travelers' journeys, passes and contracts at scan time.
    """
    if selective:
        bloom_filter = BloomFilter(
            accounts.selectExpr("bigint(traveler_id) AS traveler_id")
        )
        table_filters = {
            name: partial(bloom_filter.sift, on=[payer_column])
            for name, payer_column in PAYER_COLUMN_BY_TABLE.items()
        }
        tables = tables.narrowed(table_filters)
    rides = monthly_rides(tables, periods)
    if selective:
        rides = rides.join(accounts, ACCOUNT_KEY, "left_semi")
    passes = registered_passes(tables)
    pass_join_key = ["traveler_id"]
    if tariff.active_passes_only:
        pass_terms = with_covered_periods(passes, "date_subscribed", "term_end")
        passes = _expand_to_periods(pass_terms, accounts, periods)
        pass_join_key = ACCOUNT_KEY
    return with_amounts(
        accounts.join(pass_totals(passes, pass_join_key), pass_join_key, "left")
        .join(rides, ACCOUNT_KEY, "left")
        .join(_get_account_discounts(tables, accounts, periods), ACCOUNT_KEY, "left"),
        tariff,
    )
