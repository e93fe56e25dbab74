"""SQL helpers for months, subscription terms and ride durations.

Timestamps are wall-clock values, independent of the session time zone. A *period* is a month index
starting at January of year 0. Unlike a date, it can be built from any requested year without
raising.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import MAXYEAR, MINYEAR, date
from typing import NamedTuple

from pyspark.sql import DataFrame

MAX_RIDE_DURATION = "INTERVAL 24 HOURS"
EXCEEDS_MAX_DURATION = f"end_time - start_time > {MAX_RIDE_DURATION}"
IS_VALID_DURATION = (
    f"end_time > start_time AND end_time - start_time <= {MAX_RIDE_DURATION}"
)
DURATION_SECONDS = "CAST(end_time - start_time AS decimal(18,6))"
START_DAY = "CAST(start_time AS date)"

# Clamp terms to avoid date overflow. A term this long already extends past every valid date.
MAX_TERM_MONTHS = 12 * 1_000_000
TERM_END = (
    "add_months(date_subscribed, "
    f"greatest(-{MAX_TERM_MONTHS}, least(duration_months, {MAX_TERM_MONTHS})))"
)
# Exact, unclamped term length in days. The calendar repeats every 4,800 months (146,097 days).
TERM_DAYS = (
    "duration_months DIV 4800 * 146097 "
    "+ datediff(add_months(date_subscribed, duration_months % 4800), date_subscribed)"
)


def period(year: int, month: int) -> int:
    """Return the period for a calendar month."""
    return year * 12 + month - 1


def period_of(day: str) -> str:
    """Return SQL for the period containing a date or timestamp."""
    return f"(year({day}) * 12L + month({day}) - 1)"


# The billing period of a bill or request; null unless the month is between 1 and 12.
BILL_PERIOD = "IF(bill_month BETWEEN 1 AND 12, bill_year * 12L + bill_month - 1, NULL)"
YEAR_OF_PERIOD = "CAST((period - pmod(period, 12)) div 12 AS int)"
MONTH_OF_PERIOD = "CAST(pmod(period, 12) + 1 AS int)"
FIRST_DAY_OF_PERIOD = f"make_date({YEAR_OF_PERIOD}, {MONTH_OF_PERIOD}, 1)"


def billed_on_or_after(day: date) -> str:
    """Return a predicate for billing months, valid or not, in or after the month of `day`."""
    return f"(bill_year > {day.year} OR (bill_year = {day.year} AND bill_month >= {day.month}))"


def first_period_on_or_after(day: str) -> str:
    """Return SQL for the first period that starts on or after `day`."""
    return f"({period_of(day)} + IF(day({day}) > 1, 1, 0))"


def is_weekend(day: str) -> str:
    """Return a predicate that matches Saturdays and Sundays."""
    return f"weekday({day}) >= 5"


def truncate_to_hour(ts: str) -> str:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    return (
        f"CAST(CAST({ts} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({ts}))"
    )


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def date_array(days: Iterable[date]) -> str:
    """Return a SQL array literal of the deduplicated, sorted dates."""
    return (
        f"CAST(array({', '.join(map(date_literal, sorted(set(days))))}) AS array<date>)"
    )


class PeriodRange(NamedTuple):
    """An inclusive range of periods from `first` to `last`."""

    first: int
    last: int

    @classmethod
    def between(cls, first_day: date, last_day: date) -> PeriodRange:
        if last_day < first_day:
            raise ValueError(f"{last_day} is before {first_day}")
        return cls(
            period(first_day.year, first_day.month),
            period(last_day.year, last_day.month),
        )

    @classmethod
    def spanned_by(
        cls, df: DataFrame, start: str = "period", end: str | None = None
    ) -> PeriodRange:
        """Return the range from the minimum `start` to the maximum `end` (default: `start`)."""
        first, last = df.selectExpr(f"min({start})", f"max({end or start})").collect()[
            0
        ]
        return cls(first or 0, last or 0)

    def journey_filter(
        self, lower_bound_on: str = "start", in_feed: bool = False
    ) -> str:
        """Return a partition-pruning predicate that keeps at least the journeys starting in range.

        With `lower_bound_on="end"`, it also keeps journeys that start earlier and overlap the
        range. A raw feed has no month partition columns, so `in_feed` adds timestamp bounds that
        can be pushed down to its scan.
        """
        bounds = ((lower_bound_on, ">=", self.first), ("start", "<", self.last + 1))
        sql_types = (
            {"time": "TIMESTAMP_NTZ", "month": "DATE"} if in_feed else {"month": "DATE"}
        )
        predicates = [
            f"{prefix}_{suffix} {comparison} {sql_type} '{date(bound // 12, bound % 12 + 1, 1)}'"
            for suffix, sql_type in sql_types.items()
            for prefix, comparison, bound in bounds
            if MINYEAR <= bound // 12 <= MAXYEAR
        ]
        return " AND ".join(predicates) or "true"
