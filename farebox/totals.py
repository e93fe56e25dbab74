"""Incremental aggregates that a store can maintain so reports avoid scanning the full history.

The sums are additive across any partitioning of a table, so new rows, even late-arriving ones,
only append partial sums. No aggregate depends on a mutable column: journeys are never updated,
and the only update to a bill marks it as paid.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import START_DAY, period_of
from farebox.functions.money import to_decimal, overflow_amount


@dataclass(frozen=True)
class AggregateSpec:
    """An aggregate that filters `source` by `where`, groups by `keys` and sums `values`."""

    name: str
    source: str
    keys: Mapping[str, str]
    values: Mapping[str, str]
    where: str = "true"

    @property
    def terms(self) -> list[str]:
        """Aliased SQL expressions for a source row's grouping keys and values."""
        return [
            f"{sql} AS {name}" for name, sql in {**self.keys, **self.values}.items()
        ]

    def of(self, source_df: DataFrame) -> DataFrame:
        """Aggregate the given source rows, which must already be deduplicated."""
        return self.merged(source_df.where(self.where).selectExpr(*self.terms))

    def merged(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial sums into one row per group."""
        return partials_df.groupBy(*self.keys).agg(
            *(F.sum(c).alias(c) for c in self.values)
        )


REVENUE = AggregateSpec(
    "totals/revenue",
    "billing",
    {"year": "bill_year", "month": "bill_month"},
    {
        "bills": "1",
        "regular": to_decimal("amount"),
        "outsized": overflow_amount("amount"),
    },
)
ARRIVALS = AggregateSpec(
    "totals/arrivals",
    "journey",
    {"station_id": "end_station", "day": START_DAY},
    {"arrivals": "1"},
    where="end_station IS NOT NULL",
)
RIDES = AggregateSpec(
    "totals/rides",
    "journey",
    {"traveler_id": "traveler_id", "period": period_of("start_month")},
    {"rides": "1"},
)
ALL_AGGREGATES = (REVENUE, ARRIVALS, RIDES)
