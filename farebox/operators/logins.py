"""Allocate employee logins.

A login is a stem (a last-name prefix and an underscore) followed by the first initial. If it is
taken, the initial is incremented one code point at a time. Only logins with the same stem collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.text import code_point_to_char, is_valid_code_point
from farebox.plans.boards import Board, taken_mask_sql
from farebox.plans.scratch import materialize
from farebox.plans.turns import RoundCarryover, resolve_in_order
from farebox.schema import MAX_SEQ

STEM_LENGTH = 6
NUM_CANDIDATES = 27

# People with the same stem and initial form a login group and share the same candidate logins.
STEM = f"concat(left(lastname, {STEM_LENGTH}), '_')"
INITIAL = "IF(firstname = '', NULL, ascii(firstname))"
LOGIN_GROUP_KEY = ["stem", "initial"]

# `free` is a bitmask of an applicant's candidates that no existing employee uses. `ruling` is the
# index of the first of these that has not been allocated since.
_AVAILABLE_MASK = f"(request.free & ~{taken_mask_sql('request.cell', NUM_CANDIDATES)})"
LOGIN_ALLOCATOR = Board(
    # Map each stem's letters to consecutive cells, skipping letters that are not candidates.
    layout={
        "gap": f"least(initial - lag(initial) OVER ({{group}} ORDER BY initial), {NUM_CANDIDATES})",
        "cell": "int(sum(gap) OVER ({group} ORDER BY initial))",
    },
    last_cell=f"cell + {NUM_CANDIDATES - 1}",
    ruling=f"transform(array({_AVAILABLE_MASK}), bits -> bit_count(nullif(bits & -bits, 0) - 1))[0]",
    takes=["request.cell + ruling"],
)


def _generate_candidates(people: DataFrame) -> DataFrame:
    """Return one row per candidate login for each login group in `people`."""
    return (
        people.select(*LOGIN_GROUP_KEY)
        .distinct()
        .withColumn(
            "letter",
            expr(f"explode(sequence(initial, initial + {NUM_CANDIDATES - 1}))"),
        )
        .where(is_valid_code_point("letter"))
        .withColumn("login", expr(_login_sql("letter")))
    )


def _login_sql(code_point: str) -> str:
    return f"concat(stem, IF({is_valid_code_point(code_point)}, {code_point_to_char(code_point)}, NULL))"


def get_available_logins(people: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the candidate logins not used by any employee, for each login group in `people`."""
    return materialize(
        _generate_candidates(people).join(employees, "login", "left_anti")
    )


def allocate_logins(applicants: DataFrame, available_logins: DataFrame) -> DataFrame:
    """Allocate logins in request order and return each allocation's `seq`, `traveler_id` and `login`.

    Each applicant either takes one of their group's candidates or finds none left, so only the
    first 27 applicants per group can succeed. Spark applies that limit before the shuffle, which
    prevents skew from common last names.
    """
    masks = available_logins.groupBy(*LOGIN_GROUP_KEY).agg(
        expr("bit_or(shiftleft(1, letter - initial)) AS free")
    )
    group_rank = expr("row_number() OVER (PARTITION BY stem, initial ORDER BY seq)")
    eligible = (
        applicants.select(
            "seq", "traveler_id", *LOGIN_GROUP_KEY, group_rank.alias("place")
        )
        .where(f"place <= {NUM_CANDIDATES}")
        .join(masks, LOGIN_GROUP_KEY)
        .select("seq", "traveler_id", *LOGIN_GROUP_KEY, "free")
    )
    allocations = resolve_in_order(
        materialize(eligible), ["stem"], LOGIN_ALLOCATOR, _AvailableLettersCarryover
    )
    return allocations.selectExpr(
        "seq", "traveler_id", f"{_login_sql('initial + ruling')} AS login"
    )


class _AvailableLettersCarryover(RoundCarryover):
    """Clears each allocated letter from the bitmask of every login group that has it as a candidate."""

    def caught_up(self, pending: DataFrame, allocations: DataFrame) -> DataFrame:
        allocated_masks = (
            allocations.withColumn(
                "bit", expr(f"explode(sequence(0, {NUM_CANDIDATES - 1}))")
            )
            .groupBy("stem", expr("int(initial + ruling - bit) AS initial"))
            .agg(expr("bit_or(shiftleft(1, bit)) AS gone"))
        )
        joined = pending.join(allocated_masks, LOGIN_GROUP_KEY, "left")
        return joined.withColumn("free", expr("free & ~coalesce(gone, 0)")).select(
            *pending.columns
        )


def get_login_availability_cutoffs(
    available_logins: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return the last seq with a login left (`free_until`) for each group in `available_logins`."""
    return (
        available_logins.join(allocations, "login", "left")
        .groupBy(*LOGIN_GROUP_KEY)
        .agg(expr(f"max(coalesce(seq, {MAX_SEQ})) AS free_until"))
    )
