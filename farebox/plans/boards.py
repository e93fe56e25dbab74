"""Sequential resolution of conflicting requests using only built-in Spark functions.

The resources a group's requests compete for are tracked in an occupancy map (`board`) of free or
taken cells. Spark collects each group into an array and folds over it. The map is a binary value
with one digit per cell, so the cost of a cell lookup does not depend on the number of earlier
requests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct


def taken_mask_sql(first_cell: str, num_cells: int = 1) -> str:
    """Return SQL for a bitmask in which bit n is set if cell `first_cell + n` is taken."""
    return f"bigint(conv(reverse(string(substring(state.board, {first_cell}, {num_cells}))), 2, 10))"


@dataclass(frozen=True)
class Board:
    """A sequential resource allocator defined by SQL expressions.

    `layout` defines columns, added in order, that assign 1-based cell indexes. Its {group}
    placeholder expands to the group's window partition clause. `last_cell` is the highest index a
    request may access. `ruling` may use `taken_mask_sql` and the fields of `request`, and evaluates
    to null to reject the request or to 0-126 to accept it. `takes` lists the cells allocated to an
    accepted request, which may depend on `ruling`.
    """

    layout: Mapping[str, str]
    last_cell: str
    ruling: str
    takes: Sequence[str]

    def rule(
        self, requests: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Return the accepted requests with their `ruling`. Every group must be bounded in size."""
        with_cells = requests
        partition_clause = f"PARTITION BY {', '.join(group_by)}"
        for name, template in self.layout.items():
            with_cells = with_cells.withColumn(
                name, expr(template.format(group=partition_clause))
            )
        sort_struct = struct(*dict.fromkeys([*order_by, *with_cells.columns]))
        queues = with_cells.groupBy(*group_by).agg(
            sort_array(collect_list(sort_struct)).alias("queue"),
            expr(f"int(max({self.last_cell})) AS cells"),
        )

        occupancy = "state.board"
        for cell in self.takes:
            occupancy = f"overlay({occupancy} PLACING binary('1') FROM int({cell}))"
        # Each result is appended to the accumulator as one byte, where 0 means rejected.
        merge_sql = f"""transform(array({self.ruling}), ruling -> struct(
            IF(ruling IS NULL, state.board, {occupancy}) AS board,
            state.rulings || binary(char(coalesce(ruling + 1, 0))) AS rulings))[0]"""
        initial_sql = "struct(binary(repeat('0', cells)) AS board, X'' AS rulings)"
        decode_sql = "ascii(string(substring(state.rulings, i + 1, 1))) - 1L"
        finish_sql = f"transform(queue, (request, i) -> struct(request AS request, {decode_sql} AS ruling))"
        fold_sql = f"inline(aggregate(queue, {initial_sql}, (state, request) -> {merge_sql}, state -> {finish_sql}))"
        accepted = (
            queues.selectExpr(fold_sql)
            .where("ruling >= 0")
            .select("request.*", "ruling")
        )
        return accepted.select(*requests.columns, "ruling")
