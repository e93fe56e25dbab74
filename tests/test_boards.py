"""Transport type, stop and login conflicts are resolved in the JVM and match the reference model."""

import re

import pytest

from farebox import Exports
from farebox.operators import contracts, logins, network
from farebox.plans.merges import TWO_KEY_ALLOCATOR
from tests.clerk import ReferenceModel
from tests.crowded import generate_skewed_exports
from tests.steps import plan_of, watching
from tests.support import assert_same_rows, read_exports, rows, write_exports
from tests.village import TODAY

OPERATORS = [
    network.ingest_transport_types,
    network.ingest_line_stops,
    contracts.ingest_contracts,
]


@pytest.fixture(scope="module")
def checks(spark, tmp_path_factory, side_by_side):
    export_dir = write_exports(
        tmp_path_factory.mktemp("boards"), generate_skewed_exports(9, requests=2000)
    )

    def check(operator):
        exports = Exports(spark, export_dir)
        with watching() as plans:
            outcomes = operator(exports.tables(), exports["requests"]).outcomes
        plan_text = "".join([*plans, plan_of(outcomes)])
        assert "inline(aggregate(" in plan_text and not re.search(
            "Python|Arrow", plan_text
        )
        reference_results = ReferenceModel(read_exports(export_dir), TODAY).answer_all(
            *operator.kinds
        )
        expected = [(result["seq"], result["outcome"]) for result in reference_results]
        assert_same_rows(rows(outcomes, "seq", "outcome"), expected)

    return side_by_side(test_no_step_leaves_the_jvm, check)


@pytest.mark.parametrize(
    "case", [(operator,) for operator in OPERATORS], ids=lambda case: case[0].__name__
)
def test_no_step_leaves_the_jvm(checks, case):
    checks[case].result()


def test_two_key_allocator_resolves_thousands_of_conflicts(spark):
    key_exprs = (
        f"pmod(hash(id, {n}), 3000) AS {name}"
        for n, name in enumerate(["first", "second"])
    )
    claims = spark.range(20_000).selectExpr("id AS seq", "id % 2 AS line", *key_exprs)
    allocated, expected = set(), []
    for seq, line, first, second in rows(claims):
        if allocated.isdisjoint(
            requested := {(line, "first", first), (line, "second", second)}
        ):
            allocated |= requested
            expected.append((seq,))
    assert (
        sorted(rows(TWO_KEY_ALLOCATOR.rule(claims, ["line"], ["seq"]), "seq"))
        == expected
    )


def test_logins_conflict_only_within_27_code_points(spark):
    initials = [65, 65 + 26, 65 + 53, 0x10FFFF - 3]
    hires = [(seq, seq, "Li_", initials[seq % 4]) for seq in range(120)]
    applicants = spark.createDataFrame(
        hires, "seq int, traveler_id int, stem string, initial int"
    )
    allocated, expected = {"Li_B"}, []
    for seq, _, _, initial in hires:
        code_points = range(initial, min(initial + 27, 0x110000))
        if available := [
            login
            for code in code_points
            if (login := f"Li_{chr(code)}") not in allocated
        ]:
            allocated.add(available[0])
            expected.append((seq, available[0]))
    available = logins.get_available_logins(
        applicants, spark.createDataFrame([("Li_B",)], ["login"])
    )
    assert (
        sorted(rows(logins.allocate_logins(applicants, available), "seq", "login"))
        == expected
    )
