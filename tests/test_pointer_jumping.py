"""Compare pointer jumping with sequential traversal, including chains of dependent email updates."""

import random

import pytest

from farebox.operators import emails
from farebox.plans.chains import propagate_root_values, find_reachable_nodes
from tests.steps import watching
from tests.support import rows


def a_forest_with_a_hot_parent_inherits_from_its_roots(spark):
    rng = random.Random(0)
    parents = {0: None, 1: None, 2: None}
    values = {0: 7, 1: 8, 2: None}
    input_rows = [(node, None, value) for node, value in values.items()]
    for node in range(3, 400):
        parents[node] = rng.choice([1, node - 1, node - 3])
        values[node] = values[parents[node]]
        input_rows.append((node, parents[node], None))
    forest = spark.createDataFrame(
        input_rows, "node long, parent long, value long"
    ).coalesce(2)
    assert (
        dict(rows(propagate_root_values(forest, "node", "parent", "value"))) == values
    )


def paths_are_followed_through_blocks_in_any_order(spark):
    rng = random.Random(1)
    start_nodes = {0, 1, 250}
    expected = set()
    successors = {
        node: node + rng.randint(1, 6) if node < 294 else None for node in range(300)
    }
    for node in start_nodes:
        while node is not None:
            expected.add((node,))
            node = successors[node]
    input_rows = [
        (node // 15 % 8, node, successors[node], node in start_nodes)
        for node in successors
    ]
    nodes = spark.createDataFrame(
        input_rows, "block long, node long, next long, entered boolean"
    )
    assert sorted(rows(find_reachable_nodes(nodes.coalesce(2), ["block"]))) == sorted(
        expected
    )


def check_claim_resolution(spark, num_holders, claims, shared=()):
    """Check accepted claims against sequential processing and return each step's query plan."""
    existing = [
        (holder, "shared" if holder in shared else str(holder))
        for holder in range(num_holders)
    ]
    email_by_holder, expected = dict(existing), []
    for seq, (holder, email) in enumerate(claims):
        if email not in email_by_holder.values():
            email_by_holder[holder] = email
            expected.append((seq,))
    claim_rows = [(seq, *claim) for seq, claim in enumerate(claims)]
    with watching() as plans:
        accepted = emails.resolve_email_claims(
            spark.createDataFrame(
                claim_rows, "seq long, holder long, email string"
            ).coalesce(2),
            spark.createDataFrame(existing, "holder long, email string").coalesce(2),
        )
    assert sorted(rows(accepted, "seq")) == expected
    return plans


def make_claim_chain(length, first_email):
    return [(n, str(n - 1) if n else first_email) for n in range(length)]


def a_chain_of_four_thousand_claims_takes_twelve_jumps(spark):
    plans = check_claim_resolution(spark, 4096, make_claim_chain(4096, "free"))
    assert sum("_above" in plan for plan in plans) == 12
    assert not any("InArrow" in plan for plan in plans)


def a_chain_held_up_at_its_start_fails_despite_retries(spark):
    retried_claims = [claim for claim in make_claim_chain(1100, "9") for _ in range(2)]
    assert not any(
        "InArrow" in plan
        for plan in check_claim_resolution(spark, 1100, retried_claims)
    )


def tangles_of_rival_claims_equal_taking_them_in_order(spark):
    rng, claims = random.Random(2), []
    for _ in range(6000):
        group_start = 5 * rng.randrange(200)
        email = rng.choice(
            [*map(str, range(group_start, group_start + 5)), f"new {group_start}"]
        )
        claims.append(
            (group_start + rng.randrange(5), "shared" if email == "0" else email)
        )
    check_claim_resolution(spark, 1000, claims, shared={0, 1})


CHECKS = [
    tangles_of_rival_claims_equal_taking_them_in_order,
    a_chain_of_four_thousand_claims_takes_twelve_jumps,
    a_chain_held_up_at_its_start_fails_despite_retries,
    a_forest_with_a_hot_parent_inherits_from_its_roots,
    paths_are_followed_through_blocks_in_any_order,
]


@pytest.fixture(scope="module")
def checks(spark, side_by_side):
    return side_by_side(test_jumping, lambda check: check(spark))


@pytest.mark.parametrize(
    "case", [(check,) for check in CHECKS], ids=lambda case: case[0].__name__
)
def test_jumping(checks, case):
    checks[case].result()
