"""Shuffle volume scales with batch size, even when no table is small enough to broadcast."""

from datetime import date

import pytest

from farebox import Exports, Store
from farebox.operators import billing, subscriptions, travelers
from farebox.plans.sieves import BloomFilter, sifted
from farebox.session import MAX_PREFILTER_BYTES, MIN_PREFILTER_INPUT_BYTES
from tests.clerk import ReferenceModel
from tests.steps import largest_shuffle, get_shuffle_subplans, watching
from tests.support import assert_same_rows, read_exports, rows, write_exports
from tests.village import TODAY, BASE_EXPORTS, parse_timestamp, backlog, make_traveler

PEOPLE = range(1, 5001)
BATCH = range(4901, 5021, 2)
LARGE_EXPORTS = {
    "travelers": [make_traveler(n, "A", "B", f"{n}@x", "Paris") for n in PEOPLE],
    "subscriptions": [
        (n, n, "MON", date(2024, 1, 1), "Pending" if n % 3 else "Registered")
        for n in PEOPLE
    ],
    "staff_contracts": [(n, n, "Ops", date(2023, 1, 1), None) for n in PEOPLE],
    "journeys": [
        (n, n, parse_timestamp("01-05 08:00"), parse_timestamp("01-05 08:30"), 1, 2)
        for n in PEOPLE
    ],
    "bills": [(n, n, 1, 2024, 5.0, False, None) for n in PEOPLE if n % 5],
    "requests": [
        *backlog(
            "add_person",
            "firstname lastname email phone address town zipcode",
            *(
                make_traveler(n, "C", "D", f"{n + 10**6 * (n > 5000)}@x", "Paris")[1:]
                for n in BATCH
            ),
        ),
        *backlog(
            "add_subscription",
            "email offer_code on_date",
            *((f"{n}@x", "YR", TODAY) for n in BATCH),
            first_seq=1000,
        ),
        *backlog(
            "pay_bill",
            "email bill_year bill_month",
            *((f"{n}@x", 2024, 1) for n in BATCH),
            first_seq=2000,
        ),
    ],
}
OPERATORS = [
    travelers.ingest_travelers,
    subscriptions.ingest_subscriptions,
    billing.settle_bills,
]


@pytest.fixture(scope="module")
def checks(spark, tmp_path_factory, side_by_side):
    session = spark.newSession()
    root = tmp_path_factory.mktemp("city")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_PREFILTER_INPUT_BYTES.key, "0")
    export_dir = write_exports(root / "exports", BASE_EXPORTS | LARGE_EXPORTS)
    store = Store(session, root / "store", over=export_dir)
    # Commit no-op updates to force a merge on every read.
    updates = {
        name: store.read(name).where("id = 1") for name in ("billing", "traveler")
    }
    store.commit(updated=updates)

    def check(operator):
        options = {"today": TODAY} if operator is billing.settle_bills else {}
        with watching(largest_shuffle) as shuffle_sizes:
            change = operator(
                store.tables(), Exports(session, export_dir)["requests"], **options
            )
        assert 0 < max(shuffle_sizes) <= 3 * len(BATCH)
        reference_results = ReferenceModel(read_exports(export_dir), TODAY).answer_all(
            *operator.kinds
        )
        columns = ["seq", "outcome", change.outcomes.columns[-1]]
        expected = [tuple(map(result.get, columns)) for result in reference_results]
        assert_same_rows(rows(change.outcomes, *columns), expected)

    return side_by_side(test_the_rows_shuffled_follow_the_batch, check)


@pytest.mark.parametrize(
    "case", [(operator,) for operator in OPERATORS], ids=lambda case: case[0].__name__
)
def test_the_rows_shuffled_follow_the_batch(checks, case):
    checks[case].result()


@pytest.mark.parametrize(
    "most_bytes, strays", [(1 << 20, 0.005), (5000, 0.1), (1000, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, configure, most_bytes, strays
):
    configure({MIN_PREFILTER_INPUT_BYTES.key: 0, MAX_PREFILTER_BYTES.key: most_bytes})
    table = spark.range(100_000).selectExpr(
        "id", "IF(id % 7 = 0, NULL, string(id % 3)) AS tag"
    )
    batch = table.where("id % 20 = 0").selectExpr("int(id) AS id", "tag")
    filtered = sifted(table, batch.union(batch))
    true_positives, false_positives = filtered.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    ).first()
    assert (
        true_positives == 5000
        and false_positives <= strays * 95_000
        and not get_shuffle_subplans(filtered)
    )
    assert (filtered is table) == (strays == 1)


def test_prefilter_with_small_table_empty_batch_and_mismatched_key_type(
    spark, configure
):
    table = spark.range(100)
    assert sifted(table, spark.range(3)) is table
    configure({MIN_PREFILTER_INPUT_BYTES.key: 0})
    assert sifted(table, spark.range(0)).isEmpty()
    with pytest.raises(TypeError, match="hash like"):
        BloomFilter(table.selectExpr("int(id) AS id")).sift(table, ["id"])


@pytest.mark.parametrize("buckets", [None, 2])
def test_prefilter_finds_traveler_by_updated_email(
    spark, village, configure, tmp_path, buckets
):
    configure({MIN_PREFILTER_INPUT_BYTES.key: 0})
    store = Store(spark, tmp_path, buckets=buckets)
    original = village().tables().traveler
    updated = original.where("id = 1").replace("a@x", "new@x")
    store.commit({"traveler": original}, {"traveler": updated})
    assert rows(store.tables().sifted("traveler", updated.select("email")), "id") == [
        (1,)
    ]
