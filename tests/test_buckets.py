"""Test that billing matches the reference model without shuffling tables bucketed by traveler."""

import re

import pytest
from pyspark.sql.functions import broadcast

from farebox import Exports, Store
from farebox.jobs.billing import bill_month
from farebox.jobs.loading import load_tables
from farebox.jobs.requests import apply_in_stages, apply_requests
from farebox.operators import billing, contracts, journeys, subscriptions, travelers
from farebox.operators.pricing import Tariff
from farebox.session import overridden
from farebox.sources.buckets import BUCKET_KEYS
from farebox.totals import RIDES
from tests.clerk import ReferenceModel
from tests.crowded import generate_skewed_exports
from tests.steps import plan_of, get_shuffle_subplans, watching
from tests.support import assert_same_rows, read_exports, rows, write_exports
from tests.village import TODAY

BUCKETS = 3
# Together, these operators insert into or update every billing input table.
CHANGES = [
    journeys.ingest_journeys,
    subscriptions.set_subscription_status,
    contracts.close_contracts,
    travelers.ingest_travelers,
]
BILLING = ["issue_bills", "settle_bills", "bill_month", "billing_backfill"]


def get_scanned_tables(plan):
    return set(re.findall(r"/bucketed/([a-z_/]+?)/(?:inserted|updated)", plan))


def read_and_shuffled(frame):
    return get_scanned_tables(plan_of(frame)), get_scanned_tables(
        "".join(get_shuffle_subplans(frame))
    )


class BucketedBillingHarness:
    """Run the same changes and every billing job on a bucketed store and the reference model."""

    def __init__(self, spark, root):
        session = spark.newSession()
        session.conf.set("spark.sql.maxMetadataStringLength", "2000")
        export_dir = write_exports(root / "exports", generate_skewed_exports(seed=3))
        exports = Exports(session, export_dir)
        self.store = store = Store(session, root / "bucketed", buckets=BUCKETS)
        self.clerk = ReferenceModel(read_exports(export_dir), TODAY)
        self.steps = {}
        load_tables(store, exports)
        apply_in_stages(store, [CHANGES], exports["requests"])
        for operator in CHANGES:
            self.clerk.answer_all(*operator.kinds)
        for job_name in BILLING:
            with watching(read_and_shuffled) as self.steps[job_name]:
                self._bill(job_name, exports["requests"])

    def _bill(self, job_name, requests_df):
        if job_name == "bill_month":
            bill_month(self.store, 2024, 2, TODAY)
            self.clerk.generate_bill({"bill_year": 2024, "bill_month": 2})
        else:
            operator = getattr(billing, job_name)
            apply_requests(self.store, operator, requests_df, today=TODAY)
            self.clerk.answer_all(*operator.kinds)

    def check_bills(self, store):
        bills_df = store.read("billing")
        expected = [tuple(map(bill.get, bills_df.columns)) for bill in self.clerk.bills]
        assert_same_rows(rows(bills_df), expected)


@pytest.fixture(scope="module")
def office(spark, tmp_path_factory):
    return BucketedBillingHarness(spark, tmp_path_factory.mktemp("office"))


def test_bills_match_reference_model(office):
    office.check_bills(office.store)


@pytest.mark.parametrize("job", BILLING)
def test_billing_does_not_scan_journeys_or_shuffle_bucketed_tables(office, job):
    scanned, shuffled = (
        set().union(*table_sets) for table_sets in zip(*office.steps[job])
    )
    assert scanned >= BUCKET_KEYS.keys() and "journey" not in scanned
    # Requests identify travelers by email, so the lookup that precedes billing may shuffle.
    allowed_shuffles = {"traveler"} if job.endswith("_bills") else set()
    assert shuffled & BUCKET_KEYS.keys() <= allowed_shuffles


@pytest.mark.parametrize("active_passes_only", [False, True])
def test_tables_too_large_to_broadcast_use_bucketed_sort_merge_joins(
    office, active_passes_only
):
    tables = office.store.tables()
    tariff = Tariff(active_passes_only=active_passes_only)
    expected = rows(
        billing.monthly_billing_run(tables, 2023, 11, TODAY, tariff).outcomes
    )
    hinted_tables = tables.narrowed({"offer": broadcast, "service": broadcast})
    with (
        overridden(office.store.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        watching(lambda df: (plan_of(df), *read_and_shuffled(df))) as steps,
    ):
        result = billing.monthly_billing_run(hinted_tables, 2023, 11, TODAY, tariff)
    plan, scanned, shuffled = steps[0]
    # Four joins compute the bill, and two more merge in subscription and contract updates.
    assert plan.count("SortMergeJoin") == 6
    assert scanned >= BUCKET_KEYS.keys() and shuffled <= {"service"}
    assert expected
    assert_same_rows(rows(result.outcomes), expected)


def test_hot_key_rides_are_preaggregated_by_month(office):
    counts = rows(office.store.read(RIDES.name).where("traveler_id = 1"), "rides")
    assert len(counts) < 10 and sum(n for (n,) in counts) == len(
        office.clerk.rides_of[1]
    )


def test_bucketing_survives_catalog_reset_and_compaction(office):
    spark = office.store.spark
    for _, table, _ in rows(spark.sql("SHOW TABLES LIKE 'farebox_*'")):
        spark.sql(f"DROP TABLE {table}")
    reopened_store = Store(spark, office.store.root.path)
    reopened_store.compact("billing")
    office.check_bills(reopened_store)
    bill_counts_df = reopened_store.read("billing").groupBy("traveler_id").count()
    assert reopened_store.buckets == BUCKETS and not get_shuffle_subplans(
        bill_counts_df
    )
