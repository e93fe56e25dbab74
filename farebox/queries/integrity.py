"""Queries that load, save and validate the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs import loading, publishing
from farebox.operators import audits, journeys
from farebox.plans import numbering
from farebox.plans.scratch import new_scratch_path
from farebox.queries.context import (
    read_request_backlog,
    load_export_tables,
    create_scratch_store,
)
from farebox.sources.exports import Exports


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into a store with empty history tables and return per-table row counts."""
    return loading.load_tables(
        create_scratch_store(spark), Exports(spark, folder), histories=False
    )


def save_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write all 15 tables to a new exports folder and return per-table row counts."""
    target = Exports(spark, new_scratch_path(spark, "exports").path)
    return loading.save_tables(Exports(spark, folder).tables(histories=True), target)


def restore_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived history and backlog changes after an export/restore round trip."""
    target = Exports(spark, new_scratch_path(spark, "exports").path)
    return loading.restore_histories(
        Exports(spark, folder), target, create_scratch_store(spark)
    )


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Load records that satisfy all schema constraints and return one row per rejected record."""
    store = create_scratch_store(spark)
    quarantine = create_scratch_store(spark)
    return loading.enforce_constraints(
        Exports(spark, folder), store, quarantine, histories=False
    )


def subscription_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity period of each archived status, flagging discontinuities in the history."""
    return publishing.publish_status_periods(
        create_scratch_store(spark), Exports(spark, folder)
    )


def load_journey_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid gate feed journeys, quarantine the rest, and return one outcome per journey."""
    exports = Exports(spark, folder)
    exports.require("journeys")
    return loading.load_journey_feed(
        create_scratch_store(spark), exports["journeys"], exports.tables()
    )


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number journeys sequentially from 1 by start time, as source IDs are not chronological."""
    deduplicated = load_export_tables(spark, folder).distinct_journeys("start_time")
    numbered = numbering.assign_ids(
        deduplicated, ["start_time", "id"], 1, name="number"
    )
    return numbered.selectExpr("id AS journey_id", "number")


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stage backlog inserts and return one row per value that is missing or too wide for its column."""
    return loading.stage_requests(
        create_scratch_store(spark), read_request_backlog(spark, folder)
    )


def audit_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that violate a check constraint."""
    return audits.audit_checks(Exports(spark, folder))


def audit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate key values across the exports and the backlog's inserts."""
    return audits.audit_keys(
        Exports(spark, folder), read_request_backlog(spark, folder)
    )


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values that reference a missing row."""
    return audits.audit_references(Exports(spark, folder))


def journey_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return journeys that overlap another journey by the same traveler."""
    return journeys.journey_overlap_audit(load_export_tables(spark, folder))


def double_charged_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Return gate feed journeys that overlap a previously accepted journey by the same traveler."""
    return journeys.double_charged_journeys(load_export_tables(spark, folder))
