"""Queries that run each write job in a scratch store, using the exported request backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs import billing as billing_jobs
from farebox.jobs import loading, publishing
from farebox.jobs import requests as request_jobs
from farebox.operators import (
    billing,
    contracts,
    emails,
    history,
    journeys,
    network,
    offers,
    services,
    subscriptions,
    travelers,
)
from farebox.operators.batches import WriteOperator
from farebox.operators.pricing import Tariff
from farebox.queries.context import TODAY, read_request_backlog, create_scratch_store
from farebox.session import get_shuffle_partitions
from farebox.sources.exports import Exports
from farebox.sources.store import Store
from farebox.totals import ARRIVALS, REVENUE

OUTCOME_COLUMNS = ("seq", "outcome", "reason")


def _run_operator(
    spark: SparkSession, folder: str, operator: WriteOperator, **options
) -> DataFrame:
    store = create_scratch_store(spark, folder)
    return request_jobs.apply_requests(
        store, operator, read_request_backlog(spark, folder), **options
    )


def _build_updated_store(
    spark: SparkSession, folder: str, *operators: WriteOperator
) -> Store:
    store = create_scratch_store(spark, folder)
    request_jobs.apply_in_stages(
        store, [operators], read_request_backlog(spark, folder)
    )
    return store


def ingest_transport_types(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the requested transport modes."""
    outcomes = _run_operator(spark, folder, network.ingest_transport_types)
    return outcomes.select(*OUTCOME_COLUMNS)


def ingest_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the requested fare zones and assign their IDs."""
    outcomes = _run_operator(spark, folder, network.ingest_zones)
    return outcomes.select(*OUTCOME_COLUMNS, "zone_id")


def ingest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the requested stations."""
    outcomes = _run_operator(spark, folder, network.ingest_stations)
    return outcomes.select(*OUTCOME_COLUMNS, "station_id")


def ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the requested lines."""
    outcomes = _run_operator(spark, folder, network.ingest_lines)
    return outcomes.select(*OUTCOME_COLUMNS, "line_code")


def ingest_line_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the requested line stops."""
    outcomes = _run_operator(spark, folder, network.ingest_line_stops)
    return outcomes.select(*OUTCOME_COLUMNS)


def ingest_travelers(spark: SparkSession, folder: str) -> DataFrame:
    """Register new travelers and assign their IDs."""
    outcomes = _run_operator(spark, folder, travelers.ingest_travelers)
    return outcomes.select(*OUTCOME_COLUMNS, "traveler_id")


def ingest_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the requested offers."""
    outcomes = _run_operator(spark, folder, offers.ingest_offers)
    return outcomes.select(*OUTCOME_COLUMNS)


def set_offer_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the requested price changes."""
    outcomes = _run_operator(spark, folder, offers.set_offer_prices)
    return outcomes.select(*OUTCOME_COLUMNS, "old_price", "final_price")


def ingest_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Create the requested subscriptions."""
    outcomes = _run_operator(spark, folder, subscriptions.ingest_subscriptions)
    return outcomes.select(*OUTCOME_COLUMNS, "traveler_id", "subscription_id")


def set_subscription_status(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the requested status changes."""
    outcomes = _run_operator(spark, folder, subscriptions.set_subscription_status)
    return outcomes.select(*OUTCOME_COLUMNS, "old_status", "final_status")


def ingest_services(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the requested departments and assign their IDs."""
    outcomes = _run_operator(spark, folder, services.ingest_services)
    return outcomes.select(*OUTCOME_COLUMNS, "service_id")


def set_service_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the requested discount changes."""
    outcomes = _run_operator(spark, folder, services.set_service_discounts)
    return outcomes.select(*OUTCOME_COLUMNS, "old_discount", "final_discount")


def ingest_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Create employment contracts for travelers and assign logins to new employees."""
    outcomes = _run_operator(spark, folder, contracts.ingest_contracts)
    return outcomes.select(*OUTCOME_COLUMNS, "login", "contract_id")


def close_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Close the contracts of departing employees."""
    outcomes = _run_operator(spark, folder, contracts.close_contracts)
    return outcomes.select(*OUTCOME_COLUMNS, "traveler_id", "closed")


def staff_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Apply interleaved hire and departure requests."""
    outcomes = _run_operator(spark, folder, contracts.staff_lifecycle)
    return outcomes.select(*OUTCOME_COLUMNS, "login")


def set_employee_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Update employee email addresses by login."""
    outcomes = _run_operator(spark, folder, emails.set_employee_emails)
    return outcomes.select(*OUTCOME_COLUMNS, "traveler_id", "old_email")


def ingest_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and insert the reported journeys."""
    outcomes = _run_operator(spark, folder, journeys.ingest_journeys)
    return outcomes.select(*OUTCOME_COLUMNS, "traveler_id", "journey_id")


def billing_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Process the queued billing runs."""
    outcomes = _run_operator(spark, folder, billing.billing_backfill, today=TODAY)
    return outcomes.select(*OUTCOME_COLUMNS, "new_bills", "total")


def issue_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Issue the bills requested for individual travelers."""
    outcomes = _run_operator(spark, folder, billing.issue_bills, today=TODAY)
    return outcomes.select(*OUTCOME_COLUMNS, "bill_id", "amount", "discount")


def settle_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the payments, issuing missing bills as paid."""
    outcomes = _run_operator(spark, folder, billing.settle_bills, today=TODAY)
    return outcomes.select(*OUTCOME_COLUMNS, "bill_id", "amount")


def subscription_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Apply interleaved sign-ups and status updates."""
    outcomes = _run_operator(spark, folder, subscriptions.subscription_lifecycle)
    return outcomes.select("seq", "kind", "outcome", "reason", "subscription_id")


def offer_price_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price history after applying the requested price changes."""
    return history.offer_price_log(
        _build_updated_store(spark, folder, offers.set_offer_prices).tables()
    )


def subscription_status_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status history after applying the requested status changes."""
    store = _build_updated_store(spark, folder, subscriptions.set_subscription_status)
    return history.subscription_status_log(store.tables())


def monthly_billing_run(spark: SparkSession, folder: str) -> DataFrame:
    """Issue the remaining bills for January 2024 and return one row per new bill."""
    return billing_jobs.bill_month(create_scratch_store(spark, folder), 2024, 1, TODAY)


def monthly_billing_active_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Bill all travelers for February 2024, charging only for passes valid on February 1."""
    store = create_scratch_store(spark, folder)
    tariff = Tariff(active_passes_only=True)
    return billing_jobs.bill_month(store, 2024, 2, TODAY, tariff)


def bucketed_monthly_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Load a store bucketed by traveler, and bill February 2024 without shuffling its tables."""
    store = create_scratch_store(spark, buckets=get_shuffle_partitions(spark))
    loading.load_tables(store, Exports(spark, folder), histories=False)
    return billing_jobs.bill_month(store, 2024, 2, TODAY)


def refresh_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored bills, finish billing January 2024, and refresh revenue incrementally."""
    store = create_scratch_store(spark, folder)
    store.update_totals(REVENUE)
    billing_jobs.bill_month(store, 2024, 1, TODAY)
    return publishing.refresh_report(store, "monthly_revenue")


def refresh_station_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored journeys, ingest new and late-arriving ones, and refresh incrementally."""
    store = create_scratch_store(spark, folder)
    store.update_totals(ARRIVALS)
    request_jobs.apply_requests(
        store, journeys.ingest_journeys, read_request_backlog(spark, folder)
    )
    return publishing.refresh_report(store, "station_daily_traffic")


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Run the month-end close for February 2024 and return a summary of each stage."""
    store = create_scratch_store(spark, folder)
    return billing_jobs.close_month(
        store, read_request_backlog(spark, folder), 2024, 2, TODAY
    )


def network_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Load the requested network extension and return one outcome per request."""
    return request_jobs.network_rollout(
        create_scratch_store(spark, folder), read_request_backlog(spark, folder)
    )


def replay_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full backlog in `seq` order and return one outcome per request."""
    store = create_scratch_store(spark, folder)
    return request_jobs.replay_request_log(
        store, read_request_backlog(spark, folder), TODAY
    )


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Apply status and price changes to populate the history tables, then publish all reports."""
    updates = subscriptions.set_subscription_status, offers.set_offer_prices
    return publishing.publish_reports(
        _build_updated_store(spark, folder, *updates), TODAY
    ).drop("folder")
