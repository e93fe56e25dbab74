"""Orchestrate the stages of a backlog replay in dependency order."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from farebox.functions.guards import accepted, apply_guards, error, ok, outcomes
from farebox.operators import journeys, network, offers, services, subscriptions
from farebox.operators.batches import WriteOperator, handles, has_kind, filter_by_kind
from farebox.operators.pricing import STANDARD_TARIFF, Tariff
from farebox.operators.replay.bills import replay_bills
from farebox.operators.replay.people import EmailDirectory, replay_people
from farebox.operators.replay.progress import (
    ReplayState,
    nullify_forward_references,
    have_same_rows,
)
from farebox.plans.concurrency import run_concurrently
from farebox.plans.scratch import materialize
from farebox.schema import REQUEST_KINDS
from farebox.tables import Change, Tables, union_all

MODE = ("modes", "type_code")
ZONE = ("zones", "zone_id")
STATION = ("stations", "station_id")
LINE = ("lines", "line_code")
OFFER = ("offers", "offer_code")
SERVICE_REFERENCE = ("services", "service_name")

# Stages that do not involve travelers; those in the same group can run concurrently. Each entry
# holds the operator and maps any argument that may reference a new row to its upstream (stage, key).
CATALOG_STAGES = (
    {
        "modes": (network.ingest_transport_types, {}),
        "zones": (network.ingest_zones, {}),
        "services": (services.ingest_services, {}),
    },
    {
        "stations": (network.ingest_stations, {"zone_id": ZONE, "type_code": MODE}),
        "lines": (network.ingest_lines, {"type_code": MODE}),
        "offers": (offers.ingest_offers, {"zone_from": ZONE, "zone_to": ZONE}),
        "discounts": (
            services.set_service_discounts,
            {"service_name": SERVICE_REFERENCE},
        ),
    },
    {
        "stops": (
            network.ingest_line_stops,
            {"station_id": STATION, "line_code": LINE},
        ),
        "prices": (offers.set_offer_prices, {"offer_code": OFFER}),
    },
)


def _nullify_future_catalog_keys(
    progress: ReplayState, requests: DataFrame, **references: tuple[str, str]
) -> DataFrame:
    for column, reference in references.items():
        requests = nullify_forward_references(
            requests, column, progress.created(*reference)
        )
    return requests


def _replay_catalog(progress: ReplayState) -> None:
    def replay_stage(stage: str, operator: WriteOperator, references: dict) -> None:
        batch = _nullify_future_catalog_keys(
            progress, progress.requests(*operator.kinds), **references
        )
        progress.record(stage, operator(progress.tables, batch))

    for group in CATALOG_STAGES:
        run_concurrently(
            progress.spark,
            [partial(replay_stage, stage, *spec) for stage, spec in group.items()],
        )


def _replay_journeys(progress: ReplayState, rides: DataFrame) -> None:
    rides = _nullify_future_catalog_keys(
        progress, rides, start_station=STATION, end_station=STATION
    )
    progress.record("journeys", journeys.ingest_journeys(progress.tables, rides))


def _replay_subscriptions(
    progress: ReplayState, signups: DataFrame, directory: EmailDirectory
) -> None:
    """Replay and record the `subscriptions` and `statuses` stages.

    A status update may reference a subscription created in the same backlog. Finishing that
    subscription allows more sign-ups, which shifts all later ids. The loop therefore runs until the
    set of referenced new subscriptions reaches a fixed point; if it is empty, one pass is enough.
    """
    tables = progress.tables
    updates = progress.requests("update_status")
    signups = _nullify_future_catalog_keys(progress, signups, offer_code=OFFER)
    referenced_ids = updates.select("subscription_id").distinct()
    # New subscriptions referenced by updates, with the seq that created each. Initially empty.
    referenced = tables.subscription.where("false").selectExpr(
        "id", "traveler_id", "offer_code", "status", "bigint(NULL) AS seq"
    )
    while True:
        masked_updates = nullify_forward_references(
            updates, "subscription_id", referenced.select("id", "seq")
        )
        resolved_updates = subscriptions.resolve_status_updates(
            union_all([tables.subscription, referenced]), masked_updates
        )
        signup_change = subscriptions.apply_signups_with_status_updates(
            tables, signups, resolved_updates
        )
        update_targets = accepted(signup_change.outcomes).join(
            referenced_ids, "subscription_id", "left_semi"
        )
        new_rows = signup_change.inserted["subscription"].join(
            update_targets.selectExpr("subscription_id AS id", "seq"), "id"
        )
        previous = referenced
        referenced = materialize(new_rows.select(*referenced.columns))
        if have_same_rows(previous, referenced):
            break
    progress.record("subscriptions", signup_change)
    resolved_updates = materialize(directory.with_email(resolved_updates))
    progress.record(
        "statuses", subscriptions.build_status_change(progress.tables, resolved_updates)
    )


def _record_unhandled_requests(progress: ReplayState) -> None:
    guards = [
        ok("kind = 'list_subscription'", "nothing to change"),
        error("true", "unknown kind"),
    ]
    write_kinds = [kind for kind in REQUEST_KINDS if kind != "list_subscription"]
    unhandled = progress.requests().where(f"NOT {has_kind(write_kinds)}")
    progress.record("rest", Change(outcomes(apply_guards(unhandled, guards))))


@handles()
def replay_backlog(
    tables: Tables, requests: DataFrame, today: date, tariff: Tariff = STANDARD_TARIFF
) -> Change:
    """Apply requests of all kinds, with the same result as processing them one by one in seq order."""
    spark = requests.sparkSession
    progress = ReplayState(tables, requests)
    directory, _ = run_concurrently(
        spark, [partial(replay_people, progress), partial(_replay_catalog, progress)]
    )
    traveler_requests = directory.with_traveler(
        progress.requests("add_journey", "add_subscription", "add_bill", "pay_bill")
    )
    rides = filter_by_kind(traveler_requests, "add_journey")
    signups = filter_by_kind(traveler_requests, "add_subscription")
    run_concurrently(
        spark,
        [
            partial(_replay_journeys, progress, rides),
            partial(_replay_subscriptions, progress, signups, directory),
        ],
    )
    replay_bills(
        progress,
        filter_by_kind(traveler_requests, "add_bill", "pay_bill"),
        today,
        tariff,
    )
    _record_unhandled_requests(progress)
    return progress.total_change()
