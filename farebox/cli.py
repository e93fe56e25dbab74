"""Run the back office's jobs from the command line. Any job can be run again after a stop."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs import billing as billing_jobs
from farebox.jobs import loading, publishing
from farebox.jobs import requests as request_jobs
from farebox.operators import audits
from farebox.operators.billing import UnbillableMonth
from farebox.operators.pricing import STANDARD_TARIFF, Tariff
from farebox.queries import standard_queries
from farebox.session import build_session
from farebox.sources.exports import FORMATS, Exports, InvalidExport, tables_to_exports
from farebox.sources.store import Store, StoreError
from farebox.streaming import gates
from farebox.streaming import requests as request_streams
from farebox.streaming.inbox import run_file_stream

# Each streaming job with the export whose schema its inbox has.
STREAMS = {
    "journeys": (request_streams.admit_journeys, "requests"),
    "statuses": (request_streams.track_statuses, "requests"),
    "payments": (request_streams.record_payments, "requests"),
    "traffic": (gates.count_station_traffic, "journeys"),
    "charges": (gates.track_ride_charges, "journeys"),
}
AUDITS = {
    "checks": audits.audit_checks,
    "keys": audits.audit_keys,
    "references": audits.audit_references,
}


class Commands:
    """One method per command. Each returns what to show, if anything."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def _store(self) -> Store:
        return Store(self.spark, self.args.store, self.args.over, self.args.buckets)

    def _exports(self) -> Exports:
        return Exports(self.spark, self.args.exports, self.args.format)

    def _input(self, name: str) -> DataFrame:
        exports = self._exports()
        exports.require(name)
        return exports[name]

    def _billing(self) -> dict:
        tariff = Tariff(self.args.ride_price, self.args.active_passes_only)
        return {"today": self.args.today, "tariff": tariff}

    def load(self) -> DataFrame:
        """Load a folder of exports into a store."""
        return loading.load_tables(self._store(), self._exports())

    def save(self) -> DataFrame:
        """Write a store's tables to a new folder of exports."""
        return loading.save_tables(self._store().tables(), self._exports())

    def enforce(self) -> DataFrame:
        """Load the rows of a folder of exports that keep every rule, and quarantine the rest."""
        quarantine = Store(self.spark, self.args.quarantine)
        return loading.enforce_constraints(self._exports(), self._store(), quarantine)

    def migrate(self) -> DataFrame:
        """Apply price and status changes to exports, write them out anew and load those."""
        target = Exports(self.spark, self.args.target, self.args.format)
        return loading.restore_histories(self._exports(), target, self._store())

    def periods(self) -> DataFrame:
        """Store the validity periods of a status archive."""
        return publishing.publish_status_periods(self._store(), self._exports())

    def feed(self) -> DataFrame:
        """Store the valid journeys of a gate feed and quarantine the rest."""
        return loading.load_journey_feed(self._store(), self._input("journeys"))

    def stage(self) -> DataFrame:
        """Fit a backlog's inserts to their tables and quarantine those that do not fit."""
        return loading.stage_requests(self._store(), self._input("requests"))

    def apply(self) -> DataFrame:
        """Apply the requests of a backlog that one operator answers."""
        operator = request_jobs.WRITE_OPERATORS[self.args.operator]
        options = self._billing() if operator in request_jobs.BILLING_OPERATORS else {}
        backlog = self._input("requests")
        return request_jobs.apply_requests(self._store(), operator, backlog, **options)

    def rollout(self) -> DataFrame:
        """Load the network extension in a backlog."""
        return request_jobs.network_rollout(self._store(), self._input("requests"))

    def replay(self) -> DataFrame:
        """Apply a whole backlog in seq order."""
        options = {**self._billing(), "installments": self.args.installments}
        return request_jobs.replay_request_log(
            self._store(), self._input("requests"), **options
        )

    def bill(self) -> DataFrame:
        """Bill everybody for a finished month."""
        month = self.args.year, self.args.month
        return billing_jobs.bill_month(self._store(), *month, **self._billing())

    def close(self) -> DataFrame:
        """Close a month: journeys, changes, bills, payments and reports."""
        month = (self.args.year, self.args.month)
        backlog = self._input("requests")
        return billing_jobs.close_month(
            self._store(), backlog, *month, **self._billing()
        )

    def publish(self) -> DataFrame:
        """Write all reports into the store."""
        return publishing.publish_reports(
            self._store(), self.args.today, self.args.collation
        )

    def refresh(self) -> DataFrame:
        """Bring a report over all history up to date from the new rows alone."""
        return publishing.refresh_report(
            self._store(), self.args.report, self.args.collation
        )

    def audit(self) -> DataFrame:
        """List a store's rows that break its constraints."""
        return AUDITS[self.args.rules](tables_to_exports(self._store().tables()))

    def compact(self) -> None:
        """Rewrite tables that many small commits have fragmented."""
        self._store().compact(*self.args.tables)

    def sql(self) -> DataFrame:
        """Run a SQL statement over a store's tables, reports and lookup functions."""
        tables = self._store().tables().collated(self.args.collation)
        publishing.register_sql(self.spark, tables, self.args.today)
        return self.spark.sql(self.args.statement)

    def query(self) -> DataFrame:
        """Run a standard query straight on a folder of Parquet exports."""
        return standard_queries()[self.args.name](self.spark, self.args.exports)

    def stream(self) -> None:
        """Keep a store current from Parquet files that arrive in an inbox."""
        args = self.args
        run_file_stream(
            self._store(), *STREAMS[args.job], args.inbox, args.checkpoint, args.once
        )


def _parser() -> argparse.ArgumentParser:
    def shared() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    store = shared()
    store.add_argument("--store", required=True, help="the store's folder")
    store.add_argument(
        "--over", help="start a new store from these Parquet exports, uncopied"
    )
    store.add_argument(
        "--buckets", type=int, help="bucket a new store by traveler, for billing"
    )
    order = shared()
    order.add_argument("--collation", help="sort text as in a language, such as fr")
    exports = shared()
    exports.add_argument("--exports", required=True, help="a folder of exports")
    exports.add_argument("--format", choices=FORMATS, default="parquet")
    today = shared()
    today.add_argument("--today", type=date.fromisoformat, default=date.today())
    tariff = shared()
    tariff.add_argument(
        "--ride-price", type=Decimal, default=STANDARD_TARIFF.ride_price
    )
    tariff.add_argument("--active-passes-only", action="store_true")
    month = shared()
    month.add_argument("--year", type=int, required=True)
    month.add_argument("--month", type=int, required=True)

    parser = argparse.ArgumentParser(prog="farebox", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master; leave unset under spark-submit"
    )
    parser.add_argument(
        "--output", help="write the whole result here instead of showing its start"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    for command in (
        Commands.load,
        Commands.save,
        Commands.feed,
        Commands.stage,
        Commands.rollout,
    ):
        add(command, store, exports)
    add(Commands.enforce, store, exports).add_argument("--quarantine", required=True)
    add(Commands.migrate, store, exports).add_argument("--target", required=True)
    add(Commands.periods, store, exports)
    add(Commands.apply, store, exports, today, tariff).add_argument(
        "operator", choices=request_jobs.WRITE_OPERATORS
    )
    add(Commands.replay, store, exports, today, tariff).add_argument(
        "--installments", type=int, default=1
    )
    add(Commands.bill, store, month, today, tariff)
    add(Commands.close, store, exports, month, today, tariff)
    add(Commands.publish, store, today, order)
    add(Commands.refresh, store, order).add_argument(
        "report", choices=publishing.INCREMENTAL_REPORTS
    )
    add(Commands.audit, store).add_argument("rules", choices=AUDITS)
    add(Commands.compact, store).add_argument("tables", nargs="+")
    add(Commands.sql, store, today, order).add_argument("statement")
    query = add(Commands.query)
    query.add_argument("name", choices=standard_queries())
    query.add_argument("--exports", required=True, help="a folder of exports")
    stream = add(Commands.stream, store)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument(
        "--once", action="store_true", help="stop once the inbox is worked off"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    try:
        result = args.command(Commands(build_session(args.master), args))
    except (InvalidExport, StoreError, UnbillableMonth) as refusal:
        print(f"farebox: {refusal}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
    return 0
