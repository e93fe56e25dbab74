"""Point-in-time billing for a backlog, where a month's charge depends on when it is requested.

Every request that could issue a bill is an *attempt*, priced from the rides, passes, prices,
contracts and discounts as of its seq. An account is billed by its first attempt with a non-zero
amount.

A billing run is an attempt on every account, but few of those attempts need pricing. The first run
bills nearly all accounts, and a zero-amount account stays at zero until a pricing input changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.dates import PeriodRange, period_of
from farebox.functions.guards import accepted, apply_guards, restrict_to_kind, outcomes
from farebox.functions.money import round_to_cents
from farebox.operators import billing, pricing
from farebox.operators.contracts import IS_HIRE
from farebox.operators.pricing import ACCOUNT_KEY, Tariff
from farebox.operators.replay.progress import ReplayState
from farebox.operators.services import service_discounts
from farebox.plans.concurrency import run_concurrently
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize, materialize_with_count, workspace
from farebox.plans.windows import SlicedWindow, as_of, last_non_null, running_min, total
from farebox.schema import MAX_SEQ, MIN_SEQ
from farebox.session import MAX_SEQUENTIAL_ROWS
from farebox.tables import Change, union_all

ATTEMPT_KEY = ["seq", "traveler_id"]
STORED_ROW_SEQ = f"{MIN_SEQ} AS seq"


def _ride_events(progress: ReplayState, periods: PeriodRange) -> DataFrame:
    existing = pricing.monthly_rides(progress.before, periods).selectExpr(
        "*", STORED_ROW_SEQ
    )
    new_rides = progress.accepted("journeys").selectExpr(
        "traveler_id", f"{period_of('start_time')} AS period", "1L AS rides", "seq"
    )
    return existing.unionByName(new_rides)


def _pass_events(progress: ReplayState) -> DataFrame:
    """Return the deltas (`step`) in the number of Registered subscriptions per traveler and offer."""
    existing = progress.before.subscription.where("status = 'Registered'")
    delta_expr = "int(status = 'Registered') - int(old_status = 'Registered') AS step"
    status_changes = progress.accepted("statuses").selectExpr(
        "traveler_id", "offer_code", delta_expr, "seq"
    )
    return existing.selectExpr(
        "traveler_id", "offer_code", "1 AS step", STORED_ROW_SEQ
    ).unionByName(status_changes.where("step <> 0"))


def _price_events(progress: ReplayState) -> DataFrame:
    existing = progress.before.offer.selectExpr(
        "code AS offer_code", "price", STORED_ROW_SEQ
    )
    return union_all(
        [existing, progress.accepted("offers"), progress.accepted("prices")]
    )


def _discount_events(progress: ReplayState) -> DataFrame:
    existing = service_discounts(progress.before).selectExpr("*", STORED_ROW_SEQ)
    return union_all(
        [existing, progress.accepted("services"), progress.accepted("discounts")]
    )


def _pass_totals_as_of(
    attempts: DataFrame, events: DataFrame, prices: DataFrame
) -> DataFrame:
    pass_key = ["traveler_id", "offer_code"]
    traveler_offers = events.select(*pass_key).distinct()
    attempt_offers = lookup(
        attempts.select(*ATTEMPT_KEY), traveler_offers, "traveler_id", "inner"
    )
    held_passes = as_of(attempt_offers, events, pass_key, held=total("step")).where(
        "held > 0"
    )
    priced = as_of(held_passes, prices, ["offer_code"], price=last_non_null("price"))
    return pricing.pass_totals(priced, ATTEMPT_KEY, copies="held")


def _contracts_with_seq_bounds(progress: ReplayState) -> DataFrame:
    """Return all contracts with their `began` and `ended` seqs, each null if not in the backlog."""
    staff_events = progress.accepted("staff")
    hires = staff_events.where(IS_HIRE).selectExpr("contract_id AS id", "seq AS began")
    terminations = staff_events.where(f"NOT {IS_HIRE}").selectExpr(
        "traveler_id", "on_date AS date_end", "seq AS ended"
    )
    already_ended = progress.before.contract.where("date_end IS NOT NULL")
    open_or_new = progress.tables.contract.join(already_ended, "id", "left_anti").join(
        hires, "id", "left"
    )
    column_mapping = {"employee_id": "traveler_id"}
    with_bounds = lookup(
        open_or_new.withColumnsRenamed(column_mapping),
        terminations,
        ["traveler_id", "date_end"],
    )
    return union_all([with_bounds, already_ended.withColumnsRenamed(column_mapping)])


def _contracts_as_of(attempts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join each attempt to the `service_name` and `precedence` of contracts covering it at its seq."""
    intervals = pricing.with_covered_periods(contracts, "date_start", "date_end")
    # A contract that ends before the month still covers it until the seq of its termination.
    coverage = (
        lookup(
            intervals, attempts.select(*ACCOUNT_KEY).distinct(), "traveler_id", "inner"
        )
        .where("period >= first_period")
        .groupBy(
            *ACCOUNT_KEY,
            "service_name",
            expr(f"coalesce(began, {MIN_SEQ}) AS since"),
            expr(f"IF({pricing.COVERS_PERIOD}, {MAX_SEQ}, ended) AS until"),
        )
        .agg(expr(f"max({pricing.CONTRACT_PRECEDENCE}) AS precedence"))
    )
    return lookup(attempts, coverage, ACCOUNT_KEY, "inner").where(
        "since < seq AND seq < until"
    )


def _discounts_as_of(
    attempts: DataFrame, contracts: DataFrame, discounts: DataFrame
) -> DataFrame:
    active_contracts = _contracts_as_of(attempts, contracts)
    return (
        as_of(
            active_contracts,
            discounts,
            ["service_name"],
            discount=last_non_null("discount"),
        )
        .where("discount IS NOT NULL")
        .groupBy(*ATTEMPT_KEY)
        .agg(expr("max_by(discount, precedence) AS discount"))
    )


class _PricingHistory:
    """All pricing inputs for a range of periods, each with the seq at which it took effect."""

    def __init__(self, progress: ReplayState, periods: PeriodRange):
        def materialize_events(
            build_events: Callable[[ReplayState], DataFrame],
        ) -> DataFrame:
            return materialize(build_events(progress))

        ride_source = partial(_ride_events, periods=periods)
        sources = (
            ride_source,
            _pass_events,
            _price_events,
            _contracts_with_seq_bounds,
            _discount_events,
        )
        self.rides, self.passes, self.prices, self.contracts, self.discounts = (
            run_concurrently(
                progress.spark,
                [partial(materialize_events, source) for source in sources],
            )
        )

    def priced(self, attempts: DataFrame, tariff: Tariff) -> DataFrame:
        """Add `amount`, `discount` and `idle` (true if the charge is zero before any discount)."""
        with_rides, pass_totals, discounts = run_concurrently(
            attempts.sparkSession,
            [
                partial(as_of, attempts, self.rides, ACCOUNT_KEY, rides=total("rides")),
                partial(_pass_totals_as_of, attempts, self.passes, self.prices),
                partial(_discounts_as_of, attempts, self.contracts, self.discounts),
            ],
        )
        joined = with_rides.join(pass_totals, ATTEMPT_KEY, "left").join(
            discounts, ATTEMPT_KEY, "left"
        )
        gross_expr = round_to_cents(
            f"{tariff.ride_charge()} + {round_to_cents('coalesce(passes, 0)')}"
        )
        joined = joined.withColumn(
            "idle", expr(f"{gross_expr} = 0 AND outsized IS NULL")
        )
        priced = pricing.with_amounts(joined, tariff)
        return priced.select(*attempts.columns, "amount", "discount", "idle")

    def next_changes(self, unbilled: DataFrame) -> DataFrame:
        """For zero-amount attempts, return the seq `after` which each account may become billable.

        Discount changes cannot affect an `idle` account, and charges cannot affect one with a 100%
        discount. Accounts with no further relevant changes are omitted.
        """
        charge_sensitive = unbilled.where("idle OR NOT discount <=> 100").select(
            *ACCOUNT_KEY, "seq"
        )
        discount_sensitive = unbilled.where("idle IS NOT TRUE").select(
            *ACCOUNT_KEY, "seq"
        )

        def join_events(
            attempts: DataFrame, events: DataFrame, join_keys: Sequence[str]
        ) -> DataFrame:
            return lookup(
                events.withColumnRenamed("seq", "after"), attempts, join_keys, "inner"
            )

        def join_next_event(
            attempts: DataFrame, events: DataFrame, join_key: str
        ) -> DataFrame:
            reversed_inputs = (
                df.selectExpr("*", "-seq AS countdown") for df in (attempts, events)
            )
            return as_of(
                *reversed_inputs,
                [join_key],
                at="countdown",
                inclusive=True,
                after=running_min("seq"),
            )

        pass_events = join_events(charge_sensitive, self.passes, ["traveler_id"])
        prior_events_by_offer = pass_events.where("after < seq").groupBy(
            *ACCOUNT_KEY, "seq", "offer_code"
        )
        held_passes = prior_events_by_offer.agg(expr("sum(step) AS held")).where(
            "held > 0"
        )
        active_contracts = _contracts_as_of(discount_sensitive, self.contracts)
        price_changes = self.prices.where("NOT price <=> old_price")
        discount_changes = self.discounts.where("NOT discount <=> old_discount")
        contract_events = self.contracts.selectExpr(
            "traveler_id", "explode(array(began, ended)) AS seq"
        )
        changes = run_concurrently(
            unbilled.sparkSession,
            [
                partial(join_next_event, held_passes, price_changes, "offer_code"),
                partial(
                    join_next_event, active_contracts, discount_changes, "service_name"
                ),
            ],
        )
        changes += [pass_events, join_events(charge_sensitive, self.rides, ACCOUNT_KEY)]
        changes.append(
            join_events(discount_sensitive, contract_events, ["traveler_id"])
        )
        future_changes = union_all(
            df.where("after >= seq").select(*ACCOUNT_KEY, "after") for df in changes
        )
        return future_changes.groupBy(*ACCOUNT_KEY).agg(expr("min(after) AS after"))


def _get_chargeable_accounts(
    progress: ReplayState, runs: DataFrame, history: _PricingHistory
) -> DataFrame:
    """Return accounts with any ride or pass, and the seq `after` which each may first be billable."""
    pass_holders = history.passes.groupBy("traveler_id").agg(expr("min(seq) AS seq"))
    pages = billing.iter_queued_accounts(pass_holders, runs)
    charges = [
        history.rides,
        *(page.drop("seq").join(pass_holders, "traveler_id") for page, _ in pages),
    ]
    accounts = union_all(charges).groupBy(*ACCOUNT_KEY).agg(expr("min(seq) AS charged"))
    travelers = union_all(
        [
            progress.before.traveler.selectExpr("id AS traveler_id", STORED_ROW_SEQ),
            progress.created("travelers", "traveler_id"),
        ]
    )
    matched_accounts = accounts.join(travelers, "traveler_id")
    return matched_accounts.selectExpr(*ACCOUNT_KEY, "greatest(charged, seq) AS after")


def _rank_runs(runs: DataFrame) -> DataFrame:
    """Rank billing runs by seq within each period (`place`) and add the run count (`last_place`)."""
    runs = runs.select("period", "seq").distinct()
    ranked = SlicedWindow(runs, ["period"], ["seq"]).running(runs, place=total("1"))
    run_counts = runs.groupBy("period").agg(expr("count(*) AS last_place"))
    return materialize(lookup(ranked, run_counts, "period"))


def _build_run_attempts(
    accounts: DataFrame, ranked_runs: DataFrame, runs: int
) -> DataFrame:
    """Build attempts for up to `runs` billing runs following each account's `after` seq.

    `more` is true on an account's last attempt if further runs remain.
    """
    with_next_run = as_of(
        accounts.selectExpr(*ACCOUNT_KEY, "-after AS countdown"),
        ranked_runs.selectExpr("*", "-seq AS countdown"),
        ["period"],
        at="countdown",
        run=running_min("struct(place, last_place)"),
    ).where("run IS NOT NULL")
    end_rank = f"least(run.place + {runs - 1}, run.last_place)"
    run_ranks = with_next_run.selectExpr(
        *ACCOUNT_KEY, f"{end_rank} AS upto", f"explode(sequence(run.place, {end_rank}))"
    )
    attempts = lookup(
        run_ranks.toDF(*ACCOUNT_KEY, "upto", "place"),
        ranked_runs,
        ["period", "place"],
        "inner",
    )
    return attempts.selectExpr(
        "seq", *ACCOUNT_KEY, "place = upto AND place < last_place AS more"
    )


def _find_first_billable_attempts(
    progress: ReplayState, runs: DataFrame, direct_attempts: DataFrame, tariff: Tariff
) -> DataFrame:
    """Return the first attempt with a non-zero amount for each unbilled account.

    The first iteration prices one run per account. Accounts still unbilled skip to their next
    pricing change and are priced for a batch of runs. The batch size at least doubles each time,
    so even a frequently changing account needs few iterations.
    """
    spark = progress.spark
    periods = PeriodRange.spanned_by(union_all([runs, direct_attempts]))
    history, ranked_runs = run_concurrently(
        spark, [partial(_PricingHistory, progress, periods), partial(_rank_runs, runs)]
    )
    filter_unbilled = partial(
        billing.without_bill, progress.before.billing, periods=periods
    )
    accounts = filter_unbilled(_get_chargeable_accounts(progress, runs, history))
    pending_direct = [filter_unbilled(direct_attempts.select("seq", *ACCOUNT_KEY))]
    billable = []
    batch_size = 1
    while True:
        with workspace(spark) as retain:
            attempts = materialize(
                union_all(
                    [
                        _build_run_attempts(accounts, ranked_runs, batch_size),
                        *pending_direct,
                    ]
                )
            )
            priced = retain(history.priced(attempts, tariff))
        billable.append(priced.where("amount <> 0"))
        # Only run attempts resolve an account, since a direct attempt may follow runs not yet priced.
        resolved = billable[-1].where("more IS NOT NULL")
        last_attempts = priced.where("more AND (amount <> 0) IS NOT TRUE")
        remaining, remaining_count = materialize_with_count(
            last_attempts.join(resolved, ACCOUNT_KEY, "left_anti"), "true"
        )
        if remaining_count:
            accounts, remaining_count = materialize_with_count(
                history.next_changes(remaining), "true"
            )
        if not remaining_count:
            break
        pending_direct = []
        batch_size = max(
            2 * batch_size, MAX_SEQUENTIAL_ROWS.of(spark) // remaining_count
        )
    return (
        union_all(billable)
        .groupBy(*ACCOUNT_KEY)
        .agg(expr("min(struct(seq, amount, discount)) AS first"))
        .select(*ACCOUNT_KEY, "first.*")
    )


def replay_bills(
    progress: ReplayState, bill_requests: DataFrame, today: date, tariff: Tariff
) -> None:
    """Replay and record the `runs` and `bills` stages.

    `bill_requests` contains the individual `add_bill` and `pay_bill` requests.
    """
    runs = billing.filter_billable(progress.requests("generate_bill"), today)
    direct_attempts = billing.filter_billable(
        bill_requests.where("traveler_id IS NOT NULL"), today
    )
    first_billable = _find_first_billable_attempts(
        progress, runs, direct_attempts, tariff
    )
    issued_bills = billing.assign_bill_ids(
        progress.before, first_billable, *ATTEMPT_KEY
    )
    run_outcomes = outcomes(
        apply_guards(
            progress.requests("generate_bill"), billing.billing_run_guards(today)
        )
    )
    progress.record(
        "runs",
        Change(run_outcomes, inserted={"billing": billing.to_bill_rows(issued_bills)}),
    )

    guards = restrict_to_kind("add_bill", billing.issue_guards(today))
    guards += restrict_to_kind("pay_bill", billing.payment_guards(today))
    existing_bills = billing.get_requested_bills(progress.before, bill_requests)
    resolved = materialize(
        apply_guards(
            billing.with_bill(existing_bills, bill_requests, issued_bills), guards
        )
    )
    paid_bills = billing.get_newly_paid_bills(
        progress.tables.billing, accepted(resolved).where("kind = 'pay_bill'")
    )
    progress.record(
        "bills", Change(outcomes(resolved), updated={"billing": paid_bills})
    )
