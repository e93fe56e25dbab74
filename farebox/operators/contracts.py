"""Hire staff and terminate their contracts.

A traveler's contracts are summarized as an *employment status*: `open_since`, the latest start
date among open contracts, and `last_end`, the latest end date among closed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.guards import (
    Guard,
    apply_guards,
    error,
    ok,
    restrict_to_kind,
    outcomes,
    rejected,
)
from farebox.operators import logins
from farebox.operators.batches import (
    SCHEMA_VIOLATION,
    UNKNOWN_TRAVELER,
    handles,
    with_traveler,
)
from farebox.operators.conform import conform_arguments
from farebox.plans.joins import lookup
from farebox.plans.merges import resolve_first_write_wins
from farebox.plans.numbering import assign_ids
from farebox.plans.scratch import materialize
from farebox.plans.turns import RoundCarryover, resolve_in_order
from farebox.plans.windows import as_of, last_non_null
from farebox.schema import MIN_SEQ
from farebox.tables import Change, Tables, project_to_table_schema

IS_HIRE = "kind = 'add_contract'"
IS_ACCEPTED_HIRE = f"{IS_HIRE} AND outcome = 'ok'"
IS_EMPLOYED = "open_since IS NOT NULL OR last_end >= on_date"
NO_OPEN_CONTRACT = "open_since IS NULL"
IS_WELL_FORMED_HIRE = "initial IS NOT NULL AND NOT misfit"


def _hire_guards(is_employed: str = IS_EMPLOYED) -> list[Guard]:
    return [
        UNKNOWN_TRAVELER,
        rejected(is_employed, "an earlier contract has not ended by then"),
        error("initial IS NULL", "first name is empty"),
        rejected("(seq <= free_until) IS NOT TRUE", "no login is free"),
        SCHEMA_VIOLATION,
    ]


def _termination_guards(no_open_contract: str = NO_OPEN_CONTRACT) -> list[Guard]:
    return [
        UNKNOWN_TRAVELER,
        rejected(no_open_contract, "no open contract"),
        ok("on_date IS NULL", "no end date given"),
        error("on_date <= open_since", "end is not after the start"),
    ]


def _with_employment_status(tables: Tables, requests: DataFrame) -> DataFrame:
    status = tables.contract.groupBy(expr("employee_id AS traveler_id")).agg(
        expr("max(IF(date_end IS NULL, date_start, NULL)) AS open_since"),
        expr("max(date_end) AS last_end"),
        expr("count_if(date_end IS NULL) AS open_contracts"),
    )
    return lookup(with_traveler(tables, requests).drop("email"), status, "traveler_id")


def _with_applicant_details(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add the employment status, the stored login and the name parts used to build a new login."""
    login_details = tables.traveler.selectExpr(
        "id AS traveler_id", f"{logins.STEM} AS stem", f"{logins.INITIAL} AS initial"
    ).join(tables.employee.toDF("traveler_id", "stored_login"), "traveler_id", "left")
    conformed = conform_arguments(requests, "add_contract")
    return materialize(
        lookup(_with_employment_status(tables, conformed), login_details, "traveler_id")
    )


def _grant_logins(
    tables: Tables, requests: DataFrame, hires: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new logins for otherwise valid hires, and each login group's availability cutoff.

    Logins are never released, so only a traveler's first such hire can be allocated one.
    """
    applicants = (
        hires.where("stored_login IS NULL")
        .groupBy("traveler_id", *logins.LOGIN_GROUP_KEY)
        .agg(expr("min(seq) AS seq"))
    )
    available = logins.get_available_logins(requests.where(IS_HIRE), tables.employee)
    allocated_logins = logins.allocate_logins(applicants, available)
    return allocated_logins, logins.get_login_availability_cutoffs(
        available, allocated_logins
    )


def _with_login(validated: DataFrame, allocated_logins: DataFrame) -> DataFrame:
    """Add the traveler's `login` as of just after each accepted request."""
    new_logins = allocated_logins.selectExpr(
        "traveler_id", "login", "seq AS granted_at"
    )
    login_sql = "coalesce(stored_login, IF(granted_at <= seq, login, NULL))"
    joined = lookup(validated, new_logins, "traveler_id")
    return joined.withColumn("login", expr(f"IF(outcome = 'ok', {login_sql}, NULL)"))


def _new_contracts(with_ids: DataFrame) -> DataFrame:
    hires = with_ids.where(IS_ACCEPTED_HIRE)
    return project_to_table_schema(
        "contract", hires, employee_id="traveler_id", date_start="on_date"
    )


def _ended_contracts(tables: Tables, terminations: DataFrame) -> DataFrame:
    """Return the terminated travelers' stored open contracts, with `date_end` set to `on_date`."""
    end_dates = terminations.selectExpr("traveler_id AS employee_id", "on_date")
    terminated = lookup(
        tables.contract.where("date_end IS NULL"), end_dates, "employee_id", "inner"
    )
    return project_to_table_schema("contract", terminated, date_end="on_date")


@handles("add_contract")
def ingest_contracts(tables: Tables, requests: DataFrame) -> Change:
    """Open contracts for travelers whose earlier ones have ended, and allocate logins to new hires.

    A rehire keeps their login but is still rejected if their login group has none available.
    The service is not validated.
    """
    requests = _with_applicant_details(tables, requests)
    hires = requests.where(f"({IS_EMPLOYED}) IS NOT TRUE AND {IS_WELL_FORMED_HIRE}")
    allocated_logins, login_cutoffs = _grant_logins(tables, requests, hires)
    guards = _hire_guards(f"{IS_EMPLOYED} OR taken")
    validated = resolve_first_write_wins(
        lookup(requests, login_cutoffs, logins.LOGIN_GROUP_KEY),
        "traveler_id",
        None,
        guards,
    )
    with_ids = assign_ids(
        _with_login(validated, allocated_logins),
        ["seq"],
        tables.next_id("contract"),
        where=IS_ACCEPTED_HIRE,
    )
    return Change(
        outcomes(with_ids, "login", "id AS contract_id"),
        inserted={
            "employee": project_to_table_schema("employee", allocated_logins),
            "contract": _new_contracts(with_ids),
        },
    )


@handles("end_contract")
def close_contracts(tables: Tables, requests: DataFrame) -> Change:
    """End all open contracts of each departing traveler on the first valid date requested."""
    requests = _with_employment_status(tables, requests)
    first_valid = (
        requests.where("on_date > open_since")
        .groupBy("traveler_id")
        .agg(expr("min(seq) AS closed_by"))
    )
    guards = _termination_guards(f"{NO_OPEN_CONTRACT} OR closed_by < seq")
    validated = materialize(
        apply_guards(lookup(requests, first_valid, "traveler_id"), guards)
    )
    return Change(
        outcomes(
            validated, "traveler_id", "IF(seq = closed_by, open_contracts, 0) AS closed"
        ),
        updated={
            "contract": _ended_contracts(tables, validated.where("seq = closed_by"))
        },
    )


class EmploymentResolver:
    """Accept a traveler's hires and terminations only if they alternate with increasing dates.

    `rule` returns the `seq` of the hire an event belongs to: its own for a hire, or that of the
    hire being ended for a termination. It returns None for a rejected event.
    """

    def __init__(self):
        self.standing = None

    def rule(
        self, seq, is_hire, on_date, open_since, last_end, opened_by
    ) -> int | None:
        open_since, last_end, opened_by = self.standing or (
            open_since,
            last_end,
            opened_by,
        )
        if is_hire and open_since is None and (last_end is None or last_end < on_date):
            self.standing = (on_date, last_end, seq)
            return seq
        if not is_hire and open_since is not None and open_since < on_date:
            self.standing = (
                None,
                on_date if last_end is None else max(last_end, on_date),
                None,
            )
            return opened_by
        return None


def _apply_employment_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Update each request's employment status from the events that precede it."""
    latest_event = last_non_null("struct(is_hire, on_date, ruling)")
    status_columns = {
        "open_since": "IF(step IS NULL, open_since, IF(step.is_hire, step.on_date, NULL))",
        "last_end": "IF(NOT step.is_hire, greatest(last_end, step.on_date), last_end)",
        "opened_by": "coalesce(step.ruling, opened_by)",
    }
    joined = as_of(requests, events, ["traveler_id"], step=latest_event)
    return joined.withColumns(
        {name: expr(sql) for name, sql in status_columns.items()}
    ).drop("step")


# SQL equivalent of `EmploymentResolver.rule` for a traveler's first request.
FIRST_EMPLOYMENT_EVENT = f"""CASE WHEN is_hire AND ({IS_EMPLOYED}) IS NOT TRUE THEN seq
                      WHEN NOT is_hire AND open_since < on_date THEN opened_by END"""


class _EmploymentCarryover(RoundCarryover):
    def carried(self, accepted_events: DataFrame, round_number: int) -> DataFrame:
        latest_events = accepted_events.groupBy("traveler_id").agg(
            expr("max_by(struct(*), seq) AS step")
        )
        return latest_events.select("step.*")

    def caught_up(self, pending: DataFrame, carryover: DataFrame) -> DataFrame:
        return _apply_employment_events(pending, carryover)


@handles("add_contract", "end_contract")
def staff_lifecycle(tables: Tables, requests: DataFrame) -> Change:
    """Apply hires and terminations as one feed, so staff can leave and be rehired within a batch.

    Employment histories are first resolved assuming unlimited logins. An exhausted login group
    stays exhausted, so this only requires truncating each history at its first hire past the cutoff.
    """
    requests = _with_applicant_details(tables, requests).selectExpr(
        "*", f"{IS_HIRE} AS is_hire", f"{MIN_SEQ} AS opened_by"
    )
    candidates = requests.where(
        f"traveler_id IS NOT NULL AND on_date IS NOT NULL AND (NOT is_hire OR {IS_WELL_FORMED_HIRE})"
    )
    events = resolve_in_order(
        candidates,
        ["traveler_id"],
        EmploymentResolver,
        _EmploymentCarryover,
        unopposed=FIRST_EMPLOYMENT_EVENT,
    )
    allocated_logins, login_cutoffs = _grant_logins(
        tables, requests, events.where("is_hire")
    )
    events = lookup(events, login_cutoffs, logins.LOGIN_GROUP_KEY).where(
        f"ruling <= coalesce(free_until, {MIN_SEQ})"
    )

    guards = restrict_to_kind("add_contract", _hire_guards()) + restrict_to_kind(
        "end_contract", _termination_guards()
    )
    validated = apply_guards(
        lookup(
            _apply_employment_events(requests, events),
            login_cutoffs,
            logins.LOGIN_GROUP_KEY,
        ),
        guards,
    )
    with_ids = assign_ids(
        _with_login(validated, allocated_logins),
        ["seq"],
        tables.next_id("contract"),
        where=IS_ACCEPTED_HIRE,
    )
    terminations = events.where("NOT is_hire")
    end_dates = terminations.selectExpr("ruling AS seq", "on_date AS date_end").where(
        f"seq > {MIN_SEQ}"
    )
    return Change(
        outcomes(with_ids, "login", "traveler_id", "on_date", "id AS contract_id"),
        inserted={
            "employee": project_to_table_schema("employee", allocated_logins),
            "contract": _new_contracts(with_ids.join(end_dates, "seq", "left")),
        },
        updated={
            "contract": _ended_contracts(
                tables, terminations.where(f"ruling = {MIN_SEQ}")
            )
        },
    )
