"""Replay registrations, email changes, hires and departures, which have a circular dependency.

Hires reference travelers by email, email changes reference them by login, and hires create logins.
The replay starts from the stored logins and iterates until email changes resolve to the same
travelers twice in a row. A request depends only on earlier ones, so each iteration resolves a
longer prefix of the backlog correctly. One iteration is enough unless a traveler is both hired and
changes their email within the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.guards import accepted, apply_guards, outcomes
from farebox.operators import emails
from farebox.operators.conform import conform_arguments
from farebox.operators.contracts import IS_HIRE, staff_lifecycle
from farebox.operators.replay.progress import ReplayState, have_same_rows
from farebox.operators.travelers import (
    REGISTRATION_GUARDS,
    register_accepted,
    traveler_emails,
)
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize, workspace
from farebox.plans.windows import SlicedWindow, as_of, last_non_null, running_min
from farebox.schema import MAX_SEQ, MIN_SEQ
from farebox.tables import Change, Tables

# Email holder keys. New travelers have no id until registrations are resolved, so seq is used.
STORED_TRAVELER_HOLDER = "string(traveler_id) AS holder"
NEW_TRAVELER_HOLDER = "'new ' || seq AS holder"


class EmailDirectory:
    """Point-in-time lookup of email ownership across the backlog."""

    def __init__(self, before: Tables, assignments: DataFrame):
        stored = traveler_emails(before).withColumn("seq", expr(str(MIN_SEQ)))
        history = stored.unionByName(assignments).withColumn("countdown", expr("-seq"))
        self._holdings = materialize(
            SlicedWindow(history, ["traveler_id"], ["countdown"])
            .preceding(history, until=last_non_null("seq"))
            .selectExpr(
                "traveler_id", "email", "seq", f"coalesce(until, {MAX_SEQ}) AS until"
            )
        )

    def with_traveler(self, requests: DataFrame) -> DataFrame:
        """Add the `traveler_id` of the earliest holder who still owns `email` as of `seq`."""
        with workspace(requests.sparkSession) as persist_result:
            matched = as_of(
                requests.withColumn("countdown", expr("-seq")),
                self._holdings.withColumn("countdown", expr("-until")),
                ["email"],
                at="countdown",
                holding=running_min("struct(seq, traveler_id)"),
            )
            holder_expr = (
                "IF(holding.seq < seq, holding.traveler_id, NULL) AS traveler_id"
            )
            return persist_result(matched.selectExpr(*requests.columns, holder_expr))

    def with_email(self, df: DataFrame) -> DataFrame:
        """Add the `email` of each `traveler_id` as of the row's `seq`."""
        return as_of(df, self._holdings, ["traveler_id"], email=last_non_null("email"))


def _resolve_holders_by_login(changes: DataFrame, logins: DataFrame) -> DataFrame:
    joined = lookup(changes, logins, "login")
    holder_as_of_seq = "IF(since < seq, holder, NULL) AS holder"
    return materialize(joined.selectExpr(*changes.columns, holder_as_of_seq))


def _register_granted(
    tables: Tables, registrations: DataFrame, granted: DataFrame
) -> Change:
    """Register the travelers whose email claims were granted."""
    flagged = registrations.join(
        granted.selectExpr("seq", "false AS taken"), "seq", "left"
    )
    return register_accepted(
        tables, apply_guards(flagged.fillna(True, ["taken"]), REGISTRATION_GUARDS)
    )


def _with_rejection_reasons(
    registered: Change, registrations: DataFrame, directory: EmailDirectory
) -> Change:
    """Recompute registration outcomes to report the correct rejection reasons.

    Registrations that violate the schema make no claim, so checking whether their email was
    already in use requires a directory lookup.
    """
    holders = directory.with_traveler(
        registrations.select("seq", "kind", "email", "misfit")
    )
    flagged = holders.selectExpr("*", "traveler_id IS NOT NULL AS taken")
    outcomes_df = outcomes(apply_guards(flagged, REGISTRATION_GUARDS))
    new_ids = registered.outcomes.select("seq", "traveler_id")
    return Change(outcomes_df.join(new_ids, "seq"), registered.inserted)


def replay_people(progress: ReplayState) -> EmailDirectory:
    """Record the `travelers`, `staff` and `emails` stages and return the email directory."""
    before = progress.before
    registrations = conform_arguments(progress.requests("add_person"), "add_person")
    changes = emails.with_trimmed_email(progress.requests("update_employee_mail"))
    new_claims = registrations.where("NOT misfit").selectExpr(
        "seq", NEW_TRAVELER_HOLDER, "email"
    )
    stored_emails = traveler_emails(before).selectExpr(STORED_TRAVELER_HOLDER, "email")
    stored_logins = emails.login_owners(before).selectExpr(
        "login", STORED_TRAVELER_HOLDER, f"{MIN_SEQ} AS since"
    )

    resolved = _resolve_holders_by_login(changes, stored_logins)
    while True:
        claims = new_claims.unionByName(
            resolved.where(emails.IS_CLAIMABLE).select(*emails.CLAIM_COLUMNS)
        )
        granted = materialize(emails.resolve_email_claims(claims, stored_emails))
        registered = _register_granted(before, registrations, granted)
        new_ids = accepted(registered.outcomes).selectExpr(
            NEW_TRAVELER_HOLDER, "traveler_id"
        )

        assignments = _with_traveler_id(granted, new_ids)
        directory = EmailDirectory(before, assignments)
        staff_requests = directory.with_traveler(
            progress.requests(*staff_lifecycle.kinds)
        )
        staff_change = staff_lifecycle(before.apply(registered), staff_requests)

        logins = stored_logins.unionByName(_new_logins(staff_change, new_ids))
        previous = resolved
        resolved = _resolve_holders_by_login(changes, logins)
        if have_same_rows(previous, resolved):
            break

    progress.record(
        "travelers", _with_rejection_reasons(registered, registrations, directory)
    )
    progress.record("staff", staff_change)
    changes = _with_traveler_id(resolved, new_ids)
    email_updates = assignments.join(changes.select("seq"), "seq", "left_semi")
    progress.record(
        "emails", emails.decide_email_changes(progress.tables, changes, email_updates)
    )
    return directory


def _with_traveler_id(df: DataFrame, new_ids: DataFrame) -> DataFrame:
    traveler_id = expr("coalesce(traveler_id, try_cast(holder AS bigint))")
    return (
        lookup(df, new_ids, "holder")
        .withColumn("traveler_id", traveler_id)
        .drop("holder")
    )


def _new_logins(staff_change: Change, new_ids: DataFrame) -> DataFrame:
    hires = accepted(staff_change.outcomes).where(IS_HIRE)
    first_hires = hires.groupBy("traveler_id").agg(expr("min(seq) AS since"))
    return (
        staff_change.inserted["employee"]
        .join(first_hires, "traveler_id")
        .join(new_ids, "traveler_id", "left")
        .selectExpr("login", "coalesce(holder, string(traveler_id)) AS holder", "since")
    )
