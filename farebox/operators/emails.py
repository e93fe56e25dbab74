"""Apply email changes under a uniqueness constraint, where a request can free an email for reuse.

A claim is a request by a `holder` for an `email` at a given `seq`. It succeeds if the email has no
owner at that point, and the holder then owns it until their next successful claim.

Most claims target an email that is known to be available or known to be taken. Most of the rest
depend on a single earlier claim, which would release the email, and have the same outcome. Pointer
jumping resolves such a dependency chain in O(log n) steps for a chain of length n. Only claims with
multiple dependencies need sequential resolution.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farebox.functions.guards import apply_guards, error, ok, outcomes, rejected
from farebox.functions.text import too_wide, trim_excess_spaces
from farebox.operators.batches import handles
from farebox.operators.travelers import traveler_emails
from farebox.plans.chains import propagate_root_values
from farebox.plans.joins import lookup
from farebox.plans.merges import get_latest_updates
from farebox.plans.scratch import materialize
from farebox.plans.sieves import sifted
from farebox.plans.turns import split_by_shared_keys, resolve_round
from farebox.plans.windows import SlicedWindow, as_of, running_max, last_non_null, total
from farebox.schema import MAX_SEQ, MIN_SEQ, get_column_width
from farebox.tables import Change, Tables, project_to_table_schema, union_all

EMAIL_WIDTH = get_column_width("traveler", "email")
EMAIL_TOO_LONG = too_wide("email", EMAIL_WIDTH)
IS_CLAIMABLE = f"holder IS NOT NULL AND NOT {EMAIL_TOO_LONG}"
CLAIM_COLUMNS = ["seq", "holder", "email"]
# Up to this many undecided claims, one sequential round in a single task is faster than more passes.
SMALL_CLAIM_COUNT = 1000

# Expressions over the per-email window columns in `_with_outcome_or_dependency`. An email is taken
# after the `previous` claim regardless of its outcome, so it is only available if released since.
IS_SOLE_HOLDER = (
    f"NOT previous.undecided AND (previous.seq > {MIN_SEQ} OR stored_holders = 1)"
)
CLAIM_OUTCOME = f"""CASE WHEN NOT undecided OR (maybe_held >= seq) IS NOT TRUE THEN true
                WHEN surely_held >= seq OR (maybe_left > previous.seq) IS NOT TRUE THEN false
                WHEN {IS_SOLE_HOLDER} AND previous.until < seq THEN true END"""
CLAIM_DEPENDENCY = f"""IF(fate IS NULL AND {IS_SOLE_HOLDER} AND previous.second_claim >= seq,
                  previous.next_claim, NULL)"""


class EmailClaimResolver:
    """Tracks the holders of each email and the upper bound (`until`) of their ownership."""

    def __init__(self):
        self.holders = defaultdict(dict)
        self.address_of = {}

    def rule(self, seq, holder, email, until, undecided) -> int | None:
        if undecided:
            if any(end_seq >= seq for end_seq in self.holders[email].values()):
                return None
            self.holders[email].clear()
        self.holders[self.address_of.get(holder)].pop(holder, None)
        self.holders[email][holder] = until
        self.address_of[holder] = email
        return 1 if undecided else None


def _with_ownership_bounds(claims: DataFrame) -> DataFrame:
    """Add bounds on how long each claim's holder would own the email.

    The lower bound is the holder's `next_claim`; the upper bound, `until`, is their next claim known
    to succeed. `second_claim` follows `next_claim`, and claims after `last_chance` are irrelevant.
    """
    claims = claims.withColumn("countdown", expr("-seq"))
    reverse_window = SlicedWindow(claims, ["holder"], ["countdown"])
    with_next_claim = reverse_window.preceding(
        claims,
        next_claim=last_non_null("seq"),
        until=last_non_null("IF(undecided, NULL, seq)"),
        last_claim=running_max("seq"),
    )
    bound_columns = ("next_claim", "second_claim", "until")
    return reverse_window.preceding(
        with_next_claim, second_claim=last_non_null("next_claim")
    ).selectExpr(
        *CLAIM_COLUMNS,
        "undecided",
        "coalesce(until, last_claim) AS last_chance",
        *(f"coalesce({column}, {MAX_SEQ}) AS {column}" for column in bound_columns),
    )


def _with_outcome_or_dependency(claims: DataFrame) -> DataFrame:
    """Add each claim's outcome (`fate`) if known, or else its sole dependency (`hangs_on`), if any.

    A claim adds one event to its email's timeline when made, and another at its earliest release.
    """
    events_sql = "stack(2, seq, false, next_claim, true) AS (at, is_doubt)"
    timeline = _with_ownership_bounds(claims).selectExpr("*", events_sql)
    claim_struct = "struct(seq, undecided, next_claim, second_claim, until)"
    window_keys = claims.selectExpr("email", "seq AS at", "false AS is_doubt")
    email_state = SlicedWindow(window_keys, ["email"], ["at", "is_doubt"]).preceding(
        timeline.where("NOT is_doubt OR last_chance IS NOT NULL"),
        surely_held=running_max("IF(undecided, NULL, next_claim)"),
        maybe_held=running_max("until"),
        maybe_left=running_max("IF(is_doubt, last_chance, NULL)"),
        stored_holders=total(f"int(at = {MIN_SEQ})"),
        previous=last_non_null(f"IF(is_doubt, NULL, {claim_struct})"),
    )
    evaluated = email_state.where("NOT is_doubt").withColumn(
        "fate", expr(CLAIM_OUTCOME)
    )
    state_columns = "undecided", "next_claim", "until"
    return evaluated.selectExpr(
        *CLAIM_COLUMNS, *state_columns, "fate", f"{CLAIM_DEPENDENCY} AS hangs_on"
    )


def _resolve_claim_round(claims: DataFrame) -> tuple[DataFrame, bool]:
    """Sequentially resolve the earliest claims in each group of interdependent claims.

    Return the updated claims and whether any are still pending.
    """
    evaluated = materialize(
        _with_outcome_or_dependency(materialize(claims)).where("fate IS NOT FALSE")
    )
    resolved = evaluated.where("NOT undecided")
    # Confirmed ownership becomes uncertain at the holder's next claim, so enqueue it at that seq.
    uncertain = resolved.where("next_claim < until").withColumn(
        "seq", col("next_claim")
    )
    queue = union_all([uncertain, evaluated.where("undecided")]).select(
        *claims.columns, "until"
    )
    succeeded, pending = resolve_round(
        queue,
        [],
        EmailClaimResolver,
        split_by_shared_keys("holder", "email"),
        ["seq", "undecided"],
        SMALL_CLAIM_COUNT,
    )
    claims = union_all([resolved, succeeded]).selectExpr(
        *CLAIM_COLUMNS, "false AS undecided"
    )
    if pending is None:
        return claims, False
    return union_all([claims, pending.where("undecided").select(*claims.columns)]), True


def resolve_email_claims(claims: DataFrame, stored_emails: DataFrame) -> DataFrame:
    """Return the successful claims, given the (holder, email) pairs in `stored_emails`.

    Each pass resolves claims with known outcomes and the chains that depend on them, which reduces
    some interdependent groups to chains. A sequential round follows if a pass resolves less than a
    quarter of the undecided claims or leaves only a few.
    """
    claimed_emails = claims.select("email").distinct()
    current_owners = sifted(stored_emails, claims.select("email")).join(
        claimed_emails, "email", "left_semi"
    )
    claims = union_all(
        [
            claims.selectExpr(*CLAIM_COLUMNS, "true AS undecided"),
            current_owners.selectExpr(
                f"{MIN_SEQ} AS seq", "holder", "email", "false AS undecided"
            ),
        ]
    )
    has_pending = True
    while has_pending:
        claims = materialize(claims)
        evaluated = (
            _with_outcome_or_dependency(claims)
            .where("undecided")
            .select(*CLAIM_COLUMNS, "hangs_on", "fate")
        )
        evaluated = propagate_root_values(evaluated, "seq", "hangs_on", "fate")
        not_rejected = evaluated.where("fate IS NOT FALSE").selectExpr(
            *CLAIM_COLUMNS, "fate IS NULL AS undecided"
        )
        claims = union_all([claims.where("NOT undecided"), not_rejected])
        pending_before, pending_after = evaluated.selectExpr(
            "count(*)", "count_if(fate IS NULL)"
        ).first()
        has_pending = pending_after > 0
        if has_pending and (
            pending_after <= SMALL_CLAIM_COUNT or 4 * pending_after > 3 * pending_before
        ):
            claims, has_pending = _resolve_claim_round(claims)
    return claims.where(f"seq > {MIN_SEQ}").select(*CLAIM_COLUMNS)


def login_owners(tables: Tables) -> DataFrame:
    """Return one `traveler_id` per `login`, using the lowest (oldest) id for duplicate logins."""
    return tables.employee.groupBy("login").agg(expr("min(traveler_id) AS traveler_id"))


def with_trimmed_email(changes: DataFrame) -> DataFrame:
    """Trim trailing spaces beyond the column width from each requested `email`."""
    return changes.withColumn("email", expr(trim_excess_spaces("email", EMAIL_WIDTH)))


def decide_email_changes(
    tables: Tables, changes: DataFrame, applied_updates: DataFrame
) -> Change:
    """Build the outcome report and traveler updates from `applied_updates` (seq, traveler_id, email)."""
    stored_emails = traveler_emails(tables)
    # An oversized email cannot be claimed, but a stored one stays taken until its owner changes it.
    first_updates = applied_updates.groupBy("traveler_id").agg(
        expr("min(seq) AS left_at")
    )
    oversized_emails = (
        stored_emails.where(EMAIL_TOO_LONG)
        .join(first_updates, "traveler_id", "left")
        .groupBy("email")
        .agg(expr(f"max(coalesce(left_at, {MAX_SEQ})) AS held_until"))
    )
    changes = changes.join(
        applied_updates.selectExpr("seq", "true AS moved"), "seq", "left"
    )
    changes = lookup(
        changes, stored_emails.toDF("traveler_id", "stored_email"), "traveler_id"
    )
    changes = lookup(changes, oversized_emails, "email")
    changes = as_of(
        changes, applied_updates, ["traveler_id"], moved_to=last_non_null("email")
    )
    current_email = "coalesce(moved_to, stored_email)"
    guards = [
        rejected("traveler_id IS NULL", "unknown login"),
        ok(f"email = {current_email}", "address is unchanged"),
        rejected(
            f"held_until > seq OR (moved IS NULL AND NOT {EMAIL_TOO_LONG})",
            "email is taken",
        ),
        error("moved IS NULL", "email is missing or too wide"),
    ]
    latest_emails = get_latest_updates(
        applied_updates, "traveler_id", "email"
    ).withColumnRenamed("traveler_id", "id")
    travelers = project_to_table_schema(
        "traveler", tables.traveler.join(latest_emails, "id"), email="last_email"
    )
    old_email = f"IF(outcome = 'ok', {current_email}, NULL) AS old_email"
    report = outcomes(apply_guards(changes, guards), "traveler_id", old_email)
    return Change(report, updated={"traveler": travelers})


@handles("update_employee_mail")
def set_employee_emails(tables: Tables, requests: DataFrame) -> Change:
    """Update the emails of current and former employees, identified by login."""
    changes = lookup(
        with_trimmed_email(requests.drop("traveler_id")), login_owners(tables), "login"
    )
    claims = changes.withColumnRenamed("traveler_id", "holder").where(IS_CLAIMABLE)
    applied_updates = resolve_email_claims(
        claims, traveler_emails(tables).toDF("holder", "email")
    )
    return decide_email_changes(
        tables, changes, applied_updates.withColumnRenamed("holder", "traveler_id")
    )
