"""Traveler registration and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length

from farebox.functions.guards import rejected
from farebox.functions.text import sort_keys
from farebox.operators.batches import SCHEMA_VIOLATION, handles, build_insert_change
from farebox.operators.conform import conform_arguments
from farebox.plans.joins import lookup, narrowed
from farebox.plans.merges import resolve_first_write_wins
from farebox.plans.numbering import assign_ids
from farebox.tables import Change, Tables

REGISTRATION_GUARDS = [rejected("taken", "email is taken"), SCHEMA_VIOLATION]


@handles("add_person")
def ingest_travelers(tables: Tables, requests: DataFrame) -> Change:
    """Register one traveler per email and assign ids. Validates field lengths but not formats."""
    conformed = conform_arguments(requests, "add_person")
    stored_emails = tables.sifted("traveler", conformed.select("email")).select("email")
    return register_accepted(
        tables,
        resolve_first_write_wins(
            conformed, "email", stored_emails, REGISTRATION_GUARDS
        ),
    )


def register_accepted(tables: Tables, validated: DataFrame) -> Change:
    """Assign ids to accepted registrations and build the traveler inserts."""
    with_ids = assign_ids(
        validated, ["seq"], tables.next_id("traveler"), where="outcome = 'ok'"
    )
    return build_insert_change("add_person", with_ids, "id AS traveler_id")


def traveler_names(tables: Tables) -> DataFrame:
    """Return `lastname` and `firstname` for each `traveler_id`."""
    return tables.traveler.selectExpr("id AS traveler_id", "lastname", "firstname")


def traveler_emails(tables: Tables) -> DataFrame:
    """Return `email` for each `traveler_id`."""
    return tables.traveler.selectExpr("id AS traveler_id", "email")


def short_name_travelers(tables: Tables, max_length: int = 4) -> DataFrame:
    """Return travelers whose last name has at most `max_length` code points."""
    filtered = tables.traveler.where(length("lastname") <= max_length)
    ordered = filtered.orderBy(*tables.alphabetical("lastname", "firstname"), "id")
    return ordered.select("lastname", "firstname")


def traveler_directory(tables: Tables) -> DataFrame:
    """Return each traveler's 1-based alphabetical rank as `place`, breaking ties by id."""
    order_by = [*tables.alphabetical("lastname", "firstname"), "traveler_id"]
    ranked = assign_ids(traveler_names(tables), order_by, 1, name="place")
    return ranked.select("place", "lastname", "firstname", "traveler_id")


def stations_near_travelers(tables: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Return the sorted, lowercased names of the stations in each traveler's town.

    If `keys` is given, only travelers whose `email` appears in it are included.

    The result is many times larger than the traveler table. To avoid shuffling it, each town's
    station names, which are bounded by the network size, are sorted once before the join.
    """
    sort_struct = f"struct({', '.join(sort_keys(tables.collation, 'lowered'))}, lowered AS station)"
    sorted_names = f"sort_array(transform(collect_set(lower(name)), lowered -> {sort_struct})).station"
    stations_by_town = tables.station.groupBy("town").agg(
        expr(f"{sorted_names} AS stations")
    )
    travelers = narrowed(tables.traveler.select("email", "town"), keys, "email")
    with_stations = lookup(travelers, stations_by_town, "town", "inner")
    return with_stations.selectExpr("email", "explode(stations) AS station")
