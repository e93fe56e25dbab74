"""Operators for staff departments (services) and their discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.guards import apply_guards, error, outcomes, rejected
from farebox.operators.batches import SCHEMA_VIOLATION, handles, build_insert_change
from farebox.operators.conform import conform_arguments
from farebox.plans.joins import lookup
from farebox.plans.merges import resolve_first_write_wins, resolve_last_write_wins
from farebox.plans.numbering import assign_ids
from farebox.tables import Change, Tables, project_to_table_schema

DISCOUNT_OUT_OF_RANGE = rejected(
    "discount NOT BETWEEN 0 AND 100", "discount is outside 0 to 100"
)


def service_discounts(tables: Tables) -> DataFrame:
    """Return one `discount` per `service_name`, using the oldest service for duplicate names."""
    by_name = tables.service.groupBy(expr("name AS service_name"))
    return by_name.agg(expr("min_by(discount, id) AS discount"))


@handles("add_service")
def ingest_services(tables: Tables, requests: DataFrame) -> Change:
    """Insert departments with unique names and assign their ids."""
    guards = [
        DISCOUNT_OUT_OF_RANGE,
        rejected("taken", "name is taken"),
        SCHEMA_VIOLATION,
    ]
    conformed = conform_arguments(requests, "add_service")
    validated = resolve_first_write_wins(
        conformed, "service_name", tables.service.select("name"), guards
    )
    with_ids = assign_ids(
        validated, ["seq"], tables.next_id("service"), where="outcome = 'ok'"
    )
    return build_insert_change(
        "add_service", with_ids, "id AS service_id", "service_name", "discount"
    )


@handles("update_service")
def set_service_discounts(tables: Tables, requests: DataFrame) -> Change:
    """Update each department to its last accepted discount."""
    guards = [
        DISCOUNT_OUT_OF_RANGE,
        rejected("stored_discount IS NULL", "unknown service"),
        error("discount IS NULL", "discount is missing"),
    ]
    stored = service_discounts(tables).withColumnRenamed("discount", "stored_discount")
    validated = apply_guards(lookup(requests, stored, "service_name"), guards)
    resolved = resolve_last_write_wins(validated, "service_name", "discount")
    updates = resolved.where("is_final").selectExpr(
        "service_name AS name", "final_discount"
    )
    services = project_to_table_schema(
        "service", tables.service.join(updates, "name"), discount="final_discount"
    )
    outcomes_df = outcomes(
        resolved, "service_name", "discount", "old_discount", "final_discount"
    )
    return Change(outcomes_df, updated={"service": services})
