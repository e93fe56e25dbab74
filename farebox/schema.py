"""Schemas for the 15 back-office tables and the requests that modify them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Field:
    """A column definition.

    `width` is the maximum length in code points. `default` is a SQL expression used when the
    column is omitted.
    """

    name: str
    type: str
    width: int | None = None
    required: bool = True
    default: str | None = None


def to_ddl(fields: Iterable[Field]) -> str:
    """Format the fields as a Spark DDL schema string."""
    return ", ".join(f"{column.name} {column.type}" for column in fields)


START_MONTH = "trunc(CAST(start_time AS date), 'month')"
END_MONTH = "trunc(CAST(end_time AS date), 'month')"

TABLES: Mapping[str, tuple[Field, ...]] = {
    "transport_type": (
        Field("code", "string", 3),
        Field("name", "string", 32),
        Field("capacity", "int"),
        Field("avg_interval", "int"),
    ),
    "zone": (
        Field("id", "bigint"),
        Field("name", "string", 32),
        Field("price", "double"),
    ),
    "line": (
        Field("line_code", "string", 3),
        Field("type_code", "string", 3),
        # Stop positions that are reserved but have no station assigned.
        Field("reserved_positions", "array<int>", required=False, default="array()"),
    ),
    "station": (
        Field("id", "bigint"),
        Field("name", "string", 64),
        Field("town", "string", 32),
        Field("zone_id", "bigint"),
        Field("type_code", "string", 3),
    ),
    "station_line": (
        Field("station_id", "bigint"),
        Field("line_code", "string", 3),
        Field("stop_position", "int"),
        Field("type_code", "string", 3),
    ),
    "traveler": (
        Field("id", "bigint"),
        Field("firstname", "string", 32),
        Field("lastname", "string", 32),
        Field("email", "string", 128),
        Field("phone", "string", 10),
        Field("address", "string"),
        Field("town", "string", 32),
        Field("zipcode", "string", 5),
    ),
    "employee": (
        Field("traveler_id", "bigint"),
        Field("login", "string", 8),
    ),
    "contract": (
        Field("id", "bigint"),
        Field("employee_id", "bigint"),
        Field("service_name", "string", 32),
        Field("date_start", "date"),
        Field("date_end", "date", required=False),
    ),
    "journey": (
        Field("id", "bigint"),
        Field("traveler_id", "bigint"),
        Field("start_time", "timestamp_ntz"),
        Field("end_time", "timestamp_ntz"),
        Field("start_station", "bigint"),
        Field("end_station", "bigint"),
        Field("start_month", "date", default=START_MONTH),
        Field("end_month", "date", default=END_MONTH),
    ),
    "offer": (
        Field("code", "string", 5),
        Field("name", "string", 32),
        Field("price", "double"),
        Field("duration_months", "int"),
        Field("zone_from", "bigint"),
        Field("zone_to", "bigint"),
    ),
    "subscription": (
        Field("id", "bigint"),
        Field("traveler_id", "bigint"),
        Field("offer_code", "string", 5),
        Field("date_subscribed", "date"),
        Field("status", "string", 32, default="'Incomplete'"),
        Field("bank_account_provided", "boolean", required=False, default="false"),
        Field("proof_of_address_provided", "boolean", required=False, default="false"),
    ),
    "billing": (
        Field("id", "bigint"),
        Field("traveler_id", "bigint"),
        Field("bill_month", "int"),
        Field("bill_year", "int"),
        Field("amount", "double"),
        Field("is_paid", "boolean", required=False, default="false"),
        Field("discount_applied", "int", required=False, default="0"),
    ),
    "service": (
        Field("id", "bigint"),
        Field("name", "string", 32),
        Field("discount", "int"),
    ),
    # History rows carry the `seq` of the originating request, and an `archive_id` once exported.
    "offer_price_history": (
        Field("seq", "bigint", required=False),
        Field("offer_code", "string", 128, required=False),
        Field(
            "modification_datetime",
            "timestamp_ntz",
            required=False,
            default="localtimestamp()",
        ),
        Field("old_price", "double", required=False),
        Field("new_price", "double", required=False),
        Field("archive_id", "bigint", required=False),
    ),
    "subscription_status_history": (
        Field("seq", "bigint", required=False),
        Field("user_email", "string", 128, required=False),
        Field("subscription_code", "string", 128, required=False),
        Field(
            "modification_datetime",
            "timestamp_ntz",
            required=False,
            default="localtimestamp()",
        ),
        Field("old_status", "string", 50, required=False),
        Field("new_status", "string", 50, required=False),
        Field("archive_id", "bigint", required=False),
    ),
}

# Tables whose ids auto-increment from the current maximum.
AUTO_ID_TABLES = frozenset(
    {"zone", "traveler", "contract", "journey", "subscription", "billing", "service"}
)

# Upsert keys for the mutable tables. The last two are maintained by the gate streaming jobs.
UPDATE_KEYS: Mapping[str, list[str]] = {
    "traveler": ["id"],
    "contract": ["id"],
    "offer": ["code"],
    "subscription": ["id"],
    "billing": ["id"],
    "service": ["id"],
    "station_traffic": ["station_id", "hour_start"],
    "ride_charge": ["traveler_id", "month"],
}

# `end_month` lets overlap checks prune old partitions without missing journeys that span months.
PARTITION_COLUMNS: Mapping[str, list[str]] = {"journey": ["start_month", "end_month"]}


def get_column_width(table: str, column: str) -> int | None:
    return next(spec.width for spec in TABLES[table] if spec.name == column)


@dataclass(frozen=True)
class RequestKind:
    """A request type: its arguments and, if they are stored, their target table and columns."""

    arguments: tuple[str, ...]
    table: str | None = None
    stored_as: Mapping[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> dict[str, Field]:
        """Map each stored argument to its column in the target table."""
        columns = {column.name: column for column in TABLES.get(self.table, ())}
        names = {
            argument: self.stored_as.get(argument, argument)
            for argument in self.arguments
        }
        return {
            argument: columns[name]
            for argument, name in names.items()
            if name in columns
        }


REQUEST_KINDS: Mapping[str, RequestKind] = {
    "add_transport_type": RequestKind(
        ("type_code", "name", "capacity", "avg_interval"),
        "transport_type",
        {"type_code": "code"},
    ),
    "add_zone": RequestKind(("name", "price"), "zone"),
    "add_station": RequestKind(
        ("station_id", "name", "town", "zone_id", "type_code"),
        "station",
        {"station_id": "id"},
    ),
    "add_line": RequestKind(("line_code", "type_code"), "line"),
    "add_station_to_line": RequestKind(
        ("station_id", "line_code", "stop_position"), "station_line"
    ),
    "add_person": RequestKind(
        ("firstname", "lastname", "email", "phone", "address", "town", "zipcode"),
        "traveler",
    ),
    "add_offer": RequestKind(
        ("offer_code", "name", "price", "duration_months", "zone_from", "zone_to"),
        "offer",
        {"offer_code": "code"},
    ),
    "add_subscription": RequestKind(
        ("email", "offer_code", "on_date"),
        "subscription",
        {"on_date": "date_subscribed"},
    ),
    "add_service": RequestKind(
        ("service_name", "discount"), "service", {"service_name": "name"}
    ),
    "add_contract": RequestKind(
        ("email", "on_date", "service_name"), "contract", {"on_date": "date_start"}
    ),
    "add_journey": RequestKind(
        ("email", "start_time", "end_time", "start_station", "end_station"), "journey"
    ),
    "update_status": RequestKind(("subscription_id", "status")),
    "update_offer_price": RequestKind(("offer_code", "price")),
    "update_service": RequestKind(("service_name", "discount")),
    "update_employee_mail": RequestKind(("login", "email")),
    "end_contract": RequestKind(("email", "on_date")),
    "add_bill": RequestKind(("email", "bill_year", "bill_month")),
    "pay_bill": RequestKind(("email", "bill_year", "bill_month")),
    "generate_bill": RequestKind(("bill_year", "bill_month")),
    "list_subscription": RequestKind(("email", "on_date")),
}

# Sentinel sequence numbers for "already stored" and "not within this backlog".
MIN_SEQ = -(2**63) + 1
MAX_SEQ = 2**63 - 1

REQUEST_SCHEMA = """
    seq bigint, received_at timestamp_ntz, kind string,
    email string, start_time timestamp_ntz, end_time timestamp_ntz,
    start_station bigint, end_station bigint, bill_year int, bill_month int,
    subscription_id bigint, status string, offer_code string, on_date date,
    service_name string, discount int, login string,
    firstname string, lastname string, phone string, address string, town string, zipcode string,
    name string, price double, duration_months int, zone_from bigint, zone_to bigint,
    zone_id bigint, type_code string, capacity int, avg_interval int,
    station_id bigint, line_code string, stop_position int
"""
