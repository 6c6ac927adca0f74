"""Schemas, keys and foreign key relationships for the operational tables and the request log."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a table is unknown or does not match its declared schema."""


@dataclass(frozen=True)
class TableSpec:
    """Schema and key definition for a table.

    `editable` is the only column that a PUT request updates. `shared_names` maps ID columns to their names in the
    request log and other tables, where those names differ.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    editable: str | None = None
    shared_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def has_id(self) -> bool:
        """Whether the key is a single ID column. IDs are unique, while composite keys may have duplicates."""
        return len(self.key) == 1

    def shared_name(self, column: str) -> str:
        return self.shared_names.get(column, column)

    def checked(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` and validate that their types match the schema exactly."""
        selected_df = self._select(df)
        for column, actual_type in selected_df.dtypes:
            if actual_type != self.columns[column]:
                raise SchemaError(
                    f"{self.name}.{column} is {actual_type}, not {self.columns[column]}"
                )
        return selected_df

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` and cast them to the schema using SQL store assignment rules."""
        return self._select(df).to(StructType.fromDDL(self.schema))

    def _select(self, df: DataFrame) -> DataFrame:
        missing_columns = [
            column for column in self.columns if column not in df.columns
        ]
        if missing_columns:
            raise SchemaError(
                f"{self.name} lacks the columns {', '.join(missing_columns)}"
            )
        return df.select(*self.columns)


_SPECS = (
    TableSpec(
        "hostel",
        {"id": "bigint", "city": "string", "name": "string"},
        key=("id",),
        editable="name",
        shared_names={"id": "hostel_id"},
    ),
    TableSpec(
        "comfortt",
        {"id": "bigint", "type": "string", "price": "int"},
        key=("id",),
        shared_names={"id": "comfort_id"},
    ),
    TableSpec(
        "rooms",
        {
            "id": "bigint",
            "type_of_gender": "string",
            "number_of_seats": "int",
            "type_comfort": "bigint",
            "hostel_id": "bigint",
        },
        key=("id",),
        editable="type_comfort",
        shared_names={"id": "room_id", "type_comfort": "comfort_id"},
    ),
    TableSpec(
        "seat",
        {"id": "bigint", "room_id": "bigint"},
        key=("id",),
        shared_names={"id": "seat_id"},
    ),
    TableSpec(
        "employee",
        {"id": "bigint", "full_name": "string", "date_of_birth": "date"},
        key=("id",),
        editable="full_name",
        shared_names={"id": "employee_id"},
    ),
    TableSpec(
        "client_registration_card",
        {
            "id": "bigint",
            "full_name": "string",
            "phone": "string",
            "gender": "string",
            "employee_id": "bigint",
        },
        key=("id",),
        editable="phone",
        shared_names={"id": "client_id"},
    ),
    TableSpec(
        "price",
        {"id": "bigint", "price": "int", "start_date": "date", "end_date": "date"},
        key=("id",),
        editable="price",
        shared_names={"id": "price_id"},
    ),
    TableSpec(
        "service",
        {
            "id": "bigint",
            "name": "string",
            "price_service": "bigint",
            "hostel_id": "bigint",
        },
        key=("id",),
        editable="name",
        shared_names={"id": "service_id", "price_service": "price_id"},
    ),
    TableSpec(
        "accommodation",
        {
            "accommodation_id": "bigint",
            "client_id": "bigint",
            "room_id": "bigint",
            "start_date": "date",
            "end_date": "date",
        },
        key=("accommodation_id",),
        editable="start_date",
    ),
    TableSpec(
        "reservation",
        {
            "client_id": "bigint",
            "seat_id": "bigint",
            "start_date": "date",
            "end_date": "date",
        },
        key=("client_id", "seat_id"),
        editable="start_date",
    ),
    TableSpec(
        "service_accommodation",
        {"service_id": "bigint", "accommodation_id": "bigint", "cnt": "int"},
        key=("service_id", "accommodation_id"),
        editable="cnt",
    ),
)

OPERATIONAL_SPECS = {spec.name: spec for spec in _SPECS}

# Comfort classes are maintained manually: they are never modified by requests or produced by a generator.
MUTABLE_SPECS = {
    name: spec for name, spec in OPERATIONAL_SPECS.items() if name != "comfortt"
}

REQUEST_LOG = TableSpec(
    "api_request",
    {
        "request_id": "bigint",
        "sent_at": "timestamp_ntz",
        "verb": "string",
        "entity": "string",
        "employee_id": "bigint",
        "client_id": "bigint",
        "hostel_id": "bigint",
        "comfort_id": "bigint",
        "room_id": "bigint",
        "seat_id": "bigint",
        "price_id": "bigint",
        "service_id": "bigint",
        "accommodation_id": "bigint",
        "payload": "string",
    },
    key=("request_id",),
)


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str


# These foreign keys are not enforced and deletes do not cascade, so any of them may be null or reference a missing row.
FOREIGN_KEYS = (
    ForeignKey("rooms", "type_comfort", "comfortt"),
    ForeignKey("rooms", "hostel_id", "hostel"),
    ForeignKey("seat", "room_id", "rooms"),
    ForeignKey("client_registration_card", "employee_id", "employee"),
    ForeignKey("service", "price_service", "price"),
    ForeignKey("service", "hostel_id", "hostel"),
    ForeignKey("accommodation", "client_id", "client_registration_card"),
    ForeignKey("accommodation", "room_id", "rooms"),
    ForeignKey("reservation", "client_id", "client_registration_card"),
    ForeignKey("reservation", "seat_id", "seat"),
    ForeignKey("service_accommodation", "service_id", "service"),
    ForeignKey("service_accommodation", "accommodation_id", "accommodation"),
)


def parents_of(name: str) -> list[str]:
    """Return the parent tables referenced by an operational table's foreign keys."""
    return [
        foreign_key.parent for foreign_key in FOREIGN_KEYS if foreign_key.table == name
    ]


def get_table_spec(name: str) -> TableSpec:
    """Return the spec for an operational table or the request log."""
    return _lookup_spec({**OPERATIONAL_SPECS, REQUEST_LOG.name: REQUEST_LOG}, name)


def get_mutable_spec(name: str) -> TableSpec:
    """Return the spec for one of the ten tables that accept inserts and updates."""
    return _lookup_spec(MUTABLE_SPECS, name)


def _lookup_spec(specs: Mapping[str, TableSpec], name: str) -> TableSpec:
    if name not in specs:
        raise SchemaError(f"unknown table {name!r}; expected one of {', '.join(specs)}")
    return specs[name]
