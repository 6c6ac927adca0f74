"""Warehouse table schemas and their foreign key relationships."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bunkflow.sources.partitions import partition_by_id_range, partition_by_period
from bunkflow.sources.store import Store, StoredTable

_VALIDITY = "current_flag boolean, effective_date date, expiration_date date"
_PERIOD = "date_key int, start_date_key int, end_date_key int, duration_days int"


@dataclass(frozen=True)
class TableDefinition:
    """A table whose first column is its primary key. Its foreign keys are named after the keys of its `parents`."""

    schema: str
    parents: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def has_versions(self) -> bool:
        """Whether a source row can have multiple versions, each with its own validity interval (SCD Type 2)."""
        return "version_number" in self.columns


# Fact date keys are computed, not looked up, and may fall outside the calendar, so `dim_date` is never a parent.
WAREHOUSE_MODEL = {
    "dim_date": TableDefinition(
        "date_key int, full_date date, day_of_week tinyint, day_name string, day_of_month tinyint, "
        "day_of_year smallint, week_of_year tinyint, month_name string, month_of_year tinyint, quarter tinyint, "
        "year smallint, is_weekend boolean, is_holiday boolean"
    ),
    "dim_client": TableDefinition(
        "client_key bigint, client_id bigint, full_name string, phone string, gender string, registration_date date, "
        f"{_VALIDITY}, version_number int"
    ),
    "dim_employee": TableDefinition(
        f"employee_key bigint, employee_id bigint, full_name string, date_of_birth date, age int, {_VALIDITY}"
    ),
    "dim_hostel": TableDefinition(
        f"hostel_key bigint, hostel_id bigint, name string, city string, {_VALIDITY}"
    ),
    "dim_comfort": TableDefinition(
        f"comfort_key bigint, comfort_id bigint, type string, price int, {_VALIDITY}"
    ),
    "dim_room": TableDefinition(
        "room_key bigint, room_id bigint, hostel_key bigint, hostel_id bigint, type_of_gender string, "
        f"number_of_seats int, comfort_key bigint, comfort_id bigint, {_VALIDITY}",
        parents=("dim_hostel", "dim_comfort"),
    ),
    "dim_seat": TableDefinition(
        f"seat_key bigint, seat_id bigint, room_key bigint, room_id bigint, status string, {_VALIDITY}",
        parents=("dim_room",),
    ),
    "dim_service": TableDefinition(
        "service_key bigint, service_id bigint, name string, price bigint, resolved_price int, "
        f"hostel_key bigint, hostel_id bigint, {_VALIDITY}",
        parents=("dim_hostel",),
    ),
    "fact_accommodation": TableDefinition(
        "accommodation_key bigint, accommodation_id bigint, client_key bigint, client_id bigint, "
        "room_key bigint, room_id bigint, seat_key bigint, seat_id bigint, hostel_key bigint, hostel_id bigint, "
        f"employee_key bigint, employee_id bigint, comfort_key bigint, comfort_id bigint, {_PERIOD}, "
        "base_price int, total_service_cost bigint, resolved_service_cost bigint, total_cost bigint",
        parents=(
            "dim_client",
            "dim_room",
            "dim_seat",
            "dim_hostel",
            "dim_employee",
            "dim_comfort",
        ),
    ),
    "fact_reservation": TableDefinition(
        "reservation_key bigint, client_key bigint, client_id bigint, seat_key bigint, seat_id bigint, "
        f"room_key bigint, room_id bigint, hostel_key bigint, hostel_id bigint, {_PERIOD}, "
        "is_cancelled boolean, cancelled_at timestamp_ntz, is_converted_to_accommodation boolean",
        parents=("dim_client", "dim_seat", "dim_room", "dim_hostel"),
    ),
    "fact_service_usage": TableDefinition(
        "service_usage_key bigint, service_key bigint, service_id bigint, accommodation_key bigint, "
        "accommodation_id bigint, client_key bigint, client_id bigint, date_key int, "
        "quantity int, unit_price int, total_price bigint",
        parents=("dim_service", "fact_accommodation", "dim_client"),
    ),
}


class Warehouse:
    """Provides access to the warehouse tables stored in a folder. `warehouse["dim_room"]` reads a table."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.store = Store(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str) -> StoredTable:
        """Return a table. Facts are partitioned by date, and dimensions (except the small `dim_date`) by source ID."""
        if name.startswith("fact_"):
            partitioning = partition_by_period(self.spark, "date_key", is_date_key=True)
        else:
            partitioning = (
                None
                if name == "dim_date"
                else partition_by_id_range(self.spark, WAREHOUSE_MODEL[name].columns[1])
            )
        return self.store.table(
            name, WAREHOUSE_MODEL[name].schema, partitioning=partitioning
        )

    def keys(self, dimension: str, *attributes: str) -> DataFrame:
        """Return the surrogate key, source ID and given `attributes` of a dimension's current rows."""
        return (
            self[dimension]
            .filter(col("current_flag"))
            .select(*WAREHOUSE_MODEL[dimension].columns[:2], *attributes)
        )
