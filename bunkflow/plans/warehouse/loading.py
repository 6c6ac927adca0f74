"""Initial load of the warehouse tables.

A table is loaded only if it is empty, and each write is atomic. Loads are therefore idempotent and can resume after an
interruption without changing any assigned surrogate keys. Each single-table job first loads the parent tables that its
foreign keys reference.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from bunkflow.defaults import CALENDAR_END, CALENDAR_START, HOLIDAYS, NOW
from bunkflow.operators.links import ForeignKey, check_links
from bunkflow.operators.parallel import parallel_map
from bunkflow.operators.summaries import create_labels_df
from bunkflow.plans.warehouse import dimensions, facts
from bunkflow.plans.warehouse.dimensions import Calendar
from bunkflow.plans.warehouse.model import WAREHOUSE_MODEL, Warehouse
from bunkflow.sources.tables import Source, Tables, open_tables


def build_table_rows(
    table_name: str,
    warehouse: Warehouse,
    tables: Tables,
    now: datetime,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Build the rows of a warehouse table without writing them. Its parent tables must already be loaded."""
    builders = {
        "dim_date": lambda: dimensions.build_date_rows(warehouse.spark, calendar),
        "dim_client": lambda: dimensions.build_client_rows(tables, now),
        "dim_employee": lambda: dimensions.build_employee_rows(tables, now),
        "dim_hostel": lambda: dimensions.build_hostel_rows(tables, now),
        "dim_comfort": lambda: dimensions.build_comfort_rows(tables, now),
        "dim_room": lambda: dimensions.build_room_rows(tables, warehouse),
        "dim_seat": lambda: dimensions.seat_rows(tables, warehouse, now),
        "dim_service": lambda: dimensions.build_service_rows(tables, warehouse, now),
        "fact_accommodation": lambda: facts.stay_rows(tables, warehouse),
        "fact_reservation": lambda: facts.build_reservation_rows(tables, warehouse),
        "fact_service_usage": lambda: facts.build_service_usage_rows(tables, warehouse),
    }
    return builders[table_name]()


def load_tables(
    warehouse: Warehouse,
    tables: Tables,
    now: datetime,
    table_names: Iterable[str] = tuple(WAREHOUSE_MODEL),
    calendar: Calendar = Calendar(),
) -> set[str]:
    """Load the given tables and their ancestors if they are empty, and return the names of the tables loaded.

    Each table starts as soon as its parents are loaded. If one fails, its error is raised and its children are skipped.
    """
    was_loaded = parallel_map(
        warehouse.spark,
        sorted(_with_ancestors(table_names)),
        lambda name: warehouse.table(name).load_if_empty(
            lambda: build_table_rows(name, warehouse, tables, now, calendar)
        ),
        after=lambda name: WAREHOUSE_MODEL[name].parents,
    )
    return {name for name, loaded in was_loaded.items() if loaded}


def build_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: datetime = NOW,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Load all eight dimensions and three fact tables in one run, and validate their keys.

    Returns each table's row count, distinct key count and number of rows with a dangling foreign key.
    """
    warehouse = Warehouse(spark, target)
    load_tables(
        warehouse,
        open_tables(spark, source),
        now,
        calendar=Calendar(first_day, last_day, holidays),
    )
    return check_keys(warehouse)


def check_keys(warehouse: Warehouse) -> DataFrame:
    """Return `row_count`, `distinct_keys` and `dangling_keys` for each warehouse table."""
    primary_keys = {name: table.key for name, table in WAREHOUSE_MODEL.items()}
    foreign_keys = [
        ForeignKey(name, primary_keys[parent], parent)
        for name, table in WAREHOUSE_MODEL.items()
        for parent in table.parents
    ]
    metrics = check_links(
        {name: warehouse[name] for name in WAREHOUSE_MODEL}, primary_keys, foreign_keys
    )
    return metrics.withColumnRenamed("dangling_rows", "dangling_keys")


def resume_warehouse_load(
    spark: SparkSession, source: Source, target: str, now: datetime = NOW
) -> DataFrame:
    """Resume an interrupted warehouse load, preserving the completed tables and their keys.

    Returns each table's action (`kept` or `loaded`), row count and latest effective date.
    """
    warehouse = Warehouse(spark, target)
    return _summarize_load(
        warehouse, load_tables(warehouse, open_tables(spark, source), now)
    )


def dim_date(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Load the date dimension: one row per day, with weekday, week, month, quarter, and weekend and holiday flags."""
    warehouse = Warehouse(spark, target)
    load_tables(
        warehouse,
        open_tables(spark, source),
        NOW,
        ["dim_date"],
        Calendar(first_day, last_day, holidays),
    )
    return warehouse["dim_date"]


def dim_client(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the client dimension, using the date of each client's first stay as the registration date."""
    return _load_table("dim_client", spark, source, target, now).drop("version_number")


def dim_employee(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the employee dimension, with each employee's age and the arrival date of their first client."""
    return _load_table("dim_employee", spark, source, target, now)


def dim_hostel(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the hostel dimension. Each hostel is effective from the first stay in any of its rooms."""
    return _load_table("dim_hostel", spark, source, target, now)


def dim_comfort(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the comfort class dimension. Each class is effective from its first stay."""
    return _load_table("dim_comfort", spark, source, target, now)


def dim_room(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the room dimension, excluding rooms that lack a matching hostel or comfort class."""
    return _load_table("dim_room", spark, source, target, now)


def dim_seat(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the bed dimension. A bed's status is busy if a reservation covers `now`."""
    return _load_table("dim_seat", spark, source, target, now)


def dim_service(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the service dimension. Each service is effective from the first stay that used it."""
    return _load_table("dim_service", spark, source, target, now)


def fact_accommodation(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the stay fact table: one row per stay, with an inferred bed, six dimension keys, duration and costs."""
    return _load_table("fact_accommodation", spark, source, target, now)


def fact_reservation(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the reservation fact table, flagging bookings that converted to stays."""
    return _load_table("fact_reservation", spark, source, target, now).drop(
        "cancelled_at"
    )


def fact_service_usage(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load the service usage fact table: one row per priced service line, linked to its stay."""
    return _load_table("fact_service_usage", spark, source, target, now)


def _summarize_load(warehouse: Warehouse, loaded_tables: set[str]) -> DataFrame:
    def select_effective_dates(name: str) -> DataFrame:
        effective_date = (
            col("effective_date")
            if "effective_date" in WAREHOUSE_MODEL[name].columns
            else lit(None).cast("date")
        )
        return warehouse[name].select(
            lit(name).alias("table_name"),
            lit(True).alias("is_row"),
            effective_date.alias("day"),
        )

    action = when(col("table_name").isin(sorted(loaded_tables)), "loaded").otherwise(
        "kept"
    )
    dfs = [
        *map(select_effective_dates, WAREHOUSE_MODEL),
        create_labels_df(warehouse.spark, "table_name", WAREHOUSE_MODEL),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("table_name", action.alias("action"))
        .agg(
            count("is_row").alias("row_count"),
            F.max("day").alias("last_effective_date"),
        )
    )


def _load_table(
    table_name: str,
    spark: SparkSession,
    source: Source,
    target: str | None,
    now: datetime,
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    load_tables(warehouse, open_tables(spark, source), now, [table_name])
    return warehouse[table_name]


def _with_ancestors(table_names: Iterable[str]) -> set[str]:
    return {
        table
        for name in table_names
        for table in (name, *_with_ancestors(WAREHOUSE_MODEL[name].parents))
    }
