"""Front desk reports for selected stays and clients or the whole hostel chain, and their file export.

Reports on selected records take `ids`, either a single-column DataFrame or a short sequence of integers. If omitted,
the IDs come from the GET requests logged for that report. Requested IDs are deduplicated.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, desc, lit

from bunkflow.defaults import NOW
from bunkflow.functions.text import truncate_column
from bunkflow.operators.joins import join_small_table, join_parent, lookup_parents
from bunkflow.operators.parallel import parallel_map
from bunkflow.operators.summaries import count_rows_by_table
from bunkflow.plans.requests.parsing import REPORT_KEYS, filter_requests
from bunkflow.sources.store import FORMAT_OPTIONS, Store
from bunkflow.sources.tables import Source, Tables, open_tables

Ids = DataFrame | Sequence[int] | None

_ROOM_AND_COMFORT_COLUMNS = (
    "room_id",
    "type_of_gender",
    "number_of_seats",
    "comfort_type",
    "comfort_price",
)

DEFAULT_COMFORT_ID = 2
DEFAULT_GENDER = "Female"

# Reports truncate names and genders to these lengths before comparing them.
NAME_WIDTH = 100
GENDER_WIDTH = 10


def stay_details(spark: SparkSession, source: Source, ids: Ids = None) -> DataFrame:
    """Return stays with their client, the employee who registered that client, the room and its comfort class.

    Stays with no match in any one of these tables are dropped.
    """
    tables = open_tables(spark, source)
    clients_df = tables.clients.withColumnsRenamed(
        {"full_name": "client_name", "phone": "client_phone"}
    )
    stays_df = _filter_by_requested_ids(tables, "stay_details", tables.stays, ids)
    stays_df = lookup_parents(stays_df, clients_df, "client_id")
    stays_df = lookup_parents(
        stays_df,
        tables.employees.withColumnRenamed("full_name", "employee_name"),
        "employee_id",
    )
    stays_df = lookup_parents(stays_df, tables.rooms, "room_id")
    return join_small_table(stays_df, tables.comforts, "comfort_id").select(
        "accommodation_id",
        "client_name",
        "client_phone",
        "employee_name",
        *_ROOM_AND_COMFORT_COLUMNS,
        "start_date",
        "end_date"
    )


def client_stays(spark: SparkSession, source: Source, ids: Ids = None) -> DataFrame:
    """Return the selected clients' stays, inner-joined to their room and comfort class."""
    tables = open_tables(spark, source)
    stays_df = _filter_by_requested_ids(tables, "client_stays", tables.stays, ids)
    stays_df = lookup_parents(stays_df, tables.rooms, "room_id")
    return join_small_table(stays_df, tables.comforts, "comfort_id").select(
        "client_id",
        "accommodation_id",
        "start_date",
        "end_date",
        *_ROOM_AND_COMFORT_COLUMNS
    )


def client_reservations(
    spark: SparkSession, source: Source, ids: Ids = None
) -> DataFrame:
    """Return the selected clients' reservations with room, hostel and city. The bed, room and hostel must exist."""
    tables = open_tables(spark, source)
    reservations_df = _filter_by_requested_ids(
        tables, "client_reservations", tables.reservations, ids
    )
    for parent_df, join_key in (
        (tables.seats, "seat_id"),
        (tables.rooms, "room_id"),
        (tables.hostels, "hostel_id"),
    ):
        reservations_df = lookup_parents(reservations_df, parent_df, join_key)
    return reservations_df.select(
        *tables.reservations.columns,
        "room_id",
        "type_of_gender",
        "number_of_seats",
        "hostel_id",
        "city"
    )


def _filter_by_requested_ids(
    tables: Tables, report_name: str, df: DataFrame, ids: Ids
) -> DataFrame:
    key = REPORT_KEYS[report_name]
    if ids is None:
        return join_small_table(
            df,
            filter_requests(tables.requests, "GET", report_name).select(key).distinct(),
            key,
            "left_semi",
        )
    if isinstance(ids, DataFrame):
        return join_small_table(df, ids.toDF(key).distinct(), key, "left_semi")
    return df.filter(col(key).isin(list(ids)))


def current_residence(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Return stays that have not ended yet, including future stays."""
    return open_tables(spark, source).stays.filter(col("end_date") > now.date())


def current_residents(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Return stays that have not ended yet, inner-joined to clients for the guest's name and phone."""
    tables = open_tables(spark, source)
    stays_df = current_residence(spark, tables, now)
    return join_parent(stays_df, tables.clients, "client_id").select(
        *stays_df.columns, "full_name", "phone"
    )


def stays_by_comfort(
    spark: SparkSession, source: Source, comfort_id: int = DEFAULT_COMFORT_ID
) -> DataFrame:
    """Return all stays in rooms of the given comfort class, with room details."""
    tables = open_tables(spark, source)
    rooms_df = (
        tables["rooms"]
        .filter(col("type_comfort") == comfort_id)
        .withColumnRenamed("id", "room_id")
    )
    return join_parent(tables.stays, rooms_df, "room_id").select(
        *tables.stays.columns,
        "type_of_gender",
        "number_of_seats",
        "type_comfort",
        "hostel_id"
    )


def checkins_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count stays per start date, sorted by date ascending. Null start dates are grouped together and sort first."""
    return (
        open_tables(spark, source)
        .stays.groupBy(col("start_date").alias("day"))
        .agg(count("*").alias("number_of_guests"))
        .orderBy("day")
    )


def clients_by_gender(
    spark: SparkSession, source: Source, gender: str = DEFAULT_GENDER
) -> DataFrame:
    """Return the client records that exactly match the given gender."""
    clients_df = open_tables(spark, source)["client_registration_card"]
    # A value shorter than GENDER_WIDTH can only match an untruncated gender; plain equality allows predicate pushdown.
    gender_col = (
        col("gender")
        if len(gender) < GENDER_WIDTH
        else truncate_column("gender", GENDER_WIDTH)
    )
    return clients_df.filter(gender_col == gender)


def clients_per_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Rank employee names by number of clients registered. Employees with the same name are grouped together."""
    tables = open_tables(spark, source)
    return _rank_names(tables.employees, tables.clients, "employee_id", "count_clients")


def reservations_last_month(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Return reservations starting on or after the date one calendar month before `now`, including future ones."""
    return open_tables(spark, source).reservations.filter(
        col("start_date") >= add_months(lit(now.date()), -1)
    )


def reservations_per_client(spark: SparkSession, source: Source) -> DataFrame:
    """Rank client names by reservation count. Clients with the same name are grouped together."""
    tables = open_tables(spark, source)
    return _rank_names(
        tables.clients, tables.reservations, "client_id", "reservations_count"
    )


def _rank_names(
    people_df: DataFrame, records_df: DataFrame, join_key: str, count_column: str
) -> DataFrame:
    """Rank names by record count, pre-aggregating on the join key to avoid a skewed join."""
    return (
        records_df.groupBy(join_key)
        .count()
        .join(people_df, join_key)
        .groupBy(truncate_column("full_name", NAME_WIDTH))
        .agg(F.sum("count").alias(count_column))
        .orderBy(desc(count_column), "full_name")
    )


def export_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: datetime = NOW,
    comfort_id: int = DEFAULT_COMFORT_ID,
    gender: str = DEFAULT_GENDER,
) -> DataFrame:
    """Run all eleven reports on the same snapshot, export each as JSON Lines, and return the exported row counts.

    Each report is written to a plain directory named after it, replacing the previous run's files. Sorted reports keep
    their row order when read in filename order. Name, phone and gender are removed for clients erased from the target.
    """
    store = Store(spark, target)
    tables = open_tables(spark, source).without_erased(store)
    reports = {
        "stay_details": stay_details(spark, tables),
        "client_stays": client_stays(spark, tables),
        "client_reservations": client_reservations(spark, tables),
        "current_residence": current_residence(spark, tables, now),
        "current_residents": current_residents(spark, tables, now),
        "stays_by_comfort": stays_by_comfort(spark, tables, comfort_id),
        "checkins_by_day": checkins_by_day(spark, tables),
        "clients_by_gender": clients_by_gender(spark, tables, gender),
        "clients_per_employee": clients_per_employee(spark, tables),
        "reservations_last_month": reservations_last_month(spark, tables, now),
        "reservations_per_client": reservations_per_client(spark, tables),
    }

    def export_and_read_back(name: str) -> DataFrame:
        output_dir = store.export(name, reports[name])
        return (
            spark.read.schema(reports[name].schema)
            .options(**FORMAT_OPTIONS["json"])
            .json(output_dir)
        )

    return count_rows_by_table(
        "report", parallel_map(spark, reports, export_and_read_back)
    )
