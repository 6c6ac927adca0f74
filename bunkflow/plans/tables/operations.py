"""List tables and look up rows by key. To query modified tables, pass the target they were written to as the source."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from bunkflow.operators.batches import look_up
from bunkflow.operators.joins import join_parent
from bunkflow.operators.ordered import with_global_row_number
from bunkflow.plans.requests.parsing import as_table_columns, filter_requests
from bunkflow.sources.schemas import get_mutable_spec, get_table_spec
from bunkflow.sources.tables import Source, open_tables


def list_table(
    spark: SparkSession, source: Source, table: str = "service_accommodation"
) -> DataFrame:
    """List all rows of a table with its declared columns, in no particular order."""
    return open_tables(spark, source)[table]


def list_table_desc(
    spark: SparkSession, source: Source, table: str = "accommodation"
) -> DataFrame:
    """List a table in descending key order, with the global row number as `row_position`."""
    spec = get_table_spec(table)
    tiebreakers = (
        []
        if spec.has_id
        else [column for column in spec.columns if column not in spec.key]
    )
    sort_order = [desc(column) for column in (*spec.key, *tiebreakers)]
    return with_global_row_number(
        open_tables(spark, source)[table], "row_position", sort_order
    )


def project_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the ids of the nine tables that have one, with the attributes needed to pick a valid parent for a new row.

    These are the gender of client cards and rooms, the bed count of rooms, and the hostel of rooms, services and stays.
    """
    tables = open_tables(spark, source)
    stays = join_parent(
        tables.stays, tables.rooms.select("room_id", "hostel_id"), "room_id", "left"
    )
    projections = {
        "rooms": tables["rooms"].select(
            "id", col("type_of_gender").alias("gender"), "number_of_seats", "hostel_id"
        ),
        "client_registration_card": tables["client_registration_card"].select(
            "id", "gender"
        ),
        "service": tables["service"].select("id", "hostel_id"),
        "accommodation": stays.select(col("accommodation_id").alias("id"), "hostel_id"),
        **{
            name: tables[name].select("id")
            for name in ("employee", "hostel", "comfortt", "seat", "price")
        },
    }
    labeled_dfs = (
        df.select(lit(name).alias("table_name"), "*")
        for name, df in projections.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)


def lookup_by_key(
    spark: SparkSession, source: Source, table: str = "client_registration_card"
) -> DataFrame:
    """Resolve the logged GET requests for a table, returning each matching row with its `request_id`."""
    spec = get_mutable_spec(table)
    tables = open_tables(spark, source)
    lookups = (
        filter_requests(tables.requests, "GET", table)
        .select("request_id", *as_table_columns(spec, spec.key))
        .distinct()
    )
    return look_up(tables[table], lookups, spec.key)


def lookup_by_composite_key(
    spark: SparkSession, source: Source, table: str = "reservation"
) -> DataFrame:
    """Resolve the logged GET requests for a table with a composite key, returning all matching rows per request."""
    return lookup_by_key(spark, source, table)
