"""Jobs that refresh stored document collections, reconcile them with their source tables, and report on them.

The reports read only stored documents, which demonstrates that the JSON format preserves all the data they need.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    struct,
    transform,
    zeroifnull,
)

from bunkflow.defaults import NOW
from bunkflow.functions.rules import line_cost
from bunkflow.operators.differences import merge_changes, diff_row_counts
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.operators.summaries import sum_by_label
from bunkflow.operators.upserts import read_matching_rows
from bunkflow.plans.documents.migration import (
    built_if_missing,
    collection,
    doc_accommodation,
    doc_hostel,
    documents_of,
)
from bunkflow.plans.requests.applied import AppliedRequests, register_batch
from bunkflow.plans.requests.merging import LiveTable
from bunkflow.sources.folders import materialize
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, open_tables

_STAY_KEY = ["accommodation_id"]


def refresh_stay_documents(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Merge logged stay and service line changes into the stored stay documents and return the changed documents.

    The refresh is incremental: only documents for stays referenced by new requests are rebuilt, so a rerun is a no-op.
    If the collection has been overwritten since the last refresh, all requests are replayed.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    live_tables = {
        name: LiveTable(store, name, tables[name])
        for name in ("accommodation", "service_accommodation")
    }
    run_in_parallel(
        spark,
        lambda: built_if_missing(store, "accommodation", tables, now),
        lambda: parallel_map(
            spark, live_tables, lambda name: live_tables[name].merge(tables.requests)
        ),
    )
    documents = collection(store, "accommodation")
    stay_requests, line_requests = (
        table.applied.read(name) for name, table in live_tables.items()
    )
    new_requests, batch = register_batch(
        store,
        AppliedRequests(store, documents).leave_out(stay_requests.union(line_requests)),
        "refresh",
    )
    affected_keys = new_requests.select(_STAY_KEY)
    affected_rows = parallel_map(
        spark,
        live_tables,
        lambda name: materialize(
            read_matching_rows(live_tables[name].table, affected_keys)
        ),
    )
    rebuilt_documents = documents_of(
        "accommodation", tables.replacing(**affected_rows), now
    )
    changes = merge_changes(
        documents,
        read_matching_rows(documents, affected_keys),
        rebuilt_documents,
        _STAY_KEY,
        batch=batch,
    )
    return changes.select(*_STAY_KEY, "change_type", "client_id", "dates", "pricing")


def audit_documents(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Flatten the stored documents and reconcile them with the source tables to measure data loss in the migration.

    Returns three counts per table: `source_rows`, `lost_rows` (missing from the documents) and `stale_rows` (found only
    in the documents). Prices and comfort classes are not compared, because the documents do not store those tables.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    collection_names = ("hostel", "employee", "client", "reservation", "accommodation")
    documents = parallel_map(
        spark, collection_names, lambda name: built_if_missing(store, name, tables, now)
    )

    def reconcile_table(name: str, extracted_rows: DataFrame) -> DataFrame:
        differences = diff_row_counts(
            tables[name].select(extracted_rows.columns), extracted_rows
        )
        mismatch_counts = differences.select(
            greatest(-col("surplus"), lit(0)).alias("lost_rows"),
            greatest("surplus", lit(0)).alias("stale_rows"),
        )
        return (
            tables[name]
            .select(lit(1).alias("source_rows"))
            .unionByName(mismatch_counts, allowMissingColumns=True)
        )

    return sum_by_label(
        "table_name",
        {
            name: reconcile_table(name, df)
            for name, df in _extract_table_rows(documents).items()
        },
    )


def _extract_table_rows(documents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Flatten the collections into one DataFrame per operational table, with the columns the documents preserve."""
    hostels = documents["hostel"]
    stays = documents["accommodation"]
    rooms = hostels.select("hostel_id", inline("rooms"))
    services = hostels.select("hostel_id", inline("services"))
    service_lines = stays.select("accommodation_id", inline("pricing.services"))
    date_columns = [
        col(f"dates.{column}").cast("date").alias(column)
        for column in ("start_date", "end_date")
    ]
    return {
        "hostel": hostels.select(col("hostel_id").alias("id"), "city", "name"),
        "rooms": rooms.select(
            col("room_id").alias("id"),
            "type_of_gender",
            "number_of_seats",
            col("comfort_type.comfort_id").alias("type_comfort"),
            "hostel_id",
        ),
        "seat": rooms.select(explode("seats.seat_id").alias("id"), "room_id"),
        "service": services.select(col("service_id").alias("id"), "name", "hostel_id"),
        "employee": documents["employee"].select(
            col("employee_id").alias("id"),
            "full_name",
            col("date_of_birth").cast("date"),
        ),
        "client_registration_card": documents["client"].select(
            col("client_id").alias("id"),
            "full_name",
            "phone",
            "gender",
            col("registrations")[0]["employee_id"].alias("employee_id"),
        ),
        "reservation": documents["reservation"].select(
            "client_id", "seat_id", *date_columns
        ),
        "accommodation": stays.select(
            "accommodation_id", "client_id", "room_info.room_id", *date_columns
        ),
        "service_accommodation": service_lines.select(
            "service_id", "accommodation_id", col("quantity").alias("cnt")
        ),
    }


def seat_summary_from_documents(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Write the hostel documents as JSON, read them back, and count each hostel's rooms and its beds by status."""
    return summarize_seats(doc_hostel(spark, source, target, now, file_format="json"))


def service_sales_from_documents(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Write the stay documents as JSON, read them back, and aggregate their service lines by city and service name."""
    return summarize_sales(
        doc_accommodation(spark, source, target, now, file_format="json")
    )


def summarize_seats(hostel_documents: DataFrame) -> DataFrame:
    """Count each hostel's rooms and its beds by status.

    Each document contains a whole hostel, so no shuffle is needed.
    """

    def count_beds(status: str) -> Column:
        matching_seats = F.filter(
            flatten("rooms.seats"), lambda seat: seat["status"] == status
        )
        return array_size(matching_seats).cast("bigint").alias(status)

    room_count = array_size("rooms").cast("bigint").alias("room_count")
    return hostel_documents.select(
        "hostel_id",
        room_count,
        count_beds("occupied"),
        count_beds("reserved"),
        count_beds("available"),
    )


def summarize_sales(stay_documents: DataFrame) -> DataFrame:
    """Aggregate stay count, units and revenue by city and service name.

    Service names are deduplicated within each document, which avoids a distinct count over all stays.
    """
    service_names = col("pricing.services.name")
    stay_counts = transform(
        array_distinct(service_names),
        lambda name: _build_sale_struct(name, 1, lit(0), lit(0)),
    )
    line_sales = transform(
        "pricing.services",
        lambda line: _build_sale_struct(
            line["name"], 0, line["quantity"], line["unit_price"]
        ),
    )
    return (
        stay_documents.select(
            "hostel_info.city", inline(concat(stay_counts, line_sales))
        )
        .groupBy("city", "service_name")
        .agg(
            F.sum("stays").alias("stay_count"),
            zeroifnull(F.sum("quantity")).alias("units"),
            zeroifnull(F.sum(line_cost(quantity="quantity"))).alias("revenue"),
        )
    )


def _build_sale_struct(
    service_name: Column, stay_count: int, quantity: Column, unit_price: Column
) -> Column:
    return struct(
        service_name.alias("service_name"),
        lit(stay_count).alias("stays"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
    )
