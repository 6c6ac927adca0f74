"""Warehouse maintenance after the initial load: client history, booking cancellations and calendar extension.

Phone changes are tracked as SCD Type 2 versions in the client dimension.

A booking's row in the reservation fact table is derived from its initial state and the subsequent requests for its
client and bed. Both are persisted, so the rows for a batch's keys can be recomputed regardless of arrival order.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    max_by,
    struct,
    unix_date,
    when,
)

from bunkflow.defaults import CALENDAR_END, CALENDAR_START, HOLIDAYS, NOW
from bunkflow.functions.dates import from_date_key
from bunkflow.functions.text import truncate_column
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.keys import get_max_key, with_surrogate_key
from bunkflow.operators.ordered import with_preceding_aggregates
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.operators.upserts import read_matching_rows, upsert
from bunkflow.plans.lodging import with_conversion
from bunkflow.plans.requests.applied import AppliedRequests, register_batch
from bunkflow.plans.requests.merging import Journal
from bunkflow.plans.requests.parsing import (
    REQUEST_ORDER,
    filter_requests,
    parse_changes,
    parse_requests,
    filter_valid_requests,
)
from bunkflow.plans.warehouse.dimensions import COLUMN_WIDTHS, Calendar, build_date_rows
from bunkflow.plans.warehouse.facts import with_period_columns, with_reservation_parents
from bunkflow.plans.warehouse.loading import load_tables
from bunkflow.plans.warehouse.model import WAREHOUSE_MODEL, Warehouse
from bunkflow.sources.folders import materialize
from bunkflow.sources.partitions import partition_by_id_range
from bunkflow.sources.schemas import MUTABLE_SPECS
from bunkflow.sources.tables import Source, Tables, open_tables

_CLIENT_TABLE = "client_registration_card"
_VERSION_COLUMNS = ["client_id", "version_number", "effective_date"]

_FACT_TABLE = "fact_reservation"
_KEY_COLUMNS = ["client_id", "seat_id"]
_FOREIGN_KEY_COLUMNS = [
    f"{parent}_{suffix}"
    for parent in ("client", "seat", "room", "hostel")
    for suffix in ("key", "id")
]
_DATE_COLUMNS = ["start_date", "end_date"]
_INITIAL_BOOKING_SCHEMA = dict.fromkeys(
    ["reservation_key", "request_id", *_FOREIGN_KEY_COLUMNS], "bigint"
) | dict.fromkeys(_DATE_COLUMNS, "date")


def merge_client_history(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Merge logged phone changes into the client dimension as SCD Type 2 versions, and return all versions.

    The last change of each day creates a version if the phone differs from the previous one. Changes are persisted in
    `client_phone_changes`, so the log may arrive in full, daily or late, and the merge is idempotent. A late-arriving
    change can make an existing version redundant. Facts may reference its key, so the row is soft-deleted: it has no
    version number, has an empty validity interval, and is not returned. Versions of erased clients are left unchanged.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    journal = warehouse.store.table("client_phone_changes")
    changes = filter_valid_requests(
        parse_requests(
            filter_requests(tables.requests, "PUT", _CLIENT_TABLE), [_CLIENT_TABLE]
        )
    )
    erased_ids = warehouse.store.erased_clients.read_or_empty().toDF("client_id")
    changes = join_small_table(changes, erased_ids, "client_id", "left_anti")
    new_changes, _ = run_in_parallel(
        spark,
        lambda: journal.append(
            changes.select(
                "client_id",
                truncate_column("phone", COLUMN_WIDTHS["phone"]),
                *REQUEST_ORDER,
            )
        ),
        lambda: load_tables(warehouse, tables, now, ["dim_client"]),
    )

    dimension = warehouse["dim_client"]
    client_ids = new_changes.select("client_id").distinct()
    existing = read_matching_rows(warehouse.table("dim_client"), client_ids)
    versions = _build_client_versions(
        existing, join_small_table(journal.read(), client_ids, "client_id", "left_semi")
    )
    keyed_versions = with_surrogate_key(
        versions,
        "unused_key",
        _VERSION_COLUMNS,
        after=get_max_key(dimension, "client_key"),
    ).withColumn("client_key", coalesce("client_key", "unused_key"))
    upsert(
        warehouse.table("dim_client"),
        keyed_versions.select(WAREHOUSE_MODEL["dim_client"].columns),
        ["client_key"],
    )

    return (
        warehouse["dim_client"]
        .dropna(subset="version_number")
        .select(
            "client_key",
            "client_id",
            "version_number",
            "phone",
            "current_flag",
            "effective_date",
            "expiration_date",
        )
    )


def _build_client_versions(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Build all versions of the clients in `existing`, including soft-deleted ones. New ones have a null `client_key`.

    Events are aggregated to one row per client and day before the window functions run. The first version has a null
    `day`, so it sorts first even when its effective date (a booked arrival) is in the future.
    """
    is_first_version = col("version_number").eqNullSafe(1)
    version_starts = existing.select(
        "client_id",
        when(~is_first_version, col("effective_date")).alias("day"),
        "phone",
        "client_key",
    )
    events = version_starts.unionByName(
        changes.withColumn("day", col("sent_at").cast("date")), allowMissingColumns=True
    )
    latest_per_day = events.groupBy("client_id", "day").agg(
        max_by("phone", struct(*REQUEST_ORDER)).alias("phone"),
        F.max("client_key").alias("client_key"),
    )
    client_window = Window.partitionBy("client_id").orderBy("day")
    later_days_window = (
        Window.partitionBy("client_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_version = col("opens_version")
    next_version_start = F.min(when(opens_version, col("day"))).over(later_days_window)
    clients = existing.filter(is_first_version).select(
        "client_id", "full_name", "gender", "registration_date", "effective_date"
    )
    return (
        latest_per_day.withColumn(
            "opens_version",
            isnull("day") | ~col("phone").eqNullSafe(lag("phone").over(client_window)),
        )
        .filter(opens_version | isnotnull("client_key"))
        .withColumn(
            "version_number",
            when(opens_version, count_if(opens_version).over(client_window)).cast(
                "int"
            ),
        )
        .withColumn(
            "expiration_date",
            when(opens_version, next_version_start).otherwise(col("day")),
        )
        .join(clients, "client_id")
        .withColumn("current_flag", isnull("expiration_date"))
        .withColumn("effective_date", coalesce("day", "effective_date"))
    )


def record_cancellations(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Merge logged bookings, date changes and cancellations into the reservation fact table, and return the table.

    A POST inserts a booking if its client and bed exist in the dimensions. A PUT moves the start date of the key's
    uncancelled bookings one day earlier. A DELETE cancels them: the rows are retained with `cancelled_at` set and never
    change again. Existing bookings keep their keys, and the log may arrive in batches, late or more than once.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    changes, _ = run_in_parallel(
        spark,
        lambda: materialize(
            filter_valid_requests(parse_changes(tables.requests, "reservation"))
        ),
        lambda: load_tables(warehouse, tables, now, [_FACT_TABLE]),
    )
    applied = AppliedRequests(warehouse.store, warehouse.table(_FACT_TABLE))
    new_requests = applied.leave_out(changes)
    if not new_requests.isEmpty():
        _merge_bookings(warehouse, tables, new_requests, applied.batches())
    return warehouse[_FACT_TABLE].drop(
        *(column for column in _FOREIGN_KEY_COLUMNS if column.endswith("_key")),
        "date_key",
    )


def _merge_bookings(
    warehouse: Warehouse,
    tables: Tables,
    new_requests: DataFrame,
    applied_batches: Sequence[str],
) -> None:
    fact = warehouse.table(_FACT_TABLE)
    journal = Journal(warehouse.store, _FACT_TABLE, MUTABLE_SPECS["reservation"])
    history = journal.with_history(new_requests, applied_batches)
    batch = register_batch(warehouse.store, new_requests, "merge").batch
    requests, existing, _ = run_in_parallel(
        warehouse.spark,
        lambda: _with_prior_change_counts(history),
        lambda: materialize(
            read_matching_rows(fact, new_requests.select(_KEY_COLUMNS))
        ),
        lambda: journal.record(new_requests, batch),
    )
    bookings = _apply_booking_requests(
        _store_initial_bookings(warehouse, requests, existing), requests, tables
    )
    upsert(
        fact,
        bookings.select(WAREHOUSE_MODEL[_FACT_TABLE].columns),
        ["reservation_key"],
        existing,
        batch,
    )


def _with_prior_change_counts(requests: DataFrame) -> DataFrame:
    """Add running counts of the `edits` and `cancellations` that precede each request for the same key."""
    verbs = {"edits": "PUT", "cancellations": "DELETE"}
    aggregates = {
        name: (F.sum, when(col("verb") == verb, 1)) for name, verb in verbs.items()
    }
    projected = requests.select(
        *_KEY_COLUMNS, *REQUEST_ORDER, "verb", "start_date", "end_date"
    )
    return materialize(
        with_preceding_aggregates(
            projected, _KEY_COLUMNS, REQUEST_ORDER, **aggregates
        ).fillna(0, list(aggregates))
    )


def _store_initial_bookings(
    warehouse: Warehouse, requests: DataFrame, existing: DataFrame
) -> DataFrame:
    """Persist and return the affected bookings as first loaded or posted. Runs before the fact table is updated."""
    schema = ", ".join(map(" ".join, _INITIAL_BOOKING_SCHEMA.items()))
    seat_partitioning = partition_by_id_range(warehouse.spark, "seat_id")
    initial_table = warehouse.store.table(
        "booking_births", schema, partitioning=seat_partitioning._replace(min_bytes=0)
    )
    fact = warehouse[_FACT_TABLE]
    keys = requests.select(_KEY_COLUMNS)
    recorded = read_matching_rows(initial_table, keys)
    loaded = existing.join(recorded, "reservation_key", "left_anti")
    loaded = loaded.withColumns(
        {column: from_date_key(f"{column}_key") for column in _DATE_COLUMNS}
    )

    new_posts = requests.filter(col("verb") == "POST").join(
        recorded.dropna(subset="request_id"), "request_id", "left_anti"
    )
    max_key = get_max_key(
        fact.unionByName(initial_table.read_or_empty(), allowMissingColumns=True),
        "reservation_key",
    )
    posted = with_reservation_parents(new_posts, warehouse, origin=requests)
    posted = with_surrogate_key(
        posted, "reservation_key", ["request_id"], after=max_key
    )
    initial_table.append(
        loaded.unionByName(posted, allowMissingColumns=True).select(
            *_INITIAL_BOOKING_SCHEMA
        )
    )
    return read_matching_rows(initial_table, keys)


def _apply_booking_requests(
    initial_bookings: DataFrame, requests: DataFrame, tables: Tables
) -> DataFrame:
    """Replay the requests for each booking's key, from the booking's creation through the next cancellation."""
    counts_at_creation = requests.filter(col("verb") == "POST").select(
        "request_id", "edits", "cancellations"
    )
    posted = initial_bookings.join(counts_at_creation, "request_id")
    loaded = initial_bookings.filter(col("request_id").isNull())
    initial_state = loaded.unionByName(posted, allowMissingColumns=True).fillna(
        0, ["edits", "cancellations"]
    )
    lifecycles = requests.groupBy(*_KEY_COLUMNS, "cancellations").agg(
        F.max(col("edits") + (col("verb") == "PUT").cast("int")).alias("last_edits"),
        F.max(when(col("verb") == "DELETE", col("sent_at"))).alias("cancelled_at"),
    )
    joined = join_parent(
        initial_state,
        lifecycles,
        [*_KEY_COLUMNS, "cancellations"],
        origin=initial_state,
    )
    shift_days = (col("last_edits") - col("edits")).cast("int")
    shifted = materialize(
        joined.withColumn("start_date", date_sub("start_date", shift_days))
    )
    stays = join_small_table(
        tables.stays, shifted.select("client_id").distinct(), "client_id", "left_semi"
    )
    bookings = with_period_columns(with_conversion(shifted, stays))
    return bookings.withColumns(
        {
            "is_cancelled": isnotnull("cancelled_at"),
            "is_converted_to_accommodation": col("converted"),
        }
    )


def extend_calendar(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Extend the date dimension, without gaps, to cover the given range and all stay and reservation dates.

    Dates are never removed. Exactly the given `holidays` are flagged, on both existing and new rows. A rerun finds no
    new or changed rows and skips the write. Returns the stored date dimension.
    """
    tables = open_tables(spark, source)
    table = Warehouse(spark, target).table("dim_date")
    calendar = Calendar(first_day, last_day, holidays)
    table.load_if_empty(lambda: build_date_rows(spark, calendar))
    existing = table.read()

    periods = (
        tables.stays.select("start_date", "end_date")
        .unionByName(tables.reservations.select("start_date", "end_date"))
        .unionByName(
            existing.select(col("full_date").alias("start_date")),
            allowMissingColumns=True,
        )
    )
    bounds = (
        unix_date(agg_fn(row_fn("start_date", "end_date")))
        for agg_fn, row_fn in ((F.min, least), (F.max, greatest))
    )
    changed = build_date_rows(
        spark, calendar, also=periods.agg(*bounds).first()
    ).subtract(existing)
    if not changed.isEmpty():
        upsert(table, changed, ["date_key"])
    small_int_columns = (
        column
        for column, data_type in existing.dtypes
        if data_type in ("tinyint", "smallint")
    )
    return table.read().withColumns(
        {column: col(column).cast("int") for column in small_int_columns}
    )
