"""Streaming jobs that maintain running counts and tables with one row per client, stay, reservation or bed.

The counts are held in Spark's state store, and each micro-batch upserts the changed totals into a stored table.

The other tables grow with the data and never expire, so the stored table itself is the state. It is partitioned by
date or by id, and each micro-batch reads and overwrites only the affected partitions.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    zeroifnull,
)

from bunkflow.defaults import NOW
from bunkflow.functions.dates import is_active_at, truncate_to_hour
from bunkflow.functions.rules import first_missing_reason, line_cost, seat_status
from bunkflow.operators.joins import join_small_table, join_parent, lookup_parents
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.operators.upserts import read_matching_rows, upsert
from bunkflow.plans.lodging import with_conversion
from bunkflow.plans.requests.merging import LiveTable
from bunkflow.sources.folders import materialize
from bunkflow.sources.partitions import (
    Partitioning,
    by_day,
    partition_by_id_range,
    partition_by_period,
)
from bunkflow.sources.schemas import MUTABLE_SPECS, OPERATIONAL_SPECS
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Tables, open_tables, stream_table

_BILL_SCHEMA = "accommodation_id bigint, start_date date, line_count bigint, service_cost bigint, total_cost bigint"
_BED_SCHEMA = "seat_id bigint, room_id bigint"
_BOARD_SCHEMA = f"{_BED_SCHEMA}, status string, taken_until date"
_STAY_KEY = ["accommodation_id"]
_RESERVATION_COLUMNS = list(OPERATIONAL_SPECS["reservation"].columns)
_MATCH_SCHEMA = f"{OPERATIONAL_SPECS['reservation'].schema}, arrival_date date, accommodation_id bigint"

# Without a watermark, state is never evicted, so it must be kept on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_checkins_by_day(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily check-in counts per hostel in `checkins_by_day`. Unknown rooms count under a null hostel."""
    tables = open_tables(spark, source)
    stays = stream_table(spark, source, "accommodation", files_per_batch).filter(
        isnotnull("start_date")
    )
    counts = (
        join_parent(
            stays,
            tables.rooms.select("room_id", "hostel_id"),
            "room_id",
            "left",
            origin=tables.stays,
        )
        .groupBy("hostel_id", col("start_date").alias("day"))
        .agg(count("*").alias("number_of_guests"))
    )
    return _upsert_totals(
        counts,
        Store(spark, target),
        "checkins_by_day",
        ["hostel_id", "day"],
        partition_by_period(spark, "day"),
    )


def stream_request_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain request counts per hour, entity and verb in `request_counts`. Redeliveries are deduplicated."""
    counts = (
        stream_table(spark, source, "api_request", files_per_batch)
        .select("request_id", "sent_at", "entity", "verb")
        .transform(_deduplicate_within_batches)
        .dropDuplicates(["request_id"])
        .groupBy(truncate_to_hour("sent_at").alias("hour_start"), "entity", "verb")
        .agg(count("*").alias("request_count"), F.max("sent_at").alias("last_sent_at"))
    )
    key = ["hour_start", "entity", "verb"]
    return _upsert_totals(
        counts, Store(spark, target), "request_counts", key, by_day("hour_start")
    )


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch. On a stream, `dropDuplicates` would shuffle all copies of a row to one task."""

    # Nested so that it is serialized by value, and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def _upsert_totals(
    totals: DataFrame,
    store: Store,
    name: str,
    key: Sequence[str],
    partitioning: Partitioning,
) -> DataFrame:
    table = store.table(name, totals.schema, partitioning=partitioning)
    process_available_batches(
        totals, store, name, lambda updates, _: upsert(table, updates, key)
    )
    return table.read_or_empty()


def stream_client_upserts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the stream of registrations, phone changes and deletions into a stored client table.

    Requests take effect in the order they were sent, regardless of arrival order. Invalid requests are quarantined.
    """
    store = Store(spark, target)
    name = "client_registration_card"
    clients_table = LiveTable(store, name, open_tables(spark, source)[name])
    requests = stream_table(spark, source, "api_request", files_per_batch)
    process_available_batches(
        requests,
        store,
        "client_upserts",
        lambda batch_requests, _: clients_table.merge(batch_requests),
    )
    return clients_table.read()


def stream_table_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    names: Sequence[str] = tuple(MUTABLE_SPECS),
) -> DataFrame:
    """Merge the stream of inserts, updates, date shifts and deletes into stored copies of the mutable tables.

    Changes are applied incrementally and take effect in the order they were sent, regardless of arrival order. A batch
    rewrites only the affected partitions. No request is applied twice, even if it is redelivered, replayed after a
    crash or already applied by another job. Invalid requests are quarantined in `<table>_unusable_requests`. The
    comfort classes are also copied, so with all `names` the target is a complete source for reports and the warehouse.

    Returns the union of the stored tables with a `table_name` column, and id columns named as in the request log.
    """
    tables, store, names = (
        open_tables(spark, source),
        Store(spark, target),
        sorted(set(names)),
    )
    store.refuse_as_source(source)
    live_tables = {name: LiveTable(store, name, tables[name]) for name in names}
    store.operational("comfortt").create_if_missing(tables["comfortt"])

    def merge_changes(batch_requests: DataFrame, _: str) -> None:
        changes = materialize(
            batch_requests.filter(col("entity").isin(names) & (col("verb") != "GET"))
        )
        changed_tables = [
            name for (name,) in changes.select("entity").distinct().collect()
        ]
        parallel_map(
            spark, changed_tables, lambda name: live_tables[name].merge(changes)
        )

    def read_with_table_name(name: str) -> DataFrame:
        df = (
            live_tables[name]
            .read()
            .withColumnsRenamed(dict(live_tables[name].spec.shared_names))
        )
        return df.select(lit(name).alias("table_name"), "*")

    # Each set of tables has its own checkpoint, so adding a table replays the log from the start and misses no changes.
    checkpoint_name = "-".join(["table_changes", *names])
    process_available_batches(
        stream_table(spark, source, "api_request", files_per_batch),
        store,
        checkpoint_name,
        merge_changes,
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        parallel_map(spark, names, read_with_table_name).values(),
    )


def stream_stay_bills(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a running bill per stay in `stay_bills` from the stream of service lines.

    `total_cost` includes the room price once, and is null if that is unknown. Lines that cannot be billed go to
    `unbillable_lines` with the reason. Bills are partitioned by the stay's start date, so the stays, like the other
    lookup tables, must not change between runs.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    bills_table = store.table(
        "stay_bills",
        _BILL_SCHEMA,
        partitioning=partition_by_period(spark, "start_date"),
    )
    unbillable_table = store.table("unbillable_lines")

    def update_bills(lines: DataFrame, batch: str) -> None:
        validated_lines = materialize(_validate_service_lines(lines, tables))
        billable_lines = validated_lines.filter(isnull("reason"))
        batch_totals = billable_lines.groupBy(
            "accommodation_id", "start_date", "room_id"
        ).agg(count("*").alias("new_lines"), F.sum(line_cost()).alias("new_cost"))
        stored_bills = bills_table.read_or_empty(
            bills_table.partitions_of(billable_lines)
        ).drop("start_date")
        previous_totals = join_small_table(
            stored_bills,
            billable_lines.select(_STAY_KEY).distinct(),
            _STAY_KEY,
            "left_semi",
        )
        service_cost = zeroifnull("service_cost") + col("new_cost")
        totals_with_rooms = lookup_parents(
            batch_totals.join(previous_totals, "accommodation_id", "left"),
            tables.rooms,
            "room_id",
            "left",
        )
        updated_bills = join_small_table(
            totals_with_rooms, tables.comforts, "comfort_id", "left"
        ).select(
            "accommodation_id",
            "start_date",
            (zeroifnull("line_count") + col("new_lines")).alias("line_count"),
            service_cost.alias("service_cost"),
            (service_cost + col("comfort_price")).alias("total_cost"),
        )
        rejected_lines = validated_lines.filter(isnotnull("reason")).select(
            *lines.columns, "reason"
        )
        # Increments and appends are not idempotent, so both writes use the batch name to apply exactly once.
        run_in_parallel(
            spark,
            lambda: upsert(bills_table, updated_bills, _STAY_KEY, batch=batch),
            lambda: unbillable_table.append(rejected_lines, batch),
        )

    process_available_batches(
        stream_table(spark, source, "service_accommodation", files_per_batch),
        store,
        "stay_bills",
        update_bills,
    )
    return bills_table.read_or_empty().drop("start_date")


def stream_reservation_conversion(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the reservation and stay streams, and upsert converted bookings into `converted_reservations`.

    Either side may arrive first. Each booking is matched to the earliest stay that converts it, so a late-arriving stay
    can replace an existing match. A stream-stream join would be skewed, comparing all bookings and stays of a shared
    client card in one task. Instead, both sides are stored, and the new rows of each are joined to the stored rows of
    the other.
    """
    store = Store(spark, target)
    bookings_table = store.table(
        "seen_reservations", OPERATIONAL_SPECS["reservation"].schema
    )
    arrivals_table = store.table("seen_arrivals")
    conversions_table = store.table(
        "converted_reservations",
        _MATCH_SCHEMA,
        partitioning=partition_by_period(spark, "start_date"),
    )

    def update_conversions(rows: DataFrame, batch: str) -> None:
        is_valid_booking = col("seat_id").isNotNull() & (
            col("start_date") <= col("end_date")
        )
        batch_bookings = rows.filter(is_valid_booking).select(_RESERVATION_COLUMNS)
        batch_arrivals = rows.select(
            "accommodation_id", "client_id", "start_date"
        ).dropna()
        previous_bookings = bookings_table.read_or_empty()
        new_bookings, new_arrivals = run_in_parallel(
            spark,
            lambda: bookings_table.append(batch_bookings, batch),
            lambda: arrivals_table.append(batch_arrivals, batch),
        )
        conversions = _find_new_conversions(
            new_bookings, new_arrivals, previous_bookings, arrivals_table.read()
        )
        if conversions_table.exists():
            conversions = materialize(conversions)
            conversions = conversions.unionByName(
                read_matching_rows(
                    conversions_table, conversions.select(_RESERVATION_COLUMNS)
                )
            )
        earliest_conversions = conversions.groupBy(_RESERVATION_COLUMNS).agg(
            F.min(struct("arrival_date", "accommodation_id")).alias("stay")
        )
        upsert(
            conversions_table,
            earliest_conversions.select(*_RESERVATION_COLUMNS, "stay.*"),
            _RESERVATION_COLUMNS,
        )

    process_available_batches(
        _union_stay_and_reservation_streams(spark, source, files_per_batch),
        store,
        "reservation_conversion",
        update_conversions,
    )
    return conversions_table.read_or_empty()


def stream_seat_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Maintain each bed's status at `now` (occupied, reserved or available) and `taken_until` date in `seat_board`.

    The table is a point-in-time snapshot, so each value of `now` needs a separate target.
    """
    store = Store(spark, target)
    status_table = store.table(
        "seat_board",
        _BOARD_SCHEMA,
        partitioning=partition_by_id_range(spark, "seat_id"),
    )
    beds_by_room = store.table(
        "beds_by_room",
        _BED_SCHEMA,
        partitioning=partition_by_id_range(spark, "room_id"),
    )
    seats = open_tables(spark, source).seats
    initial_statuses = seats.withColumns(
        {"status": lit("available"), "taken_until": lit(None).cast("date")}
    )
    run_in_parallel(
        spark,
        lambda: status_table.create_if_missing(initial_statuses),
        lambda: beds_by_room.create_if_missing(seats),
    )

    def update_statuses(rows: DataFrame, _: str) -> None:
        latest_end_dates = materialize(
            rows.groupBy("room_id", "seat_id").agg(F.max("end_date").alias("until"))
        )
        occupied_rooms = latest_end_dates.select(
            "room_id", col("until").alias("occupied_until")
        ).dropna()
        candidate_beds = beds_by_room.read(beds_by_room.partitions_of(occupied_rooms))
        reserved_beds = latest_end_dates.select(
            "seat_id", col("until").alias("reserved_until")
        ).dropna()
        changes = materialize(
            join_small_table(candidate_beds, occupied_rooms, "room_id")
            .unionByName(reserved_beds, allowMissingColumns=True)
            .groupBy("seat_id")
            .agg(
                *(
                    F.max(column).alias(column)
                    for column in ("occupied_until", "reserved_until")
                )
            )
        )
        stored_statuses = read_matching_rows(status_table, changes.select("seat_id"))
        is_occupied = isnotnull("occupied_until") | (col("status") == "occupied")
        updated_statuses = stored_statuses.join(changes, "seat_id").select(
            "seat_id",
            "room_id",
            seat_status(is_occupied, isnotnull("reserved_until")).alias("status"),
            greatest("taken_until", "occupied_until", "reserved_until").alias(
                "taken_until"
            ),
        )
        upsert(status_table, updated_statuses, ["seat_id"])

    active_rows = _union_stay_and_reservation_streams(
        spark, source, files_per_batch
    ).filter(is_active_at(now))
    process_available_batches(active_rows, store, "seat_board", update_statuses)
    return status_table.read()


def _union_stay_and_reservation_streams(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    """Union the stay and reservation streams. Stays have an `accommodation_id` and reservations have a `seat_id`."""
    stays = stream_table(spark, source, "accommodation", files_per_batch)
    return stays.unionByName(
        stream_table(spark, source, "reservation", files_per_batch),
        allowMissingColumns=True,
    )


def _find_new_conversions(
    new_bookings: DataFrame,
    new_arrivals: DataFrame,
    previous_bookings: DataFrame,
    all_arrivals: DataFrame,
) -> DataFrame:
    """Return converted bookings, each with a matching stay, where either the booking or the stay is new."""
    # Collect the bounds as epoch days, because dates in the distant past do not round-trip as Python literals.
    bounds = unix_date(F.min("start_date")), unix_date(
        F.max(greatest("start_date", "end_date"))
    )
    epoch_days = (
        new_bookings.unionByName(new_arrivals, allowMissingColumns=True)
        .agg(*bounds)
        .first()
    )
    min_date, max_date = (date_from_unix_date(lit(day)) for day in epoch_days)
    # Rows arrive roughly in date order, so these bounds let the scans skip most of the stored history.
    arrivals_in_range = all_arrivals.filter(
        col("start_date").between(min_date, max_date)
    )
    candidate_arrivals = join_small_table(
        arrivals_in_range,
        new_bookings.select("client_id").distinct(),
        "client_id",
        "left_semi",
    )
    bookings_in_range = previous_bookings.filter(
        (col("start_date") <= max_date) & (col("end_date") >= min_date)
    )
    candidate_bookings = join_small_table(
        bookings_in_range,
        new_arrivals.select("client_id").distinct(),
        "client_id",
        "left_semi",
    )
    flagged_bookings = with_conversion(new_bookings, candidate_arrivals).union(
        with_conversion(candidate_bookings, new_arrivals, origin=bookings_in_range)
    )
    return flagged_bookings.filter(col("converted")).drop("converted")


def _validate_service_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    """Enrich service lines with `unit_price`, the stay's room and start date, and a `reason` if they are unbillable."""
    stays = tables.stays.select("accommodation_id", "room_id", "start_date").withColumn(
        "has_stay", lit(True)
    )
    df = lookup_parents(lines, stays, "accommodation_id", "left")
    df = lookup_parents(df, tables.services, "service_id", "left")
    df = join_small_table(
        df, tables.prices.select("price_id", "unit_price"), "price_id", "left"
    )
    required_columns = {
        "no_stay": "has_stay",
        "no_price": "unit_price",
        "no_quantity": "cnt",
    }
    return df.select(
        *lines.columns,
        "unit_price",
        "room_id",
        "start_date",
        first_missing_reason(required_columns).alias("reason"),
    )


def process_available_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call `process_batch(rows, batch_name)` for each micro-batch of the currently available input, in update mode.

    An interrupted batch is replayed under the same name, so `process_batch` must be idempotent.
    """
    with _default_settings(stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.folder}/checkpoints/{name}")
            .foreachBatch(
                lambda rows, batch_id: process_batch(rows, f"{name}.{batch_id}")
            )
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query started in this context inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
