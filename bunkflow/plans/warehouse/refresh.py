"""Incremental refresh of the warehouse from the request log.

Only partitions with changed rows are rewritten, existing rows keep their keys, and refreshes are idempotent. Fact rows
are recomputed only if a newly changed stay can affect them. Their foreign keys are looked up in the stored dimensions,
so a stay with a new client, room or bed is deferred until those dimensions have been refreshed. The log may arrive in
full or in batches, in any order, provided the source tables are the same on every run.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from bunkflow.defaults import NOW
from bunkflow.functions.dates import date_key
from bunkflow.operators.differences import change_flags, merge_changes
from bunkflow.operators.joins import join_parent
from bunkflow.operators.keys import get_max_key, with_surrogate_key
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.operators.sieves import filter_by_batch
from bunkflow.operators.summaries import sum_by_label
from bunkflow.operators.upserts import read_matching_rows
from bunkflow.plans.lodging import with_conversion
from bunkflow.plans.requests.applied import (
    AppliedRequests,
    RequestBatch,
    register_batch,
)
from bunkflow.plans.requests.merging import LiveTable
from bunkflow.plans.warehouse.facts import (
    COLUMNS_FROM_STAY,
    build_service_usage_rows,
    stay_rows,
)
from bunkflow.plans.warehouse.loading import load_tables, build_table_rows
from bunkflow.plans.warehouse.model import WAREHOUSE_MODEL, Warehouse
from bunkflow.sources.folders import materialize
from bunkflow.sources.store import StoredTable
from bunkflow.sources.tables import Source, Tables, open_tables

_STAY = ["accommodation_id"]
_STAY_SCHEMA = "accommodation_id bigint"

# Dimensions that requests can change, mapped to their operational source tables.
_SOURCE_TABLE_BY_DIMENSION = {
    "dim_client": "client_registration_card",
    "dim_employee": "employee",
    "dim_hostel": "hostel",
    "dim_room": "rooms",
    "dim_seat": "seat",
    "dim_service": "service",
}


def refresh_stay_facts(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Merge logged stay changes into the stay fact table, and return the changed fact rows.

    The other two fact tables also depend on stays. If they are loaded, use `refresh_all_facts` instead.
    """
    warehouse = Warehouse(spark, target)
    tables = _with_refreshed_dimension_sources(warehouse, open_tables(spark, source))
    changes = _refresh_stays(
        warehouse,
        tables,
        _merge_request_log(warehouse, tables, now, ["fact_accommodation"]),
    )
    output_columns = ["seat_id", "start_date_key", "duration_days", "total_cost"]
    return changes.select(
        "accommodation_key", "accommodation_id", "change_type", *output_columns
    )


def refresh_all_facts(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Merge logged stay changes into all three fact tables, and count the inserted, updated and deleted rows.

    Service usage rows inherit their stay's date and client, and are inserted and deleted with it. The conversion flag
    is recomputed for affected reservations.
    """
    refresh_fns = {
        "fact_accommodation": _refresh_stays,
        "fact_reservation": _refresh_conversions,
        "fact_service_usage": _refresh_service_usage,
    }
    warehouse = Warehouse(spark, target)
    tables = _with_refreshed_dimension_sources(warehouse, open_tables(spark, source))
    stays = _merge_request_log(warehouse, tables, now, list(refresh_fns))

    def refresh_fact(fact: str) -> DataFrame:
        return change_flags(refresh_fns[fact](warehouse, tables, stays))

    return sum_by_label(
        "table_name",
        parallel_map(
            spark,
            refresh_fns,
            refresh_fact,
            after=lambda fact: WAREHOUSE_MODEL[fact].parents,
        ),
    )


def refresh_dimensions(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Refresh the dimensions using the request log and `now`, and count the inserted and updated rows.

    Changed attributes, ages and bed statuses are overwritten (SCD Type 1), preserving effective dates. Clients are
    insert-only, since `merge_client_history` maintains their versions. Rows are never deleted, because facts may
    reference their keys: a row deleted by a request retains its values from the previous refresh.
    """
    warehouse = Warehouse(spark, target)
    tables = open_tables(spark, source)
    replicas = [
        LiveTable(warehouse.store, name, tables[name])
        for name in _SOURCE_TABLE_BY_DIMENSION.values()
    ]
    run_in_parallel(
        spark,
        lambda: parallel_map(
            spark, replicas, lambda replica: replica.merge(tables.requests)
        ),
        lambda: load_tables(warehouse, tables, now, _SOURCE_TABLE_BY_DIMENSION),
    )
    refreshed_tables = _with_refreshed_dimension_sources(warehouse, tables)

    def refresh_dimension(name: str) -> DataFrame:
        key, source_id = WAREHOUSE_MODEL[name].columns[:2]
        existing = warehouse[name]
        new = build_table_rows(name, warehouse, refreshed_tables, now)
        if WAREHOUSE_MODEL[name].has_versions:
            inserts = new.drop(key).join(
                existing.select(source_id).distinct(), source_id, "left_anti"
            )
            new = with_surrogate_key(
                inserts, key, [source_id], after=get_max_key(existing, key)
            )
        with_existing_dates = new.join(
            existing.select(key, col("effective_date").alias("since")), key, "left"
        )
        new = materialize(
            with_existing_dates.withColumn(
                "effective_date", coalesce("since", "effective_date")
            )
        )
        return change_flags(
            merge_changes(
                warehouse.table(name), existing.join(new, key, "left_semi"), new, [key]
            )
        )

    changes = parallel_map(
        spark,
        _SOURCE_TABLE_BY_DIMENSION,
        refresh_dimension,
        after=lambda name: WAREHOUSE_MODEL[name].parents,
    )
    return sum_by_label("table_name", changes).drop("deleted")


def _with_refreshed_dimension_sources(warehouse: Warehouse, tables: Tables) -> Tables:
    """Return `tables` with each dimension source replaced by its replica from the last `refresh_dimensions`, if any."""
    replicas = {
        name: warehouse.store.operational(name)
        for name in _SOURCE_TABLE_BY_DIMENSION.values()
    }
    return tables.replacing(
        **{
            name: replica.read()
            for name, replica in replicas.items()
            if replica.exists()
        }
    )


def _merge_request_log(
    warehouse: Warehouse, tables: Tables, now: datetime, facts: Sequence[str]
) -> LiveTable:
    """Ensure the fact tables are loaded, and merge the request log into the warehouse's replica of the stays table."""
    stays = LiveTable(warehouse.store, "accommodation", tables.stays)
    run_in_parallel(
        warehouse.spark,
        lambda: stays.merge(tables.requests),
        lambda: load_tables(warehouse, tables, now, facts),
    )
    return stays


def _get_pending_requests(
    warehouse: Warehouse, fact: str, stays: LiveTable
) -> RequestBatch:
    """Register and return the batch of requests applied to `stays` but not yet to the fact table."""
    applied = AppliedRequests(warehouse.store, warehouse.table(fact))
    return register_batch(
        warehouse.store,
        applied.leave_out(stays.applied.read(stays.spec.name)),
        "refresh",
    )


def _refresh_stays(warehouse: Warehouse, tables: Tables, stays: LiveTable) -> DataFrame:
    fact = "fact_accommodation"
    pending_table = warehouse.store.table("stays_awaiting_dimensions", _STAY_SCHEMA)
    requests, batch = _get_pending_requests(warehouse, fact, stays)
    affected_ids = pending_table.replace(
        requests.select(_STAY).union(pending_table.read_or_empty()).distinct()
    )
    current_stays, _ = run_in_parallel(
        warehouse.spark,
        lambda: materialize(read_matching_rows(stays.table, affected_ids)),
        lambda: _get_pending_usage_table(warehouse).append(affected_ids),
    )
    client_ids = current_stays.select(col("client_id").alias("id")).distinct()
    arrivals = current_stays.select("client_id", "start_date").distinct()
    filtered_tables = tables.replacing(
        accommodation=current_stays,
        client_registration_card=filter_by_batch(
            tables["client_registration_card"], client_ids, "id"
        ),
        reservation=filter_by_batch(
            tables.reservations, arrivals, ["client_id", "start_date"]
        ),
        service_accommodation=filter_by_batch(
            tables.service_lines, current_stays.select(_STAY), _STAY
        ),
    )
    new = materialize(stay_rows(filtered_tables, warehouse))
    changes = _merge_fact(
        warehouse,
        fact,
        read_matching_rows(warehouse.table(fact), affected_ids),
        new,
        *_STAY,
        batch=batch
    )
    pending_table.replace(current_stays.select(_STAY).join(new, _STAY, "left_anti"))
    return changes


def _refresh_service_usage(
    warehouse: Warehouse, tables: Tables, stays: LiveTable
) -> DataFrame:
    fact = "fact_service_usage"
    pending_table = _get_pending_usage_table(warehouse)
    affected_ids = pending_table.read().distinct()
    old = materialize(read_matching_rows(warehouse.table(fact), affected_ids))
    stay_facts = materialize(
        read_matching_rows(warehouse.table("fact_accommodation"), affected_ids)
    )
    retained = join_parent(
        old.drop(*COLUMNS_FROM_STAY),
        stay_facts.select(*_STAY, *COLUMNS_FROM_STAY),
        _STAY,
    )
    service_lines = filter_by_batch(tables.service_lines, affected_ids, _STAY)
    unloaded_lines = join_parent(
        service_lines, old.select(_STAY).distinct(), _STAY, "left_anti"
    )
    inserts = build_service_usage_rows(
        tables.replacing(
            service_accommodation=materialize(
                unloaded_lines.select(tables.service_lines.columns)
            )
        ),
        warehouse,
        keys_after=get_max_key(warehouse[fact], "service_usage_key"),
        stay_facts=stay_facts,
    )
    changes = _merge_fact(
        warehouse, fact, old, retained.unionByName(inserts, allowMissingColumns=True)
    )
    pending_table.replace(affected_ids.limit(0))
    return changes


def _refresh_conversions(
    warehouse: Warehouse, tables: Tables, stays: LiveTable
) -> DataFrame:
    fact = "fact_reservation"
    requests, batch = _get_pending_requests(warehouse, fact, stays)
    # A stay may have belonged to its original client or to the client in any subsequent POST.
    stay_clients = tables.stays.unionByName(
        stays.applied.read(stays.spec.name), allowMissingColumns=True
    )
    stay_clients = filter_by_batch(
        stay_clients, requests.select(_STAY).distinct(), _STAY
    )
    client_ids = materialize(stay_clients.select("client_id").distinct())
    old = read_matching_rows(warehouse.table(fact), client_ids)
    # Date keys sort chronologically, so they can be compared in place of dates.
    bookings = old.withColumns(
        {"start_date": col("start_date_key"), "end_date": col("end_date_key")}
    )
    arrivals = read_matching_rows(stays.table, client_ids).withColumn(
        "start_date", date_key("start_date")
    )
    new = with_conversion(bookings, arrivals).withColumn(
        "is_converted_to_accommodation", col("converted")
    )
    return _merge_fact(warehouse, fact, old, new, batch=batch)


def _get_pending_usage_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of stays whose fact rows were recomputed but whose service usage is not yet refreshed."""
    return warehouse.store.table("stays_awaiting_usage", _STAY_SCHEMA)


def _merge_fact(
    warehouse: Warehouse,
    fact: str,
    old: DataFrame,
    new: DataFrame,
    *ids: str,
    batch: str | None = None
) -> DataFrame:
    """Merge fact rows, skipping those where only a parent's version changed. Deletes are reported by key and `ids`."""
    parent_keys = [
        WAREHOUSE_MODEL[parent].key for parent in WAREHOUSE_MODEL[fact].parents
    ]
    return merge_changes(
        warehouse.table(fact),
        old,
        new,
        [WAREHOUSE_MODEL[fact].key, *ids],
        parent_keys,
        batch,
    )
