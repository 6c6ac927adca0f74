"""Build the three fact tables. Surrogate keys are looked up in stored tables by source id, dropping unmatched rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, nvl2

from bunkflow.functions.dates import date_key
from bunkflow.functions.rules import line_cost
from bunkflow.operators.joins import (
    join_small_table,
    join_parent,
    join_parent_and_details,
    materialize_for_size_estimate,
)
from bunkflow.operators.keys import (
    xor_key_with_id_hash,
    hash_id_to_key,
    with_surrogate_key_for_duplicates,
)
from bunkflow.operators.skew import get_broadcast_threshold, stored_bytes
from bunkflow.plans.lodging import with_conversion
from bunkflow.plans.warehouse.model import WAREHOUSE_MODEL, Warehouse
from bunkflow.sources.tables import Tables

# Columns that the service usage fact copies from the matching row of the stay fact.
COLUMNS_FROM_STAY = ("accommodation_key", "client_key", "client_id", "date_key")


def stay_rows(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Build one row per stay whose client, employee, room, hostel, comfort class and inferred bed are in the warehouse.

    The room is charged once per stay. `total_service_cost`, which feeds into `total_cost`, multiplies each quantity by
    the *id* of the service's price, matching the warehouse's legacy behavior. `resolved_service_cost` uses the amount.
    """
    lines = join_parent(tables.service_lines, tables.services, "service_id")
    costs = (
        join_small_table(
            lines, tables.prices.select("price_id", "unit_price"), "price_id", "left"
        )
        .groupBy("accommodation_id")
        .agg(
            F.sum(line_cost("price_id")).alias("total_service_cost"),
            F.sum(line_cost("unit_price")).alias("resolved_service_cost"),
        )
    )
    # Pre-join the six dimensions into three lookups. The lookups that add the most columns are joined to stays last.
    cards = tables.clients.select("client_id", "employee_id").join(
        warehouse.keys("dim_client"), "client_id"
    )
    employees = xor_key_with_id_hash(warehouse.keys("dim_employee"), "employee")
    clients = join_parent(cards, employees, "employee_id", origin=tables.clients)
    comfort_classes = warehouse.keys("dim_comfort", "price").withColumnRenamed(
        "price", "base_price"
    )
    rooms = join_small_table(
        _get_room_and_hostel_keys(warehouse), comfort_classes, "comfort_id"
    )

    stays = tables.stays.join(costs, "accommodation_id", "left").fillna(
        0, costs.columns[1:]
    )
    stays = with_guest_and_bed(
        stays,
        tables,
        clients,
        rooms,
        xor_key_with_id_hash(warehouse.keys("dim_seat"), "seat"),
    )
    fact_df = xor_key_with_id_hash(
        xor_key_with_id_hash(stays, "employee"), "seat"
    ).withColumns(
        {
            "accommodation_key": hash_id_to_key("accommodation_id"),
            "total_cost": col("base_price") + col("total_service_cost"),
        }
    )
    return _conform_fact(
        "fact_accommodation", with_period_columns(fact_df.filter(isnotnull("seat_key")))
    )


def with_guest_and_bed(
    stays: DataFrame,
    tables: Tables,
    clients: DataFrame,
    rooms: DataFrame,
    seat_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join stays to `clients` and `rooms`, and infer `seat_id`, which stays do not record.

    Uses the lowest bed id the client reserved for the same start date in any room, falling back to the lowest bed id in
    the stay's room, then to null. `seat_key` is null if the bed has no match in `seat_keys`.
    """

    def get_min_seat(df: DataFrame, prefix: str, *group_cols: str) -> DataFrame:
        min_seats = df.groupBy(*group_cols).agg(F.min("seat_id").alias("seat_id"))
        keyed_df = join_parent(min_seats, seat_keys, "seat_id", "left", origin=df)
        return keyed_df.select(
            *group_cols,
            col("seat_id").alias(f"{prefix}_id"),
            col("seat_key").alias(f"{prefix}_key"),
        )

    join_keys = ["client_id", "start_date"]
    reserved_seats = get_min_seat(tables.reservations, "reserved", *join_keys)
    stays = join_parent_and_details(
        stays, clients, reserved_seats, *join_keys, how, tables.stays
    )
    return _with_room(
        stays, tables, rooms, get_min_seat(tables.seats, "first", "room_id"), how
    ).withColumns(
        {
            f"seat_{suffix}": nvl2(
                "reserved_id", f"reserved_{suffix}", f"first_{suffix}"
            )
            for suffix in ("id", "key")
        }
    )


def _with_room(
    stays: DataFrame, tables: Tables, rooms: DataFrame, beds: DataFrame, how: str
) -> DataFrame:
    """Join stays to the room and bed lookups.

    Stay rows are widest at this point, so they are shuffled only once, or not at all if both lookups can be broadcast.
    """
    if how == "inner":
        rooms = materialize_for_size_estimate(rooms, tables.stays)
        beds = materialize_for_size_estimate(beds, tables.stays)
        if max(map(stored_bytes, (rooms, beds))) <= get_broadcast_threshold(
            stays.sparkSession
        ):
            return stays.join(rooms, "room_id").join(beds, "room_id", "left")
    return join_parent(
        stays,
        rooms.join(beds, "room_id", "left"),
        "room_id",
        how,
        tables.stays,
        small_tasks=True,
    )


def build_reservation_rows(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Build one row per reservation, keeping duplicates. Only `record_cancellations` marks rows as cancelled."""
    reservations = with_conversion(tables.reservations, tables.stays).select(
        *tables.reservations.columns,
        col("converted").alias("is_converted_to_accommodation"),
    )
    keyed_df = with_surrogate_key_for_duplicates(reservations, "reservation_key")
    fact_df = with_period_columns(
        with_reservation_parents(keyed_df, warehouse, origin=tables.reservations)
    )
    cancellation_defaults = {
        "is_cancelled": lit(False),
        "cancelled_at": lit(None).cast("timestamp_ntz"),
    }
    return _conform_fact("fact_reservation", fact_df.withColumns(cancellation_defaults))


def with_reservation_parents(
    reservations: DataFrame, warehouse: Warehouse, origin: DataFrame
) -> DataFrame:
    """Add client, bed, room and hostel keys, dropping reservations whose client or bed is not in the warehouse."""
    seats = join_parent(
        warehouse.keys("dim_seat", "room_id"),
        _get_room_and_hostel_keys(warehouse),
        "room_id",
    )
    df = join_parent(
        reservations, warehouse.keys("dim_client"), "client_id", origin=origin
    )
    return join_parent(df, seats, "seat_id", origin=origin)


def build_service_usage_rows(
    tables: Tables,
    warehouse: Warehouse,
    keys_after: int = 0,
    stay_facts: DataFrame | None = None,
) -> DataFrame:
    """Build one row per priced service line whose stay is in the stay fact.

    Each row takes the date of its stay, and the price's validity period is ignored. Pass `stay_facts` to restrict the
    stay fact to the rows that the lines can reference.
    """
    stay_facts = warehouse["fact_accommodation"] if stay_facts is None else stay_facts
    prices = join_small_table(tables.services, tables.prices, "price_id").select(
        "service_id", "unit_price"
    )
    services = materialize_for_size_estimate(
        warehouse.keys("dim_service").join(prices, "service_id"), tables.service_lines
    )
    lines = with_surrogate_key_for_duplicates(
        tables.service_lines, "service_usage_key", keys_after
    )
    # Reuse the client key from the stay fact to avoid a join on the skewed client id.
    stays = stay_facts.select("accommodation_id", *COLUMNS_FROM_STAY)
    # If the services join needs a shuffle, run it first, while the lines still have few columns.
    lookups = [("accommodation", stays), ("service", services)]
    if stored_bytes(services) > get_broadcast_threshold(services.sparkSession):
        lookups.reverse()
    for entity, lookup_df in lookups:
        lines = join_parent(
            lines,
            xor_key_with_id_hash(lookup_df, entity),
            f"{entity}_id",
            origin=tables.service_lines,
        )
    lines = xor_key_with_id_hash(
        xor_key_with_id_hash(lines, "accommodation"), "service"
    )
    return _conform_fact(
        "fact_service_usage",
        lines.withColumns({"quantity": col("cnt"), "total_price": line_cost()}),
    )


def _conform_fact(name: str, df: DataFrame) -> DataFrame:
    """Conform rows to a fact table's schema, sorting each partition by date to enable data skipping on date filters."""
    return df.select(WAREHOUSE_MODEL[name].columns).sortWithinPartitions("date_key")


def _get_room_and_hostel_keys(warehouse: Warehouse) -> DataFrame:
    return join_parent(
        warehouse.keys("dim_room", "hostel_id", "comfort_id"),
        warehouse.keys("dim_hostel"),
        "hostel_id",
    )


def with_period_columns(df: DataFrame) -> DataFrame:
    """Add the date keys and `duration_days`, derived from `start_date` and `end_date`."""
    start_date_key = date_key("start_date")
    return df.withColumns(
        {
            "date_key": start_date_key,
            "start_date_key": start_date_key,
            "end_date_key": date_key("end_date"),
            "duration_days": datediff("end_date", "start_date"),
        }
    )
