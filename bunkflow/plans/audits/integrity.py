"""Audits for referential integrity, business rules, and row or amount discrepancies in downstream datasets.

The audits only report issues. `quarantine_orphans` also prepares the tables for a system that enforces foreign keys.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
    zeroifnull,
)

from bunkflow.defaults import NOW
from bunkflow.functions.dates import is_active_at
from bunkflow.functions.rules import (
    NIGHTS_PER_BOOKING,
    UNITS_PER_LINE,
    first_missing_reason,
    line_cost,
    room_allows_gender,
)
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.operators.summaries import sum_by_label
from bunkflow.plans.warehouse.facts import with_guest_and_bed
from bunkflow.sources.folders import materialize
from bunkflow.sources.schemas import (
    FOREIGN_KEYS,
    OPERATIONAL_SPECS,
    ForeignKey,
    parents_of,
)
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, open_tables


def audit_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null values and orphan rows for each of the twelve foreign keys.

    `missing_parents` is the number of distinct ids that the orphans reference. Only the direct parent is checked.
    """
    tables = open_tables(spark, source)

    def check_foreign_key(fk: ForeignKey) -> DataFrame:
        # Aggregate by id before the join so that even a heavily skewed key contributes only one row.
        key_counts = tables[fk.table].groupBy(col(fk.column).alias("parent_id")).count()
        parents = (
            tables[fk.parent]
            .select(*OPERATIONAL_SPECS[fk.parent].key)
            .toDF("parent_id")
        )
        is_orphan = isnotnull("parent_id") & isnull("found")
        return key_counts.join(
            parents.withColumn("found", lit(True)), "parent_id", "left"
        ).select(
            col("count").alias("row_count"),
            when(isnull("parent_id"), col("count")).alias("null_count"),
            when(is_orphan, col("count")).alias("orphan_count"),
            is_orphan.alias("missing_parents"),
        )

    counts = sum_by_label(
        "link",
        {f"{fk.table}.{fk.column}": check_foreign_key(fk) for fk in FOREIGN_KEYS},
    )
    table_name = substring_index("link", ".", 1)
    column_name = substring_index("link", ".", -1)
    return counts.select(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        *counts.columns[1:],
    )


def audit_booking_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of the rules on gender, length of stay, service ownership, quantity and bed count.

    A row is checked only if the related rows exist. A rule that evaluates to null counts as a violation.
    """
    tables = open_tables(spark, source)
    room_types = tables.rooms.select("room_id", "type_of_gender")
    genders = tables.clients.select("client_id", "gender")
    join = partial(join_parent, small_tasks=True)
    stays = join(
        join(tables.stays, room_types, "room_id"),
        genders,
        "client_id",
        origin=tables.stays,
    )
    reserved_seats = join(
        tables.reservations, join(tables.seats, room_types, "room_id"), "seat_id"
    )
    reservations = join(
        reserved_seats, genders, "client_id", origin=tables.reservations
    )
    sellers = tables.services.select("service_id", col("hostel_id").alias("seller_id"))
    lines_with_seller = join(tables.service_lines, sellers, "service_id")
    stays_with_hostel = join(
        tables.stays, tables.rooms.select("room_id", "hostel_id"), "room_id"
    )
    lines = join(
        lines_with_seller,
        stays_with_hostel,
        "accommodation_id",
        origin=tables.service_lines,
    )
    rooms = tables.rooms.join(
        tables.seats.groupBy("room_id").count(), "room_id", "left"
    )

    def check_rule(df: DataFrame, rule: Column) -> DataFrame:
        return df.select(
            lit(1).alias("checked"), (~rule.eqNullSafe(True)).alias("broken")
        )

    is_valid_length = datediff("end_date", "start_date").between(*NIGHTS_PER_BOOKING)
    return sum_by_label(
        "rule_name",
        {
            "stay_gender": check_rule(stays, room_allows_gender(col("gender"))),
            "reservation_gender": check_rule(
                reservations, room_allows_gender(col("gender"))
            ),
            "stay_length": check_rule(tables.stays, is_valid_length),
            "reservation_length": check_rule(tables.reservations, is_valid_length),
            "line_hostel": check_rule(lines, col("seller_id") == col("hostel_id")),
            "line_quantity": check_rule(
                tables.service_lines, col("cnt").between(*UNITS_PER_LINE)
            ),
            "room_seats": check_rule(
                rooms, col("number_of_seats") == zeroifnull("count")
            ),
        },
    )


def warehouse_dropped_stays(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish and return the stays excluded from the stay fact table, each with the first applicable reason.

    In priority order: `no_client`, `no_employee`, `no_room`, `no_hostel` and `no_comfort` identify a missing record;
    `no_seat` means no bed can be inferred; `bad_seat` means the inferred bed is not in a room loaded by the warehouse.
    """
    tables = open_tables(spark, source)
    employees = tables.employees.select("employee_id").withColumn(
        "has_employee", lit(True)
    )
    clients = join_parent(
        tables.clients.withColumn("has_client", lit(True)),
        employees,
        "employee_id",
        "left",
    )
    hostels = tables.hostels.select("hostel_id").withColumn("has_hostel", lit(True))
    comforts = tables.comforts.select("comfort_id").withColumn("has_comfort", lit(True))
    rooms = join_parent(
        tables.rooms.withColumn("has_room", lit(True)), hostels, "hostel_id", "left"
    )
    rooms = join_small_table(rooms, comforts, "comfort_id", "left")
    valid_rooms = rooms.filter(col("has_hostel") & col("has_comfort"))
    valid_seats = join_parent(tables.seats, valid_rooms, "room_id", "left_semi")

    seat_keys = valid_seats.select("seat_id").withColumn("seat_key", lit(True))
    stays = with_guest_and_bed(tables.stays, tables, clients, rooms, seat_keys, "left")
    checks = {
        "no_client": "has_client",
        "no_employee": "has_employee",
        "no_room": "has_room",
        "no_hostel": "has_hostel",
        "no_comfort": "has_comfort",
        "no_seat": "seat_id",
        "bad_seat": "seat_key",
    }
    dropped = stays.select(
        "accommodation_id", first_missing_reason(checks).alias("reason")
    ).filter(isnotnull("reason"))
    return Store(spark, target).publish("dropped_stays", dropped)


def reconcile_service_costs(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Compare the service costs reported by the three downstream datasets for each stay with services.

    `cost_by_id` matches the stay fact table, which uses the price id as the amount. `cost_by_price` matches the usage
    fact table, which uses the amount regardless of its validity dates. `cost_valid_now` matches the stay documents,
    which exclude lines whose price is not valid at `now`.
    """
    tables = open_tables(spark, source)
    prices = tables.prices.select(
        "price_id", "unit_price", is_active_at(now).alias("valid_now")
    )
    return (
        join_small_table(
            join_parent(tables.service_lines, tables.services, "service_id"),
            prices,
            "price_id",
            "left",
        )
        .fillna(False, "valid_now")
        .groupBy("accommodation_id")
        .agg(
            zeroifnull(F.sum(line_cost("price_id"))).alias("cost_by_id"),
            zeroifnull(F.sum(line_cost())).alias("cost_by_price"),
            zeroifnull(F.sum(when(col("valid_now"), line_cost()))).alias(
                "cost_valid_now"
            ),
            count_if(~col("valid_now")).alias("lines_left_out"),
        )
        .join(tables.stays.select("accommodation_id"), "accommodation_id")
        .withColumn("prices_agree", col("cost_by_price") == col("cost_valid_now"))
    )


def quarantine_orphans(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the tables without orphan rows, as if deletes had cascaded, and return kept and quarantined row counts.

    Children of orphans are also orphans. No rows are discarded: orphans are written to `<table>_orphans`, with the
    first violated foreign key column in `broken_link`. A null foreign key does not make a row an orphan.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)

    def find_missing_ids(fk: ForeignKey) -> DataFrame:
        """Return the missing parent ids. There are usually few, so the child rows can be split without a shuffle."""
        parent_ids = (
            store.operational(fk.parent)
            .read()
            .select(*OPERATIONAL_SPECS[fk.parent].key)
            .toDF(fk.column)
        )
        referenced_ids = tables[fk.table].select(fk.column).dropna().distinct()
        return materialize(referenced_ids.join(parent_ids, fk.column, "left_anti"))

    def split_orphans(name: str) -> DataFrame:
        df = tables[name].withColumn("broken_link", lit(None).cast("string"))
        for fk, missing in parallel_map(
            spark, (fk for fk in FOREIGN_KEYS if fk.table == name), find_missing_ids
        ).items():
            violations = missing.withColumn("fault", lit(fk.column))
            df = join_parent(df, violations, fk.column, "left", origin=tables[name])
            df = df.select(
                *tables[name].columns,
                coalesce("broken_link", "fault").alias("broken_link"),
            )
        valid_rows, orphans = run_in_parallel(
            spark,
            lambda: store.operational(name).replace(
                df.filter(isnull("broken_link")).drop("broken_link")
            ),
            lambda: store.publish(
                f"{name}_orphans", df.filter(isnotnull("broken_link"))
            ),
        )
        quarantined = orphans.select(lit(1).alias("quarantined"))
        return valid_rows.select(lit(1).alias("kept")).unionByName(
            quarantined, allowMissingColumns=True
        )

    return sum_by_label(
        "table_name",
        parallel_map(spark, OPERATIONAL_SPECS, split_orphans, after=parents_of),
    )
