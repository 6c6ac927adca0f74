"""Joins over the operational tables, shared by several jobs.

Comfort classes and prices are small lookup tables. They are joined directly to stays and service lines rather than to
rooms and services first: Spark cannot estimate the size of a joined lookup at planning time and would fall back to
shuffling the large table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, last, lit, when, zeroifnull

from bunkflow.functions.rules import line_cost
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.skew import (
    is_simple_scan,
    needs_large_shuffle,
    split_off_large_groups,
    estimate_task_count,
)
from bunkflow.sources.tables import Tables


def stays_with_service_cost(tables: Tables) -> DataFrame:
    """Return all stays with `service_cost`, the total of their priced service lines or 0. Price dates are ignored."""
    lines = join_parent(tables.service_lines, tables.services, "service_id")
    lines = join_small_table(
        lines, tables.prices.select("price_id", "unit_price"), "price_id"
    )
    costs = lines.groupBy("accommodation_id").agg(
        zeroifnull(F.sum(line_cost())).alias("service_cost")
    )
    return tables.stays.join(costs, "accommodation_id", "left").fillna(
        0, "service_cost"
    )


def with_conversion(
    reservations: DataFrame, stays: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Flag each reservation as `converted` if its client has a stay that starts within the reserved date range.

    The range is inclusive. `arrival_date` and `accommodation_id` identify the earliest matching stay, with ties broken
    by lowest id.

    Joining on the client and filtering by date would compare every booking of a shared client card with all its stays.
    Instead, events are aggregated to one row per client and day, a window function finds the next arrival, and
    reservations are joined to the result on client and start date. See `join_parent` for `origin`.
    """
    arrivals = stays.select(
        "client_id", "start_date", "accommodation_id", lit(True).alias("arrived")
    )
    bookings = reservations.select("client_id", "start_date", lit(True).alias("booked"))
    events = arrivals.unionByName(bookings, allowMissingColumns=True).dropna(
        subset=["client_id", "start_date"]
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        min_exprs = (
            F.min(column).alias(column)
            for column in ("accommodation_id", "arrived", "booked")
        )
        return df.groupBy("client_id", "start_date").agg(*min_exprs)

    if (
        is_simple_scan(stays)
        and is_simple_scan(reservations)
        and needs_large_shuffle(stays, reservations)
    ):
        # The daily aggregation and the window share one shuffle. Only skewed clients are pre-aggregated.
        non_skewed_df, skewed_df = split_off_large_groups(events, ["client_id"])
        combined_df = (
            non_skewed_df
            if skewed_df is None
            else non_skewed_df.unionByName(aggregate_by_day(skewed_df))
        )
        events = combined_df.repartition(estimate_task_count(events), "client_id")
    daily_events = aggregate_by_day(events)
    window = (
        Window.partitionBy("client_id")
        .orderBy(desc("start_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_next_arrival_value(column: str) -> Column:
        return last(when(col("arrived"), col(column)), ignorenulls=True).over(window)

    next_arrivals = (
        daily_events.withColumn("next_date", get_next_arrival_value("start_date"))
        .withColumn("next_stay", get_next_arrival_value("accommodation_id"))
        .filter(col("booked"))
        .select("client_id", "start_date", "next_date", "next_stay")
    )
    is_converted = coalesce(col("next_date") <= col("end_date"), lit(False))
    return join_parent(
        reservations, next_arrivals, ["client_id", "start_date"], "left", origin
    ).select(
        *reservations.columns,
        is_converted.alias("converted"),
        when(is_converted, col("next_date")).alias("arrival_date"),
        when(is_converted, col("next_stay")).alias("accommodation_id"),
    )
