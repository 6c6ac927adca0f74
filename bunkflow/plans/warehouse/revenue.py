"""Revenue reports built on the warehouse. Any required tables that are missing are loaded first."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    grouping_id,
    isnull,
    least,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
    zeroifnull,
)

from bunkflow.defaults import NOW
from bunkflow.functions.dates import from_date_key
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.summaries import single_row_df
from bunkflow.plans.warehouse.loading import load_tables
from bunkflow.plans.warehouse.model import Warehouse
from bunkflow.sources.tables import Source, open_tables

_MEASURES = ("stay_count", "room_revenue", "service_revenue")


def revenue_rollup(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Roll up stay count, room revenue and service revenue by city, hostel and year, with subtotals at each level.

    `grain` is `year`, `hostel`, `city` or `all`, and distinguishes a subtotal's null from an unknown city. Service
    revenue is attributed to the stay's hostel. Stays whose start date is not in the date dimension are excluded.
    """
    warehouse = _load_warehouse(spark, source, target, now)
    years = warehouse["dim_date"].select("date_key", col("year").cast("int"))
    stays = join_small_table(
        _get_stays_with_service_totals(warehouse), years, "date_key"
    )
    yearly_revenue = join_parent(
        _aggregate_revenue(stays, "hostel_key", "year"),
        warehouse["dim_hostel"],
        "hostel_key",
    )
    grain = get(lit(["year", "hostel", "city", "all"]), bit_count(grouping_id()))
    rollup_columns = ["city", "hostel_id", "year"]
    # An all-null placeholder row guarantees a grand total for empty input; the filter drops that row's subtotals.
    return (
        yearly_revenue.unionByName(single_row_df(spark), allowMissingColumns=True)
        .rollup(*rollup_columns)
        .agg(
            grain.alias("grain"),
            *(zeroifnull(F.sum(measure)).alias(measure) for measure in _MEASURES)
        )
        .select("grain", *rollup_columns, *_MEASURES)
        .filter((col("stay_count") > 0) | (col("grain") == "all"))
    )


def revenue_by_day_type(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Aggregate stay count and revenue by hostel, year and the day type of the arrival date.

    `day_type` is `holiday`, `weekend` or `workday`, in that order of precedence. `days` counts the year's days of that
    type in the date dimension, and `stays_per_day` normalizes the stay count by it. All stays are included: those whose
    start date is not in the dimension are `outside_calendar` (see `extend_calendar`), and those with a null start date
    are `undated`. `days` is null for both.
    """
    warehouse = _load_warehouse(spark, source, target, now)
    day_type = (
        when(col("is_holiday"), "holiday")
        .when(col("is_weekend"), "weekend")
        .otherwise("workday")
    )
    days = warehouse["dim_date"].withColumn("day_type", day_type)
    days = days.select(
        "date_key",
        "day_type",
        count("*").over(Window.partitionBy("year", "day_type")).alias("days"),
    )
    stays = join_small_table(
        _get_stays_with_service_totals(warehouse), days, "date_key", "left"
    ).withColumns(
        {
            "year": year(from_date_key("date_key")),
            "day_type": coalesce(
                "day_type",
                when(isnull("date_key"), "undated").otherwise("outside_calendar"),
            ),
        }
    )
    revenue = _aggregate_revenue(stays, "hostel_id", "year", "day_type", "days")
    return revenue.withColumn("stays_per_day", col("stay_count") / col("days"))


def close_monthly_revenue(
    spark: SparkSession, source: Source, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Compute billed, earned and deferred revenue per hostel and month, recognizing revenue per night.

    A stay's room and services are billed on its start date. Its first k of n nights earn k / n of the bill, truncated
    to whole units, so the monthly amounts sum exactly to the bill. A stay that does not end after it starts counts as
    one night. `deferred` is the cumulative amount billed but not earned at month end. Stays without a start date are
    grouped under a null month.
    """
    stays = _get_stays_with_service_totals(
        _load_warehouse(spark, source, target, now)
    ).select(
        "hostel_id",
        from_date_key("start_date_key").alias("start"),
        greatest("duration_days", lit(1)).alias("nights"),
        (zeroifnull("base_price") + zeroifnull("services")).alias("bill"),
    )
    first_month = trunc("start", "month")
    last_month = trunc(date_add("start", col("nights") - 1), "month")
    max_month_offset = (
        12 * (year(last_month) - year(first_month))
        + month(last_month)
        - month(first_month)
    )
    stay_months = stays.withColumn(
        "month", explode(sequence(lit(0), zeroifnull(max_month_offset)))
    )

    def count_nights_before(month_offset: Column) -> Column:
        return least(
            greatest(datediff(add_months(first_month, month_offset), "start"), lit(0)),
            col("nights"),
        )

    def prorate_bill(elapsed_nights: Column) -> Column:
        """Compute `bill * elapsed_nights div nights`, splitting `bill` into quotient and remainder to avoid overflow."""
        quotient = call_function("div", col("bill"), col("nights"))
        remainder = col("bill") % col("nights")
        return quotient * elapsed_nights + call_function(
            "div", remainder * elapsed_nights, col("nights")
        )

    prior_nights = count_nights_before(col("month"))
    cumulative_nights = count_nights_before(col("month") + 1)
    earned = when(isnull("start"), col("bill")).otherwise(
        prorate_bill(cumulative_nights) - prorate_bill(prior_nights)
    )
    monthly_revenue = stay_months.groupBy(
        "hostel_id", add_months(first_month, col("month")).alias("month_start")
    ).agg(
        F.sum(cumulative_nights - prior_nights).alias("guest_nights"),
        zeroifnull(F.sum(when(col("month") == 0, col("bill")))).alias("billed"),
        F.sum(earned).alias("earned"),
    )
    cumulative_window = Window.partitionBy("hostel_id").orderBy(
        asc_nulls_first("month_start")
    )
    return monthly_revenue.withColumn(
        "deferred", F.sum(col("billed") - col("earned")).over(cumulative_window)
    )


def _load_warehouse(
    spark: SparkSession, source: Source, target: str | None, now: datetime
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    load_tables(
        warehouse, open_tables(spark, source), now, ["dim_date", "fact_service_usage"]
    )
    return warehouse


def _get_stays_with_service_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stay facts with each stay's total service price in `services`, or null if it has no services."""
    # Join on the stay ID: it is as unique as the hashed surrogate key, but compresses well in a shuffle.
    service_totals = (
        warehouse["fact_service_usage"]
        .groupBy("accommodation_id")
        .agg(F.sum("total_price").alias("services"))
    )
    return warehouse["fact_accommodation"].join(
        service_totals, "accommodation_id", "left"
    )


def _aggregate_revenue(stays: DataFrame, *group_columns: str) -> DataFrame:
    return stays.groupBy(*group_columns).agg(
        count("*").alias("stay_count"),
        zeroifnull(F.sum("base_price")).alias("room_revenue"),
        zeroifnull(F.sum("services")).alias("service_revenue"),
    )
