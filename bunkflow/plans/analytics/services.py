"""Service analytics: top services by revenue, frequent bundles, and prices due for renewal."""

import math
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    isnotnull,
    isnull,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from bunkflow.defaults import NOW
from bunkflow.functions.dates import is_active_at
from bunkflow.functions.rules import line_cost
from bunkflow.functions.text import normalize_text
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.sources.folders import materialize, materialize_with_metrics
from bunkflow.sources.tables import Source, open_tables


def top_services_per_hostel(
    spark: SparkSession, source: Source, top: int = 3
) -> DataFrame:
    """Return each hostel's top services by revenue, with their share of its total service revenue.

    Only service lines with an existing stay, a quantity and a price are included. Ties go to the lower service id.
    """
    tables = open_tables(spark, source)
    lines = join_parent(
        tables.service_lines.filter(isnotnull("cnt")),
        tables.stays,
        "accommodation_id",
        "left_semi",
    )
    hostel_services = join_parent(
        tables.services, tables.hostels, "hostel_id", "left_semi"
    )
    prices = tables.prices.select("price_id", "unit_price").filter(
        isnotnull("unit_price")
    )
    services = join_small_table(hostel_services, prices, "price_id")
    sales = materialize(
        lines.groupBy("service_id")
        .agg(F.sum("cnt").alias("units"))
        .join(services, "service_id")
        .select(
            "hostel_id",
            "service_id",
            "name",
            "units",
            line_cost(quantity="units").alias("revenue"),
        )
    )
    # Computing the totals outside the window lets Spark apply the per-hostel top-N limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy("hostel_id").orderBy(desc("revenue"), "service_id")
    )
    ranked = sales.select("hostel_id", rank.alias("revenue_rank"), *sales.columns[1:])
    top_services = ranked.filter(col("revenue_rank") <= top)
    totals = sales.groupBy("hostel_id").agg(F.sum("revenue").alias("hostel_revenue"))
    return top_services.join(totals, "hostel_id").select(
        *top_services.columns,
        try_divide("revenue", "hostel_revenue").alias("revenue_share")
    )


def prices_to_renew(
    spark: SparkSession,
    source: Source,
    now: datetime = NOW,
    notice_days: int = 30,
    sales_days: int = 365,
) -> DataFrame:
    """Return services whose price is not valid at `now` or expires within `notice_days`, with their recent sales.

    Stay documents silently omit service lines without a valid price. `state` is the first match among `unpriced`
    (missing price row, amount or dates), `not_started`, `expired` and `expiring`. `recent_units` is the quantity sold
    to stays that started in the last `sales_days` days, including today.
    """
    tables = open_tables(spark, source)
    today = now.date()
    state = (
        when(
            isnull("unit_price") | isnull("start_date") | isnull("end_date"), "unpriced"
        )
        .when(col("start_date") > today, "not_started")
        .when(~is_active_at(now), "expired")
        .when(col("end_date") <= today + timedelta(days=notice_days), "expiring")
    )
    recent_stays = tables.stays.filter(
        col("start_date").between(today - timedelta(days=sales_days - 1), today)
    )
    sales = (
        join_parent(tables.service_lines, recent_stays, "accommodation_id", "left_semi")
        .groupBy("service_id")
        .agg(F.sum("cnt").alias("recent_units"))
    )
    return (
        join_small_table(tables.services, tables.prices, "price_id", "left")
        .join(sales, "service_id", "left")
        .select(
            "service_id",
            "hostel_id",
            "name",
            state.alias("state"),
            "unit_price",
            "end_date",
            "recent_units",
        )
        .filter(isnotnull("state"))
        .fillna(0, "recent_units")
    )


def service_bundles(
    spark: SparkSession, source: Source, min_support: float = 0.005
) -> DataFrame:
    """Find frequent itemsets of two or more services that appear in at least `min_support` of the baskets.

    A basket is the set of service names with a positive quantity on one stay. Names are lowercased and trimmed so that
    the same service matches across hostels.
    """
    tables = open_tables(spark, source)
    names = tables.services.select(
        "service_id", normalize_text("name").alias("name")
    ).filter(isnotnull("name"))
    baskets, metrics = materialize_with_metrics(
        join_parent(tables.service_lines.filter(col("cnt") > 0), names, "service_id")
        .groupBy("accommodation_id")
        .agg(collect_set("name").alias("items"))
        .select("items"),
        count=count("*"),
    )
    basket_count = max(metrics["count"], 1)
    # Compute the minimum count exactly, then subtract 0.5 so that floating-point error cannot shift the threshold.
    min_count = math.ceil(Fraction(str(min_support)) * basket_count)
    model = FPGrowth(minSupport=max(min_count - 0.5, 0) / basket_count).fit(baskets)
    return model.freqItemsets.filter(size("items") > 1).select(
        sort_array("items").alias("service_names"),
        col("freq").alias("basket_count"),
        (col("freq") / basket_count).alias("support"),
    )
