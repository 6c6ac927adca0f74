"""Client spend, retention and conversion metrics, and graph analytics over clients and hostels.

The `approx_` jobs use small, mergeable sketches where an exact result would require a full shuffle.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    month,
    percentile_approx,
    struct,
    trunc,
    when,
    year,
)

from bunkflow.functions.dates import has_nights
from bunkflow.functions.text import normalize_phone, normalize_name
from bunkflow.operators.graphs import connected_components, page_rank
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.ordered import with_preceding_aggregates
from bunkflow.operators.spans import join_days_within, with_run_start, remove_overlaps
from bunkflow.plans.lodging import stays_with_service_cost, with_conversion
from bunkflow.sources.folders import materialize
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, Tables, open_tables

# A HyperLogLog sketch with 2 ** 12 registers uses at most 4 KiB and has a standard error of 1.6%.
SKETCH_PRECISION = 12

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def client_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each client's stays, reservations and spend, and find their most visited hostel.

    Ties for the most visited hostel are broken by lowest id.
    """
    tables = open_tables(spark, source)
    stays_with_room = join_parent(
        stays_with_service_cost(tables),
        tables.rooms,
        "room_id",
        "left",
        origin=tables.stays,
    )
    per_hostel = (
        join_small_table(stays_with_room, tables.comforts, "comfort_id", "left")
        .groupBy("client_id", "hostel_id")
        .agg(
            count("*").alias("stays"),
            F.min("start_date").alias("first_stay"),
            F.max("start_date").alias("last_stay"),
            F.sum("comfort_price").alias("room_spend"),
            F.sum("service_cost").alias("service_spend"),
        )
    )
    hostel_sort_key = when(isnotnull("hostel_id"), struct(-col("stays"), "hostel_id"))
    per_client = per_hostel.groupBy("client_id").agg(
        F.sum("stays").alias("stay_count"),
        F.min("first_stay").alias("first_stay"),
        F.max("last_stay").alias("last_stay"),
        F.sum("room_spend").alias("room_spend"),
        F.sum("service_spend").alias("service_spend"),
        F.min(hostel_sort_key)["hostel_id"].alias("favourite_hostel_id"),
    )
    reservation_counts = tables.reservations.groupBy("client_id").agg(
        count("*").alias("reservation_count")
    )
    return (
        tables.clients.join(per_client, "client_id", "left")
        .join(reservation_counts, "client_id", "left")
        .select("client_id", "stay_count", "reservation_count", *per_client.columns[2:])
        .fillna(0, ["stay_count", "reservation_count", "room_spend", "service_spend"])
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly retention for cohorts by year of first stay. A client is active in any year they start a stay."""
    tables = open_tables(spark, source)
    # The collected set is bounded by the number of calendar years, regardless of a client's stay count.
    active_years = tables.stays.groupBy("client_id").agg(
        collect_set(year("start_date")).alias("years")
    )
    # Every client is active in their cohort's first year, so the maximum equals the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_year"))
    return (
        active_years.join(tables.clients, "client_id")
        .select(array_min("years").alias("cohort_year"), explode("years").alias("year"))
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_later"))
        .agg(count("*").alias("active_clients"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_clients") / col("cohort_size"))
    )


def reservation_conversion_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the reservation-to-stay conversion rate per hostel and month, alongside the rate twelve months earlier.

    Includes only reservations that qualify for the reservation fact table and have a start date.
    """
    tables = open_tables(spark, source)
    rooms = join_small_table(tables.rooms, tables.comforts, "comfort_id")
    rooms = join_parent(rooms, tables.hostels, "hostel_id", "left_semi")
    bookings = with_conversion(
        tables.reservations.filter(isnotnull("start_date")), tables.stays
    )
    bookings = join_parent(
        bookings, tables.clients, "client_id", "left_semi", origin=tables.reservations
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("hostel_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        join_parent(
            bookings,
            join_parent(tables.seats, rooms, "room_id"),
            "seat_id",
            origin=tables.reservations,
        )
        .groupBy("hostel_id", trunc("start_date", "month").alias("month_start"))
        .agg(
            count("*").alias("reservation_count"),
            count_if("converted").alias("converted_count"),
        )
        .withColumn(
            "conversion_rate", col("converted_count") / col("reservation_count")
        )
        .withColumn(
            "rate_year_before", F.max("conversion_rate").over(prior_year_window)
        )
    )


def roommate_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of clients who shared a room, with their shared night count and first and last shared nights.

    Nights are deduplicated per pair across stays and rooms. Two stays overlap exactly when one starts during the other,
    so each stay is range joined to nearby arrivals instead of the room's entire history.
    """
    spans = materialize(
        remove_overlaps(
            _filter_valid_stays(open_tables(spark, source)), ["room_id", "client_id"]
        )
    )
    arrivals = spans.withColumnsRenamed(
        {"client_id": "newcomer", "start_date": "arrives", "end_date": "leaves"}
    )
    overlaps = (
        join_days_within(spans, arrivals, ["room_id"], "arrives")
        .filter(
            (col("start_date") < col("arrives")) | (col("client_id") < col("newcomer"))
        )
        .select(
            least("client_id", "newcomer").alias("client_a"),
            greatest("client_id", "newcomer").alias("client_b"),
            col("arrives").alias("start_date"),
            least("end_date", "leaves").alias("end_date"),
        )
    )
    return (
        remove_overlaps(overlaps, ["client_a", "client_b"])
        .groupBy("client_a", "client_b")
        .agg(
            F.sum(datediff("end_date", "start_date")).alias("shared_nights"),
            F.min("start_date").alias("first_night"),
            date_sub(F.max("end_date"), 1).alias("last_night"),
        )
    )


def roommate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of clients linked by shared rooms.

    Each group is identified by its lowest client id. Clients who never shared a room are excluded. All guests in a run
    of overlapping stays are connected, so each gets one edge to the run's lowest client id, avoiding a pairwise join.
    """
    stays = _filter_valid_stays(open_tables(spark, source))
    daily_arrivals = stays.groupBy("room_id", "start_date").agg(
        F.max("end_date").alias("end_date"), F.min("client_id").alias("anchor")
    )
    anchors = with_run_start(daily_arrivals, ["room_id"]).select(
        "room_id",
        "start_date",
        F.min("anchor")
        .over(Window.partitionBy("room_id", "run_start"))
        .alias("anchor"),
    )
    edges = join_parent(stays, anchors, ["room_id", "start_date"]).select(
        "client_id", "anchor"
    )
    return connected_components(edges).toDF("client_id", "group_id", "group_size")


def duplicate_client_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster likely duplicate client records, identifying each cluster by its lowest client id.

    Records match on normalized phone, or on normalized name and registering employee. Matches are transitive. Each
    record links only to the lowest id with the same match key, so a widely shared number adds one edge per record.
    """
    clients = open_tables(spark, source).clients
    name_key = concat(
        col("employee_id").cast("string"), lit(":"), normalize_name("full_name")
    )
    match_keys = materialize(
        clients.select(
            "client_id",
            explode(array(normalize_phone("phone"), name_key)).alias("trait"),
        ).dropna()
    )
    anchors = match_keys.groupBy("trait").agg(
        F.min("client_id").alias("anchor"), count("*").alias("cards")
    )
    edges = join_parent(match_keys, anchors.filter(col("cards") > 1), "trait").select(
        "client_id", "anchor"
    )
    clusters = connected_components(edges).withColumnRenamed("node", "client_id")
    return clients.join(clusters, "client_id", "left").select(
        "client_id",
        coalesce("component", "client_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def hostel_flow_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Rank hostels by PageRank over the weighted graph of guest moves between them.

    A move is two consecutive stays by the same client in different hostels.
    """
    tables = open_tables(spark, source)
    order = ["start_date", "accommodation_id"]
    hostel_rooms = join_parent(
        tables.rooms, tables.hostels, "hostel_id", "left_semi"
    ).select("room_id", "hostel_id")
    stays = join_parent(tables.stays, hostel_rooms, "room_id")
    visits = materialize(stays.select("client_id", *order, "hostel_id").dropna())
    edges = materialize(
        with_preceding_aggregates(
            visits,
            ["client_id"],
            order,
            small_tasks=True,
            previous=(F.max, struct(*order, "hostel_id")),
        )
        .groupBy(
            col("previous.hostel_id").alias("origin"),
            col("hostel_id").alias("destination"),
        )
        .agg(count("*").alias("weight"))
        .filter(col("origin") != col("destination"))
    )
    ranks = page_rank(
        tables.hostels.select(col("hostel_id").alias("node")), edges, damping
    )
    for endpoint, name in (("destination", "moves_in"), ("origin", "moves_out")):
        ranks = ranks.join(
            edges.groupBy(col(endpoint).alias("node")).agg(F.sum("weight").alias(name)),
            "node",
            "left",
        )
    return ranks.select(
        col("node").alias("hostel_id"), "moves_in", "moves_out", "score"
    ).fillna(0)


def _filter_valid_stays(tables: Tables) -> DataFrame:
    return tables.stays.filter(
        isnotnull("client_id") & isnotnull("room_id") & has_nights()
    )


def approx_distinct_guests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct guest counts per hostel and year, per hostel, and overall.

    Stores one HyperLogLog sketch per hostel and year in `guest_sketches`, then merges them for the coarser grains.
    """
    tables = open_tables(spark, source)
    hostel_rooms = join_parent(
        tables.rooms, tables.hostels, "hostel_id", "left_semi"
    ).select("room_id", "hostel_id")
    sketches = (
        join_parent(tables.stays, hostel_rooms, "room_id")
        .filter(col("client_id").isNotNull() & col("start_date").isNotNull())
        .groupBy("hostel_id", year("start_date").alias("year"))
        .agg(
            count("*").alias("stay_count"),
            hll_sketch_agg("client_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return roll_up_guests(Store(spark, target).publish("guest_sketches", sketches))


def roll_up_guests(sketches: DataFrame) -> DataFrame:
    """Roll up any subset of stored sketches to stay counts and guest estimates at `year`, `hostel` and `all` grain."""
    grain = get(lit(["year", "hostel", "all"]), bit_count(grouping_id()))
    return (
        sketches.rollup("hostel_id", "year")
        .agg(
            grain.alias("grain"),
            F.sum("stay_count").alias("stay_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("guests"),
        )
        .select("grain", "hostel_id", "year", "stay_count", "guests")
    )


def approx_bill_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of a stay's bill, per comfort class and start year.

    A bill is the room price, charged once, plus the stay's priced service lines. Each estimate is an observed value.
    """
    tables = open_tables(spark, source)
    bill = col("comfort_price") + col("service_cost")
    quantiles = percentile_approx(bill, list(QUANTILES.values()), QUANTILE_ACCURACY)
    stays = join_parent(
        stays_with_service_cost(tables), tables.rooms, "room_id", origin=tables.stays
    )
    return (
        join_small_table(stays, tables.comforts, "comfort_id")
        .filter(col("start_date").isNotNull() & col("comfort_price").isNotNull())
        .groupBy("comfort_id", year("start_date").alias("year"))
        .agg(
            count("*").alias("stay_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def approx_frequent_clients(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find clients, such as shared or group accounts, with at least `min_share` of all reservations.

    A frequent-items sketch yields a short candidate list with no false negatives. A second pass counts the candidates
    exactly, which avoids shuffling per-client counts for the long tail.
    """
    bookings = open_tables(spark, source).reservations.select("client_id")
    sketch_size = math.ceil(1 / min_share) + 1
    sketch = bookings.freqItems(["client_id"], support=1 / sketch_size)
    # There are at most `sketch_size` candidates, which bounds the broadcast and the collected array below.
    candidates = sketch.select(explode("client_id_freqItems").alias("suspect"))
    return (
        bookings.join(broadcast(candidates), col("client_id") == col("suspect"), "left")
        .groupBy(col("suspect").alias("client_id"))
        .agg(count("*").alias("estimated_count"))
        .agg(
            collect_list(struct("client_id", "estimated_count")).alias("counts"),
            F.sum("estimated_count").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .filter(
            isnotnull("client_id")
            & (col("estimated_count") / col("total_rows") >= min_share)
        )
    )
