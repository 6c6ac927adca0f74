"""Recommend services that each client has not purchased yet.

Each service is sold by one hostel, so the main task is predicting where the client will stay next. The model is a Polya
urn: each past visit to a hostel increases that hostel's weight relative to a fixed chain-wide popularity prior. The
prior weight is estimated from how often clients return. A service's score is the probability that it is the client's
next first-time purchase:

    (visits to its hostel * its share of that hostel's buyers + prior weight * its share of all buyers)
    / (all visits + prior weight)

Scores increase with buyer count, both within a visited hostel and across unvisited ones. The exact top offers can
therefore be found from the first entries of those rankings, without cross joining clients with the full catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    try_divide,
    zeroifnull,
)

from bunkflow.defaults import TRAINING_CUTOFF
from bunkflow.operators.joins import join_parent
from bunkflow.operators.keys import repeat_rows
from bunkflow.operators.ordered import with_global_row_number, with_group_row_number
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.sources.folders import materialize, materialize_with_metrics
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, Tables, open_tables

_CLIENT_SERVICE_KEY = ["client_id", "service_id"]


def recommend_services(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    offers: int = 5,
) -> DataFrame:
    """Recommend the top services not yet purchased by each client who made a purchase before `cutoff`.

    Writes the recommendations to `service_offers`. `offer_quality` stores the hit rate among clients who later bought
    a new service, alongside the hit rate of a popularity baseline.
    """
    purchases = materialize(_get_purchases(open_tables(spark, source)))
    training_df = purchases.filter(col("start_date") < cutoff)
    client_services = materialize(
        purchases.groupBy(*_CLIENT_SERVICE_KEY, "hostel_id").agg(
            (F.min("start_date") < cutoff).alias("is_tried")
        )
    )
    past_purchases = client_services.filter(col("is_tried"))
    new_purchases = client_services.filter(~col("is_tried")).select(_CLIENT_SERVICE_KEY)
    (chain_ranking, hostel_rankings), (visits, clients, prior_weight) = run_in_parallel(
        spark,
        lambda: _rank_services_by_popularity(past_purchases),
        lambda: _summarize_client_history(training_df, past_purchases),
    )

    hostel_candidates = _select_candidates(visits, hostel_rankings, offers, "hostel_id")
    raw_score = zeroifnull(col("visits") * col("hostel_share")) + prior_weight * col(
        "chain_share"
    )
    candidates = (
        _select_candidates(clients, chain_ranking, offers)
        .unionByName(hostel_candidates, allowMissingColumns=True)
        .unionByName(past_purchases, allowMissingColumns=True)
        .groupBy(_CLIENT_SERVICE_KEY)
        .agg(F.max("is_tried").alias("is_tried"), F.max(raw_score).alias("appeal"))
        .filter(isnull("is_tried"))
    )
    top_offers = _top_n_per_client(candidates, "appeal", offers).join(
        clients, "client_id"
    )
    score = (col("appeal") / (col("visits") + prior_weight)).alias("score")
    store = Store(spark, target)
    published_df = store.publish(
        "service_offers",
        top_offers.select("client_id", "offer_rank", "service_id", score),
    )

    eval_clients = clients.join(
        new_purchases.select("client_id").distinct(), "client_id", "left_semi"
    )
    baseline_candidates = _select_candidates(eval_clients, chain_ranking, offers).join(
        past_purchases, _CLIENT_SERVICE_KEY, "left_anti"
    )
    store.report(
        "offer_quality",
        _compute_hit_rates(
            published_df,
            _top_n_per_client(baseline_candidates, "chain_share", offers),
            new_purchases,
            clients,
        ),
    )
    return published_df


def _get_purchases(tables: Tables) -> DataFrame:
    stays = join_parent(
        tables.stays.filter(isnotnull("start_date")),
        tables.clients,
        "client_id",
        "left_semi",
    )
    lines = join_parent(tables.service_lines, tables.services, "service_id")
    lines = join_parent(lines, stays, "accommodation_id", origin=tables.service_lines)
    return lines.select(
        *_CLIENT_SERVICE_KEY, "hostel_id", "accommodation_id", "start_date"
    )


def _rank_services_by_popularity(past_purchases: DataFrame) -> list[DataFrame]:
    """Return chain-wide and per-hostel rankings by descending buyer count, with each service's `place` and share."""
    buyer_counts, metrics = materialize_with_metrics(
        past_purchases.groupBy("hostel_id", "service_id").count(), buyers=F.sum("count")
    )
    services = buyer_counts.withColumn("chain_share", col("count") / metrics["buyers"])
    hostel_totals = buyer_counts.groupBy("hostel_id").agg(
        F.sum("count").alias("hostel_buyers")
    )
    hostel_services = join_parent(services, hostel_totals, "hostel_id")
    hostel_services = hostel_services.withColumn(
        "hostel_share", col("count") / col("hostel_buyers")
    )
    order_by = [desc("count"), col("service_id")]
    return run_in_parallel(
        past_purchases.sparkSession,
        lambda: with_global_row_number(services, "place", order_by),
        lambda: materialize(
            with_group_row_number(hostel_services, "place", ["hostel_id"], order_by)
        ),
    )


def _summarize_client_history(
    training_df: DataFrame, past_purchases: DataFrame
) -> tuple[DataFrame, DataFrame, float]:
    """Return `visits` and `tried` service counts per client and hostel, their totals per client, and the prior weight."""
    visits = materialize(
        training_df.select("client_id", "hostel_id", "accommodation_id")
        .distinct()
        .unionByName(past_purchases, allowMissingColumns=True)
        .groupBy("client_id", "hostel_id")
        .agg(
            count("accommodation_id").alias("visits"),
            count("service_id").alias("tried"),
        )
    )
    hostel_visits = col("visits").cast("double")
    total_visits = F.sum("visits").cast("double")
    same_hostel_rate = try_divide(
        F.sum(hostel_visits * (hostel_visits - 1)), total_visits * (total_visits - 1)
    )
    clients, metrics = materialize_with_metrics(
        visits.groupBy("client_id").agg(
            F.sum("visits").alias("visits"),
            F.sum("tried").alias("tried"),
            same_hostel_rate.alias("same_hostel"),
        ),
        return_rate=(zeroifnull(F.sum("same_hostel")) + 1) / (count("same_hostel") + 2),
    )
    # Under the urn model, two visits by one client are to the same hostel with probability 1 / (1 + prior weight).
    return visits, clients, 1 / metrics["return_rate"] - 1


def _select_candidates(
    client_history: DataFrame, ranking: DataFrame, offers: int, *group_keys: str
) -> DataFrame:
    """Select the top `offers` + `tried` services from a ranking, so enough remain after excluding past purchases."""
    candidate_ranks = repeat_rows(
        client_history.withColumn("depth", col("tried") + offers), "depth", "place"
    )
    return join_parent(
        candidate_ranks, ranking, [*group_keys, "place"], origin=candidate_ranks
    )


def _top_n_per_client(
    candidates: DataFrame, score_column: str, offers: int
) -> DataFrame:
    """Return the top `offers` candidates per client by `score_column`.

    Spark applies the per-client limit before the shuffle, so clients with many candidates do not cause skew.
    """
    rank = row_number().over(
        Window.partitionBy("client_id").orderBy(desc(score_column), "service_id")
    )
    return candidates.withColumn("offer_rank", rank).filter(col("offer_rank") <= offers)


def _compute_hit_rates(
    model_offers: DataFrame,
    baseline_offers: DataFrame,
    new_purchases: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    """Return the number of known clients with a new purchase, and the model and baseline hit rates among them."""
    hits_df = new_purchases
    for name, offers in (("hit", model_offers), ("baseline_hit", baseline_offers)):
        hits_df = hits_df.join(
            offers.select(*_CLIENT_SERVICE_KEY, lit(1).alias(name)),
            _CLIENT_SERVICE_KEY,
            "left",
        )
    return (
        hits_df.groupBy("client_id")
        .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit"))
        .join(clients, "client_id")
        .agg(
            count("*").alias("clients"),
            avg(zeroifnull("hit")).alias("hit_rate"),
            avg(zeroifnull("baseline_hit")).alias("baseline_hit_rate"),
        )
    )
