"""Client segmentation by stay frequency, stay length and extra services purchased."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    lit,
    ln,
    log1p,
    stddev_pop,
    zeroifnull,
)

from bunkflow.defaults import SEED
from bunkflow.functions.dates import has_nights
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.operators.summaries import create_metrics_df
from bunkflow.sources.folders import materialize_with_metrics
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, Tables, open_tables

# Clustering features. They are log-transformed so that a few outlier clients do not form their own clusters.
FEATURE_NAMES = ("frequency", "length", "extras")


def segment_clients(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    segments: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Segment clients with at least one overnight stay by running k-means on standardised features.

    Writes `client_segments` and the two tables needed to assign new clients: `segment_scaling` (each feature's mean
    and standard deviation) and `segment_centres` (each segment's size and centroid in standardised feature space).
    """
    feature_exprs = {
        "frequency": ln("stay_count"),
        "length": ln("mean_nights"),
        "extras": log1p("mean_lines"),
    }
    metric_exprs = {f"{name}_mean": avg(feature_exprs[name]) for name in FEATURE_NAMES}
    metric_exprs |= {
        f"{name}_deviation": stddev_pop(feature_exprs[name]) for name in FEATURE_NAMES
    }
    features_df, scaling_stats = materialize_with_metrics(
        _build_client_features(open_tables(spark, source)), **metric_exprs
    )
    scaled_df = features_df.withColumns(
        {
            name: _standardise_feature(name, feature_exprs[name], scaling_stats)
            for name in FEATURE_NAMES
        }
    )

    store = Store(spark, target)
    segmented_df = store.publish(
        "client_segments", _with_segment(scaled_df, segments, seed)
    )
    centroids_df = segmented_df.groupBy("segment").agg(
        count("*").alias("clients"), *(avg(name).alias(name) for name in FEATURE_NAMES)
    )
    run_in_parallel(
        spark,
        lambda: store.publish("segment_centres", centroids_df),
        lambda: store.report(
            "segment_scaling", create_metrics_df(spark, scaling_stats)
        ),
    )
    return segmented_df.drop(*FEATURE_NAMES)


def _build_client_features(tables: Tables) -> DataFrame:
    line_counts_df = tables.service_lines.groupBy("accommodation_id").agg(
        count("*").alias("lines")
    )
    return (
        tables.stays.filter(has_nights())
        .join(line_counts_df, "accommodation_id", "left")
        .groupBy("client_id")
        .agg(
            count("*").alias("stay_count"),
            avg(datediff("end_date", "start_date")).alias("mean_nights"),
            avg(zeroifnull("lines")).alias("mean_lines"),
        )
        .join(tables.clients.select("client_id"), "client_id")
    )


def _standardise_feature(
    name: str, value: Column, scaling_stats: dict[str, float | None]
) -> Column:
    """Scale a feature to zero mean and unit variance, or return 0 if it is constant."""
    mean = scaling_stats[f"{name}_mean"]
    stddev = scaling_stats[f"{name}_deviation"]
    return (value - mean) / stddev if stddev and stddev > 1e-12 else lit(0.0)


def _with_segment(scaled_df: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add a `segment` column with each client's k-means cluster.

    Many clients have identical features, so the model is fitted on distinct feature vectors weighted by client count.
    """
    feature_vector = array_to_vector(array(*FEATURE_NAMES))
    weighted_df, metrics = materialize_with_metrics(
        scaled_df.groupBy(*FEATURE_NAMES).count(), points=count("*")
    )
    if metrics["points"] < 2:
        return scaled_df.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=60,
        tol=5e-3,
    )
    model = kmeans.fit(weighted_df.withColumn("features", feature_vector))
    return model.transform(scaled_df.withColumn("features", feature_vector)).drop(
        "features"
    )
