"""Spark session configuration for the CLI and tests.

These settings improve performance without affecting job results. Consider applying them to sessions that are
created elsewhere.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Adaptive query execution picks broadcast and hash joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions, Spark reports only average block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # Each job runs many queries, so reduce per-query overhead: capturing the Python call site of every expression,
    # searching per-session artifacts for generated classes, and recompiling the same generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few dozen partitions on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "bunkflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start or reuse a session. Executors, shuffle partitions and `spark.checkpoint.dir` are the cluster's to set."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
