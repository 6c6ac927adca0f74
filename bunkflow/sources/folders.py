"""Hadoop file system helpers and shared scratch storage for intermediate results."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders if needed. Fail if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder, failing if the destination already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def replace_file(spark: SparkSession, path: str, staging_path: str) -> None:
    """Replace `path` with `staging_path` on the same file system, atomically where supported."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, path))[1]
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        hadoop_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path, options
    )


def new_scratch_folder(spark: SparkSession, inside: str | None = None) -> str:
    """Create an empty scratch folder shared by all executors. It is deleted when the application exits."""
    return _create_temp_folder(
        spark,
        f"{(inside or _get_scratch_root(spark)).rstrip('/')}/bunkflow-{uuid.uuid4().hex}",
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read them back, so they are computed only once.

    This truncates the lineage, tolerates executor loss, and gives the planner accurate sizes for downstream joins.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_folder(spark)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` with one bucket per shuffle partition, so joins and aggregations on `key` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should contain few keys. Spark stores
    bucketing metadata in the catalog; the entry is needed only until the DataFrame has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"bunkflow_{uuid.uuid4().hex}"
    buckets = min(
        int(spark.conf.get(f"spark.sql.{n}"))
        for n in ("shuffle.partitions", "sources.bucketing.maxBuckets")
    )
    rows.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=f"{new_scratch_folder(spark)}/rows"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with a dict of `metrics` aggregated over all rows."""
    result_df = materialize(rows)
    return (
        result_df,
        result_df.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .first()
        .asDict(),
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partitioning and row order but loses column pruning."""
    root = _get_scratch_root(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        _create_temp_folder(spark, tempfile.mkdtemp(prefix="bunkflow-"))
    )
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
