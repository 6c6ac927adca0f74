"""Random sampling with replacement from a large table, implemented as a join on row position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkflow.functions.draws import RandomColumnGenerator
from bunkflow.operators.ordered import with_global_row_number

DRAWS_PER_TASK = 2_000_000
_MIN_DRAWS_PER_TASK = 50_000


def create_draws(spark: SparkSession, count: int, first: int = 1) -> DataFrame:
    """Create `count` rows with a sequential `draw` column starting at `first`."""
    if count < 0:
        raise ValueError(f"cannot make {count} rows")
    num_partitions = max(
        1,
        count // DRAWS_PER_TASK,
        min(count // _MIN_DRAWS_PER_TASK, spark.sparkContext.defaultParallelism),
    )
    return spark.range(first, first + count, numPartitions=num_partitions).toDF("draw")


def join_random_parent(
    df: DataFrame, parents: DataFrame, id_column: str, rng: RandomColumnGenerator
) -> DataFrame:
    """Join each draw in `df` to a uniformly sampled row of `parents`. The result is empty if `parents` is empty."""
    parent_count, min_id, max_id = parents.agg(
        F.count("*"), F.min(id_column), F.max(id_column)
    ).first()
    offset = rng.below(id_column, parent_count)
    if parent_count and max_id - min_id + 1 == parent_count:
        # Contiguous ids, as in generated tables, can be sampled directly without numbering the rows.
        sampled_df = df.withColumn(id_column, offset + min_id)
        return (
            sampled_df
            if parents.columns == [id_column]
            else sampled_df.join(parents, id_column)
        )
    numbered_parents = with_global_row_number(parents, "_position", [id_column])
    return (
        df.withColumn("_position", offset + 1)
        .join(numbered_parents, "_position")
        .drop("_position")
    )
