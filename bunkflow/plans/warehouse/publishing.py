"""Publish the warehouse to a relational database for tools that can only read from one."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnull, length, lit, zeroifnull

from bunkflow.defaults import NOW
from bunkflow.operators.parallel import parallel_map
from bunkflow.operators.summaries import sum_by_label
from bunkflow.plans.warehouse.loading import load_tables
from bunkflow.plans.warehouse.model import WAREHOUSE_MODEL, Warehouse
from bunkflow.sources.database import Database
from bunkflow.sources.folders import materialize
from bunkflow.sources.tables import Source, open_tables

logger = logging.getLogger(__name__)


def publish_warehouse(
    spark: SparkSession,
    source: Source,
    destination: Database | str,
    target: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Insert the warehouse tables into a relational database in dependency order, and return validation metrics.

    Tables missing from the warehouse in `target` are first loaded from the source. Non-empty database tables are
    skipped, and each of the others is loaded atomically. If a table fails, the run stops before its children start,
    and a rerun loads only the tables that are still empty.

    Returns metrics for each table as read back from the database: `row_count`, `distinct_keys`, `null_count` across all
    columns, and `text_length` in code points across all string columns. The last two reveal whether the database
    altered values, for example by converting empty strings to null or trimming spaces.
    """
    warehouse = Warehouse(spark, target)
    database = Database.at(destination)
    load_tables(warehouse, open_tables(spark, source), now)

    def publish_table(name: str) -> None:
        was_loaded = database.load_if_empty(warehouse[name], name)
        logger.info("%s %s in the database", "filled" if was_loaded else "kept", name)

    def get_published_metrics(name: str) -> DataFrame:
        return _compute_table_metrics(
            database.read_by_ranges(spark, name, WAREHOUSE_MODEL[name].key),
            WAREHOUSE_MODEL[name].key,
        )

    parallel_map(
        spark,
        WAREHOUSE_MODEL,
        publish_table,
        after=lambda name: WAREHOUSE_MODEL[name].parents,
    )
    return materialize(
        sum_by_label(
            "table_name", parallel_map(spark, WAREHOUSE_MODEL, get_published_metrics)
        )
    )


def _compute_table_metrics(df: DataFrame, key: str) -> DataFrame:
    zero = lit(0).cast("bigint")
    null_count = sum((isnull(column).cast("int") for column in df.columns), zero)
    text_length = sum(
        (
            zeroifnull(length(column))
            for column, data_type in df.dtypes
            if data_type == "string"
        ),
        zero,
    )
    return df.agg(
        count("*").alias("row_count"),
        count_distinct(key).alias("distinct_keys"),
        F.sum(null_count).alias("null_count"),
        F.sum(text_length).alias("text_length"),
    )
