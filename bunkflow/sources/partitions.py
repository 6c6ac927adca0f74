"""Ways to deal the rows of a stored table into partitions, so that a batch of changes touches only a few.

Changes gather on recent dates, whatever their ids, so tables that have a date are partitioned by it.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, floor, pmod, shiftright, zeroifnull

from bunkflow.functions.dates import date_key

# Session settings. They may be changed at any time; the next change to a table then rewrites all of it.
MONTHS_SETTING = "spark.bunkflow.monthsPerPartition"
ID_PARTITIONS_SETTING = "spark.bunkflow.idPartitions"

LARGE_BYTES = 128 << 20

_RANGE_BITS = 8

# Up to this fineness, a task may write a file into every partition.
_COARSE_MONTHS = 12
_COARSE_ID_PARTITIONS = 32


class Partitioning(NamedTuple):
    """The `name` of a partition column, and its never-null whole `value`, which follows from one `column` of the table.

    A table that is made from less than `min_bytes` of input stays in one piece until part of it is overwritten.
    A write that is made from less than `gathered_below` bytes first gathers each partition's rows, to make few files.
    """

    name: str
    column: str
    value: Column
    min_bytes: int = LARGE_BYTES
    gathered_below: float = math.inf


def partition_by_period(
    spark: SparkSession, field: str, is_date_key: bool = False
) -> Partitioning:
    """Periods of some months, each named yyyyMM after its first. Rows without a date are in period 0."""
    months = int(spark.conf.get(MONTHS_SETTING, "12"))
    key = col(field) if is_date_key else date_key(col(field).cast("date"))
    first = (
        floor((floor(key / 10_000) * 12 + floor(key / 100) % 100 - 1) / months) * months
    )
    period = floor(first / 12) * 100 + first % 12 + 1
    limit = LARGE_BYTES if months >= _COARSE_MONTHS else math.inf
    return Partitioning(
        f"period_of_{months}",
        field.partition(".")[0],
        zeroifnull(period),
        gathered_below=limit,
    )


def by_day(column: str) -> Partitioning:
    """One partition, named yyyyMMdd, for each day of a timestamp."""
    return Partitioning(
        "on_day", column, zeroifnull(date_key(col(column).cast("date")))
    )


def partition_by_id_range(spark: SparkSession, column: str) -> Partitioning:
    """Short ranges of ids, dealt out in turn. Neighbours stay together, and partitions fill evenly despite any gaps."""
    count = int(spark.conf.get(ID_PARTITIONS_SETTING, "32"))
    id_range = shiftright(col(column).cast("bigint"), _RANGE_BITS)
    limit = LARGE_BYTES if count <= _COARSE_ID_PARTITIONS else math.inf
    return Partitioning(
        f"ids_of_{count}",
        column,
        zeroifnull(pmod(id_range, count)),
        gathered_below=limit,
    )
