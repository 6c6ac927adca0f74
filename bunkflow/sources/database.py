"""Parallel reads and atomic appends for relational databases over JDBC."""

import math
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from bunkflow.sources.schemas import get_table_spec

# Maximum number of staging writes before a row count mismatch is treated as a permanent failure.
MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database reachable from every executor. `properties` holds Spark JDBC options, such as `user`."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    rows_per_connection: int = 100_000
    rows_per_trip: int = 10_000

    @classmethod
    def at(cls, database_or_url: "Database | str") -> "Database":
        """Create a `Database` from a JDBC URL, or return an existing instance unchanged."""
        return (
            database_or_url
            if isinstance(database_or_url, cls)
            else cls(database_or_url)
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an operational table in parallel by key range and cast it to its declared schema.

        Composite keys are partitioned on their second column, because the first (a client or service ID) can be
        heavily skewed.
        """
        spec = get_table_spec(name)
        return spec.conformed(self.read_by_ranges(spark, name, spec.key[-1]))

    def read_by_ranges(
        self, spark: SparkSession, name: str, partition_column: str
    ) -> DataFrame:
        """Read any table, range-partitioned on the integer `partition_column`, and lowercase its column names.

        The connections do not share a transaction, so read from a snapshot or a database with no concurrent writes.
        """
        df = self._open(spark, name)
        column = _resolve_column_name(df, partition_column)
        key = self._quoted(spark, column)
        low, high, row_count = self._summary(
            spark, name, f"MIN({key}) AS low, MAX({key}) AS high, COUNT(*) AS n"
        )
        num_partitions = min(
            self.max_connections, math.ceil(row_count / self.rows_per_connection)
        )
        if num_partitions > 1 and low is not None:
            partition_options = {
                "lowerBound": int(low),
                "upperBound": int(high),
                "numPartitions": num_partitions,
            }
            df = self._open(spark, name, column=column, **partition_options)
        # Strip database column metadata, such as VARCHAR lengths, so it does not propagate to downstream tables.
        return df.select(
            *(
                col(column_name).alias(column_name.lower(), metadata={})
                for column_name in df.columns
            )
        )

    def row_count(self, spark: SparkSession, name: str) -> int:
        return int(self._summary(spark, name, "COUNT(*) AS n")[0])

    def append(self, df: DataFrame, name: str) -> None:
        """Atomically append `df` to a table, creating the table if needed. No row is inserted twice.

        Spark commits each connection independently, so a task retried after its commit writes duplicates. To prevent
        this, rows are written to a dedicated staging table, validated by row count, then inserted in one statement.
        """
        spark = df.sparkSession
        staging_table = f"{name}_{uuid.uuid4().hex[:8]}"
        self._create_if_missing(df, name)
        target_df = self._open(spark, name)
        target_columns = self._quoted(
            spark, *(_resolve_column_name(target_df, column) for column in df.columns)
        )
        self._insert(df.limit(0), staging_table, "errorifexists")
        try:
            self._stage(df, staging_table)
            select_sql = (
                f"SELECT {self._quoted(spark, *df.columns)} FROM {staging_table}"
            )
            self._execute(spark, f"INSERT INTO {name} ({target_columns}) {select_sql}")
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def load_if_empty(self, df: DataFrame, name: str) -> bool:
        """Append `df` only if the table is empty or missing, and return whether it was appended."""
        self._create_if_missing(df, name)
        if self.row_count(df.sparkSession, name):
            return False
        self.append(df, name)
        return True

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        expected_count = df.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            self._insert(df, staging_table, "overwrite")
            if self.row_count(df.sparkSession, staging_table) == expected_count:
                return
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows in {MAX_STAGING_ATTEMPTS} attempts"
        )

    def _create_if_missing(self, df: DataFrame, name: str) -> None:
        self._insert(df.limit(0), name, "ignore")

    def _insert(self, df: DataFrame, name: str, mode: str) -> None:
        options = {
            "batchsize": str(self.rows_per_trip),
            "numPartitions": str(self.max_connections),
            **self.properties,
        }
        df.write.jdbc(self.url, name, mode, options)

    def _open(self, spark: SparkSession, table: str, **partitioning) -> DataFrame:
        options = {"fetchsize": str(self.rows_per_trip), **self.properties}
        return spark.read.jdbc(self.url, table, properties=options, **partitioning)

    def _summary(self, spark: SparkSession, name: str, aggregates: str) -> Row:
        """Push a table-wide aggregation down to the database and return the result row."""
        return self._open(spark, f"(SELECT {aggregates} FROM {name}) summary").first()

    def _quoted(self, spark: SparkSession, *columns: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return ", ".join(dialect.quoteIdentifier(column) for column in columns)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.properties)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)


def _resolve_column_name(table: DataFrame, column: str) -> str:
    """Resolve a column name case-insensitively, since identifier casing varies between databases."""
    return next(
        (
            candidate
            for candidate in table.columns
            if candidate.lower() == column.lower()
        ),
        column,
    )
