"""Move historical stays, service lines and reservations from the live tables to an archive partitioned by year."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, year

from bunkflow.operators.joins import join_parent
from bunkflow.operators.parallel import parallel_map
from bunkflow.sources.partitions import Partitioning
from bunkflow.sources.schemas import parents_of, get_table_spec
from bunkflow.sources.store import Store, StoredTable
from bunkflow.sources.tables import Source, open_tables

_STAYS, _RESERVATIONS, _LINES = _ARCHIVED = (
    "accommodation",
    "reservation",
    "service_accommodation",
)


def archive_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    archive: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Archive stays and reservations that start and end before `cutoff`, along with those stays' service lines.

    The live tables are stored in `target` and initialised from the source. The `archive` directory defaults to a
    subdirectory of the target and is partitioned by end date year; see `get_archive_table`. No rows are lost or
    duplicated, even if an interrupted run is retried with a different cutoff, provided nothing else writes in between.

    Returns the row count, earliest start date and latest end date per table and `archive_year` (null for live rows).
    """
    tables = open_tables(spark, source)
    live_store = Store(spark, target)
    live_store.refuse_as_source(source)
    archive_store = Store(spark, archive or f"{live_store.folder}/archive")
    archive_store.refuse_as_source(live_store.folder)

    def with_year_from_dates(df: DataFrame) -> DataFrame:
        is_before_cutoff = (col("start_date") < cutoff) & (col("end_date") < cutoff)
        return df.withColumn("archive_year", when(is_before_cutoff, year("end_date")))

    def with_year_from_stay(lines_df: DataFrame) -> DataFrame:
        grouped_stays = (
            get_archive_table(archive_store, _STAYS).read().groupBy("accommodation_id")
        )
        return join_parent(
            lines_df,
            grouped_stays.agg(F.max("archive_year").alias("archive_year")),
            "accommodation_id",
            "left",
        )

    def archive_and_read_back(name: str) -> DataFrame:
        live_table = live_store.operational(name)
        archive_table = get_archive_table(archive_store, name)
        live_table.create_if_missing(tables[name])
        _move_to_archive(
            live_table,
            archive_table,
            with_year_from_stay if name == _LINES else with_year_from_dates,
        )
        return (
            live_table.read()
            .unionByName(archive_table.read(), allowMissingColumns=True)
            .withColumn("table_name", lit(name))
        )

    dfs_by_table = parallel_map(
        spark, _ARCHIVED, archive_and_read_back, after=parents_of
    )
    stay_dates_df = dfs_by_table[_STAYS].select(
        "accommodation_id", "start_date", "end_date"
    )
    combined_df = (
        dfs_by_table[_STAYS]
        .unionByName(dfs_by_table[_RESERVATIONS], allowMissingColumns=True)
        .unionByName(
            _count_lines_per_stay(dfs_by_table[_LINES], stay_dates_df),
            allowMissingColumns=True,
        )
        .fillna(1, "rows")
    )
    return combined_df.groupBy("table_name", "archive_year").agg(
        F.sum("rows").alias("row_count"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
    )


def get_archive_table(archive: Store, name: str) -> StoredTable:
    """Return a table's archive, partitioned by `archive_year`. `read([2019])` scans only that year's partition."""
    year_partitioning = Partitioning(
        "year", "archive_year", col("archive_year"), min_bytes=0
    )
    return archive.table(
        name,
        f"{get_table_spec(name).schema}, archive_year int",
        partitioning=year_partitioning,
    )


def _move_to_archive(
    live_table: StoredTable,
    archive_table: StoredTable,
    with_year: Callable[[DataFrame], DataFrame],
) -> None:
    """Append rows with a non-null `archive_year` to the archive, then delete them from the live table.

    The archive batch is named after the live table version it was read from. If that batch already exists, a previous
    run failed between the two steps, so its rows are deleted from the live table first.
    """

    def get_batch_name() -> str:
        return f"from-{live_table.history()[-1].number}"

    while pending_path := archive_table.batch_path(get_batch_name()):
        live_table.rewrite(
            live_table.read().exceptAll(
                archive_table.scan([pending_path]).drop("archive_year")
            )
        )
    live_df = live_table.read()
    with_year_df = with_year(live_df)
    archive_table.append(with_year_df.dropna(subset="archive_year"), get_batch_name())
    live_table.rewrite(
        with_year_df.filter(isnull("archive_year")).select(live_df.columns)
    )


def _count_lines_per_stay(lines_df: DataFrame, stay_dates_df: DataFrame) -> DataFrame:
    """Count service lines per stay as `rows` and join the stay's dates."""
    line_counts_df = lines_df.groupBy(
        "table_name", "archive_year", "accommodation_id"
    ).agg(count("*").alias("rows"))
    return line_counts_df.join(stay_dates_df, "accommodation_id", "left")
