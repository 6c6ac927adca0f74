from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from bunkflow.operators.upserts import read_matching_rows, upsert
from bunkflow.plans.reports.front_desk import checkins_by_day
from bunkflow.sources import folders, partitions
from bunkflow.sources.database import Database
from bunkflow.sources.partitions import partition_by_id_range, partition_by_period
from bunkflow.sources.schemas import SchemaError
from bunkflow.sources.store import Store, StoredTable
from bunkflow.sources.tables import open_tables
from tests.comparing import to_multiset, to_tuples


@pytest.fixture
def table(spark, target):
    return Store(spark, target).table("things", "id bigint, label string")


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id bigint, label string"
    ).coalesce(1)


def test_replace_preserves_existing_reader_snapshot(table, things):
    table.replace(things((1, "old")))
    snapshot_df = table.read()
    table.replace(things((2, "new")))
    assert (to_tuples(snapshot_df), to_tuples(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )


@pytest.mark.parametrize(
    "write",
    [StoredTable.replace, StoredTable.append, lambda *args: upsert(*args, ["id"])],
)
@pytest.mark.parametrize("is_partitioned", [False, True])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, table, things, write, is_partitioned
):
    table.partitioning = (
        partition_by_id_range(spark, "id")._replace(min_bytes=0)
        if is_partitioned
        else None
    )
    table.replace(things((1, "old")))
    with pytest.raises(Exception, match="lost"):
        write(
            table,
            things((1, "new")).withColumn("label", raise_error("lost").cast("string")),
        )
    assert to_tuples(table.read()) == [(1, "old")]
    write(table, things((1, "unfinished")))
    Path(table.current_paths()[-1], "_SUCCESS").unlink()
    assert to_tuples(table.read()) == [(1, "old")]
    write(table, things((1, "new")))
    assert (1, "new") in to_tuples(table.read())


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_upserts_and_appends_apply_in_order(spark, table, things, is_partitioned):
    table.partitioning = partition_by_id_range(spark, "id") if is_partitioned else None
    table.replace(
        things((1, "a"), (2, "b"), (2, "b again"), (300, "c"), (None, "no id"))
    )
    upsert(
        table,
        things((2, "merged"), (None, "merged too")),
        ["id"],
        old=things((300, "c")),
    )
    table.append(things((300, "back"), (600, "d")))
    upsert(table, things((600, "last")), ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a"), (2, "merged"), (300, "back"), (600, "last"), (None, "merged too")]
    )


def test_partitioned_table_preserves_schema_when_all_rows_are_deleted(
    spark, table, target, things
):
    table.partitioning = partition_by_id_range(spark, "id")
    upsert(table, things(), ["id"], old=table.replace(things((1, "a"))))
    empty_df = Store(spark, target).table("things").read()
    assert (empty_df.columns, to_tuples(empty_df)) == (["id", "label"], [])
    table.append(things((2, "b")))
    assert to_tuples(read_matching_rows(table, things((2, "b")))) == [(2, "b")]


def test_named_batch_is_idempotent_even_after_overwrite(table, things):
    upsert(table, things((1, "first")), ["id"], batch="one")
    upsert(table, things((1, "second")), ["id"], batch="two")
    upsert(table, things((1, "first")), ["id"], batch="one")
    assert to_tuples(table.read()) == [(1, "second")]
    assert len(table.current_paths()) == 1


def test_upsert_overwrites_only_affected_date_partitions(spark, target, configure):
    def make_dated_df(*rows):
        return spark.createDataFrame(list(rows), "id bigint, day date").coalesce(1)

    configure({partitions.MONTHS_SETTING: "3"})
    table = Store(spark, target).table(
        "things", partitioning=partition_by_period(spark, "day")
    )
    upsert(
        table,
        make_dated_df((1, date(2001, 2, 3)), (2, date(2025, 4, 1)), (3, None)),
        ["id"],
    )
    for day_of_month in (30, 31):
        upsert(
            table,
            make_dated_df((2, date(2025, 3, day_of_month))),
            ["id"],
            old=read_matching_rows(table, make_dated_df((2, None)).select("id")),
        )
    stored_df = Store(spark, target).table("things").read()
    assert dict(to_tuples(stored_df)) == {
        1: date(2001, 2, 3),
        2: date(2025, 3, 31),
        3: None,
    }
    written_partitions = [
        sorted(partition_dir.name[12:] for partition_dir in Path(path).glob("period*"))
        for path in table.current_paths()
    ]
    assert written_partitions == [["0", "200101", "202504"], ["202501"], ["202501"]]


def test_small_batch_prunes_partitions_even_after_partition_count_changes(
    spark, target, things, configure, capsys
):
    configure({partitions.ID_PARTITIONS_SETTING: "32"})
    table = Store(spark, target).table(
        "things", partitioning=partition_by_id_range(spark, "id")
    )
    upsert(table, things(*((n, "old") for n in range(0, 9000, 30))), ["id"])
    upsert(table, things(*((n, "new") for n in range(0, 900, 60))), ["id"])
    pruned_df = table.read(table.partitions_of(things((60, None))))
    pruned_df.explain("formatted")
    partition_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert len(partition_filters) == 2 and all(
        " = 0)" in line for line in partition_filters
    )
    assert (60, "new") in to_tuples(pruned_df) and pruned_df.count() < 30

    configure({partitions.ID_PARTITIONS_SETTING: "5"})
    table = Store(spark, target).table(
        "things", partitioning=partition_by_id_range(spark, "id")
    )
    upsert(table, things((90, "newer")), ["id"])
    pruned_df = table.read(table.partitions_of(things((60, None), (90, None))))
    assert (
        {(60, "new"), (90, "newer")}
        <= set(to_tuples(pruned_df))
        < set(to_tuples(Store(spark, target).table("things").read()))
    )


def test_load_if_empty_skips_only_committed_non_empty_table(table, things):
    assert table.load_if_empty(things)
    assert table.load_if_empty(lambda: things((1, "unfinished")))
    Path(table.current_paths()[0], "_SUCCESS").unlink()
    assert table.load_if_empty(lambda: things((1, "kept")))
    assert not table.load_if_empty(lambda: things((1, "too late")))
    assert to_tuples(table.read()) == [(1, "kept")]


def test_missing_table_raises_file_not_found(spark, table, target):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(FileNotFoundError):
        checkins_by_day(spark, target)


def test_unknown_table_raises_schema_error(spark, sample):
    with pytest.raises(SchemaError, match="unknown table 'guests'"):
        open_tables(spark, sample)["guests"]


def test_dataframe_source_is_conformed_to_schema(spark):
    seats_df = spark.createDataFrame(
        [("extra", 2, 1)], "note string, room_id int, id int"
    )
    conformed_df = open_tables(spark, {"seat": seats_df})["seat"]
    assert (conformed_df.dtypes, to_tuples(conformed_df)) == (
        [("id", "bigint"), ("room_id", "bigint")],
        [(1, 2)],
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_database_read_accepts_uppercase_columns_and_narrower_types(spark, database):
    df = spark.range(200).select(
        col("id").cast("int").alias("ID"), lit(1).cast("smallint").alias("ROOM_ID")
    )
    database.append(df, "seat")
    assert to_multiset(database.read(spark, "seat")) == to_multiset(
        [(n, 1) for n in range(200)]
    )


def test_database_append_is_atomic_on_task_failure(spark, database):
    database.append(spark.range(3), "numbers")
    id_or_error = when(col("id") < 399, col("id")).otherwise(raise_error("lost"))
    failing_df = spark.range(0, 400, numPartitions=4).select(id_or_error.alias("id"))
    with pytest.raises(Exception, match="lost"):
        database.append(failing_df, "numbers")
    assert database.row_count(spark, "numbers") == 3
    user_tables_df = spark.read.jdbc(database.url, "SYS.SYSTABLES").filter(
        col("TABLETYPE") == "T"
    )
    assert to_tuples(user_tables_df.select("TABLENAME")) == [("NUMBERS",)]


def test_database_append_does_not_duplicate_rows_on_task_retry(
    spark, database, monkeypatch
):
    original_insert = Database._insert
    pending_duplicates = [spark.range(2)]

    def insert_with_simulated_retry(self, df, name, mode):
        original_insert(self, df, name, mode)
        if mode == "overwrite" and pending_duplicates:
            original_insert(self, pending_duplicates.pop(), name, "append")

    monkeypatch.setattr(Database, "_insert", insert_with_simulated_retry)
    database.append(spark.range(5), "numbers")
    assert not pending_duplicates and to_multiset(
        spark.read.jdbc(database.url, "numbers")
    ) == to_multiset(spark.range(5))
