"""Split the chain's tables into one self-contained dataset per hostel, for export or independent processing."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, zeroifnull

from bunkflow.operators.joins import join_parent
from bunkflow.operators.parallel import parallel_map
from bunkflow.operators.summaries import single_row_df
from bunkflow.sources.folders import materialize
from bunkflow.sources.partitions import partition_by_id_range
from bunkflow.sources.schemas import FOREIGN_KEYS, OPERATIONAL_SPECS
from bunkflow.sources.store import Store, StoredTable
from bunkflow.sources.tables import Source, Tables, open_tables

_SET_ID_COLUMN = "set_id"

# Maps each table to the parent that owns its rows, up to the hostel. Unlisted tables are only referenced, not owned.
_OWNER_BY_TABLE = {
    "rooms": "hostel",
    "service": "hostel",
    "seat": "rooms",
    "accommodation": "rooms",
    "reservation": "seat",
    "service_accommodation": "accommodation",
}
_OWNER_FOREIGN_KEYS = {
    fk.table: fk for fk in FOREIGN_KEYS if _OWNER_BY_TABLE.get(fk.table) == fk.parent
}
# Foreign keys that can point outside a dataset. A service may belong to another hostel, whose row is then included too.
_OUTBOUND_FOREIGN_KEYS = [
    fk
    for fk in FOREIGN_KEYS
    if fk not in _OWNER_FOREIGN_KEYS.values() or fk.table == "service"
]


def split_by_hostel(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a dataset of all eleven tables for each hostel, plus one for unassigned rows. No rows are dropped.

    A dataset contains the hostel's rooms, beds, services, stays, reservations and service lines. It also contains one
    copy of every row they reference, directly or transitively: clients, employees, comfort classes, prices, and other
    hostels' services along with those hostels' rows. Referenced rows do not pull in their child rows, and values are
    unchanged. Read a dataset with `read_hostel_tables`. Every run rebuilds from the source, so reruns are idempotent.

    Returns the row count per dataset (`hostel_id`, null for unassigned rows) and table. `shared_rows` counts the rows
    that also appear in another dataset.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    owned_dfs = {"hostel": tables["hostel"].withColumn(_SET_ID_COLUMN, col("id"))}

    def assign_owned_rows(name: str) -> None:
        _, join_key, owner = _OWNER_FOREIGN_KEYS[name]
        set_ids = owned_dfs[owner].select(
            col(OPERATIONAL_SPECS[owner].key[0]).alias(join_key), _SET_ID_COLUMN
        )
        df = join_parent(tables[name], set_ids, join_key, "left").select(
            *OPERATIONAL_SPECS[name].columns, _SET_ID_COLUMN
        )
        owned_dfs[name] = (
            materialize(df)
            if _get_referencing_keys(name)
            else _get_split_table(store, name).replace(df)
        )

    def replicate_referenced_rows(name: str) -> None:
        references = [
            _get_split_table(store, fk.table).read().select(fk.column, _SET_ID_COLUMN)
            for fk in _get_referencing_keys(name)
        ]
        references += (
            [owned_dfs[name].select("id", _SET_ID_COLUMN)] if name in owned_dfs else []
        )
        assignments = materialize(
            reduce(DataFrame.union, references)
            .toDF("id", _SET_ID_COLUMN)
            .dropna()
            .distinct()
        )
        unassigned_df = tables[name].join(
            assignments.select("id").distinct(), "id", "left_anti"
        )
        df = join_parent(assignments, tables[name], "id").unionByName(
            unassigned_df, allowMissingColumns=True
        )
        _get_split_table(store, name).replace(
            df.select(*OPERATIONAL_SPECS[name].columns, _SET_ID_COLUMN)
        )

    parallel_map(
        spark,
        _OWNER_BY_TABLE,
        assign_owned_rows,
        after=lambda name: [_OWNER_BY_TABLE[name]],
    )
    referenced_tables = filter(_get_referencing_keys, OPERATIONAL_SPECS)
    parallel_map(
        spark,
        referenced_tables,
        replicate_referenced_rows,
        after=lambda name: [fk.table for fk in _get_referencing_keys(name)],
    )
    return _compute_split_stats(store)


def read_hostel_tables(
    spark: SparkSession, folder: str, hostel_id: int | None
) -> Tables:
    """Read a dataset written by `split_by_hostel` as a source for any job. `hostel_id=None` reads unassigned rows."""
    store = Store(spark, folder)
    set_id = lit(hostel_id).cast("bigint")

    def read_table(name: str) -> DataFrame:
        split_table = _get_split_table(store, name)
        df = split_table.read(
            split_table.partitions_of(
                single_row_df(spark).select(set_id.alias(_SET_ID_COLUMN))
            )
        )
        return df.filter(col(_SET_ID_COLUMN).eqNullSafe(set_id)).drop(_SET_ID_COLUMN)

    return Tables(read_table)


def _get_referencing_keys(name: str) -> list:
    return [fk for fk in _OUTBOUND_FOREIGN_KEYS if fk.parent == name]


def _get_split_table(store: Store, name: str) -> StoredTable:
    """Return the table for all datasets, range-partitioned into sorted files to avoid millions of hostel folders."""
    schema = f"{OPERATIONAL_SPECS[name].schema}, {_SET_ID_COLUMN} bigint"
    return store.table(
        f"{name}_by_hostel",
        schema,
        partitioning=partition_by_id_range(store.spark, _SET_ID_COLUMN)._replace(
            min_bytes=0
        ),
    )


def _compute_split_stats(store: Store) -> DataFrame:
    def build_row_counters(name: str) -> DataFrame:
        df = _get_split_table(store, name).read()
        is_shared = lit(False)
        if _get_referencing_keys(name):
            df = join_parent(df, df.groupBy("id").count(), "id")
            is_shared = col("count") > 1
        counters = lit(1).alias("row_count"), is_shared.cast("int").alias("shared_rows")
        return df.select(_SET_ID_COLUMN, lit(name).alias("table_name"), *counters)

    set_ids = (
        _get_split_table(store, "hostel")
        .read()
        .select(_SET_ID_COLUMN)
        .union(single_row_df(store.spark).select(lit(None)))
    )
    dfs = [
        set_ids.withColumn("table_name", explode(lit(list(OPERATIONAL_SPECS)))),
        *map(build_row_counters, OPERATIONAL_SPECS),
    ]
    combined_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    totals = (
        zeroifnull(F.sum(column)).alias(column)
        for column in ("row_count", "shared_rows")
    )
    return combined_df.groupBy(
        col(_SET_ID_COLUMN).alias("hostel_id"), "table_name"
    ).agg(*totals)
