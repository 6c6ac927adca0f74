"""Fetch, update, shift and delete rows by caller-supplied keys, without using the request log.

Corrections are applied to a stored copy of the table, which is initialized from the source and persists across runs.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, date_add, date_sub, lit

from bunkflow.operators.joins import join_small_table
from bunkflow.operators.parallel import parallel_map
from bunkflow.operators.summaries import create_literal_df
from bunkflow.operators.upserts import read_matching_rows, upsert
from bunkflow.plans.requests.parsing import shifts_start_date
from bunkflow.sources.folders import materialize, materialize_with_metrics
from bunkflow.sources.schemas import SchemaError, TableSpec, get_mutable_spec
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, Tables, open_tables

Keys = DataFrame | str | Sequence[int | tuple[int, ...]]


class Correction(NamedTuple):
    """An `action` to apply to the rows of `table` that match any of `keys`.

    Every mutable table supports `fetch` and `delete`. `shift` moves the start date of stays and reservations one day
    earlier, and `update` sets the editable column of the other tables that have one.

    `keys` are ids or pairs of ids, or a DataFrame or Parquet path with the table's key columns. An update takes its new
    values from the editable column in that DataFrame, falling back to `value` if the column is absent.
    """

    action: str
    table: str
    keys: Keys
    value: str | int | None = None


def apply_corrections(
    spark: SparkSession,
    source: Source,
    corrections: Sequence[Correction],
    target: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Apply corrections by key, write the changed tables, and return a report of all matched rows.

    Keys are deduplicated, so a correction affects each matching row once. Null and unknown keys match nothing, and
    changes do not cascade. Corrections to the same table are applied in order, each atomically, and nothing is written
    unless all pass validation. Pass a `batch` name to make reruns idempotent.

    The report contains `action`, `table_name`, the key as `first_id` and `second_id`, and the editable column cast to
    string as `old_value` and `new_value`. `new_value` is read back from the table and is null after a delete.
    """
    if not corrections:
        raise ValueError("there must be at least one correction")
    tables = open_tables(spark, source)
    store = Store(spark, target)
    store.refuse_as_source(source)
    steps = range(len(corrections))
    keys = parallel_map(
        spark, steps, lambda step: _get_validated_keys(spark, corrections[step])
    )

    def apply_step(step: int) -> DataFrame:
        return _apply_correction(
            store,
            tables,
            corrections[step]._replace(keys=keys[step]),
            batch and f"{batch}.{step}",
        )

    def get_dependencies(step: int) -> list[int]:
        return [
            earlier
            for earlier in range(step)
            if corrections[earlier].table == corrections[step].table
        ]

    reports = parallel_map(spark, steps, apply_step, after=get_dependencies)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports.values()
    )


def correct_rows(
    spark: SparkSession,
    source: Source,
    action: str,
    table: str,
    keys: Keys,
    value: str | None = None,
    target: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Fetch, update, shift or delete the rows of one table that match the given keys; see `apply_corrections`."""
    return apply_corrections(
        spark, source, [Correction(action, table, keys, value)], target, batch
    )


def _get_validated_keys(spark: SparkSession, correction: Correction) -> DataFrame:
    """Validate a correction and return its deduplicated keys, with `new_value` populated for updates."""
    action = correction.action
    spec = get_mutable_spec(correction.table)
    edit_action = "shift" if shifts_start_date(spec) else "update"
    if action not in ("fetch", "delete") and (
        action != edit_action or spec.editable is None
    ):
        raise SchemaError(f"{spec.name} does not allow the action {action!r}")
    keys = _keys_to_df(spark, correction.keys, spec)
    value = lit(None).cast("string")
    if action == "update":
        raw_value = (
            col(spec.editable)
            if spec.editable in keys.columns
            else lit(correction.value)
        )
        value = raw_value.cast(spec.columns[spec.editable])
    key_values = keys.select(
        *(col(column).cast("bigint") for column in spec.key),
        array(value).alias("value"),
    )
    grouped = key_values.dropna().groupBy(*spec.key)
    distinct_keys, metrics = materialize_with_metrics(
        grouped.agg(
            F.min("value")[0].alias("new_value"),
            (F.min("value") != F.max("value")).alias("is_ambiguous"),
        ),
        ambiguous=count_if("is_ambiguous"),
    )
    if metrics["ambiguous"]:
        raise SchemaError(
            f"{metrics['ambiguous']} keys of {spec.name} are given several different values"
        )
    return distinct_keys.drop("is_ambiguous")


def _keys_to_df(spark: SparkSession, keys: Keys, spec: TableSpec) -> DataFrame:
    if isinstance(keys, DataFrame | str):
        return spark.read.parquet(keys) if isinstance(keys, str) else keys
    key_rows = [
        [key] if key is None or isinstance(key, int) else list(key) for key in keys
    ]
    if any(len(key) != len(spec.key) for key in key_rows):
        raise SchemaError(f"a key of {spec.name} consists of {' and '.join(spec.key)}")
    return create_literal_df(spark, key_rows, **dict.fromkeys(spec.key, "bigint"))


def _apply_correction(
    store: Store, tables: Tables, correction: Correction, batch: str | None
) -> DataFrame:
    action = correction.action
    spec = get_mutable_spec(correction.table)
    keys = correction.keys
    stored_table = store.operational(spec.name)
    value = col(spec.editable) if spec.editable else lit(None)

    def build_report(df: DataFrame, old_value: Column, new_value: Column) -> DataFrame:
        return df.select(
            lit(action).alias("action"),
            lit(spec.name).alias("table_name"),
            col(spec.key[0]).alias("first_id"),
            (lit(None) if spec.has_id else col(spec.key[1]))
            .cast("bigint")
            .alias("second_id"),
            old_value.cast("string").alias("old_value"),
            new_value.cast("string").alias("new_value"),
        )

    lookup_keys = keys.select(*spec.key)
    if action == "fetch" and not stored_table.exists():
        return build_report(
            join_small_table(tables[spec.name], lookup_keys, spec.key, "left_semi"),
            value,
            value,
        )
    if action == "fetch":
        return build_report(read_matching_rows(stored_table, lookup_keys), value, value)
    stored_table.create_if_missing(tables[spec.name])
    matched_df = materialize(read_matching_rows(stored_table, lookup_keys))
    if action == "delete":
        upsert(stored_table, matched_df.limit(0), spec.key, matched_df, batch)
        return build_report(matched_df, value, lit(None))
    if action == "shift":
        upsert(
            stored_table,
            matched_df.withColumn(spec.editable, date_sub(value, 1)),
            spec.key,
            matched_df,
            batch,
        )
        return build_report(
            read_matching_rows(stored_table, lookup_keys), date_add(value, 1), value
        )
    updated_df = join_small_table(matched_df, keys, list(spec.key)).withColumn(
        spec.editable, col("new_value")
    )
    upsert(stored_table, updated_df.select(*spec.columns), spec.key, batch=batch)
    new_values = (
        read_matching_rows(stored_table, lookup_keys)
        .select(*spec.key, value.alias("new_value"))
        .distinct()
    )
    return build_report(
        join_small_table(matched_df, new_values, list(spec.key)),
        value,
        col("new_value"),
    )
