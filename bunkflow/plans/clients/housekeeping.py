"""Deduplicate client registration cards and erase PII from the cards, warehouse and documents."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    md5,
    min_by,
    when,
    zeroifnull,
)

from bunkflow.defaults import NOW
from bunkflow.operators.joins import CATALOGUE_BYTES, join_small_table
from bunkflow.operators.parallel import parallel_map, run_in_parallel
from bunkflow.operators.skew import stored_bytes
from bunkflow.operators.summaries import create_literal_df
from bunkflow.plans.analytics.guests import duplicate_client_cards
from bunkflow.plans.documents.migration import built_if_missing, collection
from bunkflow.plans.requests.parsing import filter_requests
from bunkflow.plans.warehouse.loading import load_tables
from bunkflow.plans.warehouse.model import Warehouse
from bunkflow.sources import folders
from bunkflow.sources.erasure import (
    PII_SPECS,
    PiiSpec,
    nullify_pii,
    flag_erased_clients,
)
from bunkflow.sources.folders import materialize
from bunkflow.sources.store import FORMAT_OPTIONS, Store, StoredTable
from bunkflow.sources.tables import Source, open_tables

_CLIENT_TABLE = "client_registration_card"
_DETAIL_COLUMNS = ("full_name", "phone", "gender", "employee_id")
_COUNT_COLUMN_BY_TABLE = {
    "accommodation": "stay_count",
    "reservation": "reservation_count",
}

_REDACTION_BATCH_SIZE = 10_000

logger = logging.getLogger(__name__)


def merge_duplicate_clients(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge each `duplicate_client_cards` cluster into its lowest-ID card and remap its stays and reservations.

    Each attribute of the surviving card comes from the lowest-ID card with a non-null value. No stay or reservation is
    dropped. Writes the three tables and `client_id_map`, which maps every `old_id` to its `surviving_id`. Every run
    starts from the source, so the job is idempotent. Clients erased from the target are excluded from matching, so
    neither their attributes nor their stays are merged into another card.

    Returns each surviving card with its card, stay and reservation counts, and the remapped row count in `rows_moved`.
    """
    store = Store(spark, target)
    store.refuse_as_source(source)
    tables = open_tables(spark, source).without_erased(store)
    clusters = duplicate_client_cards(spark, tables)
    id_pairs = clusters.select(
        col("client_id").alias("old_id"), col("cluster_id").alias("surviving_id")
    )
    id_map = store.publish("client_id_map", id_pairs)
    changed_ids = materialize(
        id_map.filter(col("old_id") != col("surviving_id")).toDF(
            "client_id", "surviving_id"
        )
    )

    def with_surviving_id(df: DataFrame) -> DataFrame:
        joined = join_small_table(df, changed_ids, "client_id", "left")
        return joined.withColumn("id", coalesce("surviving_id", "client_id"))

    def write_merged_table(name: str) -> DataFrame:
        if name == _CLIENT_TABLE:
            first_non_null_values = (
                min_by(column, when(isnotnull(column), col("client_id")))
                for column in _DETAIL_COLUMNS
            )
            df = (
                with_surviving_id(tables.clients)
                .groupBy("id")
                .agg(*first_non_null_values)
                .toDF("id", *_DETAIL_COLUMNS)
            )
        else:
            df = with_surviving_id(tables[name]).withColumn("client_id", col("id"))
        return store.operational(name).replace(df.select(tables[name].columns))

    merged_tables = parallel_map(
        spark, [_CLIENT_TABLE, *_COUNT_COLUMN_BY_TABLE], write_merged_table
    )
    client_references = reduce(
        DataFrame.unionByName,
        (tables[name].select("client_id") for name in _COUNT_COLUMN_BY_TABLE),
    )
    reference_counts = client_references.groupBy("client_id").count()
    client_id = col("client_id").alias("id")
    surviving_id = col("surviving_id").alias("id")
    count_dfs = [
        id_map.select(surviving_id, lit(1).alias("card_count")),
        *(
            merged_tables[name].select(client_id, lit(1).alias(count_column))
            for name, count_column in _COUNT_COLUMN_BY_TABLE.items()
        ),
        reference_counts.join(changed_ids, "client_id").select(
            surviving_id, col("count").alias("rows_moved")
        ),
    ]
    counts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
    totals = counts.groupBy("id").agg(
        *(zeroifnull(F.sum(column)).alias(column) for column in counts.columns[1:])
    )
    return merged_tables[_CLIENT_TABLE].join(totals, "id")


def erase_clients(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    ids: DataFrame | Sequence[int] | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Set the given clients' name, phone and gender to null throughout the target. This cannot be undone.

    Covers the stored cards, the client dimension, and the client and reservation documents, building any missing table
    first. `ids` defaults to the clients in the logged DELETE requests. All rows, IDs and keys are preserved, so facts
    still join to their client. The source is not modified.

    The IDs are recorded in `erased_clients`, and their PII is omitted from all later writes and exports in the target.
    Each table is updated atomically. The PII is then also redacted from the files of its previous versions, the JSON
    copies of the collections, and the stored requests. Earlier exports and other targets are not affected. Erasure is
    idempotent, and a rerun completes an interrupted run.

    Returns one row per table (`place`) and client, with the row count, an `erased` flag, and the three PII values as
    currently stored.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    store = warehouse.store
    store.refuse_as_source(source)
    if ids is None:
        ids = filter_requests(tables.requests, "DELETE", _CLIENT_TABLE).select(
            "client_id"
        )
    elif not isinstance(ids, DataFrame):
        ids = create_literal_df(spark, zip(ids), id="bigint")
    requested_ids, *_ = run_in_parallel(
        spark,
        lambda: folders.materialize(
            ids.toDF("id").select(col("id").cast("bigint")).dropna().distinct()
        ),
        lambda: store.operational(_CLIENT_TABLE).create_if_missing(
            tables[_CLIENT_TABLE]
        ),
        lambda: load_tables(warehouse, tables, now, ["dim_client"]),
        lambda: built_if_missing(store, "client", tables, now),
        lambda: built_if_missing(store, "reservation", tables, now),
    )
    erased_ids = store.erased_clients.replace(
        requested_ids.union(store.erased_clients.read_or_empty()).distinct()
    )
    declared_tables = _get_declared_tables(warehouse)
    report_labels = {
        _CLIENT_TABLE: _CLIENT_TABLE,
        "dim_client": "dim_client",
        "client_documents_parquet": "doc_client",
        "reservation_documents_parquet": "doc_reservation",
    }

    def redact_table(name: str) -> None:
        table = declared_tables.get(name) or store.table(name)
        version_paths = [write.path for write in table.history()]
        if name in report_labels:
            table.rewrite(table.read())
        if version_paths:
            _redact_files(table, PII_SPECS[name], erased_ids, version_paths)

    def build_report(name: str) -> DataFrame:
        pii_spec = PII_SPECS[name]
        pii_values = (
            F.max(field).alias(field.split(".")[-1]) for field in pii_spec.fields
        )
        per_client = flag_erased_clients(
            declared_tables[name].read(), pii_spec, requested_ids
        ).groupBy(
            lit(report_labels[name]).alias("place"),
            col(pii_spec.id_column).alias("client_id"),
        )
        return per_client.agg(
            count("*").alias("row_count"), F.max("_listed").alias("erased"), *pii_values
        )

    parallel_map(spark, PII_SPECS, redact_table)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(build_report, report_labels),
    )


def _get_declared_tables(warehouse: Warehouse) -> dict[str, StoredTable]:
    """Return the PII tables that have a declared schema, format or partitioning, keyed by their name in the store."""
    store = warehouse.store
    document_tables = (
        collection(store, name, file_format)
        for name in ("client", "reservation")
        for file_format in FORMAT_OPTIONS
    )
    tables = (
        store.operational(_CLIENT_TABLE),
        warehouse.table("dim_client"),
        *document_tables,
    )
    return {table.folder.rpartition("/")[2]: table for table in tables}


def _redact_files(
    table: StoredTable,
    pii_spec: PiiSpec,
    erased_ids: DataFrame,
    version_paths: list[str],
) -> None:
    """Redact only the files in the given versions that contain erased clients' PII, preserving file names and rows."""
    spark = table.spark
    file_column = col("_metadata.file_path").alias("_file")
    for path in table.unfinished_paths():
        logger.warning(
            "%s is what is left of a failed write; it cannot be read, and may hold personal data",
            path,
        )
    rows_with_pii = (
        table.scan(version_paths)
        .filter(coalesce(*pii_spec.fields).isNotNull())
        .select(pii_spec.id_column, file_column)
    )
    affected_files = (
        flag_erased_clients(rows_with_pii, pii_spec, erased_ids)
        .filter(col("_listed"))
        .select("_file", md5("_file").alias("draft"))
    )
    remaining_files = materialize(affected_files.distinct()).toLocalIterator()
    while files := {
        unquote(uri): staging_name
        for uri, staging_name in islice(remaining_files, _REDACTION_BATCH_SIZE)
    }:
        # Most files are read by a single task. Only files split across tasks need a shuffle to regroup their rows.
        staged_parts = _write_redacted_copies(
            table,
            pii_spec,
            erased_ids,
            files,
            gathered=stored_bytes(erased_ids) > CATALOGUE_BYTES,
        )
        if split_files := {
            path: files[path] for path, parts in staged_parts.items() if len(parts) > 1
        }:
            staged_parts |= _write_redacted_copies(
                table, pii_spec, erased_ids, split_files, gathered=True
            )
        for path, (staged_path,) in staged_parts.items():
            folders.replace_file(spark, path, staged_path)


def _write_redacted_copies(
    table: StoredTable,
    pii_spec: PiiSpec,
    erased_ids: DataFrame,
    files: dict[str, str],
    gathered: bool,
) -> dict[str, list[str]]:
    """Stage a redacted copy of each file and return the part files of each copy, keyed by original path.

    `files` maps each path to its staging name. If `gathered` is true, rows are repartitioned by source file first.
    """
    spark = table.spark
    partition_column = md5(col("_metadata.file_path")).alias("draft")
    staging_folder = f"{folders.new_scratch_folder(spark, inside=table.folder)}/drafts"
    redacted = nullify_pii(
        table.scan(list(files)).select("*", partition_column), pii_spec, erased_ids
    )
    writer = (
        (redacted.repartition("draft") if gathered else redacted)
        .write.partitionBy("draft")
        .option("maxRecordsPerFile", 0)
    )
    writer.options(**FORMAT_OPTIONS[table.file_format]).save(
        staging_folder, table.file_format
    )

    def list_part_files(folder: str) -> list[str]:
        return [
            f"{folder}/{file_name}"
            for file_name in folders.list_child_names(spark, folder)
            if file_name.startswith("part-")
        ]

    return {
        path: list_part_files(f"{staging_folder}/draft={staging_name}")
        for path, staging_name in files.items()
    }
