"""Versioned tables with atomic writes.

A table is a folder, and each write is an ordinary Spark write into a new numbered subfolder:

    rooms/v000001-full/                   initial load or full refresh
    rooms/v000002-append/                 appended rows
    rooms/v000003-rewrite.ids_of_32/      all rows after a change, here written with `partitionBy("ids_of_32")`
    rooms/v000004-overwrite.ids_of_32/    all rows of the partitions listed in its `_PARTITIONS` file

A write is committed once Spark creates its `_SUCCESS` marker. Nothing is modified in place or deleted, so a failed job
leaves the previous version intact, and readers are isolated from writers. Concurrent writers are not supported.
"""

import logging
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from copy import copy
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from bunkflow.operators.skew import input_bytes
from bunkflow.sources import folders
from bunkflow.sources.erasure import PII_SPECS, PiiSpec, nullify_pii
from bunkflow.sources.partitions import (
    Partitioning,
    partition_by_id_range,
    partition_by_period,
)
from bunkflow.sources.schemas import get_table_spec

logger = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}

_WRITE_KINDS = ("full", "append", "rewrite", "overwrite")
_WRITE_NAME_PATTERN = re.compile(
    r"v(?P<number>\d+)-(?P<kind>[a-z]+)(\.(?P<layout>[\w.]+))?(-(?P<batch>[\w.-]+))?"
)

# Partition values to select, or None for the whole table.
Partitions = Collection[int] | None


class TableWrite(NamedTuple):
    """One version subfolder of a table. `layout` is the name of its partition column, if any."""

    number: int
    kind: str
    layout: str | None
    batch: str | None
    path: str


class StoredTable:
    """A versioned table in a `Store`. If no schema is declared, it is inferred from the files or the first write.

    `redact` is applied to all rows before they are written. Writes with a `batch` name are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        partitioning: Partitioning | None = None,
        redact: Callable[[DataFrame], DataFrame] | None = None,
    ):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"unknown format {file_format!r}; expected one of {', '.join(FORMAT_OPTIONS)}"
            )
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.file_format = file_format
        self.partitioning = partitioning
        self._redact = redact
        self._last_number = math.inf

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        grouped_paths = defaultdict(list)
        for write, overwritten in self._current():
            grouped_paths[write.layout, overwritten].append(write.path)
        if not grouped_paths:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        return reduce(
            DataFrame.union,
            (
                self._filtered(paths, *key, partitions)
                for key, paths in grouped_paths.items()
            ),
        )

    def read_or_empty(self, partitions: Partitions = None) -> DataFrame:
        """Read the table, or return an empty DataFrame with the declared schema if it does not exist yet."""
        return self.read(partitions) if self.exists() else self.scan([])

    def scan(self, paths: list[str]) -> DataFrame:
        """Read all rows from the given folders or files of the table."""
        if not paths:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
            return self.spark.createDataFrame([], self._fields()).limit(0)
        return (
            self._reader().schema(self._fields()).load(paths, recursiveFileLookup=True)
        )

    def as_of(self, write: TableWrite) -> "StoredTable":
        """Return a view of the table as of the given write, for time travel reads."""
        snapshot = copy(self)
        snapshot._last_number = write.number
        return snapshot

    def is_partitioned(self) -> bool:
        """Return whether all current rows were written with the table's partitioning."""
        layouts = (write.layout for write, _ in self._current())
        return self.partitioning is not None and set(layouts) == {
            self.partitioning.name
        }

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct partition values of `df`, or None if the table is not partitioned."""
        if not self.is_partitioned():
            return None
        return [
            value
            for (value,) in df.select(self.partitioning.value).distinct().collect()
        ]

    def history(self) -> list[TableWrite]:
        """Return all committed writes, including superseded ones, oldest first."""
        return list(self._newest_first())[::-1]

    def lineage(self) -> list[TableWrite]:
        """Return the committed writes from the latest full refresh onward."""
        history = self.history()
        return history[
            max(
                (index for index, write in enumerate(history) if write.kind == "full"),
                default=0,
            ) :
        ]

    def unfinished_paths(self) -> list[str]:
        return [
            write.path for write in self._writes() if not self._finished(write.path)
        ]

    def batch_path(self, batch: str | None) -> str | None:
        """Return the path of the committed write with this batch name, if any."""
        batch_paths = (
            write.path for write in self._writes() if batch and write.batch == batch
        )
        return next(filter(self._finished, batch_paths), None)

    def current_paths(self) -> list[str]:
        """Return the folders in the current snapshot. Any other subfolder is superseded or uncommitted."""
        return [write.path for write, _ in self._current()]

    def appended_paths(self) -> list[str]:
        """Return `current_paths` for use as a streaming source. The table must be append-only."""
        history = self.history()
        if not history:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        if any(write.kind != "append" for write in history[1:]):
            raise ValueError(
                f"{self.folder} has been replaced or changed, so it cannot be read as a stream"
            )
        return [write.path for write in history]

    def exists(self) -> bool:
        return any(self._newest_first())

    def has_rows(self) -> bool:
        return self.exists() and not self.read().isEmpty()

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Fully refresh the table from `df` and return the written rows."""
        return self._write(df, "full", batch, self._is_large(df))

    def create_if_missing(self, df: DataFrame) -> DataFrame:
        """Create the table from `df` if it does not exist, and return its contents."""
        return self.read() if self.exists() else self.replace(df)

    def load_if_empty(self, build_df: Callable[[], DataFrame]) -> bool:
        """Load the table from `build_df()` if it is missing or empty, and return whether it was loaded."""
        if self.has_rows():
            return False
        self.replace(build_df())
        return True

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self._write(
            df,
            "append",
            batch,
            self.is_partitioned() if self.exists() else self._is_large(df),
        )

    def rewrite(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Rewrite the whole table with `df`, an updated version of its contents, and return the written rows."""
        return self._write(
            df, "rewrite", batch, self.is_partitioned() or self._is_large(df)
        )

    def overwrite(
        self, df: DataFrame, partitions: Partitions, batch: str | None = None
    ) -> None:
        """Overwrite the given partitions with `df`. Every row must belong to one of them."""
        kind = "rewrite" if partitions is None else "overwrite"
        self._write(df, kind, batch, self.partitioning is not None, partitions)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch: str | None,
        partitioned: bool,
        overwritten: Partitions = None,
    ) -> DataFrame:
        suffix = (
            kind
            + (f".{self.partitioning.name}" if partitioned else "")
            + (f"-{batch}" if batch else "")
        )
        if not _WRITE_NAME_PATTERN.fullmatch(f"v0-{suffix}"):
            raise ValueError(
                f"{suffix!r} cannot name a folder; use only letters, digits, '_', '.' and '-'"
            )
        self.schema = self.schema or df.schema
        if path := batch and self.batch_path(batch):
            return self.scan([path])

        path = f"{self.folder}/v{max((write.number for write in self._writes()), default=0) + 1:06d}-{suffix}"
        if overwritten is not None:
            folders.write_text(
                self.spark, f"{path}/_PARTITIONS", " ".join(map(str, overwritten))
            )
        df = df if self._redact is None else self._redact(df)
        writer = df.write
        if partitioned:
            partition_col, source_col, partition_expr, _, rebalance_threshold = (
                self.partitioning
            )
            partitioned_df = df.withColumn(partition_col, partition_expr)
            if input_bytes(df) < rebalance_threshold:
                partitioned_df = partitioned_df.hint("rebalance", partition_col)
            writer = partitioned_df.sortWithinPartitions(
                partition_col, source_col
            ).write.partitionBy(partition_col)
        options = {
            **FORMAT_OPTIONS[self.file_format],
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        if partitioned and self.file_format == "json":
            # Compress because only large tables are partitioned, and JSON repeats every field name in every row.
            options["compression"] = "gzip"
        writer.options(**options).save(path, self.file_format, "append")
        if (
            partitioned
            and overwritten is None
            and "=" not in "".join(folders.list_child_names(self.spark, path))
        ):
            # An empty partitioned write creates no data files, so add an empty one for schema inference.
            self.scan([]).write.save(path, self.file_format, "append")
        logger.info("wrote %s", path)
        return self.scan([path])

    def _is_large(self, df: DataFrame) -> bool:
        return (
            self.partitioning is not None
            and input_bytes(df) >= self.partitioning.min_bytes
        )

    def _filtered(
        self,
        paths: list[str],
        layout: str | None,
        overwritten: frozenset,
        partitions: Partitions,
    ) -> DataFrame:
        """Read the requested partitions from writes that share a layout. The filters enable partition pruning."""
        if layout is None:
            df = self.scan(paths)
        else:
            reader = self._reader().schema(
                StructType(list(self._fields())).add(layout, "long")
            )
            df = reader.load(paths, ignoreInvalidPartitionPaths=True).filter(
                ~col(layout).isin(*overwritten)
            )
        if partitions is not None:
            partition_expr = (
                col(layout)
                if layout == self.partitioning.name
                else self.partitioning.value
            )
            df = df.filter(partition_expr.isin(*partitions))
        return df.drop(layout) if layout else df

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )

    def _fields(self) -> StructType:
        if self.schema is None:
            self.schema = (
                self._reader()
                .load(self.current_paths(), recursiveFileLookup=True)
                .schema
            )
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _current(self) -> list[tuple[TableWrite, frozenset]]:
        """Return the writes in the current snapshot, each paired with the partitions overwritten by later writes."""
        active_writes, overwritten = [], frozenset()
        for write in self._newest_first():
            if write.kind != "overwrite":
                active_writes.append((write, overwritten))
            elif (
                active_partitions := set(
                    map(
                        int,
                        folders.read_text(
                            self.spark, f"{write.path}/_PARTITIONS"
                        ).split(),
                    )
                )
                - overwritten
            ):
                active_writes.append((write, overwritten))
                overwritten |= active_partitions
            if write.kind in ("full", "rewrite"):
                break
        return active_writes[::-1]

    def _newest_first(self) -> Iterator[TableWrite]:
        writes = (
            write
            for write in reversed(self._writes())
            if write.number <= self._last_number
        )
        return (write for write in writes if self._finished(write.path))

    def _writes(self) -> list[TableWrite]:
        writes = []
        for match in filter(
            None,
            map(
                _WRITE_NAME_PATTERN.fullmatch,
                folders.list_child_names(self.spark, self.folder),
            ),
        ):
            path = f"{self.folder}/{match.string}"
            if match["kind"] not in _WRITE_KINDS:
                raise ValueError(
                    f"{path} is a kind of write that this version of the library cannot read"
                )
            writes.append(
                TableWrite(
                    int(match["number"]),
                    match["kind"],
                    match["layout"],
                    match["batch"],
                    path,
                )
            )
        return sorted(writes, key=lambda write: write.number)

    def _finished(self, path: str) -> bool:
        return folders.exists(self.spark, f"{path}/_SUCCESS")


class Store:
    """A folder of stored tables. Defaults to a scratch folder that lasts until the application ends.

    The PII of clients in `erased_clients` is nullified on every write, so that no job can reintroduce it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folders.new_scratch_folder(spark)
            if folder is None
            else str(folder).rstrip("/")
        )
        self.erased_clients = self.table("erased_clients", "id bigint")

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        partitioning: Partitioning | None = None,
    ) -> StoredTable:
        redact = (
            partial(self._without_erased, PII_SPECS[name])
            if name in PII_SPECS
            else None
        )
        return StoredTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            file_format,
            partitioning,
            redact,
        )

    def operational(self, name: str) -> StoredTable:
        """Return the stored copy of an operational table. Stays and reservations are partitioned by start date."""
        spec = get_table_spec(name)
        is_date_partitioned = spec.editable == "start_date"
        partitioning = (
            partition_by_period(self.spark, "start_date")
            if is_date_partitioned
            else partition_by_id_range(self.spark, spec.key[-1])
        )
        return self.table(name, spec.schema, partitioning=partitioning)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table `name` with `df` and return the written rows."""
        return self.table(name).replace(df)

    def export(self, name: str, df: DataFrame) -> str:
        """Export `df` as a plain JSON Lines folder for readers without versioning support, and return its path.

        The data is staged and renamed into place once complete. Any previous export is archived under `_exports`.
        """
        export_path = f"{self.folder}/{name}"
        staging_path = f"{self.folder}/_exports/{name}-{uuid.uuid4().hex}"
        df.write.options(**FORMAT_OPTIONS["json"]).json(staging_path)
        if folders.exists(self.spark, export_path):
            folders.rename(self.spark, export_path, f"{staging_path}-superseded")
        folders.rename(self.spark, staging_path, export_path)
        logger.info("wrote %s", export_path)
        return export_path

    def refuse_as_source(self, source: object) -> None:
        """Raise `ValueError` if `source` is this store's folder. Used by jobs that must not modify their source."""
        if isinstance(source, str) and source.rstrip("/") == self.folder:
            raise ValueError("the target must differ from the source")

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Publish and log a single row of metrics."""
        stored_df = self.publish(name, metrics_df)
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %s", name, stored_df.first().asDict())

    def _without_erased(self, pii_spec: PiiSpec, df: DataFrame) -> DataFrame:
        return (
            nullify_pii(df, pii_spec, self.erased_clients.read())
            if self.erased_clients.exists()
            else df
        )
