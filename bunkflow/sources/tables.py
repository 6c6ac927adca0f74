"""Uniform access to the operational tables across source types."""

import posixpath
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bunkflow.sources import folders
from bunkflow.sources.database import Database
from bunkflow.sources.erasure import PII_SPECS, nullify_pii
from bunkflow.sources.schemas import get_table_spec
from bunkflow.sources.store import Store


class Tables:
    """A snapshot of the operational tables. Each is opened lazily, and every later access sees the same files.

    `tables["rooms"]` returns a table with its source column names. The properties return the same tables with their id
    columns renamed to the shared join keys (`room_id`, `comfort_id`, ...), so that they can be joined by name.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            # If two threads open a table concurrently, setdefault gives both the first DataFrame stored.
            self._opened.setdefault(name, self._open_table(get_table_spec(name).name))
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a new `Tables` with the named tables overridden by the given DataFrames."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def without_erased(self, store: Store) -> "Tables":
        """Return these tables with registration card PII nullified for the clients erased from `store`."""
        if not store.erased_clients.exists():
            return self
        name = "client_registration_card"
        return self.replacing(
            **{
                name: nullify_pii(
                    self[name], PII_SPECS[name], store.erased_clients.read()
                )
            }
        )

    @property
    def hostels(self) -> DataFrame:
        return self._joinable("hostel")

    @property
    def comforts(self) -> DataFrame:
        return self._joinable("comfortt", type="comfort_type", price="comfort_price")

    @property
    def rooms(self) -> DataFrame:
        return self._joinable("rooms")

    @property
    def seats(self) -> DataFrame:
        return self._joinable("seat")

    @property
    def employees(self) -> DataFrame:
        return self._joinable("employee")

    @property
    def clients(self) -> DataFrame:
        return self._joinable("client_registration_card")

    @property
    def prices(self) -> DataFrame:
        return self._joinable("price", price="unit_price")

    @property
    def services(self) -> DataFrame:
        return self._joinable("service")

    @property
    def stays(self) -> DataFrame:
        return self["accommodation"]

    @property
    def reservations(self) -> DataFrame:
        return self["reservation"]

    @property
    def service_lines(self) -> DataFrame:
        return self["service_accommodation"]

    @property
    def requests(self) -> DataFrame:
        return self["api_request"]

    def _joinable(self, name: str, **renames: str) -> DataFrame:
        return self[name].withColumnsRenamed(
            {**get_table_spec(name).shared_names, **renames}
        )


Source = str | Database | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source, verify: bool = False) -> Tables:
    """Open the tables of a source with their declared schemas.

    A source is a folder with one `<table>.parquet` (a file or a folder of files) per table, the target of a job that
    stores operational tables, a `Database` or its JDBC URL, or a mapping of table names to DataFrames. With `verify`,
    the schema in the Parquet footers is validated first, and a missing column or type mismatch raises an error.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(lambda name: get_table_spec(name).conformed(source[name]))
    if isinstance(source, Database):
        return Tables(partial(source.read, spark))
    if str(source).startswith("jdbc:"):
        return open_tables(spark, Database(source))
    return Tables(partial(_read_from_folder, spark, source, verify=verify))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table from a source folder with its declared schema. New rows arrive as new files or as appends."""
    path = f"{folder}/{name}.parquet"
    reader = spark.readStream.schema(get_table_spec(name).schema)
    if not folders.exists(spark, path):
        version_folders = (
            posixpath.basename(write_path)
            for write_path in Store(spark, folder).operational(name).appended_paths()
        )
        path = f"{folder}/{name}/{{{','.join(version_folders)}}}"
        reader = reader.option("recursiveFileLookup", "true")
    elif folders.is_file(spark, path):
        # The file stream source accepts a folder or a glob pattern, but not a plain path to a single file.
        path = f"{folder}/{{{name}.parquet}}"
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _read_from_folder(
    spark: SparkSession, folder: str, name: str, verify: bool
) -> DataFrame:
    spec = get_table_spec(name)
    path = f"{folder}/{name}.parquet"
    if not folders.exists(spark, path):
        return Store(spark, folder).operational(name).read()
    if verify:
        spec.checked(spark.read.parquet(path))
    return spark.read.schema(spec.schema).parquet(path)
