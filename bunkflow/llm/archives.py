"""Read and write ZIP-packaged web archives (WACZ) without extracting them.

Reading has three stages, each returning a DataFrame that can be filtered before the next: `list_members` parses the
ZIP central directories, `read_index` converts the indexes to byte ranges, and `read_records` fetches those ranges.
This lets many tasks read a large archive in parallel, and fetching a single record takes only one small read.
`write_archives` builds archives from pages, deduplicating their payloads.

Tasks open files through `pyarrow.fs`, which supports local and mounted file systems, HDFS, S3, GCS and Azure.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bunkflow.defaults import NOW
from bunkflow.llm.archive_formats import (
    STORED,
    ArchiveError,
    ZipMember,
    Page,
    format_index_line,
    format_record,
    parse_index_line,
    parse_record,
    read_central_directory,
    read_lines,
    read_range,
)
from bunkflow.llm.texts import rebatch_by_text_size
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.skew import get_shuffle_partitions
from bunkflow.sources import folders

# Subfolder that lists the archives produced by a completed write.
MANIFEST = "manifest"

# Size of the archive split read by one task. Within a split, reads up to _MAX_GAP_BYTES apart are coalesced.
SPLIT_BYTES = 8 << 20
_MAX_GAP_BYTES = 64 << 10

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ROWS_PER_BATCH = 10_000

_LOCATION_FIELDS = {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_MEMBER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(ZipMember._fields, pa.int64()),
        "name": pa.string(),
    }
)
_INDEX_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(["member", "url", "timestamp", "mime", "digest"], pa.string())
)
_RECORD_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(
        ["record_type", "record_id", "refers_to_record", "url"], pa.string()
    )
    | {"http_status": pa.int32(), "fields": pa.map_(pa.string(), pa.string())}
    | {"payload": pa.binary(), "error": pa.string()}
)

# An archive's index is sorted in memory, so this limit bounds task memory.
RECORDS_PER_ARCHIVE = 200_000

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_PAGES_MEMBER = "pages/pages.jsonl"
_BATCH_BYTES = 4 << 20


def read_archives(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read all records from the web archives in a folder, resolving each revisit to its original payload."""
    records = resolve_revisits(read_records(read_index(find_archives(spark, source))))
    if target is None:
        return records
    records.write.parquet(target)
    return spark.read.parquet(target)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive `path` in the folder's manifest, falling back to a recursive `.wacz` and `.zip` search."""
    if folders.exists(spark, f"{folder}/{MANIFEST}"):
        return spark.read.parquet(f"{folder}/{MANIFEST}").select("path")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per ZIP member of each archive, with its location. Null and duplicate paths are skipped."""

    def read_member_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in _iter_column_values(batches, "path"):
            with _opened(path) as file:
                yield from _to_record_batches(
                    (
                        {"path": path, **member._asdict()}
                        for member in read_central_directory(file)
                    ),
                    _MEMBER_SCHEMA,
                )

    return _repartition_paths(archives).mapInArrow(
        read_member_batches, from_arrow_schema(_MEMBER_SCHEMA)
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per CDXJ index entry, with the `offset` and `length` of its record in the ZIP file.

    Null and duplicate paths are skipped. The job fails with the file's path if an archive has a corrupt central
    directory or no index, or if its WARC members are ZIP-compressed and therefore cannot be read by byte range.
    """

    def read_index_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in _iter_column_values(batches, "path"):
            with _opened(path) as file:
                yield from _to_record_batches(
                    (entry | {"path": path} for entry in _read_index_entries(file)),
                    _INDEX_SCHEMA,
                )

    return _repartition_paths(archives).mapInArrow(
        read_index_batches, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the record at each row's `path`, `offset` and `length`. Rows with a null in any of these are skipped.

    Returns those three columns, `record_type`, `record_id`, `refers_to_record`, `url`, `http_status`, all WARC `fields`
    keyed by lowercase name, and the `payload`, which is empty for revisits until `resolve_revisits` fills it in. A
    corrupt record does not affect the others: its row has an `error`, and its parsed columns are null. Empty input
    returns no records.
    """

    def read_record_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        locations = (location for batch in batches for location in batch.to_pylist())
        for (path, _), split_locations in groupby(
            locations, itemgetter("path", "split")
        ):
            with _opened(path) as file:
                yield from _to_record_batches(
                    (
                        row
                        for group in _group_nearby_locations(split_locations)
                        for row in _fetch_records(file, group)
                    ),
                    _RECORD_SCHEMA,
                )

    locations_df = (
        index.select(*_LOCATION_FIELDS)
        .dropna()
        .withColumn("split", floor(col("offset") / SPLIT_BYTES))
    )
    partitioned_df = locations_df.repartition(
        get_shuffle_partitions(index.sparkSession), "path", "split"
    )
    return partitioned_df.sortWithinPartitions("path", "offset").mapInArrow(
        read_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `inherited` columns from the record it references, or with nulls if that record is missing.

    All rows and columns are preserved. If several records share an id, the one with the greatest `inherited` values is
    used. The input is materialized first, so if you only need a payload digest, compute it beforehand and inherit that.
    """
    materialized_df = folders.materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = materialized_df.where(is_revisit).drop(*inherited)
    non_revisits = materialized_df.where(~is_revisit)
    referenced_ids = folders.materialize(
        revisits.select(col("refers_to_record").alias("record_id")).distinct()
    )
    originals_by_id = join_small_table(
        non_revisits, referenced_ids, "record_id"
    ).groupBy(col("record_id").alias("refers_to_record"))
    inherited_values = originals_by_id.agg(
        F.max(struct(*inherited)).alias("original")
    ).select("refers_to_record", "original.*")
    return non_revisits.unionByName(
        join_parent(revisits, inherited_values, "refers_to_record", "left")
    )


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and location for a Spark path, which is a URI without percent-encoding."""
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _read_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = list(read_central_directory(file))
    members_by_name = {
        name: member
        for member in members
        for name in (posixpath.basename(member.name), member.name)
    }
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise ArchiveError("the archive has no CDXJ index")
    for line in (line for index in indexes for line in read_lines(file, index)):
        if line.isspace() or line.startswith(b"!meta "):
            continue
        entry = parse_index_line(line)
        member, offset, length = (
            members_by_name.get(entry["filename"]),
            int(entry["offset"]),
            int(entry["length"]),
        )
        if member is None or member.method != STORED:
            raise ArchiveError(
                f"{entry['filename']} is missing, or is compressed and cannot be read in place"
            )
        if min(offset, length) < 0 or offset + length > member.size:
            raise ArchiveError(f"the index points outside {member.name}")
        yield entry | {
            "member": member.name,
            "offset": member.data_offset + offset,
            "length": length,
        }


def _group_nearby_locations(locations: Iterable[dict]) -> Iterator[list[dict]]:
    group = []
    for location in locations:
        if (
            group
            and location["offset"]
            > group[-1]["offset"] + group[-1]["length"] + _MAX_GAP_BYTES
        ):
            yield group
            group = []
        group.append(location)
    yield group


def _fetch_records(file: pa.NativeFile, locations: list[dict]) -> Iterator[dict]:
    start = locations[0]["offset"]
    data = read_range(
        file,
        start,
        max(location["offset"] + location["length"] for location in locations) - start,
    )
    for location in locations:
        offset = location["offset"] - start
        try:
            yield location | parse_record(data[offset : offset + location["length"]])
        except (ValueError, OSError, EOFError, zlib.error) as error:
            yield location | {"error": str(error)}


def _repartition_paths(archives: DataFrame) -> DataFrame:
    return (
        archives.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(archives.sparkSession), "path")
        .distinct()
    )


def _iter_column_values(batches: Iterable[pa.RecordBatch], column: str) -> Iterator:
    return (value for batch in batches for value in batch[column].to_pylist())


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


@contextmanager
def _opened(path: str) -> Iterator[pa.NativeFile]:
    file_system, location = resolve_path(path)
    with file_system.open_input_file(location) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, zlib.error) as error:
            raise ArchiveError(f"{path}: {error}") from error


def write_archives(
    pages: DataFrame,
    folder: str,
    now: datetime = NOW,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new `folder`, timestamped `now` (UTC).

    The payload is the full HTML in UTF-8, or empty if the HTML is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is written as a response, and the others as revisits that reference it.
    Null ids sort lowest. Rows tied for the largest id are all responses, and rows with the same id and payload share a
    record id. A null or empty URL is written as `about:blank`, and whitespace in URLs is percent-encoded. Other columns
    are ignored.

    Each task streams its pages into archives of about `archive_bytes`. Only archives listed in the manifest, which
    Spark commits, are part of the output, so task retries add no duplicates. Returns the manifest: `path`, `records`.
    """
    spark = pages.sparkSession
    folder, max_records = folders.qualify_path(spark, folder), RECORDS_PER_ARCHIVE

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            Page(**row)
            for batch in rebatch_by_text_size(batches, _BATCH_BYTES, ["payload"])
            for row in batch.to_pylist()
        )
        for first_page in page_iter:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            record_count = _write_archive(
                path, chain([first_page], page_iter), now, archive_bytes, max_records
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    manifest = _with_original_page_ids(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, records bigint"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}")


def _with_original_page_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the columns needed to build a `Page`. Only digests and ids are shuffled to find duplicate payloads."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        octet_length(payload).alias("payload_bytes"),
        unhex(sha1(payload)).alias("sha1"),
    )
    pages_by_digest = hashed_pages.where(
        col("payload_bytes") >= min_revisit_bytes
    ).groupBy("sha1")
    duplicate_digests = (
        pages_by_digest.agg(F.max("page_id").alias("largest"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    joined_df = join_small_table(
        hashed_pages, folders.materialize(duplicate_digests), "sha1", "left"
    )
    annotated_df = joined_df.withColumn("original", nullif("largest", "page_id")).drop(
        "largest"
    )
    return annotated_df.withColumn(
        "payload", when(isnull("original"), col("payload")).otherwise(lit(b""))
    )


def _write_archive(
    path: str,
    pages: Iterator[Page],
    timestamp: datetime,
    max_bytes: int,
    max_records: int,
) -> int:
    """Write pages until the archive is full and return the count. Writes to a `.part` file, renamed on completion."""
    index_lines = []
    page_lines = ['{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n']

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = format_record(page, timestamp)
            index_lines.append(
                format_index_line(
                    page,
                    timestamp,
                    posixpath.basename(_WARC_MEMBER),
                    offset,
                    len(record),
                )
            )
            page_lines.append(
                json.dumps(
                    {"url": page.target, "ts": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"}
                )
                + "\n"
            )
            yield record
            offset += len(record)
            if offset >= max_bytes or len(index_lines) >= max_records:
                return

    file_system, location = resolve_path(path)
    file_system.create_dir(posixpath.dirname(location))
    with file_system.open_output_stream(
        f"{location}.part", buffer_size=1 << 20
    ) as stream:
        with zipfile.ZipFile(stream, "w") as archive:
            resources = [
                _add_member(archive, _WARC_MEMBER, serialize_records()),
                _add_member(
                    archive,
                    _INDEX_MEMBER,
                    ["".join(sorted(index_lines)).encode()],
                    zipfile.ZIP_DEFLATED,
                ),
                _add_member(
                    archive,
                    _PAGES_MEMBER,
                    ["".join(page_lines).encode()],
                    zipfile.ZIP_DEFLATED,
                ),
            ]
            package = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _add_member(archive, "datapackage.json", [json.dumps(package).encode()])
    file_system.move(f"{location}.part", location)
    return len(index_lines)


def _add_member(
    archive: zipfile.ZipFile,
    name: str,
    chunks: Iterable[bytes],
    method: int = zipfile.ZIP_STORED,
) -> dict:
    """Stream a member into the archive and return its resource descriptor for `datapackage.json`."""
    entry = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    entry.compress_type = method
    with archive.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    resource = {"name": posixpath.basename(name), "path": name}
    return resource | {"hash": f"sha256:{digest.hexdigest()}", "bytes": entry.file_size}
