"""Tests for reading and writing web archives. All pages, records and corrupt data are synthetic."""

import gzip
import hashlib
import json
import random
import shutil
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnull

from bunkflow.llm.archive_formats import (
    ArchiveError,
    read_central_directory,
    read_lines,
)
from bunkflow.llm.archives import (
    find_archives,
    list_members,
    read_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.comparing import to_multiset, to_records, to_tuples
from tests.llm.corpus import create_df, generate_prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(url: str, body: bytes) -> bytes:
    block = b"HTTP/1.0 404 Not Found\nServer: none\n\n" + body
    headers = f"warc-type: response\r\nWARC-Target-URI: <{url}>\r\nContent-Type:\r\n application/http\r\n"
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def write_foreign_archive(
    path: Path, records: list[bytes], compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a third-party-style archive with two WARC members, a gzipped index and a fake EOCD in the ZIP comment."""
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment, index_lines = b"PK\x05\x06" + b"?" * 40, [
            b'!meta 0 {"format": "cdxj-gzip-1.0"}\n'
        ]
        for name, part in (("ü.warc", records[::2]), ("b.warc", records[1::2])):
            archive.writestr(f"archive/{name}", b"".join(part), compression)
            for n, record in enumerate(part):
                location = {
                    "filename": name,
                    "offset": str(len(b"".join(part[:n]))),
                    "length": str(len(record)),
                }
                index_lines.append(
                    f"key 20250101000000 {json.dumps(location)}\n".encode()
                )
        archive.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, index_lines)),
            zipfile.ZIP_DEFLATED,
        )


def test_pages_round_trip_through_interoperable_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("bunkflow.llm.archives.SPLIT_BYTES", 2000)
    rng = random.Random(7)
    archive_dir = tmp_path / "an archive %41"
    tricky_html = "é🛏\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    responses = [
        (n, f"https://a.example/{n}", generate_prose(rng, 80)) for n in range(100, 140)
    ]
    responses += [
        (9, "schemeless", tricky_html),
        (9, "schemeless", tricky_html),
        (5, "x:", ""),
        (6, "x:", generate_prose(rng, 90_000)),
    ]
    revisits = [
        (None, "http://b.example", tricky_html),
        (-1, "x:\r\nWARC-Type: evil", tricky_html),
        (4, None, None),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, responses + revisits, PAGE_SCHEMA)
    )
    assert (
        sum(
            n
            for _, n in to_tuples(
                write_archives(pages_df, str(archive_dir), archive_bytes=5000)
            )
        )
        == 47
    )

    paths = list(archive_dir.glob("*.wacz"))
    for path in paths:
        with zipfile.ZipFile(path) as archive:
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    shutil.copy(paths[3], archive_dir / "left-by-a-lost-task.wacz")

    records = to_records(read_archives(spark, str(archive_dir)))
    fields_by_id = {row["record_id"]: row["fields"] for row in records}

    def get_page_id(fields):
        return (raw_id := dict(fields).get("warc-page-id")) and int(raw_id)

    def summarise_record(row):
        original_page_id = get_page_id(fields_by_id.get(row["refers_to_record"], []))
        return (
            row["record_type"],
            get_page_id(row["fields"]),
            row["url"],
            row["payload"].decode(),
            original_page_id,
        )

    assert to_multiset(list(map(summarise_record, records))) == to_multiset(
        [
            *(("response", *page, None) for page in responses),
            ("revisit", None, "http://b.example", tricky_html, 9),
            ("revisit", -1, "x:%0D%0AWARC-Type:%20evil", tricky_html, 9),
            ("revisit", 4, "about:blank", "", 5),
        ]
    )
    index_entry_df = read_index(find_archives(spark, str(archive_dir))).filter(
        col("url") == "https://a.example/117"
    )
    assert to_tuples(read_records(index_entry_df).select("payload")) == [
        (responses[17][2].encode(),)
    ]


def test_small_payloads_can_skip_deduplication_and_empty_input_yields_no_records(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        [(n, "x:", html) for n, html in enumerate(["é", "é", "abc", "abc"])],
        PAGE_SCHEMA,
    )
    archives_df = write_archives(pages_df, str(tmp_path / "some"), min_revisit_bytes=3)
    assert to_multiset(read_index(archives_df).select("mime")) == to_multiset(
        [("text/html",)] * 3 + [("warc/revisit",)]
    )
    write_archives(pages_df.limit(0), str(tmp_path / "none"))
    assert to_tuples(read_archives(spark, str(tmp_path / "none"))) == []


def test_reads_third_party_zip_and_zip64_archives_and_isolates_corrupt_records(
    spark, tmp_path, monkeypatch
):
    bodies = [f"body {n}\r\n\r\nmore".encode() for n in range(6)]
    records = [
        make_warc_record(f"http://c.example/{n}", body) for n, body in enumerate(bodies)
    ]
    write_foreign_archive(
        tmp_path / "plain.zip", [*records, records[0][:-9], b"rubbish"]
    )
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    write_foreign_archive(
        tmp_path / "wide one.wacz",
        [*map(gzip.compress, records), gzip.compress(records[0])[:-9]],
    )
    assert b"PK\x06\x06" in (tmp_path / "wide one.wacz").read_bytes()

    actual_df = read_archives(spark, str(tmp_path)).select(
        "url", "http_status", "payload", isnull("error")
    )
    valid_rows = [
        (f"http://c.example/{n}", 404, body, True) for n, body in enumerate(bodies)
    ]
    assert to_multiset(actual_df) == to_multiset(
        valid_rows * 2 + [(None, None, None, False)] * 3
    )
    archives_df = find_archives(spark, str(tmp_path))
    assert (
        list_members(
            archives_df.union(archives_df).union(
                create_df(spark, [(None,)], "path string")
            )
        ).count()
        == 6
    )


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as stream:
        stream.seek(5 << 30)
        with zipfile.ZipFile(stream, "w") as archive:
            archive.writestr("far.txt", "one\ntwo\n")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_central_directory(file)
        assert member.data_offset > 5 << 30 and list(read_lines(file, member)) == [
            b"one\n",
            b"two\n",
        ]


def test_deflated_and_truncated_archives_raise_descriptive_errors(spark, tmp_path):
    write_foreign_archive(
        tmp_path / "deflated.zip", [make_warc_record("x:", b"")], zipfile.ZIP_DEFLATED
    )
    with pytest.raises(Exception, match="deflated.zip: .* cannot be read in place"):
        read_archives(spark, str(tmp_path)).collect()
    for data in (b"", (tmp_path / "deflated.zip").read_bytes()[:-50]):
        with pytest.raises(ArchiveError, match="cut short"):
            list(read_central_directory(pa.BufferReader(data)))
