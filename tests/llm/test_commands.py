"""End-to-end tests for the CLI commands. All pages, hosts and tool calls are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException

from bunkflow.llm.__main__ import main
from bunkflow.llm.archives import write_archives
from tests.comparing import to_multiset
from tests.llm.corpus import TEXT_SCHEMA, create_df, generate_prose


@pytest.fixture
def run(spark, tmp_path):
    """Write input tables given as (rows, schema) pairs, run a command on them and read its output."""

    def run_command(command: str, **tables):
        for name, (rows, schema) in tables.items():
            create_df(spark, rows, schema).write.parquet(
                str(tmp_path / "source" / f"{name}.parquet")
            )
        main([command, str(tmp_path / "source"), str(tmp_path / "target")])
        return spark.read.parquet(str(tmp_path / "target"))

    return run_command


def test_read_archives_writes_table_and_does_not_overwrite_existing_output(
    spark, tmp_path, run
):
    pages_df = create_df(
        spark,
        [(1, "http://a.example/", "<p>a</p>")],
        "page_id bigint, url string, html string",
    )
    write_archives(pages_df, str(tmp_path / "source"))
    assert to_multiset(
        run("read_archives").select("url", "record_type")
    ) == to_multiset([("http://a.example/", "response")])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("read_archives")


def test_url_verdicts_classifies_urls_from_rules_and_outcomes(run):
    urls = [
        "http://bad.example/x",
        "http://bad.example/help/x",
        "http://good.example/x",
    ]
    verdicts_df = run(
        "url_verdicts",
        pages=(list(enumerate(urls)), "page_id bigint, url string"),
        page_outcomes=(
            [(urls[0], True), (urls[2], False)] * 40,
            "url string, bad boolean",
        ),
        url_rules=([("bad.example/help/", "allow")], "rule string, verdict string"),
    )
    assert to_multiset(verdicts_df.select("page_id", "verdict")) == to_multiset(
        [(0, "block"), (1, "allow"), (2, "allow")]
    )


def test_tool_exchanges_joins_calls_to_results(run):
    key_schema = "conv_id bigint, turn bigint, call_id string"
    exchanges_df = run(
        "tool_exchanges",
        tool_calls=(
            [(1, 0, "a", "ping", "{}", [])],
            f"{key_schema}, name string, arguments string, depends_on array<string>",
        ),
        tool_results=([(1, 1, "a", "pong")], f"{key_schema}, content string"),
        tools=([("ping", "{}")], "name string, parameters string"),
    )
    assert to_multiset(
        exchanges_df.select("call_id", "result_turn", "valid")
    ) == to_multiset([("a", 1, True)])


def test_edited_copies_clusters_near_duplicates(run):
    rng = random.Random(3)
    text = generate_prose(rng, 300)
    components_df = run(
        "edited_copies",
        documents=(
            [(1, text), (2, text[:-1] + "!"), (3, generate_prose(rng, 300))],
            TEXT_SCHEMA,
        ),
    )
    assert to_multiset(components_df.select("doc_id", "component_id")) == to_multiset(
        [(1, 1), (2, 1), (3, 3)]
    )
