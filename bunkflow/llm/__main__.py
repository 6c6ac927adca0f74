"""Run an operator with its production settings on a directory of tables. See `python -m bunkflow.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from bunkflow.llm.archives import read_archives
from bunkflow.llm.backoff import backoff_scores
from bunkflow.llm.fingerprints import edited_copies
from bunkflow.llm.licences import document_licences
from bunkflow.llm.mixing import source_mix
from bunkflow.llm.near_duplicates import near_duplicates
from bunkflow.llm.packing import packed_pieces
from bunkflow.llm.quality import quality_verdicts
from bunkflow.llm.simhash import simhash_duplicates
from bunkflow.llm.spelling import spelling_variants
from bunkflow.llm.tool_calls import tool_exchanges
from bunkflow.llm.urls import url_verdicts
from bunkflow.llm.whitening import whitened_embeddings
from bunkflow.session import build_session

JOBS = (
    read_archives,
    url_verdicts,
    quality_verdicts,
    backoff_scores,
    document_licences,
    near_duplicates,
    simhash_duplicates,
    edited_copies,
    spelling_variants,
    whitened_embeddings,
    source_mix,
    packed_pieces,
    tool_exchanges,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="bunkflow.llm", description="Measure, group and pack a corpus."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "source",
            help="folder that holds the job's inputs, each table as <name>.parquet",
        )
        subparser.add_argument("target", help="new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = build_session(f"bunkflow {options.job.__name__}")
    options.job(spark, options.source, options.target)


if __name__ == "__main__":
    main()
