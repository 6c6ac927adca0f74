"""From raw documents to packed training sequences: quality rules, near-deduplication, mixing and packing.

    spark-submit corpus_pipeline.py SOURCE_FOLDER TARGET_FOLDER

Each stage is written to Parquet and read back by the next, so losing an executor only reruns its in-flight tasks.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from bunkflow.llm.mixing import plan_training_mix
from bunkflow.llm.near_duplicates import drop_near_duplicates
from bunkflow.llm.packing import TOKENIZER, pack_documents, get_tokenizer_path
from bunkflow.llm.quality import filter_documents_by_quality
from bunkflow.operators.skew import stored_bytes
from bunkflow.session import build_session
from bunkflow.sources.folders import (
    exists,
    new_scratch_folder,
    qualify_path,
    read_text,
    write_text,
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short (including null or empty), repetitive, or atypical for their language.

    Texts are evaluated without truncation. Duplicate rows get the same result. Empty input yields empty output.
    """
    return filter_documents_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no id or no words are always kept.

    Texts are compared without truncation. Exact duplicates are reduced to one row. Empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source, including null, reaches its target weight.

    Texts are sampled without truncation. Duplicate rows count separately. Empty input yields empty output.
    """
    return plan_training_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeated documents, and pack the chunks into sequences of 2,048 tokens.

    Null text is treated as empty, and long texts split into as many chunks as needed. Empty input yields empty output.
    """
    return pack_documents(docs, get_tokenizer_path(TOKENIZER), capacity=2048, end_id=0)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage is written to `<target>/<stage>/attempt-1`, and `target` defaults to a scratch folder. A rerun skips
    completed stages, but raises `ValueError` if the target was created from a different source. An interrupted write
    is left in place and retried under the next attempt number. All stages except the last preserve the input columns,
    including extra ones. Empty input yields empty output.
    """
    target = target or new_scratch_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    source_fingerprint = f"{qualify_path(spark, sf_dir)} ({stored_bytes(docs)} bytes)"
    marker_path = f"{target}/_SOURCE"
    if not exists(spark, marker_path):
        write_text(spark, marker_path, source_fingerprint)
    if (stored_fingerprint := read_text(spark, marker_path)) != source_fingerprint:
        raise ValueError(
            f"{target} holds the stages of {stored_fingerprint}, not of {source_fingerprint}"
        )
    for name, stage in STAGES:
        attempt_paths = (f"{target}/{name}/attempt-{attempt}" for attempt in count(1))
        path = next(
            path
            for path in attempt_paths
            if not exists(spark, path) or exists(spark, f"{path}/_SUCCESS")
        )
        if not exists(spark, path):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("target", help="folder to store the stages in")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.source, options.target)
