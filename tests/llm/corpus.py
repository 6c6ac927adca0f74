"""Helpers for building small test corpora. All prose is synthetic, generated from random syllables."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string"

FUNCTION_WORDS = {
    "en": "the of and to in a is that for it as was with be by on".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im nicht".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Zoë 🛏 \u00a0 \u2003a\x00b\x1c c",
    " É  é\n\n\nÉ  é\n",
]
EDGE_CASE_TEXTS += ["a b c d", "A b C d e"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "kept",
    "count",
    "size",
    "hash",
    "copies",
    "digest",
    "block",
    "weight",
    "a.b",
    "col",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprst") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


def generate_prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = [
        rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.4 else random_word(rng)
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = random_word(rng)
    return " ".join(words)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the minimum node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
