"""Match documents against known licences using only built-in Spark functions.

The canonical form follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, comment markers,
list numbers, copyright notices and variant spellings. Any other difference, even a single word, prevents a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    array_remove,
    array_union,
    col,
    collect_set,
    concat,
    create_map,
    flatten,
    least,
    lit,
    lower,
    nvl2,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    substring,
    transform,
    try_element_at,
    when,
)

from bunkflow.llm.licence_texts import load_known_licences
from bunkflow.llm.texts import select_id_and_text, valid_text
from bunkflow.operators.joins import join_small_table
from bunkflow.sources.folders import materialize

# Spelling variants are normalised after whitespace is removed, so variants such as "per cent" need no entry.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Maximum length of the prefix that a paragraph span must share with a known text to be a candidate.
_OPENING_CHARACTERS = 32

# Words that start licence terms and are not part of a holder's name. A copyright notice ends before any of them.
NOTICE_TERMINATORS = (
    "all rights|some rights|permission|redistribution|licen[cs]e[ds]?|released|distributed|spdx|"
    "this|use|not|no|non|only"
)

# Tokens that can precede or follow a period without it ending the notice, as in "J. Doe, Acme Inc. and others".
HONORIFICS = "dr|mr|mrs|ms|prof|st"
NAME_CONTINUATIONS = "and|or|et|inc|ltd|llc|co|kg"

_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
_NOTICE_START = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})"
_NON_TERMINAL_PERIOD = rf"\.(?=\S|[ \t]++(?:[<&(]|(?:{NAME_CONTINUATIONS})(?!\p{{L}})))|(?<=\P{{L}}(?:\p{{L}}|{HONORIFICS}))\."
# A copyright notice extends to the end of its sentence or line.
_COPYRIGHT_NOTICE = rf"{_NOTICE_START}(?:(?![ \t(](?:{NOTICE_TERMINATORS})(?!\p{{L}}))(?:[^\n.!]|{_NON_TERMINAL_PERIOD}))*+[.!]?"
# Notices are replaced with a marker first. A pattern that could fail after a notice would rescan the line per notice.
_NOTICE_MARKER = "N"
_RIGHTS_RESERVED_NOTICE = (
    rf"{_NOTICE_MARKER}[^\p{{L}}\p{{N}}\n]*+(?:\n{_LINE_PREFIX})?all rights reserved"
)
_LIST_NUMBER = rf"(?md)^{_LINE_PREFIX}(?:\(?(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})\)(?=\s)|\d{{1,2}}\.(?=[ \t]+\S))"

# Placeholder for "all rights reserved" after a copyright notice. Canonical lines contain no other uppercase letters.
_RIGHTS_RESERVED_MARKER = "R"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def document_licences(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Detect known licences in each row of the `documents` table in `source`."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    matches = scan_licences(docs, load_known_licences(spark))
    if target is None:
        return matches
    matches.write.parquet(target)
    return spark.read.parquet(target)


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Find the known licences that match each document's full text, a single line, or consecutive whole paragraphs.

    `licences` has `licence` and `text` columns and defaults to `load_known_licences`. Both sides are canonicalised and
    joined on SHA-256 digests. Paragraphs and lines are also looked up, because a notice or header is a self-contained
    text within a document. Multi-paragraph spans match regardless of where their blank lines fall.

    A copyright notice is stripped up to the end of its sentence, and the remainder is treated as a new line. A trailing
    "all rights reserved" is looked up separately, unless the rest of the document is itself a known licence.

    Returns `doc_id`, the `digest` of the full canonical text, the `licence` matching the full text (the minimum if
    several match, null if none do), and a sorted array of all `licences` found. Null or empty text matches nothing, and
    texts are never truncated. Rows are deduplicated by id (including null) and canonical text. Known licences with a
    null name or no alphanumeric text are ignored, as are other columns. Empty input gives empty output.
    """
    licences = load_known_licences(docs.sparkSession) if licences is None else licences
    canonical_licences = licences.select(
        "licence",
        _canonicalize_full_text(canonicalize_lines(valid_text())).alias("form"),
    ).filter(col("form") != "")
    canonical_licences = materialize(canonical_licences.dropna().distinct())
    prefix_len = canonical_licences.agg(
        least(F.min(F.length("form")), lit(_OPENING_CHARACTERS))
    ).first()[0]
    lengths_by_prefix = dict(
        canonical_licences.groupBy(substring("form", 1, prefix_len))
        .agg(collect_set(F.length("form")))
        .collect()
    )
    licence_digests = canonical_licences.select(
        "licence", sha2("form", 256).alias("part")
    )

    canonical_docs = select_id_and_text(docs).select(
        "doc_id", canonicalize_lines(col("text")).alias("lines")
    )
    canonical_docs = canonical_docs.withColumns(
        {
            "digest": sha2(_canonicalize_full_text(col("lines")), 256),
            "paragraphs": array_remove(
                transform(split("lines", "\n\n+"), _join_lines), ""
            ),
        }
    )
    spans = _candidate_paragraph_spans(col("paragraphs"), lengths_by_prefix, prefix_len)
    part_digests = transform(
        concat(spans, split("lines", "\n")), lambda part: sha2(_join_lines(part), 256)
    )
    rights_reserved_digest = when(
        col("lines").contains(_RIGHTS_RESERVED_MARKER),
        sha2(lit(_RIGHTS_RESERVED_TEXT), 256),
    )
    join_keys = array_prepend(
        array_union(array("digest"), part_digests), rights_reserved_digest
    )
    candidates = canonical_docs.select(
        "doc_id", "digest", posexplode_outer(join_keys).alias("place", "part")
    )
    is_full_text = col("part") == col("digest")
    matches = join_small_table(candidates, licence_digests, "part", "left").filter(
        is_full_text | col("licence").isNotNull()
    )
    full_text_licence = F.min(when(is_full_text, col("licence")))
    matched_licences = nvl2(
        full_text_licence,
        collect_set(when(col("place") > 0, col("licence"))),
        collect_set("licence"),
    )
    return matches.groupBy("doc_id", "digest").agg(
        full_text_licence.alias("licence"),
        sort_array(matched_licences).alias("licences"),
    )


def _candidate_paragraph_spans(
    paragraphs: Column, lengths_by_prefix: dict[str, list[int]], prefix_len: int
) -> Column:
    """Return the spans of one or more non-empty paragraphs that could match a known text, each as a single string.

    `lengths_by_prefix` maps the first `prefix_len` characters of the known texts to their lengths. A span starts at any
    paragraph boundary followed by such a prefix, and is extended by whole paragraphs until it reaches such a length.
    """
    entries = (lit(item) for entry in lengths_by_prefix.items() for item in entry)
    length_lookup = create_map(*entries).cast("map<string, array<int>>")

    def build_span(index: Column, length: Column) -> Column:
        def append_paragraph(acc: Column, paragraph: Column) -> Column:
            return when(
                F.length(acc) < length, _join_lines(concat(acc, paragraph))
            ).otherwise(acc)

        return aggregate(
            F.slice(paragraphs, index + 1, length), lit(""), append_paragraph
        )

    def build_spans_from(paragraph: Column, index: Column) -> Column:
        leading_text = when(F.length(paragraph) >= prefix_len, paragraph).otherwise(
            build_span(index, lit(prefix_len))
        )
        target_lengths = try_element_at(
            length_lookup, substring(leading_text, 1, prefix_len)
        )
        return transform(target_lengths, lambda length: build_span(index, length))

    return flatten(array_compact(transform(paragraphs, build_spans_from)))


def canonicalize_lines(text: Column) -> Column:
    """Reduce text to lowercase letters and digits with normalised spelling, preserving line breaks."""
    notices_marked = regexp_replace(lower(text), _COPYRIGHT_NOTICE, _NOTICE_MARKER)
    rights_marked = regexp_replace(
        notices_marked, _RIGHTS_RESERVED_NOTICE, f"\n{_RIGHTS_RESERVED_MARKER}\n"
    )
    stripped = regexp_replace(
        replace(rights_marked, lit(_NOTICE_MARKER), lit("\n")), _LIST_NUMBER, ""
    )
    cleaned = regexp_replace(stripped, r"[^a-z\n&\p{L}\p{N}]++", "")
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        cleaned,
    )


def _join_lines(lines: Column) -> Column:
    """Join lines and drop markers, then normalise "copyright owner", the only variant that can span two lines."""
    joined = replace(replace(lines, lit("\n")), lit(_RIGHTS_RESERVED_MARKER))
    return replace(joined, lit("copyrightowner"), lit("copyrightholder"))


def _canonicalize_full_text(lines: Column) -> Column:
    """Return the canonical full text. A notice's "all rights reserved" is kept only if there is no other content."""
    return when(
        lines.rlike(
            rf"\A\n*+{_RIGHTS_RESERVED_MARKER}[\n{_RIGHTS_RESERVED_MARKER}]*+\z"
        ),
        _RIGHTS_RESERVED_TEXT,
    ).otherwise(_join_lines(lines))
