"""Cluster similar texts using blocking keys, without enumerating every candidate pair that shares a key.

Texts are first deduplicated by digest. The texts that share a key form a posting list, and the lists with the same
minimum id, their *pivot*, form a *cell*. Each cell is split into task-sized slices and compared in *tiles* of one or
two slices:

1. Each slice is compared internally and against the pivot. This fully resolves small cells, and connects large
   clusters of near duplicates in linear time.
2. In a multi-slice cell, the *outliers* (texts still outside its largest cluster) are compared against all other
   slices. If there are many outliers, a *prefilter* first assigns more selective keys to the texts in those cells,
   producing new cells that go through both steps.

Any two texts that share a key are therefore compared, already connected, or proven dissimilar; no link is lost to a
size cap. Each tile emits only the links needed to connect its texts.
"""

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from bunkflow.llm.texts import select_id_and_text
from bunkflow.operators.graphs import connected_components
from bunkflow.operators.joins import join_small_table, join_parent
from bunkflow.operators.keys import repeat_rows
from bunkflow.operators.skew import get_shuffle_partitions
from bunkflow.sources.folders import materialize

# Approximate limits on the number of texts and the bytes of text per slice.
SLICE_TEXTS = 256
SLICE_BYTES = 4 << 20

# Prefiltering costs about as much as replicating every text to this many tiles.
SCREEN_ABOVE_SLICES = 8

# Takes a tile's texts and returns a function that maps a text's index and candidate indices to the matching indices.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# Takes texts and returns new `keys` for each `doc_id`, of which the first `n_core` are its core keys. Two matching
# texts must share a key that is a core key of at least one of them.
PrefilterFn = Callable[[DataFrame], DataFrame]

# Cell member classes, in slice numbering order. Each entry holds is_outside, is_core, and the first and last
# class that its members must be compared against.
_MEMBER_CLASSES = (
    (True, False, 1, 2),
    (True, True, 0, 3),
    (False, True, 0, 1),
    (False, False, 1, 1),
)


def cluster_similar_documents(
    docs: DataFrame,
    signatures: DataFrame,
    matcher: Matcher,
    prefilter: PrefilterFn | None = None,
) -> DataFrame:
    """Add `component_id` (the minimum `doc_id` in the connected component) and a `kept` flag to `signatures`.

    `signatures` is a materialized table with one row per row of `docs`: `doc_id`, a `digest` shared by equivalent
    texts, the approximate text size in `bytes`, and an array of blocking `keys`. A text without keys is never linked.
    Rows that share an id are one document. A row with a null id is never linked, has a null component and is kept.
    """
    linkable = signatures.filter(isnotnull("doc_id") & (size("keys") > 0))
    first = F.min(struct("doc_id", "bytes", "keys")).alias("first")
    deduplicated = materialize(
        linkable.groupBy("digest").agg(first).select("digest", "first.*")
    )
    canonical_ids = deduplicated.select("digest", col("doc_id").alias("b"))
    duplicate_links = join_small_table(
        linkable.select("digest", "doc_id"), canonical_ids, "digest"
    )
    members = _build_cells(
        deduplicated.withColumns({"n_core": size("keys"), "label": col("doc_id")})
    )
    texts = materialize(
        join_small_table(
            select_id_and_text(docs), members.select("doc_id"), "doc_id", "left_semi"
        ).distinct()
    )
    links = duplicate_links.select("doc_id", "b").union(
        _link_cells(texts, members, matcher, prefilter)
    )

    components = materialize(
        connected_components(links).select(col("node").alias("doc_id"), "component")
    )
    component = coalesce("component", "doc_id")
    return join_small_table(signatures, components, "doc_id", "left").select(
        *signatures.columns,
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _build_cells(keyed_docs: DataFrame) -> DataFrame:
    """Return `pivot`, `doc_id`, `bytes` and `is_core` for every member of each cell, including the pivot.

    A posting list is skipped if its key is not a core key of any text, or if all its texts share a `label` and are
    therefore already connected.
    """
    postings = keyed_docs.select(
        "doc_id", "bytes", "label", "n_core", posexplode("keys").alias("place", "key")
    )
    is_core = F.max(col("place") < col("n_core"))
    needs_comparison = is_core & (F.min("label") < F.max("label"))
    posting_lists = postings.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), needs_comparison.alias("matters")
    )
    candidates = join_parent(
        postings,
        posting_lists.filter(col("matters")).select("key", "pivot"),
        "key",
        origin=postings,
    )
    return materialize(
        candidates.groupBy("pivot", "doc_id").agg(
            F.max("bytes").alias("bytes"), is_core.alias("is_core")
        )
    )


def _link_cells(
    texts: DataFrame,
    members: DataFrame,
    matcher: Matcher,
    prefilter: PrefilterFn | None,
) -> DataFrame:
    cells = materialize(
        members.groupBy("pivot").agg(_required_slice_count(lit(True)).alias("slices"))
    )

    member_rows = join_small_table(
        members.filter(col("doc_id") != col("pivot")), cells, "pivot"
    )
    member_rows = member_rows.select(
        "pivot", "doc_id", _assign_slice("slices").alias("tile")
    )
    pivot_rows = repeat_rows(cells, "slices", "number").select(
        "pivot", col("pivot").alias("doc_id"), (col("number") - 1).alias("tile")
    )
    tile_assignments = member_rows.union(pivot_rows).select(
        "*", col("doc_id").alias("label"), col("doc_id").alias("side")
    )
    links = _link_tiles(tile_assignments, texts, matcher)

    large_cells = cells.filter(col("slices") > 1).select("pivot")
    if large_cells.isEmpty():
        return links
    flagged_members = _flag_outliers(
        join_small_table(members, large_cells, "pivot"), links
    )
    outlier_slices = flagged_members.groupBy("pivot").agg(
        _required_slice_count(col("is_outside")).alias("slices")
    )
    max_outlier_slices = outlier_slices.agg(F.max("slices")).first()[0]
    if not max_outlier_slices:
        return links
    if prefilter is not None and max_outlier_slices > SCREEN_ABOVE_SLICES:
        refined_keys = prefilter(
            join_small_table(
                texts, flagged_members.select("doc_id"), "doc_id", "left_semi"
            )
        )
        doc_metadata = flagged_members.groupBy("doc_id").agg(
            F.max("bytes").alias("bytes"), F.min("label").alias("label")
        )
        return links.union(
            _link_cells(
                texts,
                _build_cells(materialize(refined_keys.join(doc_metadata, "doc_id"))),
                matcher,
                None,
            )
        )
    return links.union(
        _link_tiles(_assign_cross_slice_tiles(flagged_members), texts, matcher)
    )


def _flag_outliers(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `label` shared only by connected texts, and flag members whose label is not their cell's most common."""
    labels = links.groupBy(col("a").alias("doc_id")).agg(F.min("b").alias("label"))
    labelled = materialize(
        members.join(labels, "doc_id", "left").withColumn(
            "label", coalesce("label", "doc_id")
        )
    )
    label_counts = labelled.groupBy("pivot", "label").count()
    top_labels = label_counts.groupBy("pivot").agg(
        max_by("label", struct("count", "label")).alias("commonest")
    )
    with_top_label = join_parent(labelled, top_labels, "pivot")
    is_outlier = col("label") != col("commonest")
    return materialize(
        with_top_label.select(*labelled.columns, is_outlier.alias("is_outside"))
    )


def _assign_cross_slice_tiles(flagged_members: DataFrame) -> DataFrame:
    """Split each member class of a cell into slices, and assign a tile to every slice pair that must be compared."""
    class_conditions = [
        (col("is_outside") == is_outlier) & (col("is_core") == is_core)
        for is_outlier, is_core, _, _ in _MEMBER_CLASSES
    ]
    class_offsets = accumulate(
        map(_required_slice_count, class_conditions), initial=lit(0)
    )
    cells = flagged_members.groupBy("pivot").agg(array(*class_offsets).alias("starts"))

    def build_assignment(class_index: int, first_class: int, last_class: int) -> Column:
        offsets = col("starts")
        return struct(
            (
                offsets[class_index]
                + _assign_slice(offsets[class_index + 1] - offsets[class_index])
            ).alias("own"),
            offsets[first_class].alias("first_met"),
            (offsets[last_class + 1] - offsets[first_class]).alias("meetings"),
        )

    assignments = (
        when(class_conditions[i], build_assignment(i, *class_range))
        for i, (_, _, *class_range) in enumerate(_MEMBER_CLASSES)
    )
    assigned_members = (
        join_parent(flagged_members, cells, "pivot")
        .select("*", inline(array(coalesce(*assignments))))
        .drop("starts")
    )
    other_slice = col("first_met") + col("number") - 1
    return repeat_rows(materialize(assigned_members), "meetings", "number").select(
        "pivot",
        "doc_id",
        (shiftleft(least("own", other_slice), 32) + greatest("own", other_slice)).alias(
            "tile"
        ),
        "label",
        when(col("own") == other_slice, col("doc_id"))
        .otherwise(col("own"))
        .alias("side"),
    )


def _required_slice_count(counted: Column) -> Column:
    """Return an aggregate expression for the number of slices needed by the members that satisfy `counted`."""
    return ceil(
        greatest(
            count_if(counted) / SLICE_TEXTS,
            F.sum(when(counted, col("bytes"))) / SLICE_BYTES,
        )
    )


def _assign_slice(n_slices: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), greatest(n_slices, lit(1)))


def _link_tiles(seats: DataFrame, texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return links from `a` to a lower `b` that connect, within each tile, all similar texts whose `side` differs.

    `seats` holds the document-to-tile assignments.
    """

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(matcher, tile)

    tile_texts = join_parent(materialize(seats), texts, "doc_id")
    tiles = tile_texts.repartition(
        get_shuffle_partitions(seats.sparkSession), "pivot", "tile"
    ).groupBy("pivot", "tile")
    return materialize(tiles.applyInArrow(find_links, "a bigint, b bigint"))


def _link_tile(matcher: Matcher, tile: pa.Table) -> pa.Table:
    labels = tile["label"].to_numpy()
    sides = tile["side"].to_numpy()
    find_matches = matcher(tile["text"].combine_chunks())
    components = labels.copy()
    for i in range(1, len(components)):
        candidates = np.flatnonzero(
            (components[:i] != components[i]) & (sides[:i] != sides[i])
        )
        if len(candidates) and len(matches := find_matches(i, candidates)):
            merged = np.append(components[matches], components[i])
            components[(components[:, None] == merged).any(axis=1)] = merged.min()
    label_updates = dict(
        zip(
            labels[components != labels].tolist(),
            components[components != labels].tolist(),
            strict=True,
        )
    )
    return pa.table(
        {
            "a": pa.array(label_updates.keys(), pa.int64()),
            "b": pa.array(label_updates.values(), pa.int64()),
        }
    )
