"""Iterative join-based graph algorithms. Each pass is written to shared storage, so a lost executor costs one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from bunkflow.operators.joins import join_parent, prepare_for_skew_join
from bunkflow.sources.folders import materialize, materialize_with_metrics

_PASSES_PER_ORDERING = 3
_POWER_ITERATIONS_PER_PASS = 9


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph. `input_edges` has two non-null `bigint` columns.

    Returns `node`, `component` (the component's lowest node id) and `size` for every node with an edge to another.

    The graph is contracted until no edges remain: each node is relabelled with the minimum of itself and its neighbours
    under some ordering, and edges within a label are dropped. The graph shrinks on each pass, and the number of passes
    is logarithmic in its size rather than proportional to its diameter. See Bögeholz, Brand and Todor,
    "In-database connected component analysis" (2020).
    """
    edges = materialize(_normalize_edges(input_edges.toDF("a", "b")))
    label_history = []
    while not label_history or not edges.isEmpty():
        labels = materialize(
            _propagate_labels(
                edges, ordering=len(label_history) // _PASSES_PER_ORDERING
            )
        )
        label_history.append(labels)
        relabelled = join_parent(edges, labels.toDF("a", "new_a"), "a")
        relabelled = join_parent(
            relabelled, labels.toDF("b", "new_b"), "b", origin=edges
        )
        edges = materialize(
            _normalize_edges(
                relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))
            )
        )

    final_labels = label_history.pop()
    for labels in reversed(label_history):
        relabelled = join_parent(
            labels, final_labels.toDF("name", "later_name"), "name", "left"
        )
        final_labels = relabelled.select(
            "node", coalesce("later_name", "name").alias("name")
        )
    final_labels = materialize(final_labels) if label_history else final_labels
    components = final_labels.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_parent(final_labels, components, "name").drop("name")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from `edges` with `origin`, `destination` and a positive `weight`.

    Dangling nodes (those without outgoing edges) teleport uniformly to all nodes. Scores sum to 1, and their L1 error
    is at most `tolerance`.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    node_count = nodes.count()
    scores = nodes.select("node", lit(1 / max(node_count, 1)).alias("score"))
    if not node_count:
        return scores
    out_weights = edges.groupBy("origin").agg(F.sum("weight").alias("outflow"))
    normalized_df = join_parent(edges, out_weights, "origin").withColumn(
        "chance", col("weight") / col("outflow")
    )
    transitions = normalized_df.select(
        col("origin").alias("node"), "destination", "chance"
    )
    # Self-loops with a null probability keep every node in the result and carry its score from the previous iteration.
    self_loops = nodes.select("node", col("node").alias("destination"))
    links = materialize(transitions.unionByName(self_loops, allowMissingColumns=True))

    # With any fixed teleport mass, power iteration converges to a multiple of the solution. Several iterations can
    # therefore run as one job, and the mass is only adjusted between jobs, to the value that keeps the total constant.
    teleport_mass = 1 - damping
    while True:
        score = (
            damping * zeroifnull(F.sum(col("score") * col("chance")))
            + teleport_mass / node_count
        )
        delta = score - F.sum(when(isnull("chance"), col("score")))
        for _ in range(_POWER_ITERATIONS_PER_PASS):
            contributions = links.join(
                prepare_for_skew_join(scores, ["node"]), "node"
            ).groupBy(col("destination").alias("node"))
            scores = contributions.agg(score.alias("score"), delta.alias("change"))
        materialized_df, metrics = materialize_with_metrics(
            scores,
            total=F.sum("score"),
            growth=F.sum("change"),
            movement=F.sum(F.abs("change")),
        )
        scores = materialized_df.select(
            "node", (col("score") / metrics["total"]).alias("score")
        )
        if (
            2 * damping / (1 - damping) * metrics["movement"] / metrics["total"]
            <= tolerance
        ):
            return scores
        teleport_mass = (teleport_mass - metrics["growth"]) / (
            metrics["total"] - metrics["growth"]
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_loops = edges.filter(col("a") != col("b"))
    return without_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _propagate_labels(edges: DataFrame, ordering: int) -> DataFrame:
    """Give each `node` the label (`name`) chosen by its minimum neighbour, covering two hops with a node-only join.

    Ordering 0 ranks by id, which contracts a star centred on its lowest id in one pass. Later orderings rank by hash,
    to contract long paths.
    """

    def sort_key(node: str) -> Column:
        return xxhash64(lit(ordering), node) if ordering else col(node)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    min_neighbours = candidates.groupBy("node").agg(
        min_by("first", sort_key("first")).alias("first")
    )
    return join_parent(
        min_neighbours, min_neighbours.toDF("first", "name"), "first"
    ).drop("first")
