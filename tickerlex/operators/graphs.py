"""Iterative graph algorithms over undirected edges (`a`, `b`).

Iterations are checkpointed to shared scratch space, so only the latest steps need to be recomputed
if an executor is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from tickerlex.operators.counts import with_group_totals
from tickerlex.runtime.scratch import materialize

# A node's id and score take 16 bytes.
MAX_BROADCAST_NODES = 2_000_000
_BROADCASTS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as (`node`, `neighbour`) plus its other columns."""
    return edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "* EXCEPT (a, b)"
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Compute weighted PageRank, returning (`node`, `n_neighbours`, `strength`, `score`).

    Edges must be distinct and have a `weight`. Scores start at 1, and each iteration distributes a
    node's score among its neighbours in proportion to weight. For graphs of up to
    `max_broadcast_nodes` nodes, scores are broadcast to avoid shuffling the edges each iteration.
    """
    links = symmetrize_edges(materialize(edges))
    nodes = materialize(
        links.groupBy("node")
        .agg(count("*").alias("n_neighbours"), F.sum("weight").alias("strength"))
        .withColumn("id", monotonically_increasing_id())
    )
    transitions = materialize(
        links.join(nodes, "node", "left")
        .join(
            nodes.selectExpr("node AS neighbour", "id AS target"), "neighbour", "left"
        )
        .selectExpr("id", "target", "weight / strength AS share")
        # With few targets per partition, each iteration shuffles about one partial sum per node.
        .orderBy("target", "id")
    )
    use_broadcast = nodes.count() <= max_broadcast_nodes
    scores = nodes.selectExpr("id", "1D AS score")
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(
                broadcast(scores) if use_broadcast else scores, "id", "left"
            )
            .groupBy(col("target").alias("id"))
            .agg(expr(f"1 - {damping}D + {damping}D * sum(score * share) AS score"))
        )
        if not use_broadcast or iteration % _BROADCASTS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").drop("id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`), labelling each component by its smallest node.

    `edges` must not contain self-loops. Alternating large-star and small-star steps (Kiveris et
    al., SoCC 2014) converge in few iterations even on long chains. They use only min aggregations
    and joins, and never collect a node's adjacency list.
    """
    # From here on, edges are directed from the larger node `a` to the smaller node `b`.
    edges = materialize(
        edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("explode(array(a, b)) AS node", "b AS component").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    links = with_group_totals(
        symmetrize_edges(edges), ["node"], "min(neighbour) AS lowest"
    )
    return (
        links.filter("neighbour > node")
        .selectExpr("neighbour AS a", "least(node, lowest) AS b")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    links = with_group_totals(edges, ["a"], "min(b) AS lowest")
    return links.selectExpr("if(b = lowest, a, b) AS a", "lowest AS b").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND any(neighbour < node) AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
