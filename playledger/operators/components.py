"""Connected components by iterative graph contraction.

In each iteration, every node picks the lowest-ranked of itself and its neighbours as its parent, and
edge endpoints are relabelled to their grandparents. The first iteration ranks by id, which collapses
every star centred on its smallest id in one step. Later iterations each rank by a newly seeded hash,
which shrinks any graph, even one long chain, by a constant factor on average (Boegeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from playledger.operators.joins import join_lookup
from playledger.operators.skew import materialize_compact
from playledger.sources.scratch import materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from edges ``(a, b)`` between bigint nodes, ignoring self-loops.

    Returns ``node`` and ``component``, the id of an arbitrary node in the same component.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges = _normalize_edges(edges)
    label_stack = []
    while not label_stack or not edges.isEmpty():
        parents = materialize_compact(_pick_neighbours(edges, seed=len(label_stack)))
        grandparents = materialize_compact(
            _relabel_nodes(parents, "component", parents)
        )
        label_stack.append(grandparents)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", grandparents), "b", grandparents)
        )
    labels = label_stack.pop()
    while label_stack:
        labels = _relabel_nodes(label_stack.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialize_compact(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _pick_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_rank_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_rank_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", rank("offer")).alias("component")
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``node_col`` with their labels. Unlabelled nodes are left unchanged."""
    labels = labels.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    return (
        join_lookup(df, labels, [node_col])
        .withColumn(node_col, coalesce("_label", node_col))
        .drop("_label")
    )
