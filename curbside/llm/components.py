"""Distributed connected components, using union-find and shuffles to scale beyond one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import prepare_workers
from curbside.llm.joins import salted_join
from curbside.workspace import materialize

EDGE_SCHEMA = "node long, parent long"
MAX_EDGES_IN_MEMORY = 1_000_000


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given (``left``, ``right``) edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return a spanning forest linking each non-root node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = nodes[
        union_find(len(nodes), endpoints[: len(left)], endpoints[len(left) :])
    ]
    is_child = parents != nodes
    return pa.table({"node": nodes[is_child], "parent": parents[is_child]})


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, parent) for each non-root node; parent is its component's smallest node.

    ``links`` has two columns of non-null long node ids. Each iteration merges a node's parents by
    union-find within its partition, then repoints every edge to its grandparent: the small-star
    and large-star steps of Kiveris et al. (2014). The edge count never increases, and the number
    of iterations is logarithmic in the longest path. Edges are partitioned by child node, so a
    root with many children does not cause skew.
    """
    prepare_workers(links.sparkSession)
    # Sort for determinism, so that a retried task sends the same edges into the shuffle.
    sorted_edges = links.toDF("node", "parent").sortWithinPartitions("node", "parent")
    edges = sorted_edges.mapInArrow(_contract_edges, EDGE_SCHEMA)
    while True:
        edges = materialize(
            edges.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = salted_join(edges, grandparents, "parent", "node", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def with_component(
    df: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Set ``component`` to the smallest node connected to the node in ``node_col``."""
    joined_df = df.join(components.toDF(node_col, "_root"), node_col, "left")
    return joined_df.withColumn("component", F.coalesce("_root", node_col)).drop(
        "_root"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to spanning forests, working in chunks to bound memory."""

    def contract(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        edges = pa.Table.from_batches(buffer)
        return spanning_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        ).to_batches()

    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= MAX_EDGES_IN_MEMORY:
            yield from contract(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield from contract(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    unresolved = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unresolved.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
