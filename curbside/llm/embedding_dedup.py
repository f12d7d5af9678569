"""Find near-duplicate embeddings with an inverted multi-index and exact cosine verification.

Identical vectors are deduplicated into one weighted *node*. Each node is indexed in its nearest
cell (its home cell) and also probes the next nearest ones. Neighbouring cells form a shard, so a
vector is shuffled once per shard, and large shards are split into tiles of bounded size. Each tile
compares its query nodes with the nodes indexed in the cells they probe, and emits only link counts
and a spanning forest.

A dense cluster of near-identical vectors is a *clique*, whose internal links are counted without
pairwise comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrays import SparseRows, from_lists, offsets_to_segment_ids
from curbside.llm.batches import make_batch_udf, prepare_workers, iter_slices
from curbside.llm.cliques import NO_CLIQUE, Cliques
from curbside.llm.components import connected_components, union_find, with_component
from curbside.llm.fitting import bounded_sample
from curbside.llm.joins import (
    block_count,
    hash_to_block,
    with_unique_id,
    with_group_totals,
)
from curbside.llm.multi_index import MultiIndex, as_matrix, to_unit_vectors
from curbside.workspace import materialize

VECTORS_PER_CELL = 64
CELLS_PER_SHARD = 16
SAMPLES_PER_CENTROID = 8
# Approximate number of indexed nodes per tile. A tile holds four times as many query nodes.
BLOCK_VECTORS = 2_048
_PROBE_BATCH_SIZE = 512
# Number of sample vectors compared with all nodes to measure the index's recall on true links.
RECALL_QUERIES = 2_000
_NODE_BATCH_SIZE = 512


def mark_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    target_recall: float = 0.97,
    max_sample: int = 100_000,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding) row.

    Two rows are linked if the index makes them a candidate pair and their double-precision cosine
    similarity is at least ``min_cosine``. The index is fitted on at most ``max_sample`` distinct
    vectors, but covers all vectors. It probes enough cells to reach ``target_recall`` both on
    synthetic pairs at the threshold and on the true links between sample vectors and all others.
    ``component_id`` is the smallest id in the connected component; ``kept`` flags rows with it.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked,
    nor are vectors of different lengths. Duplicate rows link to each other. ``component_id`` is
    null only if all ids in the component are null. Other columns are ignored, and empty input
    gives an empty result.
    """
    vectors_df = with_unique_id(_prepare_vectors(embeddings), "number")
    weighted = materialize(
        with_group_totals(
            vectors_df, "vector", "number", node=F.min("number"), weight=F.count("*")
        )
    )
    nodes = weighted.filter("number = node").select("node", "weight", "vector")

    assigned = _assign_cells_and_cliques(
        nodes, *_fit_index(nodes, min_cosine, target_recall, max_sample)
    )
    tile_edges = _links_in_tiles(assigned, min_cosine, block_vectors)
    edges = materialize(tile_edges.union(_links_in_cliques(assigned)))
    components = connected_components(
        edges.filter("node != parent").select("node", "parent")
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = with_component(
        weighted.drop("vector").join(degrees, "node", "left"), components
    )
    labelled = with_group_totals(
        materialize(linked), "component", "number", component_id=F.min("vec_id")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("weight") - 1
    invalid_df = vectors_df.filter("vector IS NULL").select(
        "vec_id", F.lit(0), "vec_id"
    )
    result = labelled.select("vec_id", n_links.alias("n_links"), "component_id").union(
        invalid_df
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def estimate_link_recall(
    embeddings: DataFrame,
    marked_df: DataFrame,
    min_cosine: float = 0.9,
    max_queries: int = 2_000,
) -> float:
    """Estimate the fraction of true links found in ``marked_df``, to check an index on new data.

    At most ``max_queries`` rows, sampled by a hash of their unique ids, are compared with all rows
    in one pass. Recall is 1 if the sampled rows have no true links.
    """
    vectors = _prepare_vectors(embeddings).dropna(subset="vector")
    sample_df = bounded_sample(vectors.dropna(), "vec_id", max_queries)
    queries = sample_df.join(marked_df.select("vec_id", "n_links"), "vec_id").toArrow()
    query_args = queries["vector"].combine_chunks(), min_cosine
    count_udf = make_batch_udf(
        embeddings.sparkSession, _count_similar, query_args, "long", 1 << 16
    )
    true_links = (vectors.agg(F.sum(count_udf(F.col("vector")))).first()[0] or 0) - len(
        queries
    )
    return (
        float(queries["n_links"].to_numpy().sum() / true_links)
        if true_links > 0
        else 1.0
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select (vec_id, vector), replacing vectors that cannot be normalized with null."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return embeddings.select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("vector")
    )


def _count_similar(asked: tuple[pa.Array, float], vectors: pa.Array) -> pa.Array:
    return pa.array(_similarity_mask(vectors, *asked).sum(axis=1))


def _similarity_mask(
    vectors: pa.Array, queries: pa.Array, min_cosine: float
) -> np.ndarray:
    """Compute by brute force which (vector, query) pairs meet the cosine threshold."""
    dims = vectors.value_lengths().to_numpy()
    query_dims = queries.value_lengths().to_numpy()
    linked = np.zeros((len(vectors), len(queries)), bool)
    for dim in np.intersect1d(dims, query_dims):
        rows, columns = dims == dim, query_dims == dim
        unit_queries = to_unit_vectors(queries.filter(columns), dim)
        cosines = to_unit_vectors(vectors.filter(rows), dim) @ unit_queries.T
        linked[np.outer(rows, columns)] = cosines.ravel() >= min_cosine
    return linked


def _fit_index(
    nodes: DataFrame, min_cosine: float, target_recall: float, max_sample: int
) -> tuple[MultiIndex, Cliques]:
    """Fit cliques and an index whose cell count scales with the node count, capped by sample size.

    Clique members are excluded from the index fit, or they would attract most of the centroids.
    """
    sample_df = bounded_sample(nodes.select("vector"), "vector", max_sample)
    shuffled = (
        sample_df.withColumn("order", F.xxhash64("vector")).toArrow().sort_by("order")
    )
    sample = shuffled["vector"].combine_chunks()
    cliques = Cliques.fit(sample, min_cosine)
    non_clique = [
        part.filter(cliques.assign(part).is_null()) for part in iter_slices(sample)
    ]
    if not (n_vectors := sum(map(len, non_clique))):
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1))), cliques
    target_centroids = math.sqrt(
        nodes.count() * n_vectors / len(sample) / VECTORS_PER_CELL
    )
    n_centroids = math.ceil(min(target_centroids, n_vectors / SAMPLES_PER_CENTROID))
    # Hold out the queries: training vectors lie closer to the centroids and would inflate recall.
    vectors = pa.concat_arrays(non_clique)
    n_queries = min(n_vectors // 2, RECALL_QUERIES)
    index = MultiIndex.fit(vectors[n_queries:], n_centroids, min_cosine, target_recall)
    queries = vectors.take(np.arange(n_queries))
    return (
        _tune_probes_for_recall(index, nodes, queries, min_cosine, target_recall),
        cliques,
    )


def _tune_probes_for_recall(
    index: MultiIndex,
    nodes: DataFrame,
    queries: pa.Array,
    min_cosine: float,
    target_recall: float,
) -> MultiIndex:
    """Increase the probe count until query recall is two standard errors above the target."""
    query_ids, required_probes, links = _compute_probe_histogram(
        nodes, queries, index, min_cosine
    )
    if not len(links):
        return index
    degrees = np.bincount(query_ids, links)
    target = min(target_recall, 1)
    margin = 2 * math.sqrt(target * (1 - target) / np.count_nonzero(degrees))
    # Also weight queries equally, or the many links in dense clusters would mask misses elsewhere.
    for weights in (links, links / degrees[query_ids]):
        index = index.reaching(target + margin, required_probes, weights)
    return index


def _compute_probe_histogram(
    nodes: DataFrame, queries: pa.Array, index: MultiIndex, min_cosine: float
) -> list[np.ndarray]:
    """Return arrays of query index, required probe count and number of links at that count."""
    prepare_workers(nodes.sparkSession)
    bc_args = nodes.sparkSession.sparkContext.broadcast((queries, index, min_cosine))
    partial_counts = nodes.select("vector").mapInArrow(
        lambda batches: _count_required_probes(batches, *bc_args.value),
        "query long, needed long, n long",
    )
    totals = partial_counts.groupBy("query", "needed").agg(F.sum("n")).toArrow()
    sorted_totals = totals.sort_by([("query", "ascending"), ("needed", "ascending")])
    return [column.to_numpy() for column in sorted_totals.columns]


def _count_required_probes(
    batches: Iterator[pa.RecordBatch],
    queries: pa.Array,
    index: MultiIndex,
    min_cosine: float,
) -> Iterator[pa.RecordBatch]:
    def to_bytes(vector: pa.Scalar) -> bytes:
        return vector.values.to_numpy(zero_copy_only=False).astype(float).tobytes()

    unit_queries = to_unit_vectors(queries, index.width)
    query_ids = {to_bytes(query): query_id for query_id, query in enumerate(queries)}
    for batch in batches:
        for start in range(0, len(batch), _NODE_BATCH_SIZE):
            vectors = batch["vector"][start : start + _NODE_BATCH_SIZE]
            linked = _similarity_mask(vectors, queries, min_cosine)
            # Every query is also a node, so exclude self-matches.
            for row in np.flatnonzero(linked.any(axis=1)):
                if (self_match := query_ids.get(to_bytes(vectors[row]))) is not None:
                    linked[row, self_match] = False
            rows = linked.any(axis=1)
            columns = np.flatnonzero(linked.any(axis=0))
            left, right = np.nonzero(linked[rows][:, columns])
            if len(left):
                points = to_unit_vectors(vectors.filter(rows), index.width)
                required_probes = index.probes_needed(
                    points, unit_queries[columns], left, right
                )
                counts = SparseRows.counting(
                    columns[right], required_probes, len(queries)
                )
                output = [
                    offsets_to_segment_ids(counts.offsets),
                    counts.columns,
                    counts.values,
                ]
                yield pa.record_batch(output, ["query", "needed", "n"])


def _assign_cells_and_cliques(
    nodes: DataFrame, index: MultiIndex, cliques: Cliques
) -> DataFrame:
    """Add the ``cells`` that each node probes (home cell first) and its ``clique``."""
    probe_udf = make_batch_udf(
        nodes.sparkSession, MultiIndex.probe, index, "array<long>"
    )
    clique_udf = make_batch_udf(nodes.sparkSession, Cliques.assign, cliques, "int")
    vector = F.col("vector")
    return materialize(
        nodes.withColumns({"cells": probe_udf(vector), "clique": clique_udf(vector)})
    )


def _links_in_cliques(nodes: DataFrame) -> DataFrame:
    """Return each clique member's ``parent`` and its number of ``links`` to rows in the clique."""
    members = nodes.select("node", "weight", "clique")
    totals = with_group_totals(
        members, "clique", "node", parent=F.min("node"), size=F.sum("weight")
    )
    return totals.select(
        "node", "parent", (F.col("size") - F.col("weight")).alias("links")
    )


def _links_in_tiles(
    nodes: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Return (node, parent, links) per tile and linked node, excluding intra-clique links."""
    tiles = _tiles(nodes, block_vectors).join(
        nodes.fillna({"clique": NO_CLIQUE}), "node"
    )
    return tiles.groupBy("shard", "home_block", "visit_block").applyInArrow(
        lambda tile: _compare_tile(tile, min_cosine),
        "node long, parent long, links long",
    )


def _tiles(nodes: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate each node to every tile where it is an indexed (``resident``) or query node.

    Members of the largest clique indexed in a shard get separate blocks, numbered after the others.
    These blocks are never paired together, so a huge clique with few outliers takes linear work.
    """
    shards = F.expr(
        f"transform(cells, cell -> (size(vector), cell div {CELLS_PER_SHARD}))"
    )
    exploded = F.posexplode(F.array_distinct(shards)).alias("stop", "shard")
    is_home = F.col("stop") == 0
    in_clique = F.col("inside")
    largest_clique = F.min(F.when(is_home, F.col("clique")))
    probes = with_group_totals(
        nodes.select("node", "clique", exploded), "shard", "node", own=largest_clique
    )
    sized = with_group_totals(
        probes.withColumn(
            "inside", F.coalesce(F.col("clique") == F.col("own"), F.lit(False))
        ),
        "shard",
        spread="node",
        outer_homes=block_count(F.count_if(is_home & ~in_clique), block_vectors),
        inner_homes=block_count(F.count_if(is_home & in_clique), block_vectors),
        outer_visits=block_count(F.count_if(~in_clique), 4 * block_vectors),
        inner_visits=block_count(F.count_if(in_clique), 4 * block_vectors),
    )
    sized = materialize(sized)

    def assign_tiles(df: DataFrame, side: str, other: str) -> DataFrame:
        outer_col = f"outer_{side}s"
        inner_col = f"inner_{side}s"
        clique_block = F.when(
            in_clique, F.col(outer_col) + hash_to_block("node", inner_col)
        )
        fanout = F.col(f"outer_{other}s") + F.when(in_clique, 0).otherwise(
            F.col(f"inner_{other}s")
        )
        return df.select(
            "shard",
            "node",
            F.lit(side == "home").alias("resident"),
            clique_block.otherwise(hash_to_block("node", outer_col)).alias(
                f"{side}_block"
            ),
            F.explode(F.when(fanout > 0, F.sequence(F.lit(0), fanout - 1))).alias(
                f"{other}_block"
            ),
        )

    return assign_tiles(sized.filter(is_home), "home", "visit").unionByName(
        assign_tiles(sized, "visit", "home")
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    weights = tile["weight"].to_numpy()
    is_indexed = tile["resident"].to_numpy()
    cells = from_lists(tile["cells"])[0].reshape(len(tile), -1)
    vectors = as_matrix(tile["vector"], pc.list_value_length(tile["vector"])[0].as_py())
    norms = np.linalg.norm(vectors, axis=1)
    cliques = tile["clique"].to_numpy()
    roots = np.arange(len(nodes))
    links = np.zeros(len(nodes), np.int64)
    for cell in np.unique(cells[is_indexed, 0]):
        indexed = np.flatnonzero(is_indexed & (cells[:, 0] == cell))
        cell_queries = np.flatnonzero(cells == cell) // cells.shape[1]
        cell_queries = cell_queries[~is_indexed[cell_queries]]
        for queries in np.array_split(
            cell_queries, len(cell_queries) // _PROBE_BATCH_SIZE + 1
        ):
            cosines = (
                vectors[queries]
                @ vectors[indexed].T
                / np.outer(norms[queries], norms[indexed])
            )
            same_clique = (cliques[queries, None] == cliques[indexed]) & (
                cliques[indexed] != NO_CLIQUE
            )
            linked = (cosines >= min_cosine) & ~same_clique
            queries = queries[linked.any(axis=1)]
            linked = linked[linked.any(axis=1)]
            # Nodes that probe each other's cells match twice; count only the smaller node's probe.
            home_cells, home_idx = np.unique(cells[queries, 0], return_inverse=True)
            is_mutual = (cells[indexed] == home_cells[:, None, None]).any(axis=2)[
                home_idx
            ]
            linked &= ~is_mutual | (node_idx[queries, None] < node_idx[indexed])
            links[node_idx[queries]] += linked @ weights[indexed]
            links[node_idx[indexed]] += weights[queries] @ linked
            left, right = np.nonzero(linked)
            endpoints = roots[node_idx[queries[left]]], roots[node_idx[indexed[right]]]
            roots = union_find(len(nodes), *endpoints)[roots]
    return pa.table({"node": nodes, "parent": nodes[roots], "links": links}).filter(
        links > 0
    )
