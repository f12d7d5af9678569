"""Near-duplicate detection with SuperMinHash LSH, exact Jaccard verification and union-find.

Rows with identical shingle sets collapse into one *node*, so exact duplicates add no further work.
Any two nodes in a bucket are either compared or already connected, without enumerating all pairs:

1. Compare each node with the *pivot* (most central node) of each of its buckets. This takes
   linear time and resolves most near-duplicate clusters.
2. Split buckets that still span multiple components into tiles of bounded size. Each tile compares
   its sets in memory and emits only the edges that merge components.
"""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.arrays import from_lists
from curbside.llm.batches import make_batch_udf
from curbside.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_edges,
    with_component,
)
from curbside.llm.expressions import sanitize_text
from curbside.llm.joins import (
    block_count,
    hash_to_block,
    broadcast_if_small,
    with_unique_id,
    salted_join,
    with_group_totals,
)
from curbside.llm.superminhash import (
    SKETCH_SCHEMA,
    Sketcher,
    compute_intersection_sizes,
)
from curbside.workspace import materialize

# A tile holds two blocks of about BLOCK_SETS sets each, or fewer if sets exceed SHINGLES_PER_SET.
BLOCK_SETS = 512
SHINGLES_PER_SET = 2_000


def mark_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    sketcher: Sketcher = Sketcher(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs``.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    ``component_id`` is the smallest doc_id in the connected component, and ``kept`` is true for
    every row with that id, including duplicate rows. Null, empty and blank texts have no shingles
    or links. Rows with a null id are linked normally, but ``component_id`` is null only if every
    id in the component is null. Texts are not truncated, other columns are ignored, and empty
    input returns an empty result.
    """
    rows = _rows_with_components(docs, min_percent, sketcher, block_sets)
    labelled = with_group_totals(
        rows, "component", spread="number", component_id=F.min("key.doc_id")
    )
    is_canonical = F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    return labelled.select(
        "key.doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    sketcher: Sketcher = Sketcher(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    rows = _rows_with_components(docs, min_percent, sketcher, block_sets)
    grouped = with_group_totals(
        rows,
        "component",
        spread="number",
        having=F.col("size") > 1,
        size=F.count("*"),
        best=F.min(F.struct(F.isnull("key.doc_id"), "key", "number")),
    )
    duplicates = grouped.filter("number != best.number")
    duplicates = materialize(
        duplicates.selectExpr("key", "key = best.key AS repeats_best").distinct()
    )
    keyed = docs.select(_row_key(), F.struct("*").alias("row"))
    deduplicated = keyed.join(broadcast_if_small(duplicates), "key", "left_anti")
    if not (repeated_keys := duplicates.filter("repeats_best")).isEmpty():
        canonical_copies = keyed.join(
            broadcast_if_small(repeated_keys), "key", "left_semi"
        )
        deduplicated = deduplicated.union(
            canonical_copies.groupBy("key").agg(F.first("row"))
        )
    return deduplicated.select("row.*")


def _row_key() -> Column:
    """Build a join key that identifies a row's text even if its id is null or not unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _rows_with_components(
    docs: DataFrame, min_percent: int, sketcher: Sketcher, block_sets: int
) -> DataFrame:
    """Return each row's join key, unique number, n_shingles and component label."""
    sketch_udf = make_batch_udf(
        docs.sparkSession, Sketcher.sketch, sketcher, SKETCH_SCHEMA
    )
    sketched = docs.select(
        _row_key(), sketch_udf(sanitize_text()).alias("sketch")
    ).select("key", "sketch.*")
    sketches = with_unique_id(sketched, "number")
    non_empty = sketches.filter("n_shingles > 0")
    digest_groups = with_group_totals(
        non_empty.select("number", "digest"),
        "digest",
        spread="number",
        having=F.col("size") > 1,
        size=F.count("*"),
        first=F.min("number"),
    )
    exact_duplicates = materialize(
        digest_groups.filter("number != first").select("number", "first")
    )
    members = _bucket_members(non_empty.join(exact_duplicates, "number", "left_anti"))
    sets = _shingle_sets(docs, sketches, members, sketcher)
    pivot_components = connected_components(
        _links_to_pivots(members, sets, min_percent)
    )
    cross_links = _find_cross_component_links(
        with_component(members, pivot_components), sets, min_percent, block_sets
    )
    components = connected_components(
        pivot_components.union(cross_links).union(exact_duplicates)
    )
    rows = sketches.select("number", "key", "n_shingles")
    return materialize(with_component(rows, components, "number"))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, size, pivot) for buckets with more than one node.

    The pivot is the member whose buckets have the largest total size. Among near-duplicates this
    tends to be the original, which matches more of them than any copy does.
    """
    exploded = nodes.select(
        F.col("number").alias("node"), F.explode("buckets").alias("bucket")
    )
    members = with_group_totals(
        exploded, "bucket", "node", F.col("size") > 1, size=F.count("*")
    )
    # A node has one row per band, so each window partition is small.
    scored = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    pivot = F.max(F.struct("company", "node"))["node"]
    return materialize(
        with_group_totals(scored, "bucket", "node", pivot=pivot).drop("company")
    )


def _shingle_sets(
    docs: DataFrame, sketches: DataFrame, members: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Materialize full shingle sets only for nodes that share a bucket with another node."""
    nodes = sketches.select(F.col("number").alias("node"), "key")
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node", "left_semi")
    )
    texts = docs.select(_row_key(), "text").join(broadcast_if_small(candidates), "key")
    shingle_udf = make_batch_udf(
        docs.sparkSession, Sketcher.shingle_sets, sketcher, "array<long>"
    )
    distinct_texts = texts.select("node", "text").distinct()
    return materialize(
        distinct_texts.select("node", shingle_udf(sanitize_text()).alias("shingles"))
    )


def _links_to_pivots(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the (node, pivot) pairs that meet the Jaccard similarity threshold."""
    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    joined = salted_join(pairs, sets.toDF("pivot", "others"), "pivot", "node").join(
        sets, "node"
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    total = F.size("shingles").cast("long") + F.size("others")
    return joined.filter((100 + min_percent) * overlap >= min_percent * total).select(
        "node", "pivot"
    )


def _find_cross_component_links(
    members: DataFrame, sets: DataFrame, min_percent: int, block_sets: int
) -> DataFrame:
    """Return edges connecting different components that have matching nodes in a shared bucket.

    Buckets whose pivots belong to the same component (their *hub*) are searched together, so each
    set is shuffled once per hub instead of once per band. Two-node buckets are skipped because the
    pivot comparison already covers them.
    """
    mixed_buckets = with_group_totals(
        members.filter("size > 2"),
        "bucket",
        spread="node",
        having=F.col("is_mixed"),
        is_mixed=F.min("component") < F.max("component"),
        hub=F.max(F.when(F.col("node") == F.col("pivot"), F.col("component"))),
    )
    candidates = materialize(
        mixed_buckets.select("hub", "node", "component").distinct()
    )
    matchable = _prune_unmatchable_sets(
        sets.join(candidates, "node", "left_semi"), min_percent
    )
    tiled = _tiles(candidates.join(matchable, "node"), block_sets).join(sets, "node")
    tiles = tiled.select("hub", F.inline("tiles"), "component", "shingles")
    edges = tiles.groupBy("hub", "low", "high").applyInArrow(
        lambda tile: _edges_in_tile(tile, min_percent), EDGE_SCHEMA
    )
    # Materialize because a second Python UDF in this stage would double worker count and memory.
    return materialize(edges)


def _prune_unmatchable_sets(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return (node, n_shingles), dropping sets with too many unshared shingles to match any other.

    This lossless filter removes the many texts that share a bucket only due to a common passage.
    """
    sizes = sets.select("node", F.size("shingles").cast("long").alias("n_shingles"))
    by_shingle = sets.select("node", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    frequencies = by_shingle.agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unshared_counts = (
        frequencies.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    matchable = sizes.join(unshared_counts, "node", "left").filter(
        100 * n_shared >= min_percent * sizes.n_shingles
    )
    return matchable.drop("private")


def _tiles(candidates: DataFrame, block_sets: int) -> DataFrame:
    """Assign each node to its comparison tiles (pairs of blocks within its hub).

    Nodes in the hub component are already connected. Their blocks are numbered last and never
    paired with each other, so a large component with few outside nodes takes linear time.
    """
    in_hub = F.col("component") == F.col("hub")
    weight = F.greatest(F.lit(1.0), F.col("n_shingles") / SHINGLES_PER_SET)
    with_block_counts = with_group_totals(
        candidates,
        "hub",
        spread="node",
        having=F.col("is_mixed"),
        is_mixed=F.min("component") < F.max("component"),
        outer=block_count(F.sum(F.when(~in_hub, weight).otherwise(0)), block_sets),
        inner=block_count(F.sum(F.when(in_hub, weight).otherwise(0)), block_sets),
    )
    n_outer, n_inner = F.col("outer"), F.col("inner")
    block = F.when(in_hub, n_outer + hash_to_block("node", "inner")).otherwise(
        hash_to_block("node", "outer")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_hub, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.struct(
            F.least(block, other).alias("low"), F.greatest(block, other).alias("high")
        ),
    )
    return with_block_counts.select("hub", "node", "component", tiles.alias("tiles"))


def _edges_in_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    shingles, offsets = from_lists(tile["shingles"])
    sizes = np.diff(offsets)
    components = tile["component"].to_numpy()
    overlap = compute_intersection_sizes(shingles, offsets)
    is_similar = 100 * overlap >= min_percent * (sizes[:, None] + sizes - overlap)
    left, right = np.nonzero(is_similar & (components[:, None] < components))
    return spanning_edges(components[left], components[right])


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        hash(words[n:n + 4]) FOR n IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)
    ]) AS shingles
    FROM (
        SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')
                       .regexp_extract_all('[^ \x09-\x0D]+') AS words
        FROM documents
    )
), held AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS source FROM sets
    UNION SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(source) AS component_id,
       doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""
