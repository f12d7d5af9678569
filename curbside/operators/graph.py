"""Graph algorithms built on iterative joins, using reliable checkpoints to truncate lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.workspace import checkpoint_dataframe, materialize

STEPS_PER_JOB = 6

# Path cost is encoded as length * _MAX_LINKS + hop count, so a single min() finds the
# shortest path and breaks ties by fewest hops.
_MAX_LINKS = 1 << 20
# The self-loop on the hub node keeps the random walk from oscillating.
_HUB_SELF_LOOP_PROBABILITY = 0.2


def compute_pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges_df`` has ``source``, ``target`` and ``weight`` columns. With probability ``damping``,
    the random walk follows an edge in proportion to its weight. Otherwise, and always at a
    dangling node, it teleports to a random node.

    Teleports are routed through a virtual hub node (null id), so each iteration is one join and
    sum with no global aggregate. Iteration stops once no score's relative change over a job
    exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("follow must be at least 0 and below 1")
    endpoints_df = edges_df.select(F.col("source").alias("node"), "weight").union(
        edges_df.select("target", F.lit(0))
    )
    nodes_df = checkpoint_dataframe(
        endpoints_df.groupBy("node").agg(F.sum("weight").alias("outflow"))
    )
    node_count = nodes_df.count()
    if node_count == 0:
        return nodes_df.select("node", F.lit(0.0).alias("score"))
    hub = F.lit(None).cast(edges_df.schema["source"].dataType)
    transitions_df = materialize(
        edges_df.join(nodes_df, F.col("source") == F.col("node"))
        .select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("outflow")).alias("chance"),
        )
        .union(
            nodes_df.select(
                "node", hub, F.when(F.col("outflow") > 0, 1 - damping).otherwise(1.0)
            )
        )
        .union(
            nodes_df.select(
                hub, "node", F.lit((1 - _HUB_SELF_LOOP_PROBABILITY) / node_count)
            )
        )
        .union(
            edges_df.sparkSession.range(1).select(
                hub, hub, F.lit(_HUB_SELF_LOOP_PROBABILITY)
            )
        )
    )
    scores_df = nodes_df.select("node", F.lit(1 / node_count).alias("score"))
    while True:
        previous_scores_df = scores_df.withColumnRenamed("score", "earlier")
        for _ in range(STEPS_PER_JOB):
            scores_df = (
                transitions_df.join(
                    scores_df, F.col("source").eqNullSafe(F.col("node"))
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("score") * F.col("chance")).alias("score"))
            )
        scores_df = checkpoint_dataframe(scores_df)
        max_relative_change, total_score = (
            scores_df.join(previous_scores_df, "node")
            .agg(F.max(F.abs(F.col("earlier") / F.col("score") - 1)), F.sum("score"))
            .first()
        )
        if max_relative_change <= tolerance:
            return scores_df.dropna().withColumn("score", F.col("score") / total_score)


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` for every connected pair of distinct nodes.

    The ``links`` column holds the lowest hop count among equally short paths.

    ``edges_df`` has ``source``, ``target`` and a positive integer ``length``. Each iteration
    extends only the paths that improved in the previous one, until none improve. Materialize
    ``edges_df`` first, as every iteration reads it.
    """
    cost = (F.col("length") * _MAX_LINKS + 1).alias("cost")
    next_hops_df = edges_df.select("source", "target", cost).toDF(
        "via", "next", "step_cost"
    )
    paths_df = next_hops_df.toDF("source", "target", "cost").withColumn(
        "improved", F.lit(True)
    )
    while not (frontier_df := paths_df.filter("improved")).isEmpty():
        extended_df = (
            frontier_df.toDF("source", "via", "cost", "improved")
            .join(next_hops_df, "via")
            .filter(F.col("source") != F.col("next"))
            .select("source", "next", F.col("cost") + F.col("step_cost"), F.lit(None))
        )
        paths_df = checkpoint_dataframe(
            paths_df.select("source", "target", "cost", F.col("cost").alias("known"))
            .union(extended_df)
            .groupBy("source", "target")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
    return paths_df.select(
        "source",
        "target",
        F.call_function("div", F.col("cost"), F.lit(_MAX_LINKS)).alias("length"),
        (F.col("cost") % _MAX_LINKS).cast("int").alias("links"),
    )


def connected_components(
    successors_df: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Label each ``node`` with the id of its connected ``component``.

    Every node has exactly one ``successor``, possibly itself, and ``graph_keys`` identify
    independent graphs. Each component therefore has a single cycle, whose smallest node id is
    used as the label. Pointer jumping doubles the lookahead on each iteration, so a chain of
    n nodes takes about log2(n) iterations.
    """
    keys = list(graph_keys)
    state_df = successors_df.select(
        *keys,
        "node",
        "successor",
        F.col("successor").alias("ahead"),
        F.col("node").alias("least"),
    )
    while True:
        lookahead_df = state_df.select(*keys, "node", "ahead", "least").toDF(
            *keys, "ahead", "further", "component"
        )
        state_df = checkpoint_dataframe(
            state_df.join(lookahead_df, [*keys, "ahead"]).select(
                *keys,
                "node",
                "successor",
                F.col("further").alias("ahead"),
                F.least("least", "component").alias("least"),
                "component",
            )
        )
        labels_df = state_df.select(*keys, "node", "component")
        next_labels_df = labels_df.toDF(*keys, "successor", "next_component")
        mismatched_df = state_df.join(next_labels_df, [*keys, "successor"]).filter(
            "component != next_component"
        )
        if mismatched_df.isEmpty():
            return labels_df
        state_df = state_df.drop("component")
