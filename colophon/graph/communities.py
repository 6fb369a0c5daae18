"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008)."""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, when

from colophon.functions.chance import hash_uniform
from colophon.graph.components import compose_merges, label_groups
from colophon.graph.network import CoauthorGraph, coauthor_graph, weighted_sum
from colophon.operators.joins import broadcast_if_few, skew_safe_join
from colophon.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

# Sweeps that lower modularity halve the move probability. A level ends once it falls to this value.
MIN_MOVE_PROBABILITY = 1 / 8

# Takes each node ``id`` with its community as ``option``, plus any columns that depend on it.
# Returns each ``node``'s edge ``weight`` to each option, and ``pull``, which excludes self-loops.
NeighbourAggregator = Callable[[DataFrame], DataFrame]


def research_communities(papers: DataFrame, min_gain: float = 0.03) -> DataFrame:
    """Deterministically partition all authors into communities of high modularity.

    At each level, nodes move between neighbouring communities in sweeps, and the communities then
    become the nodes of the next level. Sweeps and levels both stop once the relative modularity
    gain is at most ``min_gain``. Authors on exactly the same long author lists start in one
    community, which avoids enumerating their pairs, but each can still move out of it.
    """
    with coauthor_graph(papers, always_factor=True) as graph:
        nodes, metrics = materialize_with_metrics(
            _init_nodes(graph), total=F.sum("degree")
        )
        merges = [graph.authors.selectExpr("id AS node", "id AS component")]
        aggregator, edges = partial(_aggregate_over_coauthors, graph), None
        while metrics["total"]:
            merge, old_modularity, new_modularity = _move_nodes(
                nodes, aggregator, float(metrics["total"]), min_gain
            )
            merges.append(merge)
            if edges is not None and new_modularity - old_modularity <= min_gain * abs(
                new_modularity
            ):
                break
            edges = materialize(_coarsen(aggregator, merge))
            degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
            nodes, n_nodes = materialize_and_count(
                degrees.withColumn("community", col("node"))
            )
            aggregator = partial(_aggregate_over_edges, edges, n_nodes)
    members = graph.authors.join(compose_merges(merges).toDF("id", "community"), "id")
    return label_groups(members, "community")


def _init_nodes(graph: CoauthorGraph) -> DataFrame:
    """Return each linked author as a ``node`` with its ``degree`` and initial ``community``."""
    if graph.crowds is None:
        return graph.degrees().selectExpr("id AS node", "degree", "id AS community")
    with_crowds = graph.degrees().join(graph.crowds, "id", "left")
    return with_crowds.selectExpr(
        "id AS node", "degree", "coalesce(peer, id) AS community"
    )


def _aggregate_over_coauthors(graph: CoauthorGraph, options: DataFrame) -> DataFrame:
    group_cols = options.drop("id").columns
    messages = options.withColumn("weight", lit(1))
    aggregated = graph.gather(
        messages,
        weighted_sum("weight"),
        by=group_cols,
        at_most=graph.n_authors,
        by_author=True,
    )
    return aggregated.filter("weight > 0").selectExpr(
        "id AS node", *group_cols, "weight", "weight AS pull"
    )


def _aggregate_over_edges(
    edges: DataFrame, n_nodes: int, options: DataFrame
) -> DataFrame:
    return (
        edges.join(broadcast_if_few(options, n_nodes), "id")
        .groupBy("node", *options.drop("id").columns)
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(if(node = id, 0, weight)) AS pull"),
        )
    )


def _move_nodes(
    nodes: DataFrame,
    aggregator: NeighbourAggregator,
    total_degree: float,
    min_gain: float,
) -> tuple[DataFrame, float, float]:
    """Run one level's sweeps; return the best assignment and the modularity before and after.

    All nodes move simultaneously. To keep two nodes from just swapping communities, moves to a
    larger community are always taken, but moves to a smaller one only half the time. A sweep that
    still lowers modularity is retried with half the move probability.
    """
    history, move_probability = [], 1.0
    for sweep in count():
        proposals, metrics = materialize_with_metrics(
            _best_moves(nodes, aggregator, total_degree),
            modularity=F.sum(col("modularity").cast("decimal(28, 18)")),
            n_wishes=count_if(col("wish") != col("community")),
        )
        modularity = float(metrics["modularity"])
        if history and modularity < history[-1]:
            move_probability /= 2
            converged = move_probability <= MIN_MOVE_PROBABILITY
        else:
            below_min_gain = history and modularity - history[-1] <= min_gain * abs(
                modularity
            )
            best = proposals
            converged = below_min_gain or metrics["n_wishes"] == 0
            history.append(modularity)
        if converged:
            return (
                best.selectExpr("node", "community AS component"),
                history[0],
                history[-1],
            )
        threshold = when(col("upwards"), move_probability).otherwise(
            move_probability / 2
        )
        should_move = hash_uniform("node", lit(sweep)) < threshold
        community = when(should_move, col("wish")).otherwise(col("community"))
        nodes = best.select("node", "degree", community.alias("community"))


def _best_moves(
    nodes: DataFrame, aggregator: NeighbourAggregator, total_degree: float
) -> DataFrame:
    """Compute each node's modularity contribution and its highest-gain community, ``wish``."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    with_volumes = skew_safe_join(nodes, volumes, "community").withColumnRenamed(
        "volume", "own_volume"
    )
    options = with_volumes.selectExpr(
        "node AS id", "community AS option", "own_volume AS volume"
    )
    # The current community is a candidate even if the node has no edge into it. It is added
    # inline to each row, because a union would force another shuffle of all rows.
    neighbour_option = "struct(option, volume, weight, pull)"
    current_option = (
        "struct(community AS option, own_volume AS volume, 0L AS weight, 0L AS pull)"
    )
    candidates = (
        aggregator(options)
        .join(with_volumes.hint("shuffle_hash"), "node")
        .sortWithinPartitions("node", "degree", "community")
        .selectExpr(
            "node",
            "degree",
            "community",
            f"inline(array({neighbour_option}, {current_option}))",
        )
    )
    degree = col("degree")
    volume = col("volume")
    is_current = col("option") == col("community")
    gain = col("pull") - degree / total_degree * when(
        is_current, volume - degree
    ).otherwise(volume)
    size_rank = struct("volume", "option")
    best = F.max(struct(gain, is_current, size_rank.alias("standing")))["standing"]
    modularity = (col("weight") - degree / total_degree * volume) / total_degree
    return candidates.groupBy("node", "degree", "community").agg(
        best["option"].alias("wish"),
        (best > F.max(when(is_current, size_rank))).alias("upwards"),
        F.max(when(is_current, modularity)).alias("modularity"),
    )


def _coarsen(aggregator: NeighbourAggregator, merge: DataFrame) -> DataFrame:
    """Sum the edge ``weight`` from each community ``node`` to each community ``id``."""
    weights = aggregator(merge.toDF("id", "option")).join(merge, "node")
    return (
        weights.groupBy("component", "option")
        .sum("weight")
        .toDF("node", "id", "weight")
    )
