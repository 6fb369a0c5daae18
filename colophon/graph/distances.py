"""Shortest-path distances between authors and label propagation over the co-author graph."""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log2,
    pmod,
    posexplode,
    when,
)

from colophon.analyses.questions import top_authors_in_area
from colophon.functions.chance import hash_uniform
from colophon.graph.network import CoauthorGraph, coauthor_graph, weighted_sum
from colophon.graph.tiles import (
    Arrays,
    Tile,
    should_tile,
    make_message,
    aggregate_messages,
    make_state,
    tiled,
)
from colophon.operators.papers import get_main_areas
from colophon.operators.ranking import most_frequent
from colophon.session import single_row_df
from colophon.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of vertices plus edges that one task merges sketches for.
SKETCH_BLOCK_SIZE = 1_000_000


def collaboration_distance(papers: DataFrame, area: str = "Database") -> DataFrame:
    """Return each author's distance from an area's top author and the next hop on that path."""

    def expand_frontier(subgraph: CoauthorGraph, frontier: DataFrame) -> DataFrame:
        return subgraph.gather(
            frontier.selectExpr("id", "id AS via"), expr("min(via) AS via")
        )

    top_author = top_authors_in_area(papers, area, k=1)
    with coauthor_graph(papers) as graph:
        source = graph.authors.join(top_author, "author").selectExpr("id", "id AS via")
        visited = graph.flood(source, expand_frontier)
    distances = visited.join(graph.authors.toDF("via_author", "via"), "via").select(
        "id",
        col("hops").alias("distance"),
        when(col("hops") > 0, col("via_author")).alias("via_author"),
    )
    return graph.for_every_author(distances)


def area_propagation(papers: DataFrame) -> DataFrame:
    """Assign each unlabelled author the most frequent main area among their labelled co-authors."""

    def expand_frontier(subgraph: CoauthorGraph, frontier: DataFrame) -> DataFrame:
        votes = frontier.selectExpr("id", "area", "1 AS votes")
        vote_counts = subgraph.gather(votes, weighted_sum("votes"), by=["area"])
        return vote_counts.groupBy("id").agg(
            most_frequent("area", "votes").alias("area")
        )

    seed_areas = get_main_areas(papers).toDF("author", "area")
    with coauthor_graph(papers) as graph:
        visited = graph.flood(
            graph.authors.join(seed_areas, "author").drop("author"), expand_frontier
        )
    return graph.for_every_author(visited).withColumnRenamed("hops", "round_no")


def approx_separation(
    papers: DataFrame, max_distance: int = 8, lg_k: int = 10
) -> DataFrame:
    """Estimate how many ordered pairs of authors are within each distance of each other.

    Each author has a HyperLogLog sketch of the authors reachable so far (their ball), and each
    iteration merges in the sketches of their co-authors (Boldi et al., "HyperANF", 2011). With
    ``2 ** lg_k`` buckets the standard error is about ``1.04 / 2 ** (lg_k / 2)``.
    """
    with coauthor_graph(papers, lanes=False) as graph:
        estimate_pairs = (
            _reachable_pairs_by_blocks
            if should_tile(graph)
            else _reachable_pairs_by_joins
        )
        totals = list(accumulate(estimate_pairs(graph, max_distance, lg_k), max))

    series = single_row_df(papers.sparkSession).select(posexplode(lit(totals)))
    return series.selectExpr("pos + 1 AS max_distance", "col AS approx_pairs")


def _reachable_pairs_by_joins(
    graph: CoauthorGraph, max_distance: int, lg_k: int
) -> Iterator[float]:
    """Yield the estimated pair count per distance. Sends one sketch per edge, so suits small graphs."""
    union_agg = hll_union_agg("ball").alias("ball")
    n_others = F.sum(hll_sketch_estimate("ball") - 1.0)
    previous = []
    initial_balls = graph.authors.groupBy("id").agg(
        hll_sketch_agg("author", lg_k).alias("ball")
    )
    initial_balls = materialize(initial_balls)
    balls = (
        graph.gather(initial_balls, union_agg)
        .union(initial_balls)
        .groupBy("id")
        .agg(union_agg)
    )
    for _ in range(max_distance):
        balls, metrics = materialize_with_metrics(balls, n_others=n_others)
        delete_materialized(*previous)
        yield graph.n_authors + (metrics["n_others"] or 0.0)
        previous = [balls]
        balls = graph.gather(balls, union_agg, bulky=True)


def _reachable_pairs_by_blocks(
    graph: CoauthorGraph, max_distance: int, lg_k: int
) -> Iterator[float]:
    """Yield the estimated pair count per distance. Each block pre-merges its sketches per receiver."""
    bucket = pmod(F.hash("author"), lit(1 << lg_k)).alias("bucket")
    rank = ceil(-log2(hash_uniform("author"))).alias("rank")
    with tiled(graph, SKETCH_BLOCK_SIZE) as tiled_graph:
        initial_states, previous = (
            tiled_graph.start(graph.authors.select("id", bucket, rank)),
            [],
        )
        messages = tiled_graph.advance(initial_states, partial(_init_sketches, lg_k))
        for distance in range(1, max_distance + 1):
            next_messages = tiled_graph.advance(
                messages, partial(_propagate_sketches, distance < max_distance)
            )
            messages, metrics = materialize_with_metrics(
                next_messages, n_pairs=F.sum("measure")
            )
            delete_materialized(*previous)
            previous = [messages]
            yield metrics["n_pairs"]
        delete_materialized(*previous)


def _init_sketches(
    lg_k: int, block: int, own: Arrays, heard: Iterator[Arrays], tiles: list[Tile]
) -> Iterator[dict]:
    buckets, ranks = own
    balls = np.zeros((len(buckets), 1 << lg_k), np.uint8)
    balls[np.arange(len(buckets)), buckets] = ranks
    return _propagate_sketches(True, block, [balls], heard, tiles)


def _propagate_sketches(
    onwards: bool, block: int, own: Arrays, heard: Iterator[Arrays], tiles: list[Tile]
) -> Iterator[dict]:
    """Merge incoming sketches into a block's own, estimate their sizes, and propagate if ``onwards``."""
    (balls,) = own
    for slots, incoming in heard:
        balls[slots] = np.maximum(balls[slots], incoming)
    n_pairs = _sum_cardinality_estimates(balls)
    if not onwards:
        yield make_state(block, n_pairs)
        return
    next_balls = balls.copy()
    for target, slots, merged in aggregate_messages(balls, tiles, _union_sketches):
        if target == block:
            next_balls[slots] = np.maximum(next_balls[slots], merged)
        else:
            yield make_message(target, slots, merged)
    yield make_state(block, n_pairs, next_balls)


def _union_sketches(balls: np.ndarray, tile: Tile) -> Arrays:
    """Merge sketches per receiver, vectorized over all first senders, then all second, and so on."""
    order = np.lexsort((tile.peers, tile.listeners))
    slots, starts, counts = np.unique(
        tile.listeners[order], return_index=True, return_counts=True
    )
    senders = tile.peers[order]
    # Receivers with the same first sender have similar sketches, which compress best when adjacent.
    degree_order = np.lexsort((senders[starts], -counts))
    starts = starts[degree_order]
    merged = balls[senders[starts]]
    for offset, n_active in enumerate(
        len(slots) - np.cumsum(np.bincount(counts))[1:-1], 1
    ):
        np.maximum(
            merged[:n_active],
            balls[senders[starts[:n_active] + offset]],
            out=merged[:n_active],
        )
    return slots[degree_order], merged


def _sum_cardinality_estimates(balls: np.ndarray) -> float:
    """Sum the sketches' estimates (Ertl, "New Cardinality Estimation Algorithms", 2017)."""
    n_buckets, total = balls.shape[1], 0.0
    for chunk in np.array_split(balls, len(balls) // 512 + 1):
        n_empty = n_buckets - np.count_nonzero(chunk, axis=1)
        harmonic_sum = np.exp2(-chunk.astype(np.float32)).sum(axis=1, dtype=float)
        empty_ratio = n_empty / n_buckets
        for exponent in range(n_buckets.bit_length() + 4):
            empty_ratio = empty_ratio**2
            harmonic_sum += n_buckets * empty_ratio * 2**exponent
        total += (n_buckets**2 / (2 * np.log(2)) / harmonic_sum).sum()
    return total
