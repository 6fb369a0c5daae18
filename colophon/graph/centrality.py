"""PageRank centrality of authors in the co-author graph."""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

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
from colophon.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of authors and links processed by one task.
PAGERANK_BLOCK_SIZE = 4_000_000

# Number of block passes between materializing the scores and checking for convergence.
PASSES_PER_CHECK = 4


def author_pagerank(
    papers: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank for linked authors, weighted by shared papers and scaled to a mean of 1.

    Iteration stops when no residual exceeds ``tolerance * (1 - damping)``, which guarantees that
    every score is within the relative ``tolerance`` of the exact solution.
    """
    with coauthor_graph(papers, lanes=False) as graph:
        compute_pagerank = (
            _pagerank_by_blocks if should_tile(graph) else _pagerank_by_joins
        )
        scores = compute_pagerank(graph, damping, tolerance * (1 - damping))
    return graph.authors.join(scores, "id").select("author", "score")


def _pagerank_by_joins(
    graph: CoauthorGraph, damping: float, max_miss: float
) -> DataFrame:
    """Compute PageRank by joining the scores to the links on every pass. Suits small graphs."""
    initial_scores = graph.degrees("n_papers").selectExpr(
        "*", "1D AS score", "1D AS before"
    )
    scores = materialize(initial_scores)
    residual = expr("max(abs(implied - before))")
    for momentum in _chebyshev_weights(damping):
        next_scores, metrics = materialize_with_metrics(
            _pagerank_step(graph, scores, damping, momentum), miss=residual
        )
        delete_materialized(scores)
        scores = next_scores
        if (metrics["miss"] or 0) <= max_miss:
            return scores.selectExpr("id", "implied AS score")


def _pagerank_by_blocks(
    graph: CoauthorGraph, damping: float, max_miss: float
) -> DataFrame:
    """Compute PageRank over graph blocks that exchange only score deltas."""
    momenta = _chebyshev_weights(damping)
    previous = []
    with tiled(graph, PAGERANK_BLOCK_SIZE, "n_papers") as blocks:
        degrees = blocks.start(graph.degrees("n_papers"))
        messages = blocks.advance(degrees, partial(_init_scores, damping))
        while True:
            for momentum in islice(momenta, PASSES_PER_CHECK):
                messages = blocks.advance(
                    messages, partial(_update_scores, damping, momentum)
                )
            messages, metrics = materialize_with_metrics(
                messages, miss=F.max("measure")
            )
            delete_materialized(*previous)
            previous = [messages]
            if metrics["miss"] <= max_miss:
                return blocks.finish(messages, "degree", "score").filter("degree > 0")


def _init_scores(
    damping: float, block: int, own: Arrays, heard: Iterator[Arrays], tiles: list[Tile]
) -> Iterator[dict]:
    """Initialize scores to 0 and propagate a delta of 1 for every linked author."""
    (degrees,) = own
    deltas = (degrees > 0).astype(np.float32)
    return _propagate_deltas(
        damping,
        block,
        tiles,
        degrees,
        np.zeros_like(deltas),
        (1 - damping) * deltas,
        deltas,
    )


def _update_scores(
    damping: float,
    momentum: float,
    block: int,
    own: Arrays,
    heard: Iterator[Arrays],
    tiles: list[Tile],
) -> Iterator[dict]:
    degrees, scores, residuals, deltas = own
    for index_gaps, inflow in heard:
        residuals[np.cumsum(index_gaps)] += inflow
    next_deltas = momentum * residuals + (momentum - 1) * deltas
    return _propagate_deltas(
        damping, block, tiles, degrees, scores + deltas, residuals, next_deltas
    )


def _propagate_deltas(
    damping: float, block: int, tiles: list[Tile], *own: np.ndarray
) -> Iterator[dict]:
    """Propagate score deltas to neighbours to compute the residuals left after applying them.

    Single precision is enough, because rounding errors shrink along with the deltas and residuals.
    """
    degrees, scores, residuals, deltas = own
    next_residuals = residuals - deltas
    shares = damping * deltas.astype(float) / np.maximum(degrees, 1)
    for target, indices, inflow in aggregate_messages(shares, tiles, _add_up):
        if target == block:
            next_residuals[indices] += inflow
        else:
            index_gaps = np.diff(indices, prepend=0)
            yield make_message(
                target,
                index_gaps.astype(np.min_scalar_type(index_gaps.max())),
                np.float32(inflow),
            )
    yield make_state(
        block, np.abs(residuals).max(), degrees, scores, next_residuals, deltas
    )


def _add_up(shares: np.ndarray, tile: Tile) -> Arrays:
    offset = tile.listeners.min()
    receivers = tile.listeners - offset
    unique_receivers = np.flatnonzero(np.bincount(receivers))
    return (
        unique_receivers + offset,
        np.bincount(receivers, shares[tile.peers] * tile.weights)[unique_receivers],
    )


def _pagerank_step(
    graph: CoauthorGraph, scores: DataFrame, damping: float, momentum: float
) -> DataFrame:
    """Compute the plain PageRank update, ``implied``, and the next ``score`` with momentum."""
    shares = scores.selectExpr("id", "score / degree AS share")
    inflow = graph.gather(
        shares, weighted_sum("share", "n_papers"), at_most=graph.n_authors
    )
    previous = col("before")
    implied = 1 - damping + damping * col("share")
    return scores.join(inflow, "id").select(
        "id",
        "degree",
        implied.alias("implied"),
        (previous + momentum * (implied - previous)).alias("score"),
        col("score").alias("before"),
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights, which save two thirds of passes on undirected graphs.

    The first steps are not accelerated, because plain steps raise hubs to their high scores fastest.
    """
    yield from (1.0, 1.0, 1.0)
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
