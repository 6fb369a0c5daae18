"""k-core decomposition of the co-author graph."""

import sys
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from colophon.graph.blocks import assign_blocks, neighbourhood_order
from colophon.graph.network import CoauthorGraph, coauthor_graph, weighted_sum
from colophon.graph.tiles import (
    POOL_BLOCK,
    Arrays,
    Tile,
    should_tile,
    make_message,
    make_state,
    tiled,
)
from colophon.operators.joins import broadcast_if_few, skew_safe_join
from colophon.session import task_count
from colophon.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
    materialize_with_metrics,
    union_materialized,
    temporarily,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of links that one task processes at a time.
LINKS_PER_BLOCK = 1_000_000

# Fewer links do not justify a separate task, since every block boundary can cost an extra pass.
MIN_LINKS_PER_TASK = 10_000

# Number of fixed-block passes between materializing the levels and checking for convergence.
PASSES_PER_CHECK = 4


def author_core_numbers(
    papers: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Compute each author's core number: the largest k for which they belong to the k-core.

    An author's ``level`` starts at their degree and decreases to the largest k such that k
    co-authors have a level of at least k (Montresor et al., "Distributed k-Core Decomposition",
    2013). In each pass, every block of authors iterates to local convergence.

    Blocks keep neighbours together so that updates propagate far within one pass. Every task gets
    a block, provided there are enough links.
    """
    with coauthor_graph(papers, lanes=False) as graph:
        compute_cores = (
            _core_numbers_by_fixed_blocks
            if should_tile(graph)
            else _core_numbers_by_shrinking_blocks
        )
        cores = compute_cores(graph, links_per_block)
    return graph.for_every_author(
        cores.selectExpr(
            "id", "bigint(degree) AS n_collaborators", "int(level) AS core_number"
        )
    ).fillna(0)


def _core_numbers_by_fixed_blocks(
    graph: CoauthorGraph, links_per_block: int
) -> DataFrame:
    """Compute core numbers for a large graph, with links in fixed blocks and no broadcasts."""
    with tiled(graph, links_per_block) as blocks:
        messages, previous = (
            blocks.advance(blocks.start(graph.degrees()), _init_levels),
            [],
        )
        while True:
            for _ in range(PASSES_PER_CHECK):
                messages = blocks.advance(messages, _update_levels)
            messages, metrics = materialize_with_metrics(
                messages, n_fallen=F.sum("measure")
            )
            delete_materialized(*previous)
            previous = [messages]
            if not metrics["n_fallen"]:
                return blocks.finish(messages, "degree", "level")


def _init_levels(
    block: int, own: Arrays, heard: Iterator[Arrays], tiles: list[Tile]
) -> Iterator[dict]:
    (degrees,) = own
    yield make_state(block, 0, degrees, degrees)
    yield from _send_levels(block, degrees, tiles)


def _update_levels(
    block: int, own: Arrays, heard: Iterator[Arrays], tiles: list[Tile]
) -> Iterator[dict]:
    degrees, before = own
    internal_links = [
        np.stack((tile.listeners, tile.peers))[
            :, _is_internal_link(tile, block, len(before))
        ]
        for tile in tiles
        if tile.target == block
    ]
    receivers, senders = np.hstack([np.empty((2, 0), int), *internal_links])
    histograms = (
        np.stack((np.cumsum(index_gaps), bins, counts))
        for ((index_gaps, bins, counts),) in heard
    )
    levels = _converge_levels(
        before, receivers, senders, *np.hstack([np.empty((3, 0), int), *histograms])
    )
    yield make_state(block, np.count_nonzero(levels != before), degrees, levels)
    yield from _send_levels(block, levels, tiles)


def _is_internal_link(tile: Tile, block: int, n_authors: int) -> np.ndarray:
    """Return a mask of the links that connect two authors within the block."""
    return (tile.target == block) & (tile.peers < n_authors) & (tile.weights > 0)


def _send_levels(block: int, levels: np.ndarray, tiles: list[Tile]) -> Iterator[dict]:
    """Send levels over non-internal links. A crowd sends a histogram of its members' levels."""
    n_authors, base = len(levels), levels.max() + 1
    crowd_keys = [
        tile.listeners.astype(int) * base + levels[tile.peers]
        for tile in tiles
        if tile.target == POOL_BLOCK
    ]
    keys = np.concatenate([np.arange(n_authors) * base + levels, *crowd_keys])
    keys, counts = np.unique(keys, return_counts=True)
    senders, sender_levels = np.divmod(keys, base)
    n_entries = np.bincount(senders)
    end_offsets = np.cumsum(n_entries)
    for tile in tiles:
        links = np.flatnonzero(~_is_internal_link(tile, block, n_authors))
        if tile.target == POOL_BLOCK or not len(links):
            continue
        links = links[np.argsort(tile.listeners[links])]
        sizes = n_entries[tile.peers[links]]
        entries = np.repeat(
            end_offsets[tile.peers[links]] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        links = np.repeat(links, sizes)
        index_gaps = np.diff(tile.listeners[links], prepend=0)
        yield make_message(
            tile.target,
            np.int32(
                [
                    index_gaps,
                    sender_levels[entries],
                    counts[entries] * tile.weights[links],
                ]
            ),
        )


def _core_numbers_by_shrinking_blocks(
    graph: CoauthorGraph, links_per_block: int
) -> DataFrame:
    """Compute core numbers for a small graph, broadcasting levels and repartitioning every pass.

    A level is final once a pass moves no author from at or above it to below it. Its authors are
    removed from the graph, and their co-authors keep only a count of them. Later passes therefore
    read only the remaining active authors, in progressively fewer blocks.
    """
    initial_levels = graph.degrees().withColumn("level", col("degree"))
    active, n_active = materialize_and_count(initial_levels)
    subgraph, n_links = graph, graph.links.count()
    final_histograms = materialize(active.selectExpr("id", "level", "0L AS n").limit(0))
    pass_results, positions = [], None
    while True:
        histograms = _neighbour_level_histograms(subgraph, active, n_active).union(
            final_histograms
        )
        load = n_links + n_active
        n_tasks = min(task_count(graph.links.sparkSession), load // MIN_LINKS_PER_TASK)
        n_blocks = max(load // links_per_block + 1, n_tasks)
        with ExitStack() as stack:
            with_blocks = active.withColumn("block", lit(0))
            if n_blocks > 1:
                if positions is None:
                    positions = neighbourhood_order(active, subgraph.links)
                assignments = assign_blocks(
                    active, subgraph.links, positions, ceil(load / n_blocks)
                )
                with_blocks = stack.enter_context(
                    temporarily(active.join(assignments, "id"))
                )
            with_blocks = broadcast_if_few(with_blocks, n_active)
            lazy_levels = _fall(with_blocks, histograms, subgraph.links, n_blocks)
            new_levels = stack.enter_context(temporarily(lazy_levels))
            marked, metrics = materialize_with_metrics(
                _mark_final_levels(new_levels), n_unsettled=count_if(~col("final"))
            )
        pass_results.append(marked)
        if not metrics["n_unsettled"]:
            break
        new_final_histograms = _neighbour_level_histograms(
            subgraph, marked.filter("final"), n_active
        ).union(final_histograms)
        active = marked.filter("NOT final")
        n_active = metrics["n_unsettled"]
        ids = broadcast_if_few(active.select("id"), n_active)
        superseded = (
            [final_histograms]
            if subgraph is graph
            else [final_histograms, subgraph.links]
        )
        final_histograms = materialize(
            new_final_histograms.join(ids, "id", "left_semi")
        )
        links, n_links = materialize_and_count(_links_among(subgraph.links, ids))
        subgraph = replace(graph, links=links)
        delete_materialized(*superseded)
    return union_materialized(pass_results).filter("final")


def _neighbour_level_histograms(
    graph: CoauthorGraph, senders: DataFrame, at_most: int
) -> DataFrame:
    """Count, as ``n``, each author ``id``'s co-authors among ``senders`` at each ``level``."""
    messages = senders.selectExpr("id", "level", "1 AS n")
    return graph.gather(
        messages, weighted_sum("n"), by=["level"], at_most=at_most
    ).filter("n > 0")


def _links_among(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the links into the given authors that come from one another or from crowds."""
    incoming = links.join(ids, "id", "left_semi")
    return incoming.filter("peer < 0").unionByName(
        incoming.join(ids.toDF("peer"), "peer", "left_semi")
    )


def _mark_final_levels(new_levels: DataFrame) -> DataFrame:
    # This unpartitioned window only processes one row per distinct level.
    lower_levels = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    levels = new_levels.groupBy("level").agg(F.max("before").alias("highest_start"))
    is_final = coalesce(F.max("highest_start").over(lower_levels), lit(0)) < col(
        "level"
    )
    return skew_safe_join(
        new_levels.drop("before"),
        levels.select("level", is_final.alias("final")),
        "level",
    )


def _fall(
    authors: DataFrame, histograms: DataFrame, links: DataFrame, n_blocks: int
) -> DataFrame:
    """Converge each ``block`` locally; return each author's new ``level`` and the one ``before``."""

    def converge_block(block: pa.Table) -> pa.Table:
        def extract_arrays(non_null_col: str, *columns: str) -> list[np.ndarray]:
            rows = block.filter(block[non_null_col].is_valid()).sort_by("id")
            return [
                rows[column].to_numpy() for column in ("id", non_null_col, *columns)
            ]

        ids, degrees, before = extract_arrays("degree", "level")
        histogram_owners, counts, neighbour_levels = extract_arrays("n", "level")
        receivers, senders = (
            np.searchsorted(ids, endpoint) for endpoint in extract_arrays("peer")
        )
        # Subtract co-authors in this block from the histograms, as their levels are tracked directly.
        histogram_owners = np.concatenate(
            (receivers, np.searchsorted(ids, histogram_owners))
        )
        neighbour_levels = np.concatenate((before[senders], neighbour_levels))
        counts = np.concatenate((-np.ones_like(receivers), counts))
        levels = _converge_levels(
            before, receivers, senders, histogram_owners, neighbour_levels, counts
        )
        return pa.table(
            {"id": ids, "degree": degrees, "before": before, "level": levels}
        )

    blocks = authors.select("id", "block")
    direct_links = (
        links.filter("peer >= 0 AND n_links > 0")
        .select("id", "peer")
        .join(blocks, "id")
    )
    internal_links = direct_links.join(
        blocks.toDF("peer", "block"), ["peer", "block"], "left_semi"
    )
    return (
        authors.select("id", "degree", "level", "block")
        .unionByName(histograms.join(blocks, "id"), allowMissingColumns=True)
        .unionByName(internal_links, allowMissingColumns=True)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(converge_block, "id long, degree long, before long, level long")
    )


def _converge_levels(
    before: np.ndarray,
    receivers: np.ndarray,
    senders: np.ndarray,
    *histograms: np.ndarray,
) -> np.ndarray:
    """Propagate levels from ``senders`` to ``receivers`` until stable, with the histograms fixed."""
    histogram_owners, neighbour_levels, counts = histograms
    owners = np.concatenate((receivers, histogram_owners))
    weights = np.concatenate((np.ones_like(receivers), counts))
    neighbour_levels = np.concatenate((before[senders], neighbour_levels))
    levels = before.copy()
    dirty = np.ones(len(before), bool)
    while dirty.any():
        # Each dirty author gets one bin for every level from their current one down to 0.
        sizes = (levels + 1) * dirty
        offsets = np.cumsum(sizes) - sizes
        entries = np.flatnonzero(dirty[owners])
        entry_owners = owners[entries]
        bins = offsets[entry_owners] + np.maximum(
            levels[entry_owners] - neighbour_levels[entries], 0
        )
        totals = np.cumsum(np.bincount(bins + 1, weights[entries], sizes.sum() + 1))
        candidate_levels = np.repeat(offsets + levels, sizes) - np.arange(sizes.sum())
        supported_levels = np.minimum(
            totals[1:] - np.repeat(totals[offsets], sizes), candidate_levels
        )
        levels[dirty] = np.maximum.reduceat(supported_levels, offsets[dirty])
        changed = np.flatnonzero(neighbour_levels[: len(senders)] != levels[senders])
        neighbour_levels[changed] = levels[senders[changed]]
        dirty[:] = False
        dirty[
            receivers[changed][neighbour_levels[changed] < levels[receivers[changed]]]
        ] = True
    return levels
