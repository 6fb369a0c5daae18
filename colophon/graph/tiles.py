"""Partition a large graph into blocks of neighbours, so edges within a block need no shuffle.

Between supersteps, all values are stored in a table of *messages*. Each message is addressed to a
``block`` and has a few compressed arrays as its ``content``. One message per block, flagged ``own``,
holds the block's state and a progress metric in ``measure``. The others hold the values that its
authors receive from co-authors.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from io import BytesIO
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, expr, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from colophon.graph.blocks import closeness_order, assign_blocks
from colophon.graph.network import CoauthorGraph
from colophon.operators.joins import is_few
from colophon.sources.scratch import delete_materialized, materialize, temporarily

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIVERS_PER_TILE = 16_384

# Tiling pays off once the total edge count over this many supersteps exceeds the ``is_few`` limit.
_TYPICAL_PASSES = 10

# Sentinel target for tiles that aggregate members into their crowd, which is always in their block.
POOL_BLOCK = -1

_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "own": pa.bool_(),
        "content": pa.binary(),
        "measure": pa.float64(),
    }
)

Arrays = Sequence[np.ndarray]


class Tile(NamedTuple):
    """Edges from ``peers`` in one block to ``listeners`` in block ``target``, as slot indices."""

    target: int
    listeners: np.ndarray
    peers: np.ndarray
    weights: np.ndarray


# Maps a block's id, state, incoming messages and tiles to the messages for the next superstep.
Superstep = Callable[[int, Arrays, Iterator[Arrays], list[Tile]], Iterable[dict]]


@dataclass(frozen=True)
class TiledGraph:
    """A partitioned graph. ``seats`` maps each ``id`` to a ``block`` and ``slot``, crowds last."""

    seats: DataFrame
    tiles: DataFrame
    n_blocks: int

    def start(self, values: DataFrame) -> DataFrame:
        """Build initial states with one array per column except ``id``. Missing authors get zeros."""
        columns = values.drop("id").columns

        def build_state(block: pa.Table) -> pa.Table:
            arrays = [
                column.to_numpy() for column in block.sort_by("slot").select(columns)
            ]
            return pa.Table.from_pylist(
                [make_state(block["block"][0].as_py(), 0, *arrays)], _MESSAGE_SCHEMA
            )

        slot_values = self.seats.where("id >= 0").join(
            values.hint("shuffle_hash"), "id", "left"
        )
        return self._by_block(slot_values.fillna(0)).applyInArrow(
            build_state, from_arrow_schema(_MESSAGE_SCHEMA)
        )

    def advance(self, messages: DataFrame, step: Superstep) -> DataFrame:
        """Run one superstep and return the resulting messages. The tiles are not shuffled."""

        def run_superstep(inbox: pa.Table, tile_table: pa.Table) -> pa.Table:
            if not inbox.num_rows:
                return _MESSAGE_SCHEMA.empty_table()
            contents = inbox["content"]
            state_index = inbox["own"].to_pylist().index(True)
            incoming = (
                _deserialize_arrays(content)
                for i, content in enumerate(contents)
                if i != state_index
            )
            tiles = [
                Tile(target.as_py(), *(column.values.to_numpy() for column in columns))
                for target, *columns in zip(*tile_table.select(Tile._fields))
            ]
            outgoing = step(
                inbox["block"][0].as_py(),
                _deserialize_arrays(contents[state_index]),
                incoming,
                tiles,
            )
            return pa.Table.from_pylist(list(outgoing), _MESSAGE_SCHEMA)

        # Re-alias the columns so that one query plan can use the tiles in several supersteps.
        tiles = self.tiles.toDF(*self.tiles.columns).groupBy("block")
        return (
            self._by_block(messages)
            .cogroup(tiles)
            .applyInArrow(run_superstep, from_arrow_schema(_MESSAGE_SCHEMA))
        )

    def finish(self, messages: DataFrame, *columns: str) -> DataFrame:
        """Unpack the leading state arrays into the given double columns, with one row per ``id``."""

        def unpack_states(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, content in zip(batch["block"], batch["content"]):
                    arrays = [
                        array.astype(float)
                        for array in _deserialize_arrays(content)[: len(columns)]
                    ]
                    slots = np.arange(len(arrays[0]), dtype=np.int32)
                    key_arrays = [np.full_like(slots, block.as_py()), slots]
                    yield pa.record_batch(
                        [*key_arrays, *arrays], ["block", "slot", *columns]
                    )

        schema = ", ".join(
            ["block int", "slot int", *(f"{name} double" for name in columns)]
        )
        values = messages.where("own").mapInArrow(unpack_states, schema)
        return values.join(self.seats.hint("shuffle_hash"), ["block", "slot"]).drop(
            "block", "slot"
        )

    def _by_block(self, df: DataFrame):
        return df.repartitionById(self.n_blocks, "block").groupBy("block")


def should_tile(graph: CoauthorGraph) -> bool:
    return not is_few(graph.n_links * _TYPICAL_PASSES)


@contextmanager
def tiled(
    graph: CoauthorGraph, block_size: int, weight: str = "n_links"
) -> Iterator[TiledGraph]:
    """Partition into blocks of about ``block_size`` vertices plus edges, at least one per core."""
    graph_size = graph.n_links + graph.n_authors
    n_cores = graph.links.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(ceil(graph_size / block_size), n_cores)
    assignments = _assign_slots(graph, ceil(graph_size / n_blocks))
    # Edges between authors are symmetric, so one direction is enough for the slot lookup.
    links = graph.links.where("peer <= id").select("id", "peer", weight)
    if graph.crowds is not None:
        links = links.union(graph.crowds.select("peer", "id", weight))
    forward = (
        f"struct(block, slot, if(id < 0, {POOL_BLOCK}, target) AS target, listener)"
    )
    reverse = (
        "struct(target AS block, listener AS slot, block AS target, slot AS listener)"
    )
    directed_edges = f"inline(if(peer >= 0 AND peer < id, array({forward}, {reverse}), array({forward})))"
    tiles = (
        links.join(
            assignments.toDF("id", "target", "listener").hint("shuffle_hash"), "id"
        )
        .join(assignments.toDF("peer", "block", "slot").hint("shuffle_hash"), "peer")
        .select(expr(directed_edges), col(weight).cast("int"))
        .repartitionById(n_blocks, "block")
        .groupBy("block", "target", expr(f"listener div {RECEIVERS_PER_TILE} AS tile"))
        .agg(
            collect_list("listener").alias("listeners"),
            collect_list("slot").alias("peers"),
            collect_list(weight).alias("weights"),
        )
        .cache()
    )
    try:
        # Spark uses the partitioning of a cached table only once the cache is populated.
        tiles.count()
        yield TiledGraph(assignments, tiles, n_blocks)
    finally:
        tiles.unpersist()


def make_message(block: int, *arrays: np.ndarray) -> dict:
    """Serialize arrays into a message that ``block`` receives in the next superstep."""
    content = BytesIO()
    for array in arrays:
        np.save(content, array)
    compressed = pa.compress(content.getbuffer(), "zstd", asbytes=True)
    return {
        "block": block,
        "own": False,
        "content": content.tell().to_bytes(8) + compressed,
    }


def make_state(block: int, measure: float, *arrays: np.ndarray) -> dict:
    """Serialize arrays into the state that ``block`` keeps for the next superstep."""
    return make_message(block, *arrays) | {"own": True, "measure": float(measure)}


def aggregate_messages(
    values: np.ndarray, tiles: list[Tile], combine: Callable[[np.ndarray, Tile], Arrays]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each tile's target, distinct receivers, and sender values aggregated by ``combine``."""
    crowd_aggregates = [
        combine(values, tile) for tile in tiles if tile.target == POOL_BLOCK
    ]
    if crowd_aggregates:
        n_crowds = sum(len(crowd_slots) for crowd_slots, _ in crowd_aggregates)
        values = np.concatenate((values, np.zeros_like(values[:n_crowds])))
        for crowd_slots, crowd_values in crowd_aggregates:
            values[crowd_slots] = crowd_values
    for tile in tiles:
        if tile.target != POOL_BLOCK:
            yield tile.target, *combine(values, tile)


def _deserialize_arrays(content: pa.BinaryScalar) -> Arrays:
    buffer, arrays = content.as_buffer(), []
    size = int.from_bytes(buffer[:8])
    stream = BytesIO(pa.decompress(buffer[8:], size, "zstd", asbytes=True))
    while stream.tell() < size:
        arrays.append(np.load(stream))
    return arrays


def _assign_slots(graph: CoauthorGraph, block_size: int) -> DataFrame:
    """Co-locate neighbours, placing each crowd and all its members in its first member's block."""
    anchors = graph.authors.selectExpr("id AS seated", "id")
    if graph.crowds is not None:
        anchors = (
            graph.authors.join(graph.crowds, "id", "left")
            .selectExpr("id AS seated", "coalesce(~peer, id) AS id")
            .union(graph.crowds.where("id = ~peer").select("peer", "id"))
        )
    vertex_order = closeness_order(graph.authors, graph.links)
    senders = graph.links.selectExpr("greatest(peer, ~peer) AS id")
    slot = row_number().over(Window.partitionBy("block").orderBy(desc("seated"))) - 1
    with temporarily(
        assign_blocks(anchors, senders, vertex_order, block_size)
    ) as anchor_blocks:
        vertex_slots = anchors.join(anchor_blocks.hint("shuffle_hash"), "id").select(
            "seated", "block", slot
        )
        assignments = materialize(vertex_slots.toDF("id", "block", "slot"))
    delete_materialized(vertex_order)
    return assignments
