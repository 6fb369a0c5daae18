"""Near-duplicate detection with b-bit MinHash LSH, verified by exact Jaccard similarity.

LSH banding produces candidate buckets, but buckets are never expanded into all pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. A document's ``home`` is the minimum id across its buckets, so near duplicates usually share it.
   Documents are grouped by ``home``, and each group is split into blocks of bounded size.
3. In a multi-block group, each block is clustered independently, along with a few bridge documents
   replicated to all of the group's blocks. This connects a large duplicate cluster in linear time.
4. Unconnected documents that share a bucket are compared in a *tile*, a pair of blocks. Only block
   pairs within an already connected cluster are skipped, so no candidate is lost.

Each tile is prefiltered on packed signatures. Text is joined in only for documents that pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from colophon.functions.chance import hash_uniform
from colophon.graph.components import connected_components
from colophon.llm.documents import freeing_shuffles, document_key, drop_rejected
from colophon.llm.minhash import MinHash
from colophon.operators.joins import skew_safe_join
from colophon.session import task_count
from colophon.sources.scratch import materialize, materialize_with_metrics

BLOCK_SIZE = 256

# Long documents are weighted by size: one block slot per this many shingles.
SHINGLES_PER_SLOT = 2048

# Approximate number of bridge documents replicated to every block of a group.
N_BRIDGES = 16

TILE_KEY = ["low_block", "high_block"]


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``doc`` for each input row.

    ``component_id`` is the minimum id in the connected component, and that document is ``kept``.
    ``doc`` is the row key. Text is split on whitespace, with A-Z lowercased, and is never
    truncated. Rows with no words, null text or a null id match nothing and are kept. Rows sharing
    an id are treated as one document that can match on any of their texts. Other columns are
    ignored, and empty input returns no rows. ``block_size`` only affects task sizing.
    """
    texts = docs.select(document_key().alias("doc"), "text")
    with freeing_shuffles(docs.sparkSession):
        sketches = texts.select("doc", minhash.sketch("text").alias("sketch"))
        sketches = materialize(sketches.select("doc", "doc.doc_id", "sketch.*"))
        eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        first_per_hash = eligible.groupBy("set_hash").agg(
            min_by(struct("*"), "doc").alias("first")
        )
        representatives = materialize(first_per_hash.select("first.*"))
        exact_edges = eligible.select("set_hash", col("doc_id").alias("a")).join(
            representatives.select("set_hash", col("doc_id").alias("b")), "set_hash"
        )
        near_edges = _near_duplicate_edges(representatives, texts, minhash, block_size)
        components = materialize(
            connected_components(
                near_edges.union(exact_edges.filter("a != b").select("a", "b"))
            )
        )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    assignments = skew_safe_join(components, min_ids, "component").select(
        col("node").alias("doc_id"), "smallest"
    )
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(assignments, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "doc",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep each cluster's lowest-id document with all columns, and deduplicate repeated rows."""
    return drop_rejected(
        docs, near_duplicate_groups(docs, minhash).filter("NOT kept"), distinct=True
    )


def _near_duplicate_edges(
    representatives: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same components as all verified pairs would."""
    members = representatives.select("doc_id", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("home"), count("*").alias("n")
    )
    members = materialize(
        skew_safe_join(members, buckets.filter("n > 1").drop("n"), "bucket")
    )
    home_ids = members.groupBy("doc_id").agg(F.min("home").alias("home"))
    candidates = representatives.select(
        "doc", "doc_id", "n_shingles", "signature"
    ).join(home_ids, "doc_id")
    candidates = materialize(candidates.join(texts, "doc").dropDuplicates(["doc"]))
    texts = candidates.select("doc", "text")

    unclustered = candidates.drop("text").withColumns(
        {"label": col("doc_id"), "joined": lit(False)}
    )
    doc_blocks, metrics = materialize_with_metrics(
        _assign_blocks(unclustered, block_size), parts=F.max("n_parts")
    )
    if (metrics["parts"] or 0) > 1:
        doc_blocks = materialize(
            _assign_blocks(
                _cluster_hot_buckets(doc_blocks, texts, minhash, block_size), block_size
            )
        )
    known_edges = doc_blocks.filter("label != doc_id").select(
        col("doc_id").alias("a"), "label"
    )
    return _verified_edges(_assign_tiles(doc_blocks, members), texts, minhash).union(
        known_edges
    )


def _assign_blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each ``group`` (a large component, or the rest of a ``home``) into blocks."""
    group_key = when(col("joined"), col("label")).otherwise(col("home"))
    grouped = candidates.withColumn("group", xxhash64("joined", group_key))
    n_slots = F.sum(greatest(lit(1), col("n_shingles") / SHINGLES_PER_SLOT))
    group_sizes = grouped.groupBy("group").agg(
        ceil(n_slots / block_size).alias("n_parts"), count("*").alias("n_docs")
    )
    salt = pmod(xxhash64("doc"), col("n_parts"))
    return skew_safe_join(grouped, group_sizes, "group").withColumn(
        "block", xxhash64("group", salt)
    )


def _block_ids(group_col: str, n_parts_col: str) -> Column:
    salts = sequence(lit(0).cast("long"), col(n_parts_col) - 1)
    return transform(salts, lambda salt: xxhash64(group_col, salt))


def _cluster_hot_buckets(
    doc_blocks: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Assign a ``label`` per component in multi-block groups, and flag large ones as ``joined``."""
    is_bridge = hash_uniform("doc_id") * col("n_docs") < N_BRIDGES
    blocks = when(is_bridge, _block_ids("group", "n_parts")).otherwise(array("block"))
    hot_group_docs = doc_blocks.filter("n_parts > 1").withColumn(
        "low_block", explode(blocks)
    )
    tiles = hot_group_docs.withColumn("high_block", col("low_block"))
    components = materialize(
        connected_components(_verified_edges(tiles, texts, minhash))
    )
    labels = skew_safe_join(
        components, components.groupBy("component").count(), "component"
    )
    return doc_blocks.join(labels, col("doc_id") == col("node"), "left").select(
        "doc",
        "doc_id",
        "n_shingles",
        "signature",
        "home",
        coalesce("component", "doc_id").alias("label"),
        (coalesce("count", lit(1)) > block_size).alias("joined"),
    )


def _assign_tiles(doc_blocks: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each document to one tile per block of every group it shares a bucket with."""
    members = members.join(
        doc_blocks.select("doc_id", "group", "n_parts", "joined"), "doc_id"
    )
    bucket_groups = members.groupBy(
        "bucket", col("group").alias("other"), col("n_parts").alias("other_parts")
    ).count()
    candidate_groups = (
        skew_safe_join(members, bucket_groups, "bucket")
        .filter("group != other OR (count > 1 AND NOT joined)")
        .select("doc_id", "other", "other_parts")
        .distinct()
    )
    return (
        doc_blocks.join(candidate_groups, "doc_id")
        .withColumn("opposite", explode(_block_ids("other", "other_parts")))
        .withColumn("low_block", least("block", "opposite"))
        .withColumn("high_block", greatest("block", "opposite"))
    )


def _verified_edges(tiles: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges between cluster labels connected by verified matches within each tile."""

    def prefilter(tile: pa.Table) -> pa.Table:
        return tile.filter(_candidate_pair_mask(minhash, tile).any(axis=1))

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(minhash, tile)

    n_tasks = task_count(tiles.sparkSession)
    tiles = tiles.select(*TILE_KEY, "doc", "block", "label", "signature")
    return (
        tiles.repartition(n_tasks, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(prefilter, tiles.schema.simpleString())
        .join(texts, "doc")
        .repartition(n_tasks, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(verify, "a long, b long")
    )


def _candidate_pair_mask(minhash: MinHash, tile: pa.Table) -> np.ndarray:
    labels = tile["label"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_candidate = minhash.estimates(tile["signature"]) >= minhash.lowest_estimate()
    if tile["low_block"][0] != tile["high_block"][0]:
        is_candidate &= blocks[:, None] != blocks
    return is_candidate & (labels[:, None] != labels)


def _verify_tile(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    is_candidate = np.triu(_candidate_pair_mask(minhash, tile))
    shingle_sets = list(minhash.shingle_sets(tile["text"].combine_chunks()))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    shingle_mask = np.zeros(len(vocabulary), bool)

    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    for row, row_shingles in enumerate(shingle_sets):
        candidates = np.flatnonzero(is_candidate[row] & (labels != labels[row]))
        if len(candidates):
            shingle_mask[row_shingles] = True
            hits = shingle_mask[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            shingle_mask[row_shingles] = False
            n_shared = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            is_match = 100 * n_shared >= minhash.percent * (
                sizes[row] + sizes[candidates] - n_shared
            )
            labels[np.isin(labels, labels[candidates[is_match]])] = labels[row]
    return pa.table({"a": initial_labels, "b": labels}).filter(initial_labels != labels)
