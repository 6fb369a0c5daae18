"""Remove long substrings that occur more than once in a corpus, using suffix arrays.

A single suffix array would be many times the size of the corpus. Instead, suffixes are partitioned
by a key that depends only on their first ``min_bytes`` bytes, and each shard builds its own array.
Suffixes that share this prefix still sort next to each other. A key that occurs only once has
unique suffixes, so their bytes are never shuffled to a shard.

A hot key with too many chunks for one shard is split without losing matches. Its chunks are
deduplicated, then split again using a longer anchor and finally the full window.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from colophon.llm.documents import (
    with_lookup_columns,
    bind_once,
    with_derived_columns,
    freeing_shuffles,
    document_key,
    text_or_empty,
)
from colophon.llm.minimizers import split_by_minimizer
from colophon.llm.suffix_array import (
    SEPARATOR,
    common_prefix_lengths,
    suffix_prefix_view,
    sort_suffixes,
)
from colophon.operators.joins import skew_safe_join
from colophon.session import task_count
from colophon.sources.scratch import materialize, materialize_with_metrics, temporarily

CHUNKS_PER_SHARD = 1024


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, shard_pieces: int = CHUNKS_PER_SHARD
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``min_bytes`` UTF-8 bytes.

    All occurrences are removed, including repeats within a document. A substring never crosses a
    document boundary. Adds ``spans``, the maximal removed ranges as ``start`` and exclusive
    ``end``, and ``kept_bytes``, the remaining bytes. ``text`` is replaced by those bytes, with
    U+FFFD where a removal split a character. Existing columns with these names are overwritten and
    all others are unchanged.

    A null text stays null and has empty ``kept_bytes``. Texts are never truncated. Every row counts
    as an occurrence of its text, whether its id is unique, duplicated or null. Empty input returns
    no rows. ``shard_pieces`` only affects task sizing, not the result.
    """
    data = text_or_empty().cast("binary")
    texts = docs.select(
        document_key().alias("doc"), lit(0).alias("offset"), data.alias("data")
    )
    with freeing_shuffles(docs.sparkSession):
        spans = materialize(
            _merge_ranges(_find_repeated_ranges(texts, min_bytes, shard_pieces))
        )
    docs_with_spans = with_lookup_columns(
        docs,
        document_key(),
        spans,
        lambda match: {"spans": coalesce(match.spans, array())},
    )

    def build_output_columns(remaining_text: Column) -> dict[str, Column]:
        text = when(col("text").isNotNull(), make_valid_utf8(remaining_text))
        return {"kept_bytes": remaining_text.cast("binary"), "text": text}

    return with_derived_columns(
        docs_with_spans,
        bind_once(data, lambda text_bytes: _remove_spans(text_bytes, col("spans"))),
        build_output_columns,
    )


def _find_repeated_ranges(
    texts: DataFrame, window_size: int, shard_pieces: int
) -> DataFrame:
    """Return the ``start`` to ``end`` byte ranges covering the repeated windows of each ``doc``."""
    range_dfs = []
    for anchor_size in sorted(
        {max(window_size // 6, 1), window_size - window_size // 6, window_size}
    ):
        with temporarily(
            split_by_minimizer(texts, window_size, anchor_size)
        ) as chunk_bounds:
            chunks, counts = materialize_with_metrics(
                _find_candidate_chunks(texts, chunk_bounds, window_size, shard_pieces),
                hot=count_if("hot"),
                calm=count_if(~col("hot")),
            )
        n_shards = counts["calm"] // shard_pieces + 1
        range_dfs.append(
            _search_chunks(chunks.filter("NOT hot"), window_size, n_shards)
        )
        if not counts["hot"]:
            break
        hot_chunks = chunks.filter("hot")
        distinct_chunks = materialize(
            hot_chunks.groupBy("data").agg(
                count("*").alias("n_copies"),
                F.min(struct("doc", "offset")).alias("first"),
            )
        )
        duplicate_chunks = hot_chunks.join(
            distinct_chunks.filter("n_copies > 1"), "data", "left_semi"
        )
        range_dfs.append(
            duplicate_chunks.select("doc", "offset", col("offset") + length("data"))
        )
        texts = distinct_chunks.select("first.*", "data")
    return reduce(DataFrame.union, range_dfs)


def _find_candidate_chunks(
    texts: DataFrame, chunk_bounds: DataFrame, window_size: int, shard_pieces: int
) -> DataFrame:
    """Extract the chunks that may contain a repeat, flagging those with a ``hot`` key."""
    key_counts = chunk_bounds.groupBy("key").agg(
        F.sum(col("periodic").cast("int") + 1).alias("n")
    )
    repeated_keys = key_counts.filter("n > 1").select(
        "key", (col("n") > shard_pieces).alias("hot")
    )
    candidate_bounds = (
        skew_safe_join(chunk_bounds, repeated_keys, "key")
        .groupBy("doc", "offset")
        .agg(collect_set(struct("start", "n_windows", "key", "hot")).alias("pieces"))
    )
    return (
        skew_safe_join(texts, candidate_bounds, ["doc", "offset"])
        .select("doc", "offset", "data", inline(sort_array("pieces")))
        .select(
            "doc",
            (col("offset") + col("start")).alias("offset"),
            substring(
                "data", col("start") + 1, col("n_windows") + window_size - 1
            ).alias("data"),
            "key",
            "hot",
        )
    )


def _search_chunks(chunks: DataFrame, window_size: int, n_shards: int) -> DataFrame:
    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window_size)

    doc_type = chunks.schema["doc"].dataType.simpleString()
    return (
        chunks.select(
            "doc", "offset", "data", pmod(xxhash64("key"), n_shards).alias("shard")
        )
        .repartition(task_count(chunks.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(search, f"doc {doc_type}, start int, end int")
    )


def _search_shard(shard: pa.Table, window_size: int) -> pa.Table:
    """Find a shard's repeated ranges by sorting its full windows and comparing adjacent ones."""
    chunks = shard["data"].to_pylist()
    lengths = np.array([len(chunk) for chunk in chunks])
    chunk_starts = np.cumsum(lengths + len(SEPARATOR)) - lengths - len(SEPARATOR)
    n_windows = lengths - window_size + 1
    window_starts = np.repeat(
        chunk_starts - np.cumsum(n_windows) + n_windows, n_windows
    )
    window_starts += np.arange(len(window_starts))

    suffixes = suffix_prefix_view(SEPARATOR.join(chunks), window_size)
    suffix_array = sort_suffixes(suffixes, window_starts)
    matches_next = common_prefix_lengths(suffixes, suffix_array) == window_size
    is_repeated = np.zeros(len(suffixes), bool)
    is_repeated[suffix_array[:-1][matches_next]] = is_repeated[
        suffix_array[1:][matches_next]
    ] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    row_indices = np.searchsorted(chunk_starts, run_starts, side="right") - 1
    shift = (shard["offset"].to_numpy() - chunk_starts)[row_indices]
    return pa.table(
        {
            "doc": shard["doc"].take(row_indices),
            "start": pa.array(run_starts + shift, pa.int32()),
            "end": pa.array(run_ends + shift + window_size - 1, pa.int32()),
        }
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    """
    starts, ends = col("starts"), col("ends")

    def has_gap_before(index: Column) -> Column:
        return coalesce(get(ends, index - 1) < get(starts, index), lit(True))

    spans = zip_with(
        F.filter(starts, lambda _, index: has_gap_before(index)),
        F.filter(ends, lambda _, index: has_gap_before(index + 1)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return (
        ranges.groupBy("doc")
        .agg(collect_set(struct("start", "end")).alias("ranges"))
        .withColumns(
            {"starts": sort_array("ranges.start"), "ends": sort_array("ranges.end")}
        )
        .select("doc", spans.alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may be invalid UTF-8."""
    segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(data)),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")
