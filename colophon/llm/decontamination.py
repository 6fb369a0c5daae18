"""Detect benchmark items in documents using an inverted index of the items' shingles.

The shingle at every word position of a document is looked up, so every passage that meets the
similarity threshold is found, regardless of its position or how it was edited. Shingles are
compared as 64-bit hashes.

Arrays are unnested with ``explode_outer`` because Spark adds a non-empty filter for a plain
``explode``, which would tokenize every text a second time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    greatest,
    inline,
    lag,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from colophon.llm.documents import (
    with_lookup_columns,
    freeing_shuffles,
    document_key,
    text_or_empty,
    drop_rejected,
)
from colophon.operators.joins import broadcast_if_few, skew_safe_join
from colophon.sources.scratch import materialize, materialize_and_count

# Weight of a shingle that is unique to one item. Integer weights keep sums order-independent.
FULL_WEIGHT = 720_720


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return one row per matching document and item: ``doc``, ``item_id``, ``similarity``, ``start``.

    ``doc`` is the document key, which includes ``doc_id``. ``similarity`` is the fraction of the
    item's shingle weight contained in the best passage, and ``start`` is that passage's word
    offset; ties go to the earliest. A passage starts with one of the item's shingles and is 20%
    longer than the item. Shingles are weighted by inverse item frequency, so a shared question
    template contributes little. Case and punctuation are ignored. Every copy that reaches
    ``min_similarity`` is found.

    Texts are never truncated. Null and empty texts match nothing, and items shorter than one
    shingle are skipped as too generic. Ids may be null, and duplicate rows in either input count
    once. Other columns are ignored. If either input is empty, no rows are returned.
    """
    items = materialize(
        benchmark.select(xxhash64("item_id", "text").alias("item"), "item_id", _words())
        .withColumn("n_words", size("words"))
        .filter(col("n_words") >= shingle_words)
        .dropDuplicates(["item"])
    )
    tokenized_docs = docs.select(document_key().alias("doc"), _words())
    with freeing_shuffles(docs.sparkSession):
        index, n_entries = materialize_and_count(
            _build_shingle_index(items, shingle_words, min_similarity)
        )
        indexed_shingles = broadcast_if_few(
            index.select("shingle").distinct().hint("rebalance"), n_entries
        )
        hits = materialize(
            _explode_shingles(tokenized_docs, shingle_words).join(
                indexed_shingles, "shingle"
            )
        )
        passages = _passage_similarities(_shared_shingles(hits, index, n_entries))
        best_passage = max_by(
            struct("similarity", "start"), struct("similarity", -col("start"))
        )
        return materialize(
            passages.filter(col("similarity") >= min_similarity)
            .join(broadcast_if_few(items.select("item", "item_id"), n_entries), "item")
            .groupBy("doc", "item_id")
            .agg(best_passage.alias("best"))
            .select("doc", "item_id", "best.*")
        )


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the maximum ``similarity`` from ``matches``.

    Rows without a match get false, 0 and 0. Existing columns with these names are overwritten and
    all others are preserved.
    """
    summary = matches.groupBy("doc").agg(
        count("*").alias("n"), F.max("similarity").alias("most")
    )

    def derive_columns(match_stats: Column) -> dict[str, Column]:
        return {
            "contaminated": match_stats.isNotNull(),
            "n_items": coalesce(match_stats.n, lit(0)),
            "similarity": coalesce(match_stats.most, lit(0.0)),
        }

    return with_lookup_columns(docs, document_key(), summary, derive_columns)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows matched by ``find_contamination``, preserving all columns."""
    return drop_rejected(docs, find_contamination(docs, benchmark))


def _words() -> Column:
    pattern = lit(r"[a-z\p{L}\p{M}\p{N}]+")
    return regexp_extract_all(lower(text_or_empty()), pattern, 0).alias("words")


def _explode_shingles(df: DataFrame, n: int) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its ``start`` offset and ``shingle`` hash."""
    words, start = col("words"), col("start")
    starts = when(size(words) >= n, sequence(lit(0), size(words) - n))
    exploded = df.withColumn("start", explode_outer(starts)).filter("start IS NOT NULL")
    shingle = xxhash64(*[get(words, start + k) for k in range(n)])
    return exploded.withColumn("shingle", shingle).drop("words")


def _build_shingle_index(items: DataFrame, n: int, min_similarity: float) -> DataFrame:
    """Return one row per ``item`` and ``shingle``, with its ``weight`` and the item's ``total``.

    ``reach`` is the maximum offset from a passage's first shingle to its last. ``telling`` marks
    the shingles used for prefix filtering. It is false for an item's lowest-weight shingles, which
    together stay below ``min_similarity``, so any matching passage contains a ``telling`` shingle.
    """
    # Pad by 10% on each side to allow for words inserted into the copy.
    max_offset = (col("n_words") + 2 * ceil(col("n_words") / 10) - n).cast("int")
    shingles = (
        _explode_shingles(items, n)
        .select("item", "shingle", max_offset.alias("reach"))
        .distinct()
    )
    shingle_weights = shingles.groupBy("shingle").agg(
        ceil(FULL_WEIGHT / count("*")).alias("weight")
    )
    item_window = Window.partitionBy("item")
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "shingle"))
    return (
        skew_safe_join(shingles, shingle_weights, "shingle")
        .withColumn("total", F.sum("weight").over(item_window))
        .withColumn("telling", cumulative_weight / col("total") >= min_similarity)
    )


def _shared_shingles(hits: DataFrame, index: DataFrame, n_entries: int) -> DataFrame:
    """Join each document's hits to the index entries of items it shares a ``telling`` shingle with.

    This prefix filter stops a question template alone from pairing a document with every item that
    uses the template.
    """
    prefix_index = broadcast_if_few(
        index.filter("telling").select("shingle", "item"), n_entries
    )
    candidate_pairs = (
        hits.join(prefix_index, "shingle").select("doc", "item").distinct()
    )
    return candidate_pairs.join(broadcast_if_few(index, n_entries), "item").join(
        hits.distinct(), ["doc", "shingle"]
    )


def _passage_similarities(shared_shingles: DataFrame) -> DataFrame:
    """Compute the fraction of an item's weight in the passage starting at each shared shingle.

    The passage is a window that slides backwards through the document. A shingle's weight is added
    when it enters the window, and subtracted when it leaves or an earlier occurrence replaces it.
    """
    start, weight = col("start"), col("weight")
    prev_start = lag(start).over(
        Window.partitionBy("doc", "item", "shingle").orderBy(start)
    )
    enter_event = struct(start, weight.alias("change"))
    exit_event = struct(col("gone").alias("start"), (-weight).alias("change"))
    passage_weight = F.sum("change").over(
        Window.partitionBy("doc", "item").orderBy(start.desc())
    )
    return (
        shared_shingles.withColumn(
            "gone", greatest(prev_start, start - col("reach") - 1)
        )
        .select("doc", "item", "total", inline(array(enter_event, exit_event)))
        .withColumn("similarity", passage_weight / col("total"))
        .filter("change > 0")
    )
