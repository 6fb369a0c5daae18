"""Title analyses: top TF-IDF terms per area, and conference-to-journal paper matching."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    md5,
    pmod,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from colophon import session
from colophon.functions.text import word_set
from colophon.operators.joins import broadcast_if_few, skew_safe_join
from colophon.operators.labels import require_labels
from colophon.operators.overlaps import ceil_fraction, jaccard, min_required_overlap
from colophon.operators.papers import (
    authorship,
    filter_conference_papers,
    counts_by_kind,
    filter_has_year,
    filter_by_kind,
)
from colophon.operators.ranking import top_k_per_group
from colophon.schema import ARTICLE, INPROCEEDINGS, UNKNOWN
from colophon.sources.scratch import materialize, materialize_with_metrics

# Conference titles up to this many words use two-word signatures; longer ones use a single word.
MAX_SHORT_TITLE_WORDS = 20

# Number of most common words that are ordered by frequency. All other words sort first, by hash.
MAX_COMMON_WORDS = 200_000

# Size, in longs, of the bitmap filter that drops most non-matching works before the exact join.
BITMAP_FILTER_SIZE = 1 << 18

# Approximate memory footprint of an (author, work) row, as a multiple of a narrow row.
ROW_WIDTH = 4

_WORK_COLUMNS = ["kind", "work", "year", "size"]


def title_terms_by_area(papers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` title words by TF-IDF score per known area and decade."""
    conference_papers = filter_conference_papers(require_labels(papers))
    n_titles = conference_papers.select(count("*")).scalar()
    n_titles_with_word = F.sum("n_papers").over(Window.partitionBy("word"))
    scored = (
        conference_papers.select(
            "area", "decade", explode(word_set(col("title"))).alias("word")
        )
        .groupBy("area", "decade", "word")
        .agg(count("*").alias("n_papers"))
        .withColumn("score", col("n_papers") * log(n_titles / n_titles_with_word))
        .filter((col("area") != UNKNOWN) & col("decade").isNotNull())
    )
    top_terms = top_k_per_group(scored, ["area", "decade"], k, desc("score"), "word")
    return top_terms.select("area", "decade", "place", "word", "n_papers", "score")


def journal_versions(
    papers: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    max_lag: int = 5,
    min_words: int = 4,
) -> DataFrame:
    """Link conference papers to later journal papers with a shared author and a similar title.

    Most authors have few enough papers to compare their titles pairwise. For prolific authors,
    prefix filtering avoids the cross product: two titles are compared only if they share a
    signature, which all similar titles do. A *work* is a distinct combination of year and title
    word set; papers with the same work are deduplicated for the comparison.
    """
    if threshold * min_words <= 1:
        raise ValueError(
            "threshold and min_words must make similar titles share two words or more"
        )
    tokenized, metrics = materialize_with_metrics(
        filter_has_year(papers)
        .withColumn("words", sort_array(word_set(col("title"))))
        .withColumn("work", unhex(md5(concat_ws(" ", "year", "words"))))
        .withColumn("size", F.size("words"))
        .select("kind", "pub_key", "authors", "year", "words", "work", "size"),
        n_credits=F.sum(array_size("authors")),
    )
    tokenized = tokenized.filter(col("size") >= min_words)

    # Hash collisions only add false positives, which the final join on author name removes.
    with_author_hashes = tokenized.withColumn(
        "authors", transform("authors", _name_hash)
    )
    candidates = _candidate_work_pairs(
        with_author_hashes, metrics["n_credits"], threshold, max_lag
    )
    pairs = materialize(candidates.withColumnRenamed("author", "author_hash"))
    kind_by_side = {"conference": INPROCEEDINGS, "journal": ARTICLE}
    works = pairs.select(
        explode(array([f"{side}_work" for side in kind_by_side])).alias("work")
    )
    candidate_papers = materialize(_filter_by_works(tokenized, works))
    for side in kind_by_side:
        title_words = (
            candidate_papers.select("work", "words")
            .distinct()
            .toDF(f"{side}_work", f"{side}_words")
        )
        pairs = skew_safe_join(pairs, title_words, f"{side}_work")

    sizes = F.size("conference_words"), F.size("journal_words")
    n_shared = F.size(array_intersect("conference_words", "journal_words"))
    pairs = pairs.filter(n_shared >= min_required_overlap(*sizes, threshold))
    pairs = pairs.withColumn("similarity", jaccard(n_shared, *sizes))

    def authorships_for(side: str) -> DataFrame:
        authorships = authorship(
            filter_by_kind(candidate_papers, kind_by_side[side]), "work", "pub_key"
        )
        return authorships.toDF("author", f"{side}_work", f"{side}_key")

    conference = authorships_for("conference").withColumn(
        "author_hash", _name_hash(col("author"))
    )
    return (
        pairs.join(conference, ["author_hash", "conference_work"])
        .join(authorships_for("journal"), ["author", "journal_work"])
        .select("conference_key", "journal_key", "lag_years", "similarity")
        .distinct()
    )


def _name_hash(name: Column) -> Column:
    return xxhash64(name)


def _filter_by_works(papers: DataFrame, works: DataFrame) -> DataFrame:
    """Semi-join papers to ``works``, using a broadcast bitmap to drop most non-matches first."""
    bucket = pmod(F.hash("work"), lit(BITMAP_FILTER_SIZE))
    bit_mask = expr("shiftleft(1L, int(pmod(xxhash64(work), 64)))")
    bitmap = works.groupBy(bucket.alias("cell")).agg(bit_or(bit_mask).alias("bits"))
    might_match = (bucket == col("cell")) & (col("bits").bitwiseAND(bit_mask) != 0)
    return papers.join(broadcast(bitmap), might_match, "left_semi").join(
        works, "work", "left_semi"
    )


def _candidate_work_pairs(
    papers: DataFrame, n_credits: int | None, threshold: Fraction, max_lag: int
) -> DataFrame:
    """Return (conference, journal) work pairs that share an ``author`` and may be similar."""

    def partition_count(n_rows: int | None) -> int:
        return session.task_count(papers.sparkSession, ROW_WIDTH * (n_rows or 0))

    prolific, metrics = materialize_with_metrics(
        _prolific_authors(papers, threshold), load=F.sum("load"), n_authors=count("*")
    )
    prolific = broadcast_if_few(prolific, metrics["n_authors"])
    n_partitions = partition_count(metrics["load"])
    prolific_works = materialize(
        authorship(papers, *_WORK_COLUMNS, "words").join(prolific, "author")
    )
    prolific_works = prolific_works.withColumn(
        "n_lanes", ceil(n_partitions * col("load") / metrics["load"])
    )
    signatures = materialize(
        _shared_signatures(prolific_works, n_partitions, threshold, max_lag)
    )
    min_size = least("conference.size", "journal.size")
    signature_pairs = _join_work_pairs(
        signatures, ["signature", "author"], min_size, threshold, max_lag
    )

    with_word_hashes = papers.withColumn(
        "hashes", transform("words", lambda word: F.hash(word))
    )
    non_prolific_works = (
        authorship(with_word_hashes, *_WORK_COLUMNS, "hashes")
        .join(prolific, "author", "left_anti")
        .repartition(partition_count(n_credits), "author")
    )
    # Hash collisions can only undercount the missing words, so they never cause false negatives.
    n_missing = F.size(array_except("conference.hashes", "journal.hashes"))
    max_overlap = col("conference.size") - n_missing
    direct_pairs = _join_work_pairs(
        non_prolific_works, ["author"], max_overlap, threshold, max_lag
    )
    return signature_pairs.union(direct_pairs).distinct()


def _prolific_authors(papers: DataFrame, threshold: Fraction) -> DataFrame:
    """Return authors with more paper pairs than signatures, or too many rows for one task.

    ``load`` is an approximate upper bound on the author's signature count.
    """
    prefix_length = _prefix_length(threshold)
    load = col("load")
    n_pairs = col("n_journal") * col("n_conference")
    return (
        authorship(papers, "kind", "size")
        .groupBy("author")
        .agg(*counts_by_kind(), F.sum(prefix_length * prefix_length).alias("load"))
        .filter((n_pairs > load) | (ROW_WIDTH * load > session.ROWS_PER_TASK))
        .select("author", "load")
    )


def _join_work_pairs(
    rows: DataFrame,
    join_keys: list[str],
    max_overlap: Column,
    threshold: Fraction,
    max_lag: int,
) -> DataFrame:
    """Join ``conference`` and ``journal`` rows, pruning by year lag and by ``max_overlap``."""
    conference = filter_by_kind(rows, INPROCEEDINGS).alias("conference")
    journal = filter_by_kind(rows, ARTICLE).alias("journal")
    lag = col("journal.year").cast("long") - col("conference.year")
    min_overlap = min_required_overlap(
        col("conference.size"), col("journal.size"), threshold
    )
    return (
        conference.join(journal, join_keys)
        .filter(lag.between(0, max_lag) & (max_overlap >= min_overlap))
        .select(
            "author",
            col("conference.work").alias("conference_work"),
            col("journal.work").alias("journal_work"),
            lag.cast("int").alias("lag_years"),
        )
    )


def _shared_signatures(
    authorships: DataFrame, n_partitions: int, threshold: Fraction, max_lag: int
) -> DataFrame:
    """Return prolific authors' signatures that occur in both a conference and a journal work.

    A signature is a hash of an author, a year bucket and two words. A journal work gets signatures
    for every year bucket that could contain its conference version.

    Signatures are generated after repartitioning, so the many that match nothing are never
    shuffled. Each author is salted into ``n_lanes`` buckets by the signature's first word.
    """
    size = col("size")
    first_word = col("first")
    second_word = col("second")

    def salt(word: Column) -> Column:
        return pmod(word, "n_lanes")

    is_journal = col("is_journal")
    min_conference_size = when(is_journal, ceil_fraction(size, threshold)).otherwise(
        size
    )
    second_words = when(
        min_conference_size <= MAX_SHORT_TITLE_WORDS, col("front")
    ).otherwise(array(first_word))
    use_single_word = size > when(
        is_journal, int(MAX_SHORT_TITLE_WORDS * threshold)
    ).otherwise(MAX_SHORT_TITLE_WORDS)
    lags = 0, when(is_journal, max_lag).otherwise(0)
    year_buckets = [
        floor((col("year").cast("long") - lag) / (max_lag + 1)) for lag in lags
    ]
    signature_window = Window.partitionBy("signature", "author", "lane")
    return (
        authorships.withColumn("is_journal", col("kind") == ARTICLE)
        .select("author", "n_lanes", "is_journal", "work", "year", "size")
        .join(_title_prefixes(authorships, n_partitions, threshold), "work")
        .withColumn("lane", explode(array_distinct(transform("front", salt))))
        .repartition(n_partitions, "author", "lane")
        .distinct()
        .withColumn("period", explode(array_distinct(array(*year_buckets))))
        .withColumn("first", explode("front"))
        .filter(salt(first_word) == col("lane"))
        .withColumn("second", explode(second_words))
        .filter(
            (first_word < second_word) | (use_single_word & (first_word == second_word))
        )
        .withColumn("signature", xxhash64("author", "period", first_word, second_word))
        .select("signature", "author", "lane", "is_journal", "work", "year", "size")
        .withColumn(
            "shared",
            F.max(is_journal).over(signature_window)
            & ~F.min(is_journal).over(signature_window),
        )
        .filter("shared")
        .withColumn("kind", when(is_journal, ARTICLE).otherwise(INPROCEEDINGS))
        .select("signature", "author", *_WORK_COLUMNS)
    )


def _prefix_length(threshold: Fraction) -> Column:
    return col("size") - ceil_fraction(col("size"), threshold) + 2


def _title_prefixes(
    authorships: DataFrame, n_partitions: int, threshold: Fraction
) -> DataFrame:
    """Return the hashes of each work's rarest words, as its prefix for prefix filtering.

    Prefixes are long enough that those of similar titles share at least two words. This holds for
    any fixed word order; sorting rare words first reduces false positives.
    """

    def explode_word_hashes(titles: DataFrame) -> DataFrame:
        exploded = titles.select("work", "size", explode("words").alias("word"))
        return exploded.withColumn("word", xxhash64("word"))

    word_counts = explode_word_hashes(authorships).groupBy("word").count()
    common_words = word_counts.orderBy(desc("count"), "word").limit(MAX_COMMON_WORDS)
    works = (
        authorships.select("work", "size", "words")
        .distinct()
        .repartition(n_partitions, "work", "size")
    )
    words_by_rarity = sort_array(collect_set(struct("count", "word")))["word"]
    return (
        explode_word_hashes(works)
        .join(broadcast(common_words), "word", "left")
        .groupBy("work", "size")
        .agg(
            F.slice(words_by_rarity, 1, _prefix_length(threshold).cast("int")).alias(
                "front"
            )
        )
        .drop("size")
    )
