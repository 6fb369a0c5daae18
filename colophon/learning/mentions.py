"""Extract author mentions (one name on one paper) and the features used to disambiguate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    min_by,
    nullif,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from colophon.functions.text import normalize_name
from colophon.graph.crowds import common_neighbours
from colophon.operators.joins import skew_safe_join
from colophon.operators.papers import authorship
from colophon.operators.ties import LONG_LIST
from colophon.schema import PAPER_KEY
from colophon.sources.scratch import materialize, materialize_with_metrics

MENTION_KEY = [*PAPER_KEY, "author"]

_STARTS_WITH_INITIAL = r"^\s*\p{L}\p{M}*\.\s*\p{L}"

# Captures the first letter and the last word, ignoring any suffix such as ", Jr." or a number.
_INITIAL_AND_SURNAME = r"(?s)^\s*(\p{L})[^,]*[\s.](\p{L}[^\s.,]*)[\s\d]*(?:,.*)?$"


def extract_mentions(papers: DataFrame) -> DataFrame:
    """Return each mention's normalized ``name``, ``short_name``, hashed ``venue`` and ``clues``.

    ``clues`` holds hashed co-author features. Two mentions with the same short name share a feature
    if and only if they share a co-author, regardless of the length of their author lists.
    """
    author = col("author")
    is_long_list = size("authors") > LONG_LIST
    # A long author list starts with one feature, representing the co-authors unique to that paper.
    coauthor_features = when(
        is_long_list, array(xxhash64("pub_key", "kind"))
    ).otherwise(transform("authors", lambda name: xxhash64(name)))
    featurized = papers.withColumns(
        {
            "clues": coauthor_features,
            "on_long_list": is_long_list,
            "venue": _venue_hash(),
        }
    )
    mentions, metrics = materialize_with_metrics(
        authorship(featurized, *PAPER_KEY, "venue", "clues", "on_long_list")
        .withColumn("clues", array_remove("clues", xxhash64(author)))
        .join(_normalized_name_forms(papers), "author"),
        n_long=count_if("on_long_list"),
    )
    if metrics["n_long"] == 0:
        return mentions
    short_list_mentions = mentions.filter(~col("on_long_list"))
    long_list_mentions = mentions.filter("on_long_list")
    return short_list_mentions.unionByName(
        materialize(_with_coauthor_features(long_list_mentions, short_list_mentions))
    )


def venue_shares(papers: DataFrame) -> DataFrame:
    """Return each hashed ``venue`` with its ``share`` of all papers."""
    share = (count("*") / papers.count()).alias("share")
    return materialize(papers.groupBy(_venue_hash().alias("venue")).agg(share).dropna())


def _venue_hash() -> Column:
    return when(col("venue").isNotNull(), xxhash64("kind", "venue"))


def _normalized_name_forms(papers: DataFrame) -> DataFrame:
    """Normalize each distinct author name. All spellings of a ``name`` share one ``short_name``."""
    author = col("author")
    short_name = normalize_name(regexp_replace(author, _INITIAL_AND_SURNAME, "$1$2"))
    spellings = materialize(
        authorship(papers)
        .distinct()
        .select(
            author,
            coalesce(nullif(normalize_name(author), lit("")), author).alias("name"),
            coalesce(nullif(short_name, lit("")), author).alias("short_name"),
            author.rlike(_STARTS_WITH_INITIAL).alias("abbreviated"),
        )
    )
    canonical_short_names = spellings.groupBy("name").agg(
        min_by("short_name", struct(length("short_name"), "short_name")).alias(
            "short_name"
        )
    )
    return skew_safe_join(spellings.drop("short_name"), canonical_short_names, "name")


def _with_coauthor_features(
    long_list_mentions: DataFrame, short_list_mentions: DataFrame
) -> DataFrame:
    """Add to long-list mentions the co-authors they may share with a mention of the same name.

    No other co-author can link two mentions, which avoids exploding a long list into all its pairs.
    """
    mentions = long_list_mentions.withColumn("paper", xxhash64(*PAPER_KEY))
    shared_features = _shared_coauthors_on_short_lists(
        mentions, short_list_mentions
    ).union(_shared_coauthors_on_long_lists(mentions))
    features_by_mention = shared_features.groupBy(*MENTION_KEY).agg(
        collect_set("clue").alias("found")
    )
    return (
        long_list_mentions.join(features_by_mention, MENTION_KEY, "left")
        .withColumn("clues", coalesce(concat("clues", "found"), "clues"))
        .drop("found")
    )


def _shared_coauthors_on_short_lists(
    long_list_mentions: DataFrame, short_list_mentions: DataFrame
) -> DataFrame:
    """Return each long-list mention's co-authors who also appear with its name on a short list."""
    name_hash = xxhash64(lit("holder"), "short_name")
    author_hash = xxhash64("author")
    candidate_pairs = short_list_mentions.select(
        "short_name", explode("clues").alias("clue")
    )
    candidate_pairs = candidate_pairs.join(
        long_list_mentions, "short_name", "left_semi"
    ).distinct()
    paper_edges = long_list_mentions.select(
        explode(array(name_hash, author_hash)), "paper", lit(1)
    )
    shared_coauthors = common_neighbours(
        candidate_pairs.withColumns({"crowd_a": name_hash, "crowd_b": col("clue")}),
        paper_edges.toDF("crowd", "via", "size"),
    ).selectExpr("short_name", "via AS paper", "clue")
    return (
        long_list_mentions.join(shared_coauthors, ["short_name", "paper"])
        .filter(col("clue") != author_hash)
        .select(*MENTION_KEY, "clue")
    )


def _shared_coauthors_on_long_lists(long_list_mentions: DataFrame) -> DataFrame:
    """For names on multiple long lists, return their co-authors who are also on multiple long lists.

    Co-authors who appear on exactly the same long lists are collapsed into a single feature.
    """
    repeated_authors = (
        long_list_mentions.groupBy("author")
        .agg(bit_xor("paper").alias("clue"), count("*").alias("n_lists"))
        .filter(col("n_lists") > 1)
    )
    coauthor_groups = (
        skew_safe_join(long_list_mentions, repeated_authors, "author")
        .groupBy("paper", "clue")
        .agg(F.min("author").alias("member"), count("*").alias("size"))
    )
    repeated_names = (
        long_list_mentions.groupBy("short_name").count().filter(col("count") > 1)
    )
    return (
        skew_safe_join(long_list_mentions, repeated_names, "short_name", "left_semi")
        .join(coauthor_groups, "paper")
        .filter((col("size") > 1) | (col("member") != col("author")))
        .select(*MENTION_KEY, "clue")
    )
