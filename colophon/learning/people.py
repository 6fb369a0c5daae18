"""Author name disambiguation: merge a person's name variants and split people who share a name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    log,
    map_from_entries,
    max_by,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from colophon.graph.components import connected_components
from colophon.learning.mentions import MENTION_KEY, extract_mentions, venue_shares
from colophon.operators.joins import skew_safe_join
from colophon.operators.ranking import most_frequent
from colophon.schema import PAPER_KEY
from colophon.sources.scratch import materialize

# Probability that a person publishes at one of their usual venues rather than a random one.
VENUE_REPEAT_PROBABILITY = 0.5

# Log odds are summed as integer thousandths, so the result does not depend on summation order.
LOG_ODDS_SCALE = 1000

# Likelihood ratio per mention that the evidence must exceed to count as a match.
MIN_DECISIVE_ODDS = 2.0

# A shared co-author is weighted like a shared venue that has this share of all papers.
COAUTHOR_SHARE = 1e-4


def author_disambiguation(
    papers: DataFrame, min_papers: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Assign a ``person_id`` and most frequent ``person_name`` to each author of each paper.

    Mentions are resolved by their co-authors and venues, with rarer venues weighted more heavily.
    Three rules apply in order:

    1. Names that differ only in case, accents, spaces and punctuation are treated as the same name.
    2. A mention with an initial is expanded to the best-scoring compatible full name, unless tied.
    3. The mentions of a name are clustered by shared co-authors. A cluster is a separate person if
       it has at least ``min_papers`` papers and ``min_share`` of the paper count of the name's
       largest cluster, unless its venues are much more likely for that largest cluster's author
       than for a random author. All other clusters are merged into the largest.

    A person's ID consists of the normalized name and the kind and key of their cluster's first paper.
    """
    venues = venue_shares(papers)
    clustered = materialize(
        _cluster_by_shared_features(_expand_initials(extract_mentions(papers), venues))
    )
    spellings = materialize(
        clustered.groupBy("name", "group", "author").agg(
            count("*").alias("count"),
            F.min(concat_ws("|", *PAPER_KEY)).alias("first_paper"),
        )
    )
    first_papers_by_name = _split_homonyms(
        clustered, spellings, venues, min_papers, min_share
    )
    people = (
        skew_safe_join(spellings, first_papers_by_name, "name")
        .withColumn("leader", _resolve_first_paper(col("leaders"), col("main_paper")))
        .groupBy("name", "leader", "author")
        .agg(F.sum("count").alias("count"))
        .repartition("name")
        .groupBy("name", "leader")
        .agg(most_frequent("author", "count").alias("usual"))
        .groupBy("name")
        .agg(map_from_entries(collect_list(struct("leader", "usual"))).alias("usual"))
        .join(first_papers_by_name, "name")
    )
    first_paper = _resolve_first_paper(col("leaders"), col("main_paper"))
    return skew_safe_join(clustered, people, "name").select(
        *MENTION_KEY,
        concat_ws("|", "name", first_paper).alias("person_id"),
        col("usual")[first_paper].alias("person_name"),
    )


def _resolve_first_paper(first_paper_by_cluster: Column, main_paper: Column) -> Column:
    """Look up the first paper that identifies a ``group``'s person, defaulting to ``main_paper``."""
    return coalesce(try_element_at(first_paper_by_cluster, col("group")), main_paper)


def _scaled_log_odds(odds: Column) -> Column:
    return F.round(log(odds) * LOG_ODDS_SCALE).cast("long")


def _expand_initials(mentions: DataFrame, venues: DataFrame) -> DataFrame:
    feature = explode(array_append("clues", col("venue")))
    abbreviated = mentions.filter("abbreviated")
    unabbreviated = mentions.filter("NOT abbreviated")
    abbreviated_features = abbreviated.withColumn("clue", feature).drop("name")
    blocking_keys = materialize(abbreviated.select("short_name").distinct())
    candidates = unabbreviated.join(blocking_keys, "short_name").withColumn(
        "clue", feature
    )
    candidate_features = (
        candidates.filter("clue IS NOT NULL")
        .groupBy("short_name", "clue", "name")
        .count()
    )
    candidate_features = candidate_features.join(
        venues.toDF("clue", "share"), "clue", "left"
    )
    idf = _scaled_log_odds(1 / coalesce("share", lit(COAUTHOR_SHARE)))
    matches = (
        skew_safe_join(abbreviated_features, candidate_features, ["short_name", "clue"])
        .groupBy(*MENTION_KEY, "name")
        .agg(F.sum(col("count") * idf).alias("count"))
        .filter(col("count") > _scaled_log_odds(lit(MIN_DECISIVE_ODDS)))
        .groupBy(*MENTION_KEY)
        .agg(
            most_frequent("name", "count").alias("full_name"),
            max_by("name", struct("count", "name")).alias("last_of_best"),
        )
        .filter("full_name = last_of_best")
    )
    expanded = abbreviated.join(matches, MENTION_KEY, "left").select(
        *MENTION_KEY, coalesce("full_name", "name").alias("name"), "venue", "clues"
    )
    return unabbreviated.select(expanded.columns).union(materialize(expanded))


def _cluster_by_shared_features(mentions: DataFrame) -> DataFrame:
    """Assign one ``group`` to mentions of a name that are transitively linked by shared features.

    Each mention's vertex is its smallest feature, and only features shared by multiple vertices
    produce edges. The connected components step therefore sees a small fraction of the features.
    """
    vertex_id = when(size("clues") > 0, xxhash64("name", array_min("clues")))
    with_vertex_ids = mentions.withColumn("a", vertex_id)
    features = with_vertex_ids.withColumn("clue", explode("clues")).select(
        "a", xxhash64("name", "clue").alias("clue")
    )
    vertex_bounds = features.groupBy("clue").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    edges = (
        skew_safe_join(features, vertex_bounds.filter("b != last"), "clue")
        .filter("a != b")
        .select("a", "b")
    )
    components = connected_components(edges.distinct()).toDF("a", "circle")
    # The struct gives mentions without features a non-null cluster key. That cluster counts as empty.
    cluster_key = struct(coalesce("circle", "a").alias("circle"))
    clustered = skew_safe_join(with_vertex_ids, components, "a", "left")
    return clustered.select(*MENTION_KEY, "name", "venue", cluster_key.alias("group"))


def _split_homonyms(
    clustered: DataFrame,
    spellings: DataFrame,
    venues: DataFrame,
    min_papers: int,
    min_share: float,
) -> DataFrame:
    """For each ``name``, return the first papers that identify the distinct people with that name.

    ``leaders`` maps each cluster that is a separate person to its first paper. ``main_paper`` is
    the first paper of the largest cluster, into which all remaining clusters are merged.
    """
    n_papers = F.sum(when(col("group.circle").isNotNull(), col("count")).otherwise(0))
    clusters = spellings.groupBy("name", "group").agg(
        n_papers.alias("n_papers"), F.min("first_paper").alias("first_paper")
    )
    main_clusters = materialize(
        clusters.groupBy("name").agg(
            most_frequent("first_paper", "n_papers").alias("main_paper"),
            F.max("n_papers").alias("n_main"),
        )
    )
    large_clusters = materialize(
        clusters.filter(col("n_papers") >= min_papers)
        .join(main_clusters, "name")
        .filter(col("n_papers") >= min_share * col("n_main"))
    )
    matches_main = coalesce("likeness", lit(0)) > col("n_papers") * _scaled_log_odds(
        lit(MIN_DECISIVE_ODDS)
    )
    separate_clusters = (
        large_clusters.filter("first_paper != main_paper")
        .join(
            _venue_match_scores(clustered, large_clusters, venues),
            ["name", "first_paper"],
            "left",
        )
        .filter(~matches_main)
        .groupBy("name")
        .agg(
            map_from_entries(collect_list(struct("group", "first_paper"))).alias(
                "leaders"
            )
        )
    )
    return materialize(
        main_clusters.drop("n_main").join(separate_clusters, "name", "left")
    )


def _venue_match_scores(
    clustered: DataFrame, clusters: DataFrame, venues: DataFrame
) -> DataFrame:
    """Score each cluster's venues against its name's largest cluster, as a log-likelihood ratio."""
    ambiguous_clusters = clusters.join(
        clusters.filter("first_paper != main_paper"), "name", "left_semi"
    )
    venue_counts = (
        clustered.join(materialize(ambiguous_clusters), ["name", "group"])
        .groupBy("name", "first_paper", "main_paper", "n_main", "venue")
        .agg(count("*").alias("n_visits"))
        .join(venues, "venue")
    )
    main_venue_shares = venue_counts.filter("first_paper = main_paper").selectExpr(
        "name", "venue", "n_visits / n_main AS habit"
    )
    odds = (
        1
        - VENUE_REPEAT_PROBABILITY
        + VENUE_REPEAT_PROBABILITY * coalesce("habit", lit(0.0)) / col("share")
    )
    return (
        venue_counts.filter("first_paper != main_paper")
        .join(main_venue_shares, ["name", "venue"], "left")
        .groupBy("name", "first_paper")
        .agg(F.sum(col("n_visits") * _scaled_log_odds(odds)).alias("likeness"))
    )
