"""Collaborator and venue recommendations for authors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    size,
)

from colophon.learning import CUTOFF_YEAR, HORIZON_YEARS
from colophon.learning.shortlists import select_top_k_items
from colophon.operators.joins import skew_safe_join
from colophon.operators.numbering import encode_authors
from colophon.operators.pairs import symmetrize_pairs
from colophon.operators.papers import (
    authorship,
    filter_conference_papers,
    count_papers_per_author,
    filter_has_venue,
)
from colophon.operators.ranking import most_frequent
from colophon.operators.ties import Ties, build_coauthor_edges
from colophon.sources.scratch import materialize, materialize_and_count

# Fraction of a paper's weight that remains after one year.
YEARLY_DECAY = 0.8

# Weight of the global popularity prior, as a pseudo-count of authors from the home conference.
POPULARITY_PRIOR = 10


def collaborator_suggestions(
    papers: DataFrame,
    cutoff: int = CUTOFF_YEAR,
    horizon: int = HORIZON_YEARS,
    k: int = 5,
) -> DataFrame:
    """Recommend new collaborators to each recently active author, ranked by two-hop path score.

    Each shared paper adds a time-decayed weight to a co-author edge. Candidates are the co-authors
    of an author's co-authors. A path's score is the candidate's share of the co-author's total edge
    weight, times the weight of the author's edge to that co-author. Remaining slots are backfilled
    with the non-co-authors who have the most credit. A paper's credit is split among its authors,
    so large consortia do not dominate.
    """
    age = cutoff - col("year").cast("long")
    # Integer weights make sums independent of order, and even the oldest paper has a weight of 1.
    decayed_weight = floor(1000 * F.pow(YEARLY_DECAY, age)) + 1
    encoded = encode_authors(papers.filter(age >= 0), "year")
    history = encoded.papers.withColumns(
        {"weight": decayed_weight, "team": size("authors")}
    )
    total_weight = F.sum("weight").alias("weight")
    edges = build_coauthor_edges(
        history, using=["weight"], facts=[total_weight], always_factor=True
    ).stored()
    authors = materialize(
        authorship(history, "weight", "team", "year")
        .groupBy("author")
        .agg(
            expr("sum(weight div team) AS credit"),
            # Rounding to single precision makes the product with one weight exact, preserving ties.
            expr("double(float(try_divide(1, sum(weight * (team - 1))))) AS unit"),
            bool_or(age < horizon).alias("active"),
        )
    )
    active_authors = authors.filter("active").selectExpr("author AS subject")

    inverse_degrees = authors.selectExpr("author AS a", "unit")
    coauthors = materialize(
        symmetrize_pairs(_total_pair_weights(edges)).join(inverse_degrees, "a")
    )
    # Negative scores rank the global fallback list below every two-hop candidate.
    item_scores = authors.select(
        _candidate_list_key(None), "author", -1 / (1 + col("credit"))
    ).union(
        coauthors.select(_candidate_list_key("a"), "b", col("weight") * col("unit"))
    )
    list_weights = coauthors.select("a", _candidate_list_key("b"), "weight")
    if edges.factored:
        # Each crowd (authors on the same long lists) has a two-hop candidate list and a member list.
        candidates_key, members_key = _candidate_list_key(
            "crowd", mark="#"
        ), _candidate_list_key("crowd", mark="&")
        crowd_scores = materialize(_score_crowds_via_partners(edges, coauthors))
        item_scores = item_scores.union(
            crowd_scores.select(candidates_key, "author", "worth")
        )
        item_scores = item_scores.union(
            _score_crowds_via_crowds(edges, inverse_degrees).select(
                candidates_key, "b", "worth"
            )
        )
        item_scores = item_scores.union(
            edges.crowds.select(members_key, "author", lit(1))
        )
        list_weights = list_weights.union(
            edges.crowds.select("author", candidates_key, lit(1))
        )
        list_weights = list_weights.union(
            crowd_scores.select("author", members_key, "worth")
        )
    list_weights = active_authors.join(
        list_weights.toDF("subject", "list", "strength"), "subject"
    ).union(active_authors.select("subject", _candidate_list_key(None), lit(1)))

    def exclude_long_list_coauthors(candidates: DataFrame) -> DataFrame:
        pairs = edges.outside_blocks(
            candidates.withColumnsRenamed({"subject": "a", "item": "b"})
        )
        return pairs.withColumnsRenamed({"a": "subject", "b": "item"})

    excluded_pairs = coauthors.select("a", "b").union(
        active_authors.select("subject", "subject")
    )
    suggestions = select_top_k_items(
        list_weights,
        item_scores.toDF("list", "item", "score"),
        exclude_long_list_coauthors if edges.factored else None,
        k,
        barred=excluded_pairs.toDF("subject", "item"),
    ).toDF("author", "place", "suggested_author")
    return encoded.named(suggestions, "author", "suggested_author")


def _total_pair_weights(edges: Ties) -> DataFrame:
    """Return the explicit pairs with their total ``weight``, including papers with long lists."""
    explicit_pairs = edges.listed.select("a", "b", "weight")
    if not edges.factored:
        return explicit_pairs
    block_pairs = edges.doubled.drop("weight").join(
        edges.blocks, ["crowd_a", "crowd_b"]
    )
    return explicit_pairs.join(
        block_pairs.selectExpr("a", "b", "weight AS block_weight"), ["a", "b"], "left"
    ).selectExpr("a", "b", "weight + coalesce(block_weight, 0) AS weight")


def _score_crowds_via_partners(edges: Ties, coauthors: DataFrame) -> DataFrame:
    """Compute the symmetric ``worth`` of each ``author`` and ``crowd`` on a co-author's long list."""
    member_edges = coauthors.join(edges.members("a"), "a")
    max_shares = member_edges.groupBy("crowd_a", "b").agg(
        expr("max(weight * unit) AS pull")
    )
    return _score_two_hop_crowds(edges, max_shares).toDF("author", "crowd", "worth")


def _score_crowds_via_crowds(edges: Ties, inverse_degrees: DataFrame) -> DataFrame:
    """Compute the ``worth`` to a ``crowd`` of each author ``b`` two long-list hops away from it."""
    max_inverse_degrees = (
        edges.members("a")
        .join(inverse_degrees, "a")
        .groupBy("crowd_a")
        .agg(F.max("unit").alias("unit"))
    )
    max_shares = skew_safe_join(
        edges.blocks, max_inverse_degrees, "crowd_a"
    ).selectExpr("crowd_a", "crowd_b AS b", "weight * unit AS pull")
    crowd_scores = _score_two_hop_crowds(edges, max_shares).toDF(
        "crowd", "crowd_b", "worth"
    )
    return crowd_scores.join(edges.members("b"), "crowd_b")


def _score_two_hop_crowds(edges: Ties, max_shares: DataFrame) -> DataFrame:
    """Propagate shares across one block to score each crowd ``b`` that shares no block with ``a``.

    In ``max_shares``, ``pull`` is ``b``'s largest share of the total edge weight of any member of
    ``crowd_a``. A crowd's ID is that of one member, who is on the same long lists as all the others.
    """
    two_hop_scores = (
        max_shares.join(edges.blocks, "crowd_a")
        .groupBy(col("b").alias("a"), col("crowd_b"))
        .agg(expr("max(weight * pull)"))
    )
    return edges.outside_blocks(two_hop_scores.toDF("a", "b", "worth")).select(
        "a", "b", "worth"
    )


def venue_recommendations(
    papers: DataFrame, cutoff: int = CUTOFF_YEAR, k: int = 5
) -> DataFrame:
    """Recommend new conferences to each author, ranked by author overlap with their home conference.

    The home conference is where the author has published most, with large venues down-weighted. A
    global popularity prior is added, and dominates when the home conference has too few authors.
    """
    history = filter_has_venue(filter_conference_papers(papers)).filter(
        col("year") <= cutoff
    )
    author_venues, n_author_venues = materialize_and_count(
        count_papers_per_author(history, "venue")
    )
    venue_sizes = materialize(
        author_venues.groupBy("venue").agg(count("*").alias("n_authors"))
    )
    home_venues, n_authors = materialize_and_count(
        author_venues.join(venue_sizes, "venue")
        .withColumn(
            "loyalty", col("n_papers") * log1p(n_author_venues / col("n_authors"))
        )
        .groupBy("author")
        .agg(most_frequent("venue", "loyalty").alias("home"))
    )
    cooccurrences = (
        symmetrize_pairs(
            author_venues.join(home_venues, "author").filter("home != venue"),
            "home",
            "venue",
        )
        .groupBy("home", "venue")
        .count()
        .join(venue_sizes, "venue")
    )
    prior = POPULARITY_PRIOR * col("n_authors") / max(n_authors, 1)
    item_scores = venue_sizes.select(_candidate_list_key(None), "venue", prior).union(
        cooccurrences.select(_candidate_list_key("home"), "venue", col("count") + prior)
    )
    list_keys = array(_candidate_list_key(None), _candidate_list_key("home"))
    list_weights = home_venues.select("author", explode(list_keys), lit(1))
    return select_top_k_items(
        list_weights.toDF("subject", "list", "strength"),
        item_scores.toDF("list", "item", "score"),
        eligible=None,
        k=k,
        barred=author_venues.selectExpr("author AS subject", "venue AS item"),
    ).toDF("author", "place", "booktitle")


def _candidate_list_key(owner_col: str | None, mark: str = "@") -> Column:
    """Build an owner's list key, or the global key for ``None``. ``mark`` is a namespace prefix."""
    return (
        lit("")
        if owner_col is None
        else concat(lit(mark), col(owner_col).cast("string"))
    )
