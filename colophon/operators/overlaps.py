"""Set similarity join using prefix filtering, which avoids self-joining on frequent elements.

With each set's elements ordered by ascending frequency, two sets that meet a Jaccard threshold
overlap enough that their rarest common element falls in a prefix of both. Joining only those
prefixes therefore finds every qualifying pair (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from colophon.operators.joins import skew_safe_join
from colophon.operators.ranking import cumulative_histogram
from colophon.sources.scratch import materialize


def ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ``ceil(size * fraction)`` using exact integer arithmetic."""
    dividend = size * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", dividend, lit(fraction.denominator))


def min_required_overlap(size_a: Column, size_b: Column, threshold: Fraction) -> Column:
    """Return the minimum intersection size for two sets to meet the Jaccard threshold."""
    return ceil_fraction(size_a + size_b, threshold / (1 + threshold))


def jaccard(n_shared: Column, size_a: Column, size_b: Column) -> Column:
    return n_shared / (size_a + size_b - n_shared)


def with_prefix_bounds(
    sets: DataFrame,
    threshold: Fraction,
    min_shared: int = 1,
    weight: Column | None = None,
) -> DataFrame:
    """Add each set's prefix bounds to its (``owner``, ``element``, ``popularity``) rows.

    Adds the set's ``size`` and the structs ``as_smaller`` and ``as_larger``, one for each role in
    a pair. In each, ``cut`` is the highest popularity in the prefix and ``n_behind`` is the suffix
    length. The bounds come from a histogram, so the sets never need to be sorted.
    """

    def prefix_bound(overlap_fraction: Fraction) -> Column:
        min_overlap = greatest(
            ceil_fraction(col("n_total"), overlap_fraction), lit(min_shared)
        )
        in_prefix = col("n_at") + col("n_above") >= min_overlap
        return struct(
            F.max(when(in_prefix, col("popularity"))).alias("cut"),
            F.min(when(in_prefix, col("n_above"))).alias("n_behind"),
        )

    prefix_bounds = (
        cumulative_histogram(sets, ["owner"], "popularity", weight)
        .filter(col("n_total") >= min_shared)
        .groupBy("owner")
        .agg(
            F.max("n_total").alias("size"),
            prefix_bound(2 * threshold / (1 + threshold)).alias("as_smaller"),
            prefix_bound(threshold).alias("as_larger"),
        )
    )
    return skew_safe_join(sets, prefix_bounds, "owner")


def find_prefix_candidates(
    sets_with_bounds: DataFrame, threshold: Fraction, min_shared: int = 1
) -> DataFrame:
    """Return the candidate owner pairs ``a``, ``b`` that pass the prefix filter.

    ``n_shared`` counts the common elements with popularity up to ``cut``, the prefix bound of
    ``a``. The set sizes are returned as ``size_a`` and ``size_b``.
    """

    def select_prefix(role: str) -> DataFrame:
        prefix_rows = sets_with_bounds.filter(
            col("popularity") <= col(f"as_{role}.cut")
        )
        return prefix_rows.select("element", "owner", "size", f"as_{role}.*").alias(
            role
        )

    smaller_cols, larger_cols = (
        [f"{role}.{name}" for name in ("cut", "n_behind", "size", "owner")]
        for role in ("smaller", "larger")
    )
    is_ordered = struct(*smaller_cols[2:]) < struct(*larger_cols[2:])
    passes_size_filter = col("smaller.size") >= ceil_fraction(
        col("larger.size"), threshold
    )
    sides = struct(*smaller_cols), struct(*larger_cols)
    a, b = least(*sides), greatest(*sides)
    min_overlap = greatest(
        min_required_overlap(a["size"], b["size"], threshold), lit(min_shared)
    )
    return (
        select_prefix("smaller")
        .join(select_prefix("larger"), "element")
        .filter(is_ordered & passes_size_filter)
        .groupBy(*smaller_cols, *larger_cols)
        .agg(count("*").alias("n_shared"))
        .filter(col("n_shared") + a["n_behind"] >= min_overlap)
        .select(
            a["owner"].alias("a"),
            b["owner"].alias("b"),
            a["size"].alias("size_a"),
            b["size"].alias("size_b"),
            a["cut"].alias("cut"),
            "n_shared",
        )
    )


def filter_by_similarity(overlaps: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs ``a < b`` that meet the threshold, given sizes and exact ``n_shared``."""
    n_shared = col("n_shared")
    sizes = (col("size_a"), col("size_b"))
    return overlaps.filter(n_shared >= min_required_overlap(*sizes, threshold)).select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        n_shared,
        jaccard(n_shared, *sizes).alias("jaccard"),
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_shared: int = 1
) -> DataFrame:
    """Find all pairs of similar sets, given distinct (``owner``, ``element``) rows.

    Candidates are generated from rare elements. The overlap on frequent elements is then counted
    exactly, but only for those candidates. Returns ``a < b``, ``n_shared`` and ``jaccard``.
    """
    element_counts = members.groupBy("element").agg(count("*").alias("popularity"))
    sets = materialize(skew_safe_join(members, element_counts, "element"))
    sets_with_bounds = materialize(
        with_prefix_bounds(sets, threshold, min_shared).filter(col("popularity") > 1)
    )
    candidates = materialize(
        find_prefix_candidates(sets_with_bounds, threshold, min_shared)
    )

    suffix_rows = sets_with_bounds.filter(col("popularity") > col("as_smaller.cut"))
    suffix_matches = (
        candidates.join(
            suffix_rows.select(col("owner").alias("a"), "element", "popularity"), "a"
        )
        .filter(col("popularity") > col("cut"))
        .join(
            sets_with_bounds.withColumnRenamed("owner", "b"),
            ["b", "element"],
            "left_semi",
        )
    )
    pair_cols = ["a", "b", "size_a", "size_b"]
    overlaps = (
        candidates.select(*pair_cols, "n_shared")
        .union(suffix_matches.select(*pair_cols, lit(1)))
        .groupBy(*pair_cols)
        .agg(F.sum("n_shared").alias("n_shared"))
    )
    return filter_by_similarity(
        overlaps.filter(col("n_shared") >= min_shared), threshold
    )
