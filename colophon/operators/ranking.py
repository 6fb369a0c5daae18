"""Skew-safe ranking operators that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, spark_partition_id, struct, when

from colophon.operators.joins import skew_safe_join


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, taking the smallest on ties."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    )


def top_k(df: DataFrame, k: int | None, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows in the given order, or all rows if ``k`` is None."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if k is None else sorted_df.limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number as ``place``.

    Each partition is limited to ``k`` rows per group before the final shuffle. Spark does this
    automatically for a small ``k``; a large one needs an explicit per-partition ranking step.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("share", spark_partition_id())
        df = rank_and_limit(with_partition_id, *keys, "share").drop("share")
    return rank_and_limit(df, *keys)


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Build a cumulative histogram of ``value_col`` per group, for exact ranks and quantiles.

    ``n_at``, ``n_below`` and ``n_above`` count the group's rows at, below and above each value, and
    ``n_total`` counts them all. The windows process one row per distinct value, not per input row.
    """
    frequency = count("*") if weight is None else F.sum(weight)
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value_col)
        .agg(frequency.alias("n_at"))
        .select(
            "*",
            (F.sum("n_at").over(running_window) - col("n_at")).alias("n_below"),
            F.sum("n_at").over(full_window).alias("n_total"),
        )
        .withColumn("n_above", col("n_total") - col("n_below") - col("n_at"))
    )


def rank_by_count(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add each row's rank as ``place``: 1 plus the rows in its group with a higher count."""
    ranks = cumulative_histogram(df, keys, count_col).select(
        *keys, count_col, (col("n_above") + 1).alias("place")
    )
    return skew_safe_join(df, ranks, [*keys, count_col]).select(*df.columns, "place")
