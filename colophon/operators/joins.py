"""Joins that keep tasks balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Broadcast threshold in rows. With a few numeric columns, this is some tens of megabytes.
FEW_ROWS = 1_000_000


def is_few(at_most: int | None) -> bool:
    return at_most is not None and at_most <= FEW_ROWS


def broadcast_if_few(narrow_df: DataFrame, at_most: int | None) -> DataFrame:
    """Add a broadcast hint if the row count bound ``at_most`` is known and within ``FEW_ROWS``.

    Intended for narrow DataFrames whose size Spark cannot estimate and would otherwise shuffle.
    """
    return narrow_df.hint("broadcast") if is_few(at_most) else narrow_df


def skew_safe_join(
    rows: DataFrame, facts: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``facts``, an aggregate with one row per key.

    Adaptive query execution splits a hot key over many tasks only if both sides of the join come
    directly from a shuffle. An aggregate on the join key does not, so it is rebalanced first.
    """
    return rows.join(
        facts.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )
