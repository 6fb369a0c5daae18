"""Ordered window functions over groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    row_no: str | None = None,
) -> DataFrame:
    """Add lag, lead and row index columns within each group.

    Each column in ``previous`` gets the nearest non-null value of its expression among earlier
    rows, and each column in ``following`` the nearest among later rows. The column named by
    ``row_no`` holds the zero-based row index.

    Rows are ordered by ``bucket``, then by ``order_col``; neither may be null. Each bucket is
    processed independently, and a window over one summary row per bucket propagates values
    across buckets.
    """
    previous, following = previous or {}, following or {}
    counters = {row_no: lit(1)} if row_no else {}
    output_cols = [*previous, *following, *counters]
    df = df.withColumns({"bucket": bucket, **previous, **following, **counters})

    def build_window_exprs(
        partition_cols: Sequence[str], sort_col: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        lag_window = window.orderBy(sort_col)
        lead_window = window.orderBy(desc(sort_col))
        return {
            **{
                name: last(name, ignorenulls=True).over(lag_window) for name in previous
            },
            **{
                name: last(name, ignorenulls=True).over(lead_window)
                for name in following
            },
            **{
                name: coalesce(F.sum(name).over(lag_window), lit(0))
                for name in counters
            },
        }

    def order_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col(order_col))

    bucket_carryover = (
        df.groupBy(*keys, "bucket")
        .agg(
            *[max_by(name, order_if_not_null(name)).alias(name) for name in previous],
            *[min_by(name, order_if_not_null(name)).alias(name) for name in following],
            *[count("*").alias(name) for name in counters],
        )
        .withColumns(build_window_exprs(keys, "bucket"))
        .select(*keys, "bucket", struct(*output_cols).alias("carried"))
    )
    merged_exprs = {
        name: coalesce(name, f"carried.{name}") for name in [*previous, *following]
    }
    merged_exprs |= {name: col(name) + col(f"carried.{name}") for name in counters}
    return (
        df.withColumns(build_window_exprs([*keys, "bucket"], order_col))
        .join(bucket_carryover, [*keys, "bucket"])
        .withColumns(merged_exprs)
        .drop("bucket", "carried")
    )
