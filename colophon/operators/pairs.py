"""Explode author lists into pairs, for jobs that output the pairs themselves.

Jobs that only count or traverse pairs use ``ties`` instead, which avoids enumerating the pairs of
very long author lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
)

from colophon.session import task_count

# Longer lists are split into tiles, so no row explodes into more than TILE_SIZE * TILE_SIZE pairs.
TILE_SIZE = 128


def explode_short_list_pairs(df: DataFrame, column: str = "authors") -> DataFrame:
    """Explode a short array of distinct values into pairs ``a < b``, without a shuffle."""
    return (
        df.withColumn("a", explode(column))
        .withColumn("b", explode(column))
        .filter(col("a") < col("b"))
        .drop(column)
    )


def explode_list_pairs(
    df: DataFrame, column: str = "authors", tile: int = TILE_SIZE
) -> DataFrame:
    """Explode an array of distinct values, of any length, into pairs ``a < b``.

    Long arrays are split into tiles, which are repartitioned across the cluster before exploding.
    """
    other_cols = [name for name in df.columns if name != column]
    length = size(column)
    tiles = (
        df.filter(length > tile)
        .withColumn("a_from", explode(sequence(lit(1), length, lit(tile))))
        .withColumn("b_from", explode(sequence("a_from", length, lit(tile))))
        .select(
            *other_cols,
            F.slice(column, col("a_from"), tile).alias("a_tile"),
            F.slice(column, col("b_from"), tile).alias("b_tile"),
            (col("a_from") == col("b_from")).alias("diagonal"),
        )
        .repartition(task_count(df.sparkSession))
    )
    long_list_pairs = (
        tiles.withColumn("a", explode("a_tile"))
        .withColumn("b", explode("b_tile"))
        .filter(~col("diagonal") | (col("a") < col("b")))
        .select(*other_cols, least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    )
    return explode_short_list_pairs(df.filter(length <= tile), column).unionByName(
        long_list_pairs
    )


def symmetrize_pairs(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return each row along with a copy that has the columns ``a`` and ``b`` swapped."""
    other_cols = [name for name in pairs.columns if name not in (a, b)]
    swapped = struct(col(b).alias(a), col(a).alias(b))
    return pairs.select(inline(array(struct(a, b), swapped)), *other_cols)
