"""Common neighbours of crowds: groups of authors on exactly the same long author lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from colophon.operators.joins import skew_safe_join
from colophon.operators.ties import Ties


def crowd_neighbours(ties: Ties) -> DataFrame:
    """Return each ``crowd``'s neighbours (``via``) on shared long author lists, with their ``size``."""
    return ties.blocks.selectExpr(
        "crowd_a AS crowd", "crowd_b AS via", "size_b AS size"
    )


def common_neighbours(pairs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each common neighbour ``via`` of each pair of crowds, with its size from both sides.

    The join starts from the crowd with fewer neighbours, which becomes ``crowd_a``.
    """
    neighbour_counts = neighbours.groupBy("crowd").count()
    for endpoint in "ab":
        pairs = skew_safe_join(
            pairs,
            neighbour_counts.toDF(f"crowd_{endpoint}", f"count_{endpoint}"),
            f"crowd_{endpoint}",
        )
    pairs = pairs.withColumns(
        {
            "crowd_a": expr("if(count_a <= count_b, crowd_a, crowd_b)"),
            "crowd_b": expr("if(count_a <= count_b, crowd_b, crowd_a)"),
        }
    )
    return pairs.join(neighbours.toDF("crowd_a", "via", "size_a"), "crowd_a").join(
        neighbours.toDF("crowd_b", "via", "size_b"), ["crowd_b", "via"]
    )
