"""Dictionary-encode authors as integer ids to avoid shuffling the same names repeatedly."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    shiftright,
    sort_array,
)

from colophon.operators.papers import authorship
from colophon.session import task_count
from colophon.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class EncodedAuthors:
    """``papers`` with lists of author ids, and the ``authors`` lookup from ``author`` to ``id``.

    Each id is the rank of the name, so ids sort in the same order as names.
    """

    papers: DataFrame
    authors: DataFrame
    n_authors: int

    def named(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the author ids in the given columns back to names."""
        for column in columns:
            with_names = df.join(self.authors.toDF("its_name", column), column)
            df = with_names.withColumn(column, col("its_name")).select(df.columns)
        return df


def encode_authors(papers: DataFrame, *keep_columns: str) -> EncodedAuthors:
    """Encode ``authors`` as ids, retaining ``keep_columns`` and dropping papers without authors."""
    author_lists, metrics = materialize_with_metrics(
        papers.select(
            "authors", *keep_columns, monotonically_increasing_id().alias("paper")
        ),
        n_credits=F.sum(array_size("authors")),
    )
    authors, n_authors = _rank_names(author_lists)
    encoded_papers = materialize(
        authorship(author_lists, "paper", *keep_columns)
        .join(authors.hint("shuffle_hash"), "author")
        .repartition(task_count(papers.sparkSession, metrics["n_credits"]), "paper")
        .groupBy("paper", *keep_columns)
        .agg(sort_array(collect_list("id")).alias("authors"))
        .drop("paper")
    )
    delete_materialized(author_lists)
    return EncodedAuthors(encoded_papers, authors, n_authors)


def _rank_names(papers: DataFrame) -> tuple[DataFrame, int]:
    """Rank distinct names by sorting them and offsetting each partition by the rows before it."""
    names = authorship(papers).distinct().orderBy("author")
    materialized_names, n_authors = materialize_and_count(
        names.withColumn("row", monotonically_increasing_id())
    )
    names = materialized_names.withColumn("part", shiftright("row", _ROW_BITS))
    # This unpartitioned window is safe because it processes only one row per partition.
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        names.groupBy("part").count().select("part", partition_offset.alias("offset"))
    )
    rank = col("offset") + col("row") % (1 << _ROW_BITS)
    ranked_names = names.join(broadcast(offsets), "part").select(
        "author", rank.alias("id")
    )
    ranked_names = materialize(ranked_names)
    delete_materialized(materialized_names)
    return ranked_names, n_authors
