"""Remove boilerplate: long lines that many documents have in common."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from colophon.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    with_lookup_columns,
    bind_once,
    freeing_shuffles,
    document_key,
    text_or_empty,
)
from colophon.operators.joins import skew_safe_join
from colophon.sources.scratch import materialize, temporarily


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def remove_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    report_as: str | None = None,
) -> DataFrame:
    """Deduplicate lines that occur in at least ``min_documents`` documents.

    Only the document with the largest id retains such a line. Lines are compared after trimming
    whitespace and ASCII lowercasing, and those shorter than ``min_length`` code points are ignored.
    ``text`` is replaced by the remaining lines, in order. If ``report_as`` is given, a column of
    that name holds the zero-based positions of the removed lines. Other columns are unchanged.

    Null and empty texts are preserved, and a text with all its lines removed becomes empty. Texts
    are never truncated. Rows with a duplicate id count as one document, but lines are removed per
    row. Rows with a null id are not counted and never retain a repeated line. Empty input returns
    no rows.
    """
    with freeing_shuffles(docs.sparkSession), temporarily(
        _hash_lines(docs, min_length)
    ) as line_hashes:
        line_stats = line_hashes.groupBy("hash", "second_hash").agg(
            count_distinct("doc.doc_id").alias("n_documents"),
            F.max("doc.doc_id").alias("keeper"),
        )
        repeated_lines = line_stats.filter(col("n_documents") >= min_documents)
        removals = materialize(
            skew_safe_join(line_hashes, repeated_lines, ["hash", "second_hash"])
            .filter("NOT doc.doc_id <=> keeper")
            .groupBy("doc")
            .agg(sort_array(collect_set("position")).alias("positions"))
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        cleaned_text = bind_once(
            split_lines(col("text")),
            lambda lines: _join_remaining_lines(lines, removal.positions),
        )
        report = {report_as: coalesce(removal.positions, array())} if report_as else {}
        return {
            "text": when(removal.isNull(), col("text")).otherwise(cleaned_text),
            **report,
        }

    return with_lookup_columns(docs, document_key(), removals, build_output_columns)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each long line to 128 bits, since 64-bit hashes would collide on a trillion lines."""
    lowercase_lines = split_lines(ascii_lower(text_or_empty()))
    return (
        docs.select(document_key().alias("doc"), "text")
        .select("doc", posexplode_outer(lowercase_lines).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .select(
            "doc",
            "position",
            xxhash64("line").alias("hash"),
            xxhash64(lit("second"), "line").alias("second_hash"),
        )
    )


def _join_remaining_lines(lines: Column, removed_positions: Column) -> Column:
    remaining_positions = array_except(
        sequence(lit(0), size(lines) - 1), removed_positions
    )
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )
