"""Shared operator helpers for tokenization, document keys and attaching results to input rows.

Operators work on narrow intermediate tables and only join back to the input at the end, using
unique temporary column names to avoid collisions. Input columns pass through unchanged unless an
output column has the same name.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from colophon.operators.joins import skew_safe_join

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split on whitespace. Equivalent to extracting ``WORD_PATTERN``, without the regex overhead."""
    for character in WHITE_SPACE[1:]:
        text = replace(text, lit(character), lit(" "))
    return array_remove(split(text, " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` reads it in a loop."""
    return transform(array(value), func)[0]


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text")
    )


def temp_column_name() -> str:
    return f"spare_{uuid4().hex}"


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: ColumnDeriver
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from a single expensive expression."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame, key: Column, lookup: DataFrame, derive_columns: ColumnDeriver
) -> DataFrame:
    """Left join ``lookup`` and add the columns that ``derive_columns`` builds from the matched row.

    The first column of ``lookup`` is the join key and must be unique. The remaining columns are
    passed to ``derive_columns`` as a struct, which is null for unmatched rows.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    packed_lookup = lookup.select(
        lookup[0].alias(key_col), struct(*lookup.columns[1:]).alias(struct_col)
    )
    joined = skew_safe_join(df.withColumn(key_col, key), packed_lookup, key_col, "left")
    return joined.withColumns(dict(derive_columns(col(struct_col)))).drop(
        key_col, struct_col
    )


def drop_rejected(
    docs: DataFrame, rejected: DataFrame, distinct: bool = False
) -> DataFrame:
    """Drop rows whose document key is in ``rejected.doc``. If ``distinct``, also deduplicate by key."""
    key_col = temp_column_name()
    keyed = docs.withColumn(key_col, document_key())
    keyed = keyed.dropDuplicates([key_col]) if distinct else keyed
    return keyed.join(
        rejected.select(col("doc").alias(key_col)), key_col, "left_anti"
    ).drop(key_col)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files as soon as its output is written."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
