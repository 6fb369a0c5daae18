"""Parsers for document store exports: papers as JSON Lines and author lists serialized as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    split,
    to_json,
    when,
)

from colophon.schema import ARTICLE

# Schema of an exported document. Fields whose type must be checked at runtime use variant.
DOCUMENT_SCHEMA = (
    "_id variant, title string, authors variant, journal string, booktitle string, "
    "year string, area string"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Serialized list format: [ "first" , "second"]
_LIST_OPENING = "[ "
_LIST_SEPARATOR = " , "
_LIST_CLOSING = "]"


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse ``doc_json`` into paper columns, adding a rejection ``reason`` for invalid rows."""
    # from_json stops reading after one value. To detect trailing content, wrap the line in an
    # array, followed by a sentinel containing the line's own hash.
    digest = md5("doc_json")
    wrapped = concat(lit("["), "doc_json", lit(',{"title":"'), digest, lit('"}]'))
    values = col("values")
    is_fully_parsed = get(values, 1)["title"] == digest
    documents = lines.withColumn(
        "values",
        from_json(wrapped, f"array<struct<{DOCUMENT_SCHEMA}>>", _STRICT_JSON_OPTIONS),
    ).withColumn("document", when(is_fully_parsed, get(values, 0)))

    document = col("document")
    pub_key = _string_value(document["_id"])
    single_author = _string_value(document["authors"])
    authors = coalesce(
        when(single_author.isNotNull(), array(single_author)),
        document["authors"].try_cast("array<string>"),
        array(),
    )
    venue = when(col("kind") == ARTICLE, document["journal"]).otherwise(
        document["booktitle"]
    )
    reason = when(document.isNull(), "malformed").when(pub_key.isNull(), "missing_key")
    return documents.select(
        *lines.columns,
        reason.alias("reason"),
        pub_key.alias("pub_key"),
        "document.title",
        authors.alias("authors"),
        venue.alias("venue"),
        "document.year",
        "document.area",
    )


def split_author_lists(author_lists: DataFrame) -> DataFrame:
    """Explode serialized lists into one row per non-empty ``piece``, with its unquoted ``author``.

    The text is split on every separator, so a name that contains one becomes two pieces.
    """
    tokens = split(
        _strip_delimiters(col("authors_text"), _LIST_OPENING, _LIST_CLOSING),
        _LIST_SEPARATOR,
    )
    return (
        author_lists.select("pub_key", posexplode(tokens).alias("piece_no", "piece"))
        .filter(col("piece") != "")
        .select(
            "pub_key",
            (col("piece_no") + 1).alias("piece_no"),
            "piece",
            nullif(_strip_delimiters(col("piece"), '"', '"'), lit("")).alias("author"),
        )
    )


def _string_value(variant: Column) -> Column:
    return when(to_json(variant).startswith('"'), variant.cast("string"))


def _strip_delimiters(text: Column, prefix: str, suffix: str) -> Column:
    """Remove one leading ``prefix`` and one trailing ``suffix``, each only if present."""
    return regexp_replace(text, rf"\A\Q{prefix}\E|\Q{suffix}\E\z", "")
