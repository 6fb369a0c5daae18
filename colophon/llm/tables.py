"""Readers for the corpus tables: ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract_all, try_element_at

from colophon.llm.url_rules import url_path
from colophon.sources.catalog import Catalog


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Catalog(spark, data_dir).read_whole(name)


def read_document_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each document page's ``url``, with ``doc_id`` parsed from the last number in its path."""
    numbers = regexp_extract_all(url_path(col("url")), lit("[0-9]+"), 0)
    doc_id = try_element_at(numbers, lit(-1)).try_cast("long").alias("doc_id")
    return (
        read_table(spark, data_dir, "pages")
        .select(doc_id, "url")
        .filter("doc_id IS NOT NULL")
    )
