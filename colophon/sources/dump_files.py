"""Read and write XML dump files, splitting each input file across multiple tasks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    format_string,
    least,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from colophon.schema import PAPER_FIELDS, VENUE_COLUMN_BY_KIND
from colophon.sources.dump_blocks import LATIN_1

BLOCK_BYTES = 64 << 10

# Nearly every record in a dump has a title, so this delimiter yields short rows even when the file
# has no line breaks.
_RECORD_SEPARATOR = "</title>"

# Leading bytes of a UTF-16 XML file, in both byte orders, with and without a byte order mark.
_UTF_16_PREFIXES = (b"\xff\xfe<\0", b"\xfe\xff\0<", b"<\0?\0", b"\0<\0?")

_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path or glob as rows of ``file_id``, ``byte_offset`` and ``payload``.

    Files are numbered from 1 in path order. Offsets order the blocks within a file but are not
    exact positions. Compressed files are supported, though gzip is limited to one task per file.
    A UTF-16 file fails the job, since it would otherwise appear to contain no records.
    """
    file_paths = (
        spark.read.format("binaryFile").load(str(path)).select("_metadata.file_path")
    )
    # This unpartitioned window processes only one row per file, without the file contents.
    file_ids = file_paths.withColumn(
        "file_id", row_number().over(Window.orderBy("file_path")).cast("long")
    )
    text = concat(decode(col("value").cast("binary"), LATIN_1), lit(_RECORD_SEPARATOR))
    error_message = format_string(
        "%s is in UTF-16; convert it to UTF-8", "_metadata.file_path"
    )
    is_utf16 = substring(col("value").cast("binary"), 1, 4).isin(*_UTF_16_PREFIXES)
    text = when(is_utf16, raise_error(error_message)).otherwise(text)
    chunks = spark.read.text(str(path), lineSep=_RECORD_SEPARATOR).select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_block_length").alias("split_length"),
        monotonically_increasing_id().alias("row_no"),
        text.alias("text"),
    )
    split_window = Window.partitionBy("file_path", "split_start").orderBy("row_no")
    offset = F.sum(length("text")).over(split_window) - length("text")
    # A split's last row may extend into the next split, but must still sort before it.
    has_next_split = col("split_start") + col("split_length") < col("file_size")
    offset = least(offset, when(has_next_split, col("split_length") - 1))
    return (
        chunks.withColumn("block_no", floor(offset / BLOCK_BYTES))
        .groupBy("file_path", "split_start", "block_no")
        .agg(sort_array(collect_list(struct("row_no", "text"))).alias("rows"))
        .join(file_ids, "file_path")
        .select(
            "file_id",
            (col("split_start") + col("block_no") * BLOCK_BYTES).alias("byte_offset"),
            encode(concat_ws("", "rows.text"), LATIN_1).alias("payload"),
        )
    )


def is_xml_safe() -> Column:
    """Return a predicate for unioned paper rows that contain no invalid XML characters."""
    return ~concat_ws("", "pub_key", *PAPER_FIELDS).rlike(_INVALID_XML_CHARS)


def write_dump_files(papers: DataFrame, path: str) -> None:
    """Write unioned papers as UTF-8 XML, in a new subdirectory of ``path`` for each kind."""
    for kind, venue_col in VENUE_COLUMN_BY_KIND.items():
        records = papers.filter(col("kind") == kind).selectExpr(
            "pub_key AS _key",
            "authors AS author",
            "title",
            f"venue AS {venue_col}",
            "year",
        )
        records.write.xml(f"{path}/{kind}", rowTag=kind, rootTag="bibliography")
