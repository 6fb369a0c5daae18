"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ren tu sa ver on el dri po na ché ün th is".split()

# Names of intermediate columns that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc key row data offset bucket draw hash line start words label tokens item first odd.name"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optional ``source`` and ``lang``."""
    docs = table(spark, rows, "doc_id long, text string, source string, lang string")
    return docs.withColumn("n_chars", length("text").cast("long"))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in [*CONFLICTING_COLUMNS, *extra_cols]}
    )


def collect_dicts(df: DataFrame, clashing: bool = False) -> list[dict]:
    """Collect rows as dicts. If ``clashing``, assert that the conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    if clashing:
        assert all(
            row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
        )
    return rows
