"""Title tokenization and name normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

# Unicode letters and decimal digits.
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Null yields an empty array.

    Tokens are extracted first, because lowercasing can introduce combining marks.
    """
    tokens = regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0)
    return array_remove(split(lower(concat_ws(" ", tokens)), " "), "")


def word_set(text: Column) -> Column:
    """Return the distinct words in a text."""
    return array_distinct(words(text))


def normalize_nfd(text: Column) -> Column:
    """Apply Unicode canonical decomposition (NFD) via an Arrow UDF, as Spark has no built-in."""

    @arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    return decompose(text)


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents, whitespace and punctuation."""
    return regexp_replace(lower(normalize_nfd(name)), f"[^{WORD_CHARACTERS}]+", "")
