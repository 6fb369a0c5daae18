"""Column expressions for cleaning and parsing individual fields."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    sha2,
    to_json,
    unhex,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def concat_repeated_text(texts: Column) -> Column:
    """Concatenate the text of repeated elements with no separator, or return null if empty."""
    return empty_to_null(concat_ws("", texts))


def dedupe_authors(authors: Column) -> Column:
    """Drop nulls and duplicates from an author list, preserving order. Never returns null."""
    return coalesce(array_except(authors, array(lit(None))), array())


def credited_authors(authors: Column) -> Column:
    """Return the authors credited for a paper: its distinct non-empty names, in order."""
    return coalesce(array_except(authors, array(lit(None), lit(""))), array())


def parse_year(year: Column) -> Column:
    """Parse a year as a 32-bit integer, ignoring surrounding whitespace; null if invalid."""
    return year.try_cast("int")


def decade_of(year: Column) -> Column:
    """Truncate a year to its decade."""
    return year - year % 10


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def zero_fill_sum(*counts: Column) -> Column:
    """Sum count columns, treating null as 0."""
    return reduce(add, (coalesce(count, lit(0)) for count in counts))


def null_safe_not_equal(value: Column, other: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~value.eqNullSafe(other)


def not_in(value: Column, candidates: Iterable[str]) -> Column:
    """Return true if the value is null or not among the candidates."""
    return value.isNull() | ~value.isin(*candidates)


def digest(fields: Column) -> Column:
    """Hash a struct with SHA-256, so rows can be compared without shuffling their contents."""
    return unhex(sha2(to_json(fields), 256))
