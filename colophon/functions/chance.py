"""Hash-based pseudo-random numbers that are deterministic across runs and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64

_MANTISSA_BITS = 52


def hash_uniform(*seeds: Column | str) -> Column:
    """Hash the given values to a deterministic uniform number in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(*seeds), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(1 << _MANTISSA_BITS)
