"""SimHash of word windows (Charikar, 2002) with multi-index hashing (Norouzi et al., 2012)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    shiftleft,
    shiftrightunsigned,
    transform,
    xxhash64,
)

BITS = 64
MAX_WINDOW = 63

_NIBBLE_ONES = 0x1111111111111111
_BYTE_ONES = 0x0101010101010101
_LOW_NIBBLES = 0x0F0F0F0F0F0F0F0F
_NIBBLE_MAX = 15
_SIGN_BIT = "shiftleft(1L, 63)"


def window_fingerprint(max_size: int) -> Column:
    """Compute the bitwise majority of ``size`` elements of ``hashes``, from index ``start``.

    ``size`` must be odd and at most ``max_size``. The 64 bit counters are packed into longs: sixteen
    per long for groups of up to 15 words, then eight per long for the totals. The result is a
    single loop-free expression so that Spark can use codegen. It is also non-nullable, since a join
    would otherwise evaluate it again for the null check.
    """
    if max_size > MAX_WINDOW:
        raise ValueError(f"a window has at most {MAX_WINDOW} words")
    hash_exprs = [
        f"coalesce(if(size > {n}, get(hashes, start + {n}), 0L), 0L)"
        for n in range(max_size)
    ]
    groups = [
        hash_exprs[offset : offset + _NIBBLE_MAX]
        for offset in range(0, max_size, _NIBBLE_MAX)
    ]

    def build_nibble_counts_sql(group: list[str], bit: int) -> str:
        # Start the sum at the minimum long value so that the top counter cannot overflow.
        terms = [
            f"(shiftrightunsigned({hash_expr}, {bit}) & {_NIBBLE_ONES}L)"
            for hash_expr in group
        ]
        terms[0] = f"({terms[0]} ^ {_SIGN_BIT})"
        return f"(({' + '.join(terms)}) ^ {_SIGN_BIT})"

    def build_majority_sql(bit: int) -> str:
        counts = [
            f"(shiftrightunsigned({build_nibble_counts_sql(group, bit % 4)}, {bit & 4}) & {_LOW_NIBBLES}L)"
            for group in groups
        ]
        # Bias each counter so that it reaches 64 exactly when over half the hashes have its bit set.
        total = " + ".join(
            [f"(63 - shiftright(coalesce(size, 0), 1)) * {_BYTE_ONES}L", *counts]
        )
        return f"shiftleft(shiftrightunsigned({total}, 6) & {_BYTE_ONES}L, {bit})"

    return expr(" | ".join(build_majority_sql(bit) for bit in range(8)))


def probe_keys(radius: int) -> Column:
    """Return the lookup keys for matching a row's ``fingerprint`` to others of the same ``size``."""
    return array(*[_key(col("fingerprint"), block) for block in _bit_blocks(radius)])


def index_keys(radius: int) -> Column:
    """Return index keys for ``fingerprint`` that match any probe within Hamming distance ``radius``.

    There are enough blocks that at least one differs in at most one bit. Each block is therefore
    indexed both unchanged and with every single-bit flip.
    """

    def build_block_keys(block: range) -> Column:
        flip_masks = expr(
            f"array(0L, {', '.join(f'shiftleft(1L, {bit})' for bit in block)})"
        )
        return transform(
            flip_masks, lambda mask: _key(col("fingerprint").bitwiseXOR(mask), block)
        )

    return concat(*map(build_block_keys, _bit_blocks(radius)))


def _bit_blocks(radius: int) -> list[range]:
    n_blocks = radius // 2 + 1
    return [
        range(BITS * n // n_blocks, BITS * (n + 1) // n_blocks) for n in range(n_blocks)
    ]


def _key(fingerprint: Column, block: range) -> Column:
    bits = shiftrightunsigned(
        shiftleft(fingerprint, BITS - block.stop), BITS - len(block)
    )
    return xxhash64(col("size") * BITS + block.start, bits)
