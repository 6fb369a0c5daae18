"""Vectorized NumPy operations on Arrow text batches, avoiding per-byte and per-word Python loops."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Small enough that arrays with one element per input byte roughly fit in the CPU cache.
SLICE_BYTES = 1 << 17

# Lookup tables that map each byte value to whether it is a word character.
NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
NON_PUNCTUATION_TABLE = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
ODD, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TextBatch(NamedTuple):
    """Texts in one contiguous buffer: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class WordBatch(NamedTuple):
    """Flattened word hashes and lengths: the words of text i start at ``offsets[i]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = SLICE_BYTES
) -> Iterator[TextBatch]:
    """Yield whole texts in order, in batches of about ``batch_bytes``. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // batch_bytes, prepend=-1))
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield TextBatch(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def word_bounds(
    data: bytes, offsets: np.ndarray, word_char_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. Words never cross a text boundary."""
    in_word = np.frombuffer(b"\0" + data.translate(word_char_table) + b"\0", bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def tokenize_and_hash(
    texts: TextBatch, word_char_table: bytes = NON_SPACE_TABLE
) -> WordBatch:
    """Split the texts into words and hash each word to 64 bits, ignoring ASCII case."""
    lowered = texts.data.tobytes().lower()
    starts, ends = word_bounds(lowered, texts.offsets, word_char_table)
    lengths = ends - starts
    lanes = sliding_uint64(lowered)
    hashes = lengths.astype(np.uint64) * ODD
    pending = np.arange(len(starts))
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - byte_offset
        lane = (
            lanes[starts[pending] + byte_offset]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ lane)
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh64_intdigest(
            lowered[starts[word_idx] : ends[word_idx]]
        )
    return WordBatch(hashes, lengths, np.searchsorted(starts, texts.offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_ngrams]
    for shift in range(1, n):
        combined = combined * ODD + hashes[shift : shift + n_ngrams]
    return mix64(combined)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), width)
