"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) within a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# The suffix at the first separator byte is always S-type, i.e. smaller than its successor.
SEPARATOR = b"\x00\xff"

_BATCH_SIZE = 2048


def suffix_prefix_view(data: bytes, prefix_length: int) -> np.ndarray:
    """Return a view with one row per suffix, holding its first ``prefix_length`` bytes."""
    return sliding_window_view(
        np.frombuffer(data + SEPARATOR + bytes(prefix_length), np.uint8), prefix_length
    )


def sort_suffixes(suffixes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the positions ``starts`` by their rows in ``suffixes``, a ``suffix_prefix_view``.

    Only S-type suffixes (smaller than their successor) are sorted by comparison. They fill the tail
    of the bucket for their first byte. L-type suffixes (larger than their successor) are placed by
    induced sorting: a left-to-right scan of the buckets always reaches the successor first.
    """
    data = suffixes[:, 0]
    is_s_type = _s_type_mask(data)
    is_requested = np.zeros(len(data), bool)
    is_requested[starts] = True
    is_required = _with_successors(is_requested, is_s_type)
    is_induced = is_required & ~is_s_type

    bucket_sizes = np.bincount(data[is_required], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    suffix_array = np.empty(bucket_ends[-1], np.int64)

    def append_to_buckets(positions: np.ndarray, cursors: np.ndarray) -> None:
        """Write positions, presorted by first byte, at their bucket cursors and advance the cursors."""
        counts = np.bincount(data[positions], minlength=256)
        cursors += counts
        shifts = np.repeat(cursors - np.cumsum(counts), counts)
        suffix_array[np.arange(len(positions)) + shifts] = positions

    sorted_s_type = _sort_by_comparison(
        suffixes, np.flatnonzero(is_required & is_s_type)
    )
    append_to_buckets(
        sorted_s_type, bucket_ends - np.bincount(data[sorted_s_type], minlength=256)
    )

    for byte in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[byte] - bucket_sizes[byte]
        while scan_start < bucket_ends[byte]:
            scan_end = (
                bucket_heads[byte]
                if bucket_heads[byte] > scan_start
                else bucket_ends[byte]
            )
            predecessors = suffix_array[scan_start:scan_end] - 1
            predecessors = predecessors[is_induced[predecessors]]
            append_to_buckets(
                predecessors[np.argsort(data[predecessors], kind="stable")],
                bucket_heads,
            )
            scan_start = scan_end
    return suffix_array[is_requested[suffix_array]]


def common_prefix_lengths(suffixes: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the next, capped at row width."""
    lengths = np.empty(max(len(suffix_array) - 1, 0), np.int32)
    for offset in range(0, len(lengths), _BATCH_SIZE):
        rows = suffixes[suffix_array[offset : offset + _BATCH_SIZE + 1]]
        differs = rows[1:] != rows[:-1]
        first_mismatch = differs.argmax(axis=1)
        lengths[offset : offset + len(first_mismatch)] = np.where(
            differs[:, 0] | (first_mismatch > 0), first_mismatch, rows.shape[1]
        )
    return lengths


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. A run of equal bytes is classified by the first byte after the run."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type = np.repeat(
        data[run_ends] < data[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    return np.concatenate((is_s_type, np.zeros(len(data) - len(is_s_type), bool)))


def _with_successors(is_requested: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask of requested suffixes with the successors needed to induce their order."""
    is_required = is_requested.copy()
    frontier = np.flatnonzero(is_requested[:-1] & ~is_requested[1:])
    while len(frontier := frontier[~is_s_type[frontier]] + 1):
        is_required[frontier] = True
    return is_required


def _sort_by_comparison(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    key_type = pa.binary(suffixes.shape[1])
    keys = np.ascontiguousarray(suffixes[positions])
    arrow_keys = pa.Array.from_buffers(key_type, len(keys), [None, pa.py_buffer(keys)])
    return positions[pc.sort_indices(arrow_keys).to_numpy()]
