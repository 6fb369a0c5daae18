"""Split texts into segments by minimizer, so identical windows get the same key at any position.

A window's key is its minimizer: the smallest hash of any k-mer (``kmer_size`` consecutive bytes) in
it (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Adjacent windows usually share a minimizer, and each run of such windows forms one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from colophon.llm.batches import (
    LOW_BYTE_MASKS,
    ODD,
    TextBatch,
    sliding_uint64,
    mix64,
    iter_text_batches,
)

_SLICE_BYTES = 1 << 15


def split_by_minimizer(texts: DataFrame, window_size: int, kmer_size: int) -> DataFrame:
    """Explode the last column, which must hold bytes, into one row per segment.

    A segment covers ``n_windows`` windows with the same ``key``, beginning at byte offset
    ``start``. It can contain duplicate windows only if it is flagged as ``periodic``.
    """
    passthrough_ddl = texts.drop(texts.columns[-1]).schema.toDDL()
    segment_types = {
        "start": pa.int32(),
        "n_windows": pa.int32(),
        "key": pa.int64(),
        "periodic": None,
    }

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_chunks, row_offset = [], 0
            for text_batch in iter_text_batches(batch.columns[-1], _SLICE_BYTES):
                if len(text_batch.data) >= window_size:
                    row_indices, *fields = _minimizer_segments(
                        text_batch, window_size, kmer_size
                    )
                    segment_chunks.append((row_indices + row_offset, *fields))
                row_offset += len(text_batch.offsets) - 1
            if segment_chunks:
                row_indices, *fields = map(np.concatenate, zip(*segment_chunks))
                segments = batch.remove_column(batch.num_columns - 1).take(row_indices)
                for (name, data_type), values in zip(segment_types.items(), fields):
                    segments = segments.append_column(name, pa.array(values, data_type))
                yield segments

    return texts.mapInArrow(
        split_batches,
        f"{passthrough_ddl}, start int, n_windows int, key long, periodic boolean",
    )


def _minimizer_segments(
    texts: TextBatch, window_size: int, kmer_size: int
) -> tuple[np.ndarray, ...]:
    kmers_per_window = window_size - kmer_size + 1
    hashes = _rolling_hashes(texts.data, kmer_size)
    keys = _sliding_minimum(hashes, kmers_per_window)

    is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
    is_boundary[
        np.clip([texts.offsets, texts.offsets - window_size + 1], 0, len(keys))
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    # Split runs into segments of at most ``kmers_per_window`` windows. Only periodic text exceeds it.
    segments_per_run = -(-np.diff(boundaries) // kmers_per_window)
    starts = np.repeat(
        boundaries[:-1]
        - kmers_per_window * (np.cumsum(segments_per_run) - segments_per_run),
        segments_per_run,
    )
    starts += kmers_per_window * np.arange(len(starts))
    ends = np.append(starts[1:], len(keys))

    row_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    in_bounds = starts + window_size <= texts.offsets[row_indices + 1]
    row_indices = row_indices[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    # If the minimizer slides out of the window and the key is unchanged, that hash occurs twice.
    repeat_positions = np.flatnonzero((hashes[: len(keys)] == keys) & ~is_boundary[1:])
    is_periodic = np.searchsorted(repeat_positions, starts) < np.searchsorted(
        repeat_positions, ends
    )
    return (
        row_indices,
        starts - texts.offsets[row_indices],
        ends - starts,
        keys[starts].view(np.int64),
        is_periodic,
    )


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _rolling_hashes(data: np.ndarray, n_bytes: int) -> np.ndarray:
    width = min(n_bytes, 8)
    hashes = mix64(
        sliding_uint64(data.tobytes())[: len(data) - width + 1] & LOW_BYTE_MASKS[width]
    )
    for step in _doubling_steps(width, n_bytes):
        hashes = hashes[:-step] * (ODD + 2 * step) + hashes[step:]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values
