"""b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010) over word shingles."""

from collections.abc import Iterator
from itertools import pairwise
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from colophon.llm.batches import (
    ODD,
    to_list_array,
    to_matrix,
    mix64,
    ngram_hashes,
    iter_text_batches,
    tokenize_and_hash,
)

SKETCH_SCHEMA = (
    "n_shingles long, set_hash binary, signature array<long>, bands array<long>"
)

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
BAND_MISS_PROBABILITY = 1e-5

# Pairs estimated up to this many standard errors below the threshold are still verified.
STANDARD_ERRORS = 5.5

_SHINGLE_BATCH_SIZE = 512


class MinHash(NamedTuple):
    """MinHash parameters and operations for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent`` percent. A signature stores ``bits`` bits of each of ``n_minima`` min-hashes.
    ``n_minima`` must be a multiple of 64.
    """

    percent: int = 80
    shingle_words: int = 5
    n_minima: int = 256
    bits: int = 2

    def band_rows(self) -> int:
        """Return the most rows per band that ``BAND_MISS_PROBABILITY`` allows, to minimize candidates."""
        band_sizes = range(1, self.n_minima + 1)
        miss_probability = {
            n: (1 - (self.percent / 100) ** n) ** (self.n_minima // n)
            for n in band_sizes
        }
        return max(
            (n for n in band_sizes if miss_probability[n] <= BAND_MISS_PROBABILITY),
            default=1,
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes.

        A non-empty text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        for batch in iter_text_batches(texts):
            words = tokenize_and_hash(batch)
            shingles = ngram_hashes(words.hashes, self.shingle_words)
            for start, end in pairwise(words.offsets.tolist()):
                if end - start < self.shingle_words:
                    yield ngram_hashes(words.hashes[start:end], max(end - start, 1))
                else:
                    sorted_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    yield sorted_shingles[
                        np.concatenate(
                            ([True], sorted_shingles[1:] != sorted_shingles[:-1])
                        )
                    ]

    def sketch(self, text: Column | str) -> Column:
        """Return a ``SKETCH_SCHEMA`` struct: shingle set size and hash, packed signature, band keys."""

        @arrow_udf(SKETCH_SCHEMA)
        def compute_sketches(texts: pa.Array) -> pa.Array:
            seeds = mix64(np.arange(1, self.n_minima + 1, dtype=np.uint64) * ODD)
            multipliers = seeds.astype(np.uint32) | 1
            minima = np.full(
                (len(texts), self.n_minima), np.iinfo(np.uint32).max, np.uint32
            )
            set_sizes, set_hashes = [], []
            for row_minima, shingles in zip(minima, self.shingle_sets(texts)):
                set_sizes.append(len(shingles))
                set_hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                shingle_vector = shingles.astype(np.uint32)[:, None]
                for start in range(0, len(shingle_vector), _SHINGLE_BATCH_SIZE):
                    permuted = (
                        shingle_vector[start : start + _SHINGLE_BATCH_SIZE]
                        * multipliers
                    )
                    np.minimum(row_minima, permuted.min(axis=0), out=row_minima)
            fields = [
                pa.array(set_sizes, pa.int64()),
                pa.array(set_hashes, pa.binary()),
            ]
            for encode in self._signatures, self._bands:
                encoded_chunks = [
                    encode(mix64(chunk + seeds)) for chunk in np.array_split(minima, 16)
                ]
                fields.append(to_list_array(np.concatenate(encoded_chunks)))
            return pa.StructArray.from_arrays(
                fields, ["n_shingles", "set_hash", "signature", "bands"]
            )

        return compute_sketches(text)

    def _signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the min-hashes into 64-bit words, one bit plane at a time."""
        bit_planes = [((minima >> bit) & 1).astype(bool) for bit in range(self.bits)]
        return np.packbits(np.hstack(bit_planes), axis=1).view(np.int64)

    def _bands(self, minima: np.ndarray) -> np.ndarray:
        rows_per_band = self.band_rows()
        n_bands = self.n_minima // rows_per_band
        banded = minima[:, : n_bands * rows_per_band].reshape(
            len(minima), n_bands, rows_per_band
        )
        return banded.sum(axis=2).view(np.int64)

    def estimates(self, signatures: pa.ChunkedArray) -> np.ndarray:
        """Estimate pairwise Jaccard similarities, correcting for random b-bit collisions."""
        packed = to_matrix(signatures, self.bits * self.n_minima // 64).view(np.uint64)
        n_mismatches = np.zeros((len(packed), len(packed)), np.int32)
        for bit_planes in packed.reshape(len(packed), self.bits, -1).T:
            mismatch_mask = np.bitwise_or.reduce(
                [plane[:, None] ^ plane for plane in bit_planes]
            )
            n_mismatches += np.bitwise_count(mismatch_mask)
        collision_prob = 0.5**self.bits
        return (1 - n_mismatches / self.n_minima - collision_prob) / (
            1 - collision_prob
        )

    def lowest_estimate(self) -> float:
        """Return the minimum estimated similarity at which a pair is worth verifying exactly."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        std_error = sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return self.percent / 100 - STANDARD_ERRORS * std_error
