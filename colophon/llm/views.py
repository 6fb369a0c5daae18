"""Two feature views of a document for linear classifiers: text content and source metadata."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    expr,
    lit,
    pmod,
    transform,
)

from colophon.llm.batches import (
    TextBatch,
    WordBatch,
    to_list_array,
    to_matrix,
    ngram_hashes,
    iter_text_batches,
    tokenize_and_hash,
)

# Each byte maps to the first class that contains it. Unmatched bytes form one additional class.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    "\n",
    ".,",
    "!?",
    "'\"()-:;",
    punctuation,
)
_BYTE_TO_CLASS = bytes(
    next(
        (n for n, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_WORD_SLOTS = 32
_LENGTH_SLOTS = 12
_REPEAT_LENGTHS = (1, 2, 3)


class DenseView:
    """A view that stores a dense vector of ``n_features`` values per document in column ``name``."""

    name: str
    n_features: int
    penalty: float

    def column(self, batches: Iterable[np.ndarray]) -> pa.Array:
        return to_list_array(
            np.concatenate([np.empty((0, self.n_features)), *batches], dtype=np.float32)
        )

    def matrix(self, table: pa.Table) -> np.ndarray:
        return to_matrix(table[self.name], self.n_features)

    def weighted_sum(self, weights: np.ndarray) -> Column:
        terms = [
            f"{self.name}[{n}] * {weight:.17e}D" for n, weight in enumerate(weights)
        ]
        return expr(" + ".join(terms))


class ContentView(DenseView):
    """Text features: byte class, word length and hashed word frequencies, plus repetition ratios."""

    name = "content"
    n_features = (
        len(_CHAR_CLASSES) + 1 + _WORD_SLOTS + _LENGTH_SLOTS + len(_REPEAT_LENGTHS) + 2
    )
    penalty = 0.03

    def features(self, text: Column) -> Column:
        @arrow_udf("array<float>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return self.column(map(_describe, iter_text_batches(texts)))

        return extract_features(text)


class MetadataView:
    """Hashed binary features for tags such as a document's source or its URL tokens."""

    name = "metadata"
    n_features = 128
    penalty = 3.0

    def features(self, tags: Column) -> Column:
        feature_indices = transform(
            tags, lambda tag: pmod(F.hash(tag), lit(self.n_features))
        )
        return array_distinct(feature_indices)

    def matrix(self, table: pa.Table) -> np.ndarray:
        feature_indices = table[self.name].combine_chunks()
        matrix = np.zeros((len(feature_indices), self.n_features), np.float32)
        matrix[
            pc.list_parent_indices(feature_indices).to_numpy(),
            feature_indices.flatten().to_numpy(),
        ] = 1
        return matrix

    def weighted_sum(self, weights: np.ndarray) -> Column:
        weight_array = _array_literal(weights)
        return aggregate(
            self.name, lit(0.0), lambda acc, index: acc + weight_array[index]
        )


View = DenseView | MetadataView


def _array_literal(weights: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{weight:.17e}D' for weight in weights)})")


def _describe(texts: TextBatch) -> np.ndarray:
    words = tokenize_and_hash(texts)
    byte_classes = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    repeats_previous_word = np.diff(words.hashes, prepend=np.uint64(0)) == 0
    repeats_previous_word[words.offsets[words.offsets < len(repeats_previous_word)]] = (
        False
    )
    frequencies = (
        _value_frequencies(byte_classes, texts.offsets, len(_CHAR_CLASSES) + 1),
        _value_frequencies(
            (words.hashes % _WORD_SLOTS).astype(np.uint8), words.offsets, _WORD_SLOTS
        ),
        _value_frequencies(
            np.minimum(words.lengths, _LENGTH_SLOTS) - 1, words.offsets, _LENGTH_SLOTS
        ),
        _value_frequencies(repeats_previous_word, words.offsets, 2)[:, 1],
        1 / (1 + np.diff(words.offsets)),
    )
    repetition_ratios = [_repeated_ngram_ratio(words, n) for n in _REPEAT_LENGTHS]
    return np.column_stack((*map(np.sqrt, frequencies), *repetition_ratios))


def _value_frequencies(
    values: np.ndarray, offsets: np.ndarray, n_values: int
) -> np.ndarray:
    """Return the relative frequency of each value in ``range(n_values)``, per text."""
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_values, sizes) + values
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_values).reshape(
        -1, n_values
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _repeated_ngram_ratio(words: WordBatch, n: int) -> np.ndarray:
    """Return the fraction of word n-grams in each text that already occurred earlier in it."""
    sizes = np.diff(words.offsets)
    text_indices = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    ngrams = ngram_hashes(words.hashes, n)
    in_same_text = text_indices[: len(ngrams)] == text_indices[n - 1 :]
    sorted_keys = np.sort(
        ((text_indices[: len(ngrams)] << 40) | (ngrams >> 24))[in_same_text]
    )
    repeat_text_indices = (
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40
    ).astype(np.int64)
    return np.bincount(repeat_text_indices, minlength=len(sizes)) / np.maximum(
        sizes - n + 1, 1
    )
