"""Text features based on *cues*: word stems associated with bad documents in labelled examples.

Features are computed out of fold: each document is assigned to a fold and uses only the cues
learned from the other folds. This prevents target leakage, so a classifier sees spurious cues at
the same rate in training as at inference.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from colophon.llm.batches import (
    LOW_BYTE_MASKS,
    NON_PUNCTUATION_TABLE,
    TextBatch,
    sliding_uint64,
    mix64,
    ngram_hashes,
    iter_text_batches,
    word_bounds,
)
from colophon.llm.views import DenseView
from colophon.sources.scratch import delete_materialized, materialize_with_metrics

N_FOLDS = 16

# Stems are word prefixes of these byte lengths, so inflections of a word are counted together.
STEM_BYTES = (5, 6, 8)

# Minimum log-likelihood ratio of a cue's rate of bad examples against the base rate.
MIN_LOG_LIKELIHOOD_RATIO = 10.0


@dataclass(frozen=True, eq=False)
class CueFeaturizer(DenseView):
    """Featurize a text by its length and the count and rate of words that start with a cue stem.

    ``stems`` must be sorted. ``folds`` holds one bitmask per stem, in which bit n is set if the
    stem is a cue for documents in fold n.
    """

    stems: np.ndarray
    folds: np.ndarray

    name = "cues"
    n_features = 3
    penalty = 0.03

    def features(self, text: Column) -> Column:
        @arrow_udf("array<float>")
        def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
            feature_batches = []
            remaining_folds = folds.to_numpy()
            for batch in iter_text_batches(texts):
                batch_folds, remaining_folds = np.split(
                    remaining_folds, [len(batch.offsets) - 1]
                )
                feature_batches.append(self._describe(batch, batch_folds))
            return self.column(feature_batches)

        return featurize(text, _assign_fold(xxhash64(text)))

    def _describe(self, texts: TextBatch, folds: np.ndarray) -> np.ndarray:
        prefixes, offsets = _word_prefixes(texts)
        word_counts = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
        fold_masks = np.zeros(len(prefixes), np.int64)
        for n_bytes in STEM_BYTES if len(self.stems) else ():
            stems = (prefixes & LOW_BYTE_MASKS[n_bytes]).view(np.int64)
            stem_indices = np.searchsorted(self.stems[:-1], stems)
            fold_masks |= np.where(
                self.stems[stem_indices] == stems, self.folds[stem_indices], 0
            )
        cue_counts = np.bincount(
            text_indices, fold_masks >> folds[text_indices] & 1, len(word_counts)
        )
        cue_rate = cue_counts / np.maximum(word_counts, 1)
        return np.column_stack(
            (np.log1p(cue_counts), np.sqrt(cue_rate), np.log1p(word_counts))
        )


def learn_cues(examples: DataFrame) -> CueFeaturizer:
    """Learn cues from a bounded sample of rows with a ``text`` column and a boolean ``bad`` label.

    A cue's rate of bad examples must exceed the midpoint between the base rate and 1. Occurrences
    of a word are deduplicated on the two preceding words and on the two following words, so exact
    and near-duplicate texts add no evidence.
    """
    words = examples.select(
        "bad", xxhash64("text").alias("example"), "text"
    ).mapInArrow(
        _words_in_context,
        "bad boolean, example long, head long, before long, after long",
    )
    for context_col in "before", "after":
        other_cols = words.drop(context_col).columns
        words = (
            words.groupBy(context_col)
            .agg(*[F.min(name).alias(name) for name in other_cols])
            .drop(context_col)
        )
    stems = [
        col("head").bitwiseAND(int(LOW_BYTE_MASKS[n].view(np.int64)))
        for n in STEM_BYTES
    ]
    example_stems = words.select(
        "bad", "example", explode(array(*stems)).alias("stem")
    ).distinct()
    counts, totals = materialize_with_metrics(
        example_stems.groupBy("stem", _assign_fold(col("example")).alias("fold")).agg(
            count_if("bad").alias("n_bad"), count("*").alias("n")
        ),
        n_bad=F.sum("n_bad"),
        n=F.sum("n"),
    )
    base_rate = ((totals["n_bad"] or 0) + 1) / ((totals["n"] or 0) + 2)
    fold_mask = sum(
        when(_is_cue_for_fold(fold, base_rate), 1 << fold).otherwise(0)
        for fold in range(N_FOLDS)
    )
    cues = (
        counts.groupBy("stem")
        .agg(fold_mask.alias("folds"))
        .filter("folds > 0")
        .toArrow()
    )
    delete_materialized(counts)
    return CueFeaturizer(
        *(column.to_numpy() for column in cues.sort_by("stem").columns)
    )


def _assign_fold(text_hash: Column) -> Column:
    return pmod(text_hash, lit(N_FOLDS))


def _is_cue_for_fold(fold: int, base_rate: float) -> Column:
    n_bad, n = (F.sum(when(col("fold") != fold, col(name))) for name in ("n_bad", "n"))
    bad_rate = n_bad / n
    good_llr = coalesce((n - n_bad) * log((1 - bad_rate) / (1 - base_rate)), lit(0.0))
    return (bad_rate > (1 + base_rate) / 2) & (
        n_bad * log(bad_rate / base_rate) + good_llr >= MIN_LOG_LIKELIHOOD_RATIO
    )


def _word_prefixes(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the first eight bytes of each word as a uint64, and the word offsets of the texts."""
    lowered = texts.data.tobytes().lower()
    starts, ends = word_bounds(lowered, texts.offsets, NON_PUNCTUATION_TABLE)
    prefixes = (
        sliding_uint64(lowered)[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
    )
    return prefixes, np.searchsorted(starts, texts.offsets)


def _words_in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, text in enumerate(
            batch["text"].cast(pa.large_binary()).fill_null(b"")
        ):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            prefixes, _ = _word_prefixes(TextBatch(data, np.array([0, len(data)])))
            trigrams = ngram_hashes(mix64(np.pad(prefixes, 2)), 3)
            words = batch.select(["bad", "example"]).take(
                np.full(len(prefixes), row_idx)
            )
            for name, values in {
                "head": prefixes,
                "before": trigrams[:-2],
                "after": trigrams[2:],
            }.items():
                words = words.append_column(name, pa.array(values.view(np.int64)))
            yield words
