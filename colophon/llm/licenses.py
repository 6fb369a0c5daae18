"""Detect license notices by matching texts against templates.

A template is the text of a notice with two kinds of markup:

- ``[some words]`` is an optional region. Optional regions may be nested.
- ``{holder:1-8}`` is a placeholder that matches any 1 to 8 words. Its name is only descriptive.

All other words are mandatory and must match exactly. Text is split into words on ASCII
punctuation, whitespace and control characters, and A-Z is lowercased.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from colophon.llm.batches import (
    NON_PUNCTUATION_TABLE,
    WordBatch,
    iter_text_batches,
    tokenize_and_hash,
)
from colophon.llm.documents import with_derived_columns

MATCH_TYPE = pa.struct(
    {
        "template": pa.string(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licenses": pa.list_(MATCH_TYPE)})

_MARKUP_PATTERN = re.compile(r"(\[|\]|\{[^{}]*\})")
_PLACEHOLDER_PATTERN = re.compile(r"\{\w+:(\d+)-(\d+)\}")
_SLICE_BYTES = 1 << 19


class Template(NamedTuple):
    name: str
    label: str
    markup: str


class Automaton(NamedTuple):
    """An NFA in which state n consumes ``steps[n]`` and transitions to state n + 1.

    Each step is a word hash, or None for a wildcard. ``skips`` holds the epsilon transitions from a
    state to later states. The accepting state is ``len(steps)``.
    """

    steps: list[np.uint64 | None]
    skips: dict[int, list[int]]


def compile_markup(markup: str) -> Automaton:
    """Compile template markup into an automaton.

    Raises ValueError if the markup is malformed or does not start with a mandatory word.
    """
    steps = []
    skips = defaultdict(list)
    open_regions = []
    for token in _MARKUP_PATTERN.split(markup):
        if token == "[":
            open_regions.append(len(steps))
        elif token == "]" and open_regions:
            skips[open_regions.pop()].append(len(steps))
        elif placeholder := _PLACEHOLDER_PATTERN.fullmatch(token):
            min_words, max_words = map(int, placeholder.groups())
            for n_consumed in range(min_words, max_words):
                skips[len(steps) + n_consumed].append(len(steps) + max_words)
            steps += [None] * max_words
        elif re.search(r"[\]{}]", token):
            raise ValueError(f"cannot read the markup {token!r}")
        else:
            steps += list(
                tokenize_and_hash(
                    next(iter_text_batches(pa.array([token]))), NON_PUNCTUATION_TABLE
                ).hashes
            )
    if open_regions:
        raise ValueError("an optional region is never closed")
    if not steps or steps[0] is None or 0 in skips:
        raise ValueError("a template must begin with a mandatory word")
    return Automaton(steps, dict(skips))


def scan_licenses(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Add ``n_words`` and ``licenses``, with one ``MATCH_TYPE`` per matching template and offset.

    Matches are sorted by ``start``, a zero-based word offset, then by template order. ``score`` is
    the fraction of the template's literal words that matched, including optional ones. If a
    template matches in several ways at one offset, the highest score wins, then the shortest match.

    Texts are never truncated, and null or empty texts have no words and no matches. Each row is
    scanned independently of its id. Existing columns with the output names are overwritten and all
    others are preserved. Empty input returns no rows.
    """
    automata = [
        (name, label, compile_markup(markup)) for name, label, markup in templates
    ]

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def match_templates(texts: pa.Array) -> pa.Array:
        results = []
        for batch in iter_text_batches(texts, _SLICE_BYTES):
            words = tokenize_and_hash(batch, NON_PUNCTUATION_TABLE)
            matches_by_row = defaultdict(list)
            for name, label, automaton in automata:
                n_literals = sum(step is not None for step in automaton.steps)
                for row_idx, start, end, n_matched in _run_automaton(
                    automaton, words
                ).tolist():
                    row_offset = int(words.offsets[row_idx])
                    score = n_matched / n_literals
                    matches_by_row[row_idx].append(
                        (name, label, start - row_offset, end - row_offset, score)
                    )
            for row_idx, n_words in enumerate(np.diff(words.offsets).tolist()):
                results.append(
                    (
                        n_words,
                        sorted(matches_by_row[row_idx], key=lambda match: match[2]),
                    )
                )
        return pa.array(results, SCAN_RESULT_TYPE)

    return with_derived_columns(
        docs,
        match_templates("text"),
        lambda result: {name: result[name] for name in SCAN_RESULT_TYPE.names},
    )


def _run_automaton(automaton: Automaton, words: WordBatch) -> np.ndarray:
    """Simulate the automaton from every word in the batch at once, one state at a time.

    Each run is a row of four integers: the text index, the start word index, the next word index
    and the number of literal template words matched.
    """
    starts = np.flatnonzero(words.hashes == automaton.steps[0])
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    runs_by_state = defaultdict(list)
    runs_by_state[1].append(
        np.column_stack((text_indices, starts, starts + 1, np.ones_like(starts)))
    )
    for state, word_hash in enumerate(automaton.steps):
        if state not in runs_by_state:
            continue
        runs = runs_by_state.pop(state)
        runs = (
            runs[0] if len(runs) == 1 else _best_runs(np.concatenate(runs), same=[1, 2])
        )
        for target_state in automaton.skips.get(state, ()):
            runs_by_state[target_state].append(runs)
        runs = runs[runs[:, 2] < words.offsets[runs[:, 0] + 1]]
        if word_hash is not None:
            runs = runs[words.hashes[runs[:, 2]] == word_hash]
        if len(runs):
            runs_by_state[state + 1].append(runs + (0, 0, 1, word_hash is not None))
    accepted_runs = runs_by_state.get(
        len(automaton.steps), [np.empty((0, 4), np.int64)]
    )
    return _best_runs(np.concatenate(accepted_runs), same=[1])


def _best_runs(runs: np.ndarray, same: list[int]) -> np.ndarray:
    """Deduplicate runs on the columns in ``same``, preferring most words matched, then shortest."""
    runs = runs[np.lexsort((runs[:, 2], -runs[:, 3], *runs[:, same].T))]
    return runs[np.diff(runs[:, same], axis=0, prepend=-1).any(axis=1)]
