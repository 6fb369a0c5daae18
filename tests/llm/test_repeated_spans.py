from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import queries
from colophon.llm.repeated_spans import remove_repeated_spans
from colophon.llm.suffix_array import (
    common_prefix_lengths,
    suffix_prefix_view,
    sort_suffixes,
)
from colophon.llm.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import documents, prose, collect_dicts, with_conflicting_columns


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from(b"\0ab\xff"), st.booleans())), st.integers(1, 40)
)
def test_two_stage_sort_orders_any_subset_of_suffixes(flagged_bytes, depth):
    starts = np.flatnonzero([is_selected for _, is_selected in flagged_bytes])
    suffixes = suffix_prefix_view(bytes(byte for byte, _ in flagged_bytes), depth)
    suffix_array = sort_suffixes(suffixes, starts)
    prefixes = [suffixes[start].tobytes() for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and prefixes == sorted(prefixes)
    assert list(common_prefix_lengths(suffixes, suffix_array)) == [
        len(commonprefix(p)) for p in pairwise(prefixes)
    ]


def test_query_matches_brute_force(spark, small_dir):
    ids, texts = zip(
        *collect_rows(
            read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    sizes = [len(text.encode()) for text in texts]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (spans, kept_bytes) in zip(
            ids, sizes, brute_force.repeated_spans(texts, 200)
        )
    ]
    assert_rows(queries.span_removals(spark, small_dir), expected)


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> list[dict]:
    docs = with_conflicting_columns(documents(spark, rows), "spans")
    actual = collect_dicts(
        remove_repeated_spans(docs, window, **options), clashing=True
    )
    expected = brute_force.repeated_spans([text for _, text in rows], window)
    assert_rows(
        [(row["doc_id"], row["spans"], row["kept_bytes"]) for row in actual],
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)],
    )
    return actual


def test_span_removal_edge_cases(spark):
    passage = "".join(f"{n:04}" for n in range(100))
    long_text = prose(1, 40_000)
    texts = [
        None,
        "",
        "a" * 200,
        "b" * 201,
        "xyz" * 2000,
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        f"<{passage[200:399]}>",
        f"({passage[200:399]})",
        "é" + prose(2),
        "ĩ" + prose(2),
        prose(3)[:150],
        prose(3)[150:300],
        prose(3),
        long_text,
        long_text[-300:],
    ]
    rows = [
        *enumerate(texts),
        (50, prose(5)),
        (50, prose(5)),
        (50, prose(6)),
        (None, long_text[:250]),
    ]
    text_by_id = {
        row["doc_id"]: row["text"]
        for row in assert_matches_brute_force(spark, rows, 200)
    }
    assert [text_by_id[n] for n in (0, 1, 3, 5, 9)] == [None, "", "", "<>", "\ufffd"]


@pytest.mark.parametrize("shard_pieces", [3, 1000])
def test_splitting_hot_keys_preserves_results(spark, shard_pieces):
    rng, passage = Random(1), prose(0, 12)
    overlapping_texts = [
        f"{prose(n, 9)}{passage[: 10 + n]}{prose(n // 2 + 99, 9)}" for n in range(1, 70)
    ]
    low_entropy_texts = [
        "".join(rng.choices("ab", (6, 1), k=rng.randrange(200))) for _ in range(40)
    ]
    rows = list(enumerate([*overlapping_texts, *low_entropy_texts, *[prose(500)] * 30]))
    assert_matches_brute_force(spark, rows, 30, shard_pieces=shard_pieces)


def test_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
