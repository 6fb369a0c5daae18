"""Test that the skew-safe operators match their naive implementations."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from colophon.functions.fields import utc_date
from colophon.functions.text import words
from colophon.learning.shortlists import select_top_k_items
from colophon.operators.overlaps import find_similar_sets
from colophon.operators.pairs import explode_list_pairs
from colophon.operators.ranking import top_k_per_group
from colophon.operators.sequences import scan_groups
from colophon.operators.ties import build_coauthor_edges
from colophon.sources.tables import read_corpus
from tests.compare import assert_rows, collect_rows, settings
from tests.samples import NEW_YEAR, make_df

fast_hypothesis_settings = examples(
    max_examples=6, deadline=None, derandomize=True, database=None
)
author_lists = st.lists(st.sampled_from("abcdefghijk"), unique=True)


def test_words_tokenizes_before_lowercasing(spark):
    df = make_df(spark, "text string", [("İz-3D x²\tΟΔΟΣ éa",), ("?!",), (None,)])
    assert_rows(
        df.select(words(col("text"))),
        [(["i̇z", "3d", "x", "οδος", "e", "a"],), ([],), ([],)],
    )


def test_utc_date_ignores_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        df = make_df(spark, "at timestamp", [(NEW_YEAR,)])
        assert_rows(df.select(utc_date(col("at"))), [(NEW_YEAR.date(),)])


@fast_hypothesis_settings
@given(st.lists(author_lists, min_size=1), st.integers(1, 4))
def test_tiled_explode_emits_each_pair_once(spark, lists, tile_size):
    df = make_df(spark, "paper int, authors array<string>", list(enumerate(lists)))
    expected = [
        (n, *pair)
        for n, names in enumerate(lists)
        for pair in combinations(sorted(names), 2)
    ]
    assert_rows(explode_list_pairs(df, tile=tile_size), expected)


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sampled_from("xy"), st.none() | st.integers(0, 9)), min_size=12
    )
)
def test_scan_propagates_values_across_buckets(spark, entries):
    rows = [(key, pos, value) for pos, (key, value) in enumerate(entries)]
    expected = []
    for key, pos, value in rows:
        before = [v for k, other_pos, v in rows if k == key and other_pos < pos]
        after = [v for k, other_pos, v in rows if k == key and other_pos > pos]
        nearest = [
            next((v for v in side if v is not None), None)
            for side in (before[::-1], after)
        ]
        expected.append((key, pos, value, *nearest, len(before)))
    result_df = scan_groups(
        make_df(spark, "key string, at int, value int", rows),
        ["key"],
        "at",
        floor(col("at") / 3),
        previous={"before": col("value")},
        following={"after": col("value")},
        row_no="row_no",
    )
    assert_rows(result_df, expected)


def test_two_stage_ranking_for_large_k(spark):
    df = spark.range(20_000, numPartitions=4).withColumn("key", col("id") % 2)
    result_df = top_k_per_group(df, ["key"], 1500, "id")
    assert_rows(result_df, [(n, n % 2, n // 2 + 1) for n in range(3000)])


def test_edge_case_dataset_uses_factored_edges(spark, odd_dir):
    assert build_coauthor_edges(read_corpus(spark, odd_dir)).factored


def test_collaborator_counts_avoid_pair_explosion_for_large_author_lists(spark):
    names = [f"Member {i}" for i in range(60_000)]
    lists = [names[:50_000], names[40_000:], [names[0], names[1], names[-1], "Guest"]]
    edges = build_coauthor_edges(
        make_df(spark, "authors array<string>", [(authors,) for authors in lists])
    )
    assert (edges.listed.count(), edges.blocks.count()) == (6, 7)
    counts = dict(collect_rows(edges.collaborator_counts()))
    assert len(counts) == 60_001
    assert [
        counts[name] for name in (names[0], names[2], names[45_000], names[-1], "Guest")
    ] == [
        50_001,
        49_999,
        59_999,
        20_002,
        3,
    ]


@pytest.mark.parametrize(
    "threshold, min_shared", [(Fraction(1, 5), 3), (Fraction(3, 5), 1)]
)
def test_prefix_filtering_finds_all_similar_pairs(spark, threshold, min_shared):
    rng = random.Random(3)
    zipf_weights = [1 / rank for rank in range(1, 41)]
    sets = [
        set(rng.choices(range(40), zipf_weights, k=rng.randint(1, 30)))
        for _ in range(80)
    ]
    members = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= max(min_shared, threshold * len(x | y))
    ]
    assert expected
    result_df = find_similar_sets(
        make_df(spark, "owner int, element int", members), threshold, min_shared
    )
    assert_rows(result_df, expected)


def test_top_k_items_are_exact_with_selective_filter(spark):
    rng = random.Random(5)
    candidates = [
        (n, item, float(rng.randint(1, 20))) for n in range(3) for item in range(150)
    ]
    affinities = [
        (s, n, float(rng.randint(1, 3))) for s in range(1, 90) for n in range(3)
    ]
    expected = []
    for subject in range(1, 90):
        weights = {n: weight for s, n, weight in affinities if s == subject}
        ranked = sorted((-weights[n] * score, item) for n, item, score in candidates)
        top_items = list(
            dict.fromkeys(item for _, item in ranked if item % subject == 0)
        )[:3]
        expected += [(subject, rank, item) for rank, item in enumerate(top_items, 1)]
    result_df = select_top_k_items(
        make_df(spark, "subject int, list int, strength double", affinities),
        make_df(spark, "list int, item int, score double", candidates),
        lambda df: df.filter("item % subject = 0"),
        k=3,
    )
    assert_rows(result_df, expected)
