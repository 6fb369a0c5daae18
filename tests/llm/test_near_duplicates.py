import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import queries
from colophon.llm.minhash import MinHash
from colophon.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from colophon.llm.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    edited,
    prose,
    collect_dicts,
    with_conflicting_columns,
)


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = brute_force.near_duplicate_groups(rows, 85)
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows(queries.near_duplicates(spark, small_dir), expected)


def test_dense_clusters_and_chains_stay_connected_across_blocks(spark):
    cluster = [edited(prose(1, 150), seed, 1 + seed % 4) for seed in range(150)]
    chain = [" ".join(prose(2, 500).split()[n * 6 : n * 6 + 100]) for n in range(60)]
    texts = [*cluster, *chain, *[prose(3)] * 80, *map(prose, range(10, 30))]
    rows = [(n * 7919 % 1000 - 300, text) for n, text in enumerate(texts)]
    actual = near_duplicate_groups(documents(spark, rows), MinHash(85), block_size=12)
    assert_rows(actual.drop("doc"), brute_force.near_duplicate_groups(rows, 85))


def test_similarity_threshold_and_edge_cases(spark):
    words = [f"w{n}" for n in range(104)]
    long_text = prose(4, 60_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:89])),
        (3, " ".join(words[16:])),
        (4, "Two  WORDS"),
        (5, "\ttwo\vwords\r\n"),
        (6, "Ärger"),
        (7, "ärger"),
        (8, None),
        (9, ""),
        (10, " \n"),
        (11, long_text),
        (12, edited(long_text, 1, 50)),
        (13, long_text[: len(long_text) // 2]),
    ]
    extra_rows = [(5, "two words"), (None, "two words")]
    actual = near_duplicate_groups(
        documents(spark, rows + extra_rows), MinHash(85)
    ).drop("doc")
    expected = brute_force.near_duplicate_groups(rows, 85)
    assert expected[1:3] == [(2, 85, 1, False), (3, 84, 3, True)]
    assert_rows(actual, [*expected, (5, 1, 4, False), (None, 1, None, True)])


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (3, prose(1)),
        (3, prose(1)),
        (4, edited(prose(1), 1, 1)),
        (5, prose(2)),
        (6, None),
    ]
    deduplicated = collect_dicts(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows))), True
    )
    assert sorted(row["doc_id"] for row in deduplicated) == [3, 5, 6]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_hash_collisions(spark, bits):
    minhash = MinHash(bits=bits, n_minima=1024)
    original = prose(1, 400)
    texts = [original, *(edited(original, n, n) for n in (2, 10, 40)), prose(2, 400)]
    signatures = documents(spark, enumerate(texts)).select(
        minhash.sketch("text").signature
    )
    shingle_sets = list(map(brute_force.shingles_of, texts))
    exact_jaccard = [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets
    ]
    assert list(minhash.estimates(signatures.toArrow()[0])[0]) == pytest.approx(
        exact_jaccard, abs=0.1
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé \n\0") | st.text("ab", min_size=30), max_size=6)
)
def test_shingle_set_sizes_match_brute_force(texts):
    shingle_sets = MinHash().shingle_sets(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert [len(shingles) for shingles in shingle_sets] == [
        len(brute_force.shingles_of(text)) for text in texts
    ]
