from collections import Counter
from itertools import product
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import arrays_overlap, expr

from colophon.llm import queries
from colophon.llm.decontamination import (
    FULL_WEIGHT,
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from colophon.llm.simhash import MAX_WINDOW, index_keys, probe_keys, window_fingerprint
from colophon.llm.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.brute_force import shingles_of
from tests.llm.samples import (
    documents,
    edited,
    prose,
    collect_dicts,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def to_signed_int64(value: int) -> int:
    return int(np.uint64(value).astype(np.int64))


def test_fingerprint_is_the_bitwise_majority(spark):
    rng = Random(1)
    hash_lists = [
        [-1] * 70,
        *([to_signed_int64(rng.getrandbits(64)) for _ in range(70)] for _ in range(5)),
    ]
    rows = [
        (hashes, size, 3)
        for hashes in hash_lists
        for size in range(1, MAX_WINDOW + 1, 2)
    ]
    windows = table(spark, rows, "hashes array<long>, size int, start int").repartition(
        2
    )
    for hashes, size, start, actual in collect_rows(
        windows.select("*", window_fingerprint(MAX_WINDOW))
    ):
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + size])
            for bit in range(64)
        ]
        assert actual == to_signed_int64(
            sum((2 * n > size) << bit for bit, n in enumerate(bit_counts))
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_fingerprints_within_hamming_radius_share_a_key(spark, radius):
    rng = Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(2000)
    ]
    rows = [
        (to_signed_int64(rng.getrandbits(64)), to_signed_int64(mask), 11)
        for mask in flip_masks
    ]
    pairs = (
        table(spark, rows, "fingerprint long, flips long, size int")
        .withColumn("filed", index_keys(radius))
        .withColumn("fingerprint", expr("fingerprint ^ flips"))
    )
    assert pairs.filter(arrays_overlap("filed", probe_keys(radius))).count() == len(
        rows
    )


def test_detects_items_of_any_length_at_any_offset(spark):
    items = [(n, prose(n, n)) for n in (*range(5, 82), 150, 400)]
    rows = [
        (n * 100 + offset, f"{prose(1000, offset)} {text} {prose(1001, offset % 3)}")
        for n, text in items
        for offset in range(21)
    ]
    actual = find_contamination(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    expected = [(doc_id, doc_id // 100, 1.0) for doc_id, _ in rows]
    assert_rows(actual.select("doc.doc_id", "item_id", "similarity"), expected)


def test_detects_edited_items_and_ignores_fragments(spark):
    items = [(n, prose(n, 30 + n)) for n in range(100)]
    edited_rows = [
        (n, f"{prose(500 + n, n)} {edited(text, n, 1)} {prose(900)}")
        for n, text in items
    ]
    truncated_rows = [
        (100 + n, f"{text[: len(text) // 2]} {prose(901)}") for n, text in items
    ]
    reversed_rows = [(200 + n, " ".join(text.split()[::-1])) for n, text in items]
    docs = documents(spark, edited_rows + truncated_rows + reversed_rows)
    actual = collect_dicts(
        find_contamination(docs, table(spark, items, BENCHMARK_SCHEMA))
    )
    assert len(actual) >= 95
    for row in actual:
        item_shingles = shingles_of(items[row["item_id"]][1])
        doc_shingles = shingles_of(edited_rows[row["item_id"]][1])
        assert row["doc"]["doc_id"] == row["item_id"]
        assert row["similarity"] == pytest.approx(
            len(item_shingles & doc_shingles) / len(item_shingles)
        )


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_copies_with_several_edited_words_match_brute_force(spark, least):
    # The benchmark items and their corrupted copies are synthetic.
    rng, rows = Random(2), []
    items = [(n, f"{prose(700, 8 * (n % 2))} {prose(n, 30 + n)}") for n in range(24)]
    for n in range(360):
        words = items[n % len(items)][1].split()
        start = rng.randrange(len(words))
        repeated_span = " ".join(words[start : start + rng.choice([0, 0, 7, 20])])
        words[start : start + rng.randint(0, 4)] = prose(
            n + 100, rng.choice([0, 2, 4, 15])
        ).split()
        rows.append(
            (
                n,
                f"{prose(800, n % 17)} {repeated_span} {' '.join(words)} {repeated_span}",
            )
        )

    item_shingles = {item_id: shingles_of(text) for item_id, text in items}
    item_counts = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )

    def sum_weights(shingles: set[tuple]) -> int:
        return sum(ceil(FULL_WEIGHT / item_counts[shingle]) for shingle in shingles)

    expected = []
    for (doc_id, text), (item_id, item) in product(rows, items):
        words, n_words = text.split(), len(item.split())
        if not shingles_of(text) & item_shingles[item_id]:
            continue
        window_size = n_words + 2 * ceil(n_words / 10)
        passages = [
            shingles_of(" ".join(words[start : start + window_size]))
            for start in range(len(words))
        ]
        best_score = max(
            sum_weights(p & item_shingles[item_id]) for p in passages
        ) / sum_weights(item_shingles[item_id])
        expected += [(doc_id, item_id, best_score)] * (best_score >= least)
    actual = find_contamination(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA), least
    )
    assert 100 < len(expected) == actual.count()
    assert_rows(actual.select("doc.doc_id", "item_id", "similarity"), expected)


def test_reports_earliest_best_matching_passage(spark):
    item, gap = prose(1, 40), prose(2, 20)
    docs = documents(spark, [(1, f"{edited(item, 1, 1)} {gap} {item} {gap} {item}")])
    actual = find_contamination(docs, table(spark, [(1, item)], BENCHMARK_SCHEMA))
    assert_rows(actual.select("similarity", "start"), [(1.0, 60)])


def test_downweights_shared_templates_and_handles_edge_cases(spark):
    template, item = prose(1, 60), prose(2, 20)
    templated_items = [(n, f"{template} {prose(n, 8)}") for n in range(10, 30)]
    items = [
        *templated_items,
        (1, item),
        (1, item),
        (None, prose(3, 9)),
        (4, None),
        (5, ""),
        (6, "so short"),
    ]
    cases = [
        (1, f"{template} {prose(99, 8)}", 0),
        (2, templated_items[0][1], 1),
        *[(3, item.upper().replace(" ", "!! \n"), 1)] * 2,
        (3, prose(98), 0),
        (None, f"{prose(3, 9)} {item}", 2),
        (4, f"{prose(97, 50_000)} {item}", 1),
        (5, None, 0),
        (6, "", 0),
        (7, "so short", 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "size"
    )
    matches = find_contamination(
        docs, with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    )
    flagged = collect_dicts(flag_contamination(docs, matches), clashing=True)
    assert_rows(
        [(row["doc_id"], row["text"], row["n_items"]) for row in flagged], cases
    )
    assert all(row["similarity"] == row["contaminated"] for row in flagged)


def test_query_detects_contamination_in_sample_corpus(spark, medium_dir):
    items = [
        text for _, text in collect_rows(read_table(spark, medium_dir, "benchmark"))
    ]
    benchmark_shingles = set().union(*map(shingles_of, items))
    texts = dict(
        collect_rows(
            read_table(spark, medium_dir, "documents").select("doc_id", "text")
        )
    )
    exact_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    overlapping_ids = {
        n for n, text in texts.items() if shingles_of(text) & benchmark_shingles
    }
    actual = collect_dicts(queries.benchmark_leaks(spark, medium_dir))
    assert len(actual) == len(texts)
    assert (
        set()
        < exact_match_ids
        <= {row["doc_id"] for row in actual if row["contaminated"]}
        <= overlapping_ids
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, [(1, prose(1))])
    assert drop_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA)).count() == 1
