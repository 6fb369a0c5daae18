import pytest

from colophon.llm import queries
from colophon.llm.cues import learn_cues
from colophon.llm.quality_classifier import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
)
from colophon.llm.tables import read_document_urls, read_table
from tests.compare import assert_rows
from tests.llm.samples import (
    documents,
    prose,
    collect_dicts,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(seed: int) -> str:
    """Generate synthetic spam text."""
    return prose(seed).upper().replace(" ", "$$$ ")


def make_toxic_text(seed: int) -> str:
    """Generate text containing two made-up toxic terms."""
    return f"{prose(seed, 40)} grelbix {prose(seed + 500, 40)} snarfwit, {prose(seed + 1000, 40)} "


def test_held_out_accuracy_and_calibration(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    urls = read_document_urls(spark, large_dir)
    config = TrainingConfig(max_labelled=1000)
    scores = score_quality(
        docs, labels.filter("doc_id % 3 != 0").drop("toxic"), urls, config
    )
    held_out = collect_dicts(scores.join(labels.filter("doc_id % 3 = 0"), "doc_id"))
    for quality in 0, 1:
        is_correct = [
            row["kept"] == quality for row in held_out if row["quality"] == quality
        ]
        assert sum(is_correct) / len(is_correct) > 0.97
    assert (
        sum((row["score"] - row["quality"]) ** 2 for row in held_out) / len(held_out)
        < 0.01
    )


def test_drops_toxic_documents_and_keeps_clean_ones(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        docs, labels.filter("doc_id % 3 != 0"), read_document_urls(spark, large_dir)
    )
    held_out = collect_dicts(
        scores.join(labels.filter("doc_id % 3 = 0 AND quality = 1"), "doc_id")
    )
    clean_kept, toxic_kept = (
        [row["kept"] for row in held_out if row["toxic"] == n] for n in (0, 1)
    )
    assert sum(clean_kept) / len(clean_kept) > 0.99
    assert sum(toxic_kept) / len(toxic_kept) < 0.15
    assert (
        sum((row["toxicity"] - row["toxic"]) ** 2 for row in held_out) / len(held_out)
        < 0.02
    )


def test_learns_no_cues_from_near_duplicate_toxic_texts(spark):
    clean = [(prose(n), False) for n in range(200)]
    near_duplicates = [
        (f"one long rant with words of its own {n}", True) for n in range(100)
    ]
    examples = [*clean, *near_duplicates, (None, True), ("", True)]
    assert (
        len(learn_cues(table(spark, examples, "text string, bad boolean")).stems) == 0
    )


def test_toxicity_filter_edge_cases(spark):
    labelled = [(n, make_toxic_text(n) if n % 8 == 0 else prose(n)) for n in range(200)]
    labels = [
        *((n, 1, int(n % 8 == 0)) for n in range(200)),
        (0, 1, 0),
        (1, 1, None),
        (None, 1, 1),
    ]
    clean = [(None, prose(300)), (301, prose(301)), (302, prose(302, 100_000))]
    toxic = [
        (None, make_toxic_text(303)),
        *[(301, make_toxic_text(304).upper())] * 2,
        (305, make_toxic_text(305) * 1000),
    ]
    docs = documents(spark, [*labelled, *clean, *toxic, (306, None), (307, "")])
    docs = with_conflicting_columns(docs, "toxic", "good", "bad", "cues")
    actual = drop_low_quality(docs, table(spark, labels, f"{LABELS_SCHEMA}, toxic int"))
    expected = [row for row in labelled if row[0] % 8] + clean
    assert_rows(
        [(row["doc_id"], row["text"]) for row in collect_dicts(actual, clashing=True)],
        expected,
    )


def test_query_is_deterministic(spark, small_dir):
    first, second = (
        queries.document_quality(spark, small_dir).collect() for _ in range(2)
    )
    assert len(first) == read_table(spark, small_dir, "documents").count()
    assert_rows(first, second)


@pytest.mark.parametrize("n_exchanges", [0, 3])
def test_co_training_extends_metadata_model_to_unlabelled_sources(spark, n_exchanges):
    sources = ["spam", "news", "new spam", "new news"]
    # Use equal-length texts so that source is the only informative feature in the metadata view.
    rows = [
        (n, (prose(n) if n % 2 else make_spam_text(n))[:600], sources[n % 4], "en")
        for n in range(400)
    ]
    labels = table(spark, [(n, n % 2) for n in range(400) if n % 4 < 2], LABELS_SCHEMA)
    config = TrainingConfig(n_exchanges=n_exchanges)
    actual = collect_dicts(
        score_quality(documents(spark, rows), labels, training=config)
    )
    errors = [abs(row["metadata_score"] - row["doc_id"] % 2) for row in actual]
    assert (max(errors) < 0.3) == (n_exchanges > 0)
    assert all(row["kept"] == row["doc_id"] % 2 for row in actual)


def test_quality_filter_edge_cases(spark):
    labelled = [
        (n, prose(n) if n % 2 else make_spam_text(n), "a", "en") for n in range(60)
    ]
    labels = [
        *((n, n % 2) for n in range(60)),
        (0, 1),
        (1, 1),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    high_quality = [
        (None, prose(70)),
        (71, prose(71)),
        (71, prose(71)),
        (72, prose(72, 100_000)),
    ]
    low_quality = [
        (71, make_spam_text(71)),
        (None, make_spam_text(73)),
        (74, None),
        (75, ""),
        (76, " \n"),
    ]
    docs = with_conflicting_columns(
        documents(spark, labelled + high_quality + low_quality), "score", "kept"
    )
    urls = table(
        spark, [(1, None), (1, "http://a.org/"), (None, "x")], "doc_id long, url string"
    )
    actual = collect_dicts(
        drop_low_quality(docs, table(spark, labels, LABELS_SCHEMA), urls), clashing=True
    )
    expected = [row[:2] for row in labelled[1::2] + high_quality]
    assert_rows([(row["doc_id"], row["text"]) for row in actual], expected)


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, prose(1)), (2, make_spam_text(2))])
    actual = score_quality(docs, table(spark, labels, LABELS_SCHEMA))
    assert_rows(
        actual.select("doc_id", "score", "kept"), [(1, score, True), (2, score, True)]
    )
