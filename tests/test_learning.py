"""Test that the models beat simple baselines on held-out years and handle odd or missing data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, islice, permutations
from math import floor, inf

import numpy as np
import pytest

from colophon.learning import forecasts, people, queries, titles, topics
from colophon.sources.tables import read_corpus, read_corpus_by_venue
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.samples import (
    long_author_lists,
    parametrize_datasets,
    write_tables,
    write_author_lists,
)


def split_by_period(data_dir):
    """Return papers for the history (to 2015), recent (2011-2015) and holdout (2016-2020) years."""
    papers = brute_force.papers(data_dir)
    spans = (-inf, 2015), (2011, 2015), (2016, 2020)
    return [brute_force.between(papers, *span) for span in spans]


def collect_recommendations(df):
    recommendations = defaultdict(list)
    for author, rank, item in sorted(collect_rows(df)):
        recommendations[author].append(item)
        assert rank == len(recommendations[author]) == len(set(recommendations[author]))
    return recommendations


def count_hits(recommendations, seen, holdout, by_popularity):
    """Count the authors with a correct recommendation for the model and a popularity baseline."""
    model_hits = baseline_hits = 0
    for author, items in recommendations.items():
        popular = list(
            islice((item for item in by_popularity if item not in seen[author]), 5)
        )
        assert len(items) == len(popular)
        assert not seen[author] & set(items)
        model_hits += any(item in holdout.get(author, ()) for item in items)
        baseline_hits += any(item in holdout.get(author, ()) for item in popular)
    assert {item for items in recommendations.values() for item in items} <= set(
        by_popularity
    )
    return model_hits, baseline_hits


@parametrize_datasets("medium", "odd", "empty")
def test_title_classifier(spark, data_dir):
    rows = collect_rows(queries.title_area_classifier(spark, data_dir))
    examples = [
        p for p in split_by_period(data_dir)[0] if p.area not in (None, "UNKNOWN")
    ]
    conference = {(p.pub_key, p.area) for p in brute_force.papers(data_dir) if p.area}
    assert_rows(
        [row[:2] for row in rows], conference - {(p.pub_key, p.area) for p in examples}
    )
    assert {row[2] for row in rows} <= {p.area for p in examples}
    assert all(0 <= row[3] <= 1 for row in rows)
    holdout = [row for row in rows if row[1] != "UNKNOWN"]
    if len(holdout) >= 500:
        majority_count = max(Counter(row[1] for row in holdout).values())
        assert sum(row[1] == row[2] for row in holdout) >= majority_count + 0.3 * len(
            holdout
        )


@pytest.mark.parametrize(
    "year, prediction", [("2015", ("Database", 1.0)), ("2016", (None, None))]
)
def test_title_classifier_with_one_or_no_example(spark, tmp_path, year, prediction):
    papers = [("a", None, [], "VLDB", year), ("b", "Joins", [], "Days", "2000")]
    result = queries.title_area_classifier(
        spark, write_tables(tmp_path, inproceedings=papers)
    )
    assert_rows(result.filter("pub_key = 'b'"), [("b", "UNKNOWN", *prediction)])


def test_title_classifier_uses_rare_word_in_large_vocabulary(spark, tmp_path):
    texts = [" ".join(f"w{n}x{word}" for word in range(1000)) for n in range(300)]
    papers = [
        (f"{venue}/{n}", title, [], venue, "2000")
        for venue in ("VLDB", "STOC")
        for n, title in enumerate(texts)
    ]
    papers += [("a", "Rare", [], "STOC", "2000"), ("b", "Other", [], "VLDB", "2000")]
    papers.append(("probe", "RARE unheard", [], "Days", "2000"))
    result = queries.title_area_classifier(
        spark, write_tables(tmp_path, inproceedings=papers)
    )
    assert collect_rows(result) == [
        ("probe", "UNKNOWN", "Theory", pytest.approx(2 / 3))
    ]


def test_smallest_venues_can_form_own_cluster(spark, tmp_path):
    large = [
        (f"Large {n}", f"fast joins of big sorted tables {n % 2}") for n in range(12)
    ] * 2
    small = [(f"Small {n}", "folding proteins") for n in range(8)]
    rows = [
        (str(n), title, [], venue, None)
        for n, (venue, title) in enumerate(large + small)
    ]
    papers = read_corpus_by_venue(spark, write_tables(tmp_path, inproceedings=rows))
    clusters = {
        (row[0][:5], row[3]) for row in collect_rows(titles.venue_clusters(papers, k=2))
    }
    assert len(clusters) == len({cluster for _, cluster in clusters}) == 2


@parametrize_datasets("medium", "large")
def test_venues_of_one_area_cluster_together(spark, data_dir):
    rows = collect_rows(queries.venue_clusters(spark, data_dir))
    assert {row[3] for row in rows} <= set(range(12))
    same_cluster = defaultdict(list)
    for a, b in combinations([row for row in rows if row[2]], 2):
        same_cluster[a[2] == b[2]].append(a[3] == b[3])
    assert np.mean(same_cluster[True]) - np.mean(same_cluster[False]) >= 0.5


@parametrize_datasets("odd", "empty")
def test_every_venue_with_a_title_word_gets_a_cluster(spark, data_dir):
    counts = Counter(
        (p.venue, None if p.area == "UNKNOWN" else p.area)
        for p in brute_force.papers(data_dir)
        if p.area and p.venue is not None and p.title
    )
    result = queries.venue_clusters(spark, data_dir).filter(
        "cluster_no BETWEEN 0 AND 11"
    )
    assert_rows(
        result.drop("cluster_no"),
        [(venue, n, area) for (venue, area), n in counts.items()],
    )


def test_a_single_venue_is_one_cluster(spark, tmp_path):
    result = queries.venue_clusters(spark, write_author_lists(tmp_path, [["Ann"]]))
    assert_rows(result, [("VLDB", 1, "Database", 0)])


def test_topics_follow_a_planted_change_of_subject(spark, tmp_path):
    rng = random.Random(1)
    subjects = [("old", "1995")] * 160 + [("new", "1995")] * 40
    subjects += [("old", "2015")] * 60 + [("new", "2015")] * 140

    def make_title(subject):
        return "The " + " ".join(
            f"{subject}{word}" for word in rng.sample(range(12), 5)
        )

    papers = [
        (f"p{n}", make_title(subject), [], "J", year)
        for n, (subject, year) in enumerate(subjects)
    ]
    papers += [
        ("blank", None, [], "J", "1995"),
        ("vague", "On the Other", [], "J", None),
    ]
    corpus = read_corpus(spark, write_tables(tmp_path, articles=papers))
    rows = collect_rows(topics.title_topics(corpus, k=2))
    rows.remove((None, None, None, 1, 1.0))
    assert all(len({word[:3] for word in row[1].split()}) == 1 for row in rows)
    assert_rows(
        [(words[:3], decade, share) for _, words, decade, _, share in rows],
        [
            ("old", 1990, 0.8),
            ("new", 1990, 0.2),
            ("old", 2010, 0.3),
            ("new", 2010, 0.7),
        ],
    )


def test_topics_count_all_titles_and_are_not_about_fillers(spark, medium_dir):
    rows = collect_rows(queries.title_topics(spark, medium_dir))
    papers = brute_force.stored_papers(medium_dir).values()
    assert sum(row[3] for row in rows) == sum(title is not None for title, *_ in papers)
    top_words = {word for row in rows if row[1] for word in row[1].split()}
    assert len(top_words) > 60 and not top_words & {
        "the",
        "from",
        "on",
        "of",
        "a",
        "for",
        "with",
    }


def test_no_titles_give_no_topics(spark, empty_dir):
    assert queries.title_topics(spark, empty_dir).count() == 0


@parametrize_datasets("medium", "odd", "empty")
def test_collaboration_renewal(spark, data_dir):
    _, recent, holdout = map(brute_force.links, split_by_period(data_dir))
    rows = collect_rows(queries.collaboration_renewal(spark, data_dir))
    pairs = [
        (a, b, b in holdout.get(a, ())) for a in recent for b in recent[a] if a < b
    ]
    assert_rows([row[:3] for row in rows], pairs)
    assert all(0 <= row[3] <= 1 for row in rows)
    renewed, ended = (
        np.sort([r[3] for r in rows if r[2] == outcome]) for outcome in (True, False)
    )
    if min(len(renewed), len(ended)) >= 500:
        rank_sums = np.searchsorted(ended, renewed, "left") + np.searchsorted(
            ended, renewed, "right"
        )
        assert rank_sums.mean() / 2 / len(ended) >= 0.7


@parametrize_datasets("medium", "odd", "empty")
def test_output_forecast(spark, data_dir):
    _, recent, holdout = (
        Counter(n for p in span for n in p.authors)
        for span in split_by_period(data_dir)
    )
    rows = collect_rows(queries.author_output_forecast(spark, data_dir))
    assert_rows(
        [row[:3] for row in rows],
        [(name, n, holdout[name]) for name, n in recent.items()],
    )
    assert all(0 <= row[3] < inf for row in rows)
    if len(rows) >= 500:
        baseline, actual, predicted = np.log1p([row[1:] for row in rows]).T
        mse = np.mean((predicted - actual) ** 2)
        assert mse < min(np.mean((baseline - actual) ** 2), actual.var())


@pytest.mark.parametrize(
    "model, outcome",
    [
        (forecasts.collaboration_renewal, "renewed"),
        (forecasts.author_output_forecast, "n_next"),
    ],
)
def test_forecasts_do_not_leak_holdout_data(spark, small_dir, model, outcome):
    papers = read_corpus(spark, small_dir)
    without_holdout = model(papers.filter("year <= 2015").repartition(3))
    assert_rows(
        model(papers).drop(outcome), collect_rows(without_holdout.drop(outcome))
    )


@parametrize_datasets("medium", "odd", "empty")
def test_collaborator_suggestions(spark, data_dir):
    history, recent, holdout = map(brute_force.links, split_by_period(data_dir))
    recommendations = collect_recommendations(
        queries.collaborator_suggestions(spark, data_dir)
    )
    assert recommendations.keys() == recent.keys()
    seen = {name: {name, *others} for name, others in history.items()}
    model_hits, baseline_hits = count_hits(
        recommendations, seen, holdout, sorted(seen, key=lambda n: (-len(seen[n]), n))
    )
    assert len(recommendations) < 1000 or model_hits >= 2 * baseline_hits


@parametrize_datasets("small", "odd", "consortia")
def test_suggestions_match_brute_force_for_any_author_list_length(spark, data_dir):
    history, recent, _ = split_by_period(data_dir)
    edge_weights = defaultdict(Counter)
    credits = Counter()
    for paper in history:
        weight = floor(1000 * 0.8 ** (2015 - paper.year)) + 1
        credits.update({name: weight // len(paper.authors) for name in paper.authors})
        for a, b in permutations(paper.authors, 2):
            edge_weights[a][b] += weight
    inverse_degrees = {
        name: float(np.float32(1 / coauthors.total()))
        for name, coauthors in edge_weights.items()
    }

    def get_top_candidates(author):
        scores = {name: -1 / (1 + credit) for name, credit in credits.items()}
        for coauthor, strength in edge_weights[author].items():
            for name, weight in edge_weights[coauthor].items():
                scores[name] = max(
                    scores[name], strength * weight * inverse_degrees[coauthor]
                )
        candidates = scores.keys() - edge_weights[author].keys() - {author}
        return sorted(candidates, key=lambda name: (-scores[name], name))[:5]

    active = {name for paper in recent for name in paper.authors}
    result = collect_recommendations(queries.collaborator_suggestions(spark, data_dir))
    assert result == {name: get_top_candidates(name) for name in active}


@parametrize_datasets("medium", "odd", "empty")
def test_venue_recommendations(spark, data_dir):
    def get_venues_by_author(papers):
        venues_by_author = defaultdict(set)
        for paper in papers:
            for name in paper.authors if paper.area and paper.venue is not None else ():
                venues_by_author[name].add(paper.venue)
        return venues_by_author

    history, _, holdout = map(get_venues_by_author, split_by_period(data_dir))
    recommendations = collect_recommendations(
        queries.venue_recommendations(spark, data_dir)
    )
    assert recommendations.keys() == history.keys()
    sizes = Counter(venue for venues in history.values() for venue in venues)
    model_hits, baseline_hits = count_hits(
        recommendations, history, holdout, sorted(sizes, key=lambda v: (-sizes[v], v))
    )
    assert len(recommendations) < 1000 or model_hits >= 1.3 * baseline_hits


def test_suggestions_are_limited_to_available_candidates(spark, tmp_path):
    data_dir = write_author_lists(tmp_path, [["Ann", "Bob"], ["Bob", "Cy"]])
    result = queries.collaborator_suggestions(spark, data_dir)
    assert_rows(result, [("Ann", 1, "Cy"), ("Cy", 1, "Ann")])


def test_suggestions_include_authors_of_very_old_papers(spark, tmp_path):
    papers = [
        ("a", None, ["Ann"], None, "2015"),
        ("b", None, ["Bob", "Cy"], None, "-9999"),
    ]
    result = queries.collaborator_suggestions(
        spark, write_tables(tmp_path, articles=papers)
    )
    assert_rows(result, [("Ann", 1, "Bob"), ("Ann", 2, "Cy")])


def test_disambiguation_merges_name_variants_and_splits_homonyms(spark, tmp_path):
    # Synthetic authors, each with their name variants and their only co-author.
    ground_truth = {
        "first Ann": (["Ann Lée"] * 4 + ["ANN LEE", " Ann  Lée", "A. Lée"], "Bob Ray"),
        "second Ann": (["Ann Lée"] * 3 + ["A. Lee"], "Cy Fox"),
        "Abe": (["Abe Lee"] * 2 + ["A. Lee"], "Dee Orr"),
        "numbered Ann": (["Ann Lée 0001"], "Bob Ray"),
        "stranger": (["A. Lee"], "Eve Poe"),
    }
    papers = [
        (f"{person}/{index}", None, [variant, coauthor], "Everything", "2000")
        for person, (variants, coauthor) in ground_truth.items()
        for index, variant in enumerate(variants)
    ]
    papers.append(("first Ann/alone", None, ["Ann Lée"], None, None))
    result = queries.author_disambiguation(
        spark, write_tables(tmp_path, articles=papers)
    )
    assignments = {
        (key.split("/")[0], person_id, name)
        for _, key, author, person_id, name in collect_rows(result)
        if author.strip().startswith("A")
    }
    assert (
        len(assignments)
        == len({person_id for _, person_id, _ in assignments})
        == len(ground_truth)
    )
    assert all(name == ground_truth[person][0][0] for person, _, name in assignments)


@pytest.mark.parametrize("others_at, n_people", [("Shared", 2), ("Elsewhere", 1)])
def test_disambiguation_weights_shared_venues_by_rarity(
    spark, tmp_path, others_at, n_people
):
    papers = [
        (["Ann", "Bob"], venue) for venue in ("Shared", "Shared", "Shared", "First")
    ]
    papers += [
        (["Ann", "Cy"], venue) for venue in ("Shared", "Shared", "Shared", "Second")
    ]
    papers += [([f"Other {n}"], others_at) for n in range(60)]
    rows = [
        (str(n), None, names, venue, None) for n, (names, venue) in enumerate(papers)
    ]
    result = queries.author_disambiguation(spark, write_tables(tmp_path, articles=rows))
    assert len({row[3] for row in collect_rows(result) if row[2] == "Ann"}) == n_people


def test_disambiguation_splits_injected_homonyms_but_not_other_authors(
    spark, medium_dir, tmp_path
):
    papers = brute_force.papers(medium_dir)
    counts = Counter(name for paper in papers for name in paper.authors)
    frequent_authors = sorted(
        name for name, n_papers in counts.items() if n_papers >= 6
    )
    random.Random(4).shuffle(frequent_authors)
    aliases = dict(zip(frequent_authors[:100], frequent_authors[100:200]))
    untouched = frequent_authors[200:]
    rows = [
        (
            str(index),
            None,
            [aliases.get(name, name) for name in paper.authors],
            paper.venue,
            None,
        )
        for index, paper in enumerate(papers)
    ]
    result = queries.author_disambiguation(spark, write_tables(tmp_path, articles=rows))
    person_ids = {
        (key, author): person_id
        for _, key, author, person_id, _ in collect_rows(result)
    }
    ids_by_author = defaultdict(Counter)
    for index, paper in enumerate(papers):
        for name in paper.authors:
            ids_by_author[name][person_ids[str(index), aliases.get(name, name)]] += 1
    most_frequent_id = {
        name: brute_force.most_frequent(ids) for name, ids in ids_by_author.items()
    }
    assert (
        np.mean(
            [most_frequent_id[a] != most_frequent_id[b] for a, b in aliases.items()]
        )
        >= 0.5
    )
    assert np.mean([len(ids_by_author[name]) > 1 for name in untouched]) <= 0.03


@pytest.fixture(scope="module")
def consortia_dir(tmp_path_factory):
    """Write overlapping long author lists, plus two that share only one synthetic name."""
    author_lists = long_author_lists(random.Random(3)) + [
        ["Namesake", "East 7"],
        ["Namesake", "Outsider"],
    ]
    author_lists += [
        ["Namesake"] + [f"{side} {n}" for n in range(50)] for side in ("East", "West")
    ]
    return write_author_lists(tmp_path_factory.mktemp("consortia"), author_lists)


@parametrize_datasets("consortia")
def test_shared_coauthor_links_mentions_for_any_author_list_length(spark, data_dir):
    authors_by_paper = {
        paper.pub_key: set(paper.authors) for paper in brute_force.papers(data_dir)
    }
    graph = {
        (key, name): {
            (other_key, name): 1
            for other_key, other_authors in authors_by_paper.items()
            if name in other_authors and len(authors & other_authors) > 1
        }
        for key, authors in authors_by_paper.items()
        for name in authors
    }
    result = people.author_disambiguation(
        read_corpus(spark, data_dir), min_papers=1, min_share=0
    )
    mentions_by_person = defaultdict(set)
    for _, key, author, person_id, _ in collect_rows(result):
        mentions_by_person[person_id].add((key, author))
    expected = brute_force.connected_components(graph)
    assert set(map(frozenset, mentions_by_person.values())) == set(
        map(frozenset, expected)
    )


@parametrize_datasets("odd", "empty")
def test_every_authorship_resolves_to_exactly_one_person(spark, data_dir):
    result = queries.author_disambiguation(spark, data_dir).dropna()
    papers = brute_force.papers(data_dir)
    authorships = [(p.kind, p.pub_key, name) for p in papers for name in p.authors]
    assert_rows(result.select("kind", "pub_key", "author"), authorships)
