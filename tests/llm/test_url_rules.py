from collections import Counter
from itertools import combinations
from random import Random

from colophon.llm import queries
from colophon.llm.url_rules import classify_urls, mine_rules
from tests.compare import assert_rows
from tests.llm.samples import collect_dicts, table, with_conflicting_columns

LABELLED_SCHEMA = "url string, bad boolean"
RULES_SCHEMA = "tokens array<string>, support long, confidence double"


def test_mined_rules_match_brute_force(spark):
    rng = Random(1)
    vocabulary = [f"w{letter}" for letter in "abcdefghijklmnop"]
    baskets = [sorted(rng.sample(vocabulary, rng.randint(1, 13))) for _ in range(300)]
    is_bad = [
        {"wa", "wb"} <= {*words} or {"wc", "wh", "wp"} <= {*words} for words in baskets
    ]
    total_counts, bad_counts = Counter(), Counter()
    for words, label in zip(baskets, is_bad):
        itemsets = [
            itemset for n in range(len(words)) for itemset in combinations(words, n + 1)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * label)
    strong_rules = [
        itemset
        for itemset, n in bad_counts.items()
        if n >= 30 and n >= 0.9 * total_counts[itemset]
    ]
    minimal_rules = [
        itemset
        for itemset in strong_rules
        if not any({*other} < {*itemset} for other in strong_rules)
    ]
    assert ("wa", "wb") in minimal_rules and ("wc", "wh", "wp") in minimal_rules

    rows = [
        (f"http://{n}/{'/'.join(words)}", is_bad[n]) for n, words in enumerate(baskets)
    ]
    labelled = table(
        spark, [*rows, *rows[:50], (None, True), ("http://wa", None)], LABELLED_SCHEMA
    )
    assert_rows(
        mine_rules(labelled, min_confidence=0.9, min_urls=30),
        [
            (
                [f"path:{word}" for word in s],
                bad_counts[s],
                bad_counts[s] / total_counts[s],
            )
            for s in minimal_rules
        ],
    )


def test_mining_avoids_combinatorial_explosion_on_long_repeated_path(spark):
    path = "/".join(f"part{n}" for n in range(36))
    rules = mine_rules(
        table(spark, [(f"http://{n}/{path}", True) for n in range(6)], LABELLED_SCHEMA)
    )
    assert_rows(rules, [([f"path:part{n}"], 6, 1.0) for n in range(36)])


def test_mining_avoids_combinatorial_explosion_on_long_path_with_mixed_labels(spark):
    path = "/".join(f"part{n}" for n in range(36))
    rows = [(f"http://{n}/{path}", n < 6) for n in range(12)]
    assert mine_rules(table(spark, rows, LABELLED_SCHEMA)).collect() == []


def test_mined_rules_include_all_required_tokens(spark):
    # The URLs are synthetic.
    required_tokens, rows = ["abcd", "uvwxyz"], []
    for words in required_tokens:
        rows += [(f"http://{n}/{'/'.join(words)}", True) for n in range(5)]
        for subset in combinations(words, len(words) - 1):
            rows += [(f"http://{n}/{'/'.join(subset)}", False) for n in range(5)]
    labelled = table(spark, rows, LABELLED_SCHEMA)
    rules = mine_rules(labelled)
    assert_rows(
        rules,
        [([f"path:{word}" for word in words], 5, 1.0) for words in required_tokens],
    )
    assert_rows(
        classify_urls(labelled, [], rules).selectExpr("url", "verdict = 'block'"), rows
    )


def test_listed_rules_take_precedence_over_mined_rules(spark):
    long_path = "/x" * 50_000 + "/win"
    cases = [
        (
            "https://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://casino.org/fr/win", "casino.org", "/fr/win", "org/fr/", "allow"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
        ("x://É.org/fr/\n?u=http://b.net/", "É.org", "/fr/\n", "org/fr/", "allow"),
        *[("http://casino.com/Win", "casino.com", "/Win", None, "block")] * 2,
        (f"http://casino.com{long_path}", "casino.com", long_path, None, "block"),
        ("http://casino.com/history", "casino.com", "/history", None, "allow"),
        ("casino.net/win", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_conflicting_columns(table(spark, cases, "url string"), "host", "rule")
    mined_rules = table(spark, [(["host:casino", "path:win"], 9, 0.9)], RULES_SCHEMA)
    actual = collect_dicts(
        classify_urls(pages, queries.LISTED_URL_RULES, mined_rules), clashing=True
    )
    columns = "url", "host", "path", "rule", "verdict"
    assert_rows([tuple(row[column] for column in columns) for row in actual], cases)


def test_query_classifies_every_page(spark, small_dir):
    actual = collect_dicts(queries.url_verdicts(spark, small_dir))
    assert len(actual) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert {row["verdict"] for row in actual if row["rule"] == "net/"} == {"block"}


def test_empty_tables(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert classify_urls(empty_df, [], mine_rules(empty_df)).collect() == []
