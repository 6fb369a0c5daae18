from random import Random

from pyspark.sql.functions import col, raise_error

from colophon.llm import queries
from colophon.llm.quality_rules import (
    RuleProfile,
    Rule,
    apply_rules,
    order_rules,
    profile_rules,
    text_metrics,
)
from colophon.statements import load_sql
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.samples import documents, prose, collect_dicts, with_conflicting_columns


def test_query_matches_reference_sql(spark, medium_dir):
    query = queries.rule_verdicts
    assert_matches_sql(query(spark, medium_dir), load_sql(query), medium_dir)


def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path_factory):
    rng = Random(1)
    data_dir = str(tmp_path_factory.mktemp("rules"))
    noise = [
        "".join(rng.choices("abA# \n\v\xa0😀", k=rng.randrange(400)))
        for _ in range(200)
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        prose(1, 80_000),
        *noise,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{data_dir}/documents.parquet")
    query = queries.rule_verdicts
    assert_matches_sql(query(spark, data_dir), load_sql(query), data_dir)


def test_each_rule_rejects_its_target_defect(spark):
    # Each corrupted text has exactly one deliberate defect.
    cases = [
        (prose(1), None),
        (prose(1), None),
        (None, "few_words"),
        ("", "few_words"),
        (" ".join([prose(2, 30)] * 3), "repeated_words"),
        (" ".join(word * 5 for word in prose(3).split()), "word_length"),
        (prose(4).replace(" ", "### "), "symbols"),
        (prose(5).upper(), "capitals"),
        (" ".join(map(str, range(1000, 1100))), "digits"),
        (prose(6) + "\nagain" * 9, "repeated_lines"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in cases])
    )
    actual = collect_dicts(apply_rules(docs), clashing=True)
    assert_rows([(row["text"], row["rejected_by"]) for row in actual], cases)


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"slow": 1000, "overlapping": 11, "sharp": 10, "other": 20, "idle": 5}
    outcomes = {
        frozenset({"sharp", "overlapping", "slow"}): 50,
        frozenset({"other", "slow"}): 10,
    }
    ordered = order_rules(
        [Rule(name, None) for name in costs], RuleProfile(costs, outcomes)
    )
    assert [rule.name for rule in ordered] == [
        "sharp",
        "other",
        "idle",
        "overlapping",
        "slow",
    ]


def test_profile_measures_cost_and_selectivity(spark):
    docs = documents(spark, [(n, prose(n, 10_000)) for n in range(30)]).repartition(2)
    rules = [
        Rule("costly", text_metrics()["n_repeat_words"] < 0),
        Rule("cheap", docs.doc_id < 9),
    ]
    profile = profile_rules(docs, rules)
    assert profile.outcomes == {frozenset({"cheap"}): 9, frozenset(): 21}
    assert profile.nanoseconds["costly"] > profile.nanoseconds["cheap"]


def test_rule_evaluation_short_circuits_on_rejection(spark):
    rules = [
        Rule("trap", raise_error("text").isNull()),
        Rule("first", col("doc_id") >= 0),
    ]
    profile = RuleProfile({"trap": 9, "first": 1}, {frozenset({"first"}): 1})
    actual = apply_rules(documents(spark, [(1, "x")]).repartition(2), rules, profile)
    assert actual.first().rejected_by == "first"


def test_empty_table(spark):
    assert apply_rules(documents(spark, [])).collect() == []
