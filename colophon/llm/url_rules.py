"""Classify URLs using an allow/block list and token association rules mined from labelled URLs."""

from collections.abc import Sequence
from itertools import count
from math import ceil
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from colophon.llm.documents import ascii_lower, with_lookup_columns
from colophon.operators.joins import broadcast_if_few, skew_safe_join
from colophon.session import task_count
from colophon.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
    union_materialized,
)

ALLOW, BLOCK = "allow", "block"

CHUNK_TOKENS = 3

# Maximum itemset size mined with FP-growth. Larger itemsets extend these one token at a time.
SEED_TOKENS = 3


class ListedRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` up to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``, or an empty string if there is none."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def url_tokens(url: Column) -> Column:
    """Return the distinct tokens of a URL's host, path and query, such as ``host:casino``."""

    def tokenize(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}[\p{L}\p{N}]*"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    query = _extract_url_part(url, r"://[^?#]*([^#]*)")
    parts = {"host": url_host(url), "path": url_path(url), "query": query}
    return array_distinct(
        concat(*[tokenize(prefix, part) for prefix, part in parts.items()])
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_confidence: float = 0.8,
    min_support: float = 0.005,
    min_urls: int = 5,
) -> DataFrame:
    """Mine sets of ``tokens`` that predict a bad URL from rows of ``url`` and boolean ``bad``.

    A rule can have any number of tokens. Its ``support``, the number of bad URLs containing them
    all, is at least ``min_urls`` and at least the fraction ``min_support`` of all bad URLs. Its
    ``confidence`` is the fraction of matching URLs that are bad. Rules that are supersets of
    another rule are pruned.

    Duplicate URLs count once and are bad if a majority of their rows are. Rows with a null are
    ignored, and input without bad URLs yields no rules.
    """
    labels_by_url = labelled_urls.filter("url IS NOT NULL AND bad IS NOT NULL").groupBy(
        "url"
    )
    examples, counts = materialize_with_metrics(
        labels_by_url.agg((avg(col("bad").cast("int")) > 0.5).alias("bad")).select(
            url_tokens(col("url")).alias("held"), "bad"
        ),
        bad=count_if("bad"),
    )
    min_count = max(min_urls, ceil(min_support * counts["bad"]))
    is_confident = col("confidence") >= min_confidence
    seed_itemsets = _mine_frequent_itemsets(
        examples.filter("bad"), min_count, SEED_TOKENS
    )
    frequent_dfs = [_score_itemsets(examples, seed_itemsets, min_count)]
    frontier = frequent_dfs[0].filter((F.size("tokens") == 1) & ~is_confident)
    for size in count(2):
        if size > SEED_TOKENS:
            frequent_dfs.append(
                _score_itemsets(
                    examples, _generate_candidate_itemsets(frontier), min_count
                )
            )
        low_confidence = frequent_dfs[-1].filter(
            (F.size("tokens") == size) & ~is_confident
        )
        # A token that excludes no good URL here cannot raise the confidence of a superset either.
        extendable = _prune_by_subsets(low_confidence, frontier).filter(
            "n_good < fewest_good"
        )
        frontier, frontier_size = materialize_and_count(
            extendable.select("tokens", "n_good")
        )
        if not frontier_size:
            break
    rules = union_materialized(frequent_dfs).filter(is_confident).drop("n_good")
    if rules.isEmpty():
        return rules
    supersets = _match_rules(rules.selectExpr("tokens AS held"), rules).filter(
        "held != tokens"
    )
    return rules.join(
        supersets.select(col("held").alias("tokens")), "tokens", "left_anti"
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns for each ``url``.

    ``rule`` is the longest matching listed rule, the earlier one on a tie, and takes precedence.
    Any other URL is blocked if it contains all tokens of a mined rule, and allowed otherwise.
    ``mined_rule`` is the highest-confidence match, with ties broken by support, then by tokens.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. URLs are never
    truncated, and duplicate rows are each classified. Existing columns with the output names are
    overwritten and all others are unchanged. Empty input returns no rows.
    """
    url = col("url")
    tokenized_urls = pages.select(url, url_tokens(url).alias("held"))
    best_rule_tokens = F.max(struct("confidence", "support", "tokens")).tokens
    mined_matches = (
        _match_rules(tokenized_urls, mined_rules)
        .groupBy("url")
        .agg(array_join(best_rule_tokens, " ").alias("tokens"))
    )
    listed_match = _longest_matching_rule(listed_rules)

    def build_output_columns(mined_match: Column) -> dict[str, Column]:
        mined_verdict = when(mined_match.isNull(), ALLOW).otherwise(BLOCK)
        verdict = coalesce(listed_match.verdict, mined_verdict)
        return {
            "rule": listed_match.rule,
            "verdict": verdict,
            "mined_rule": mined_match.tokens,
        }

    parsed_pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    return with_lookup_columns(
        parsed_pages, url, materialize(mined_matches), build_output_columns
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def _longest_matching_rule(listed_rules: Sequence[ListedRule]) -> Column:
    def build_match_expr(rule: ListedRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(host_matches & col("path").startswith(rule.path), struct(*fields))

    longest_first = sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    null_rule = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(build_match_expr, longest_first), null_rule)


def _score_itemsets(
    examples: DataFrame, itemsets: DataFrame, min_count: int
) -> DataFrame:
    """Compute ``support``, ``confidence`` and ``n_good`` for itemsets with support >= ``min_count``."""
    return materialize(
        _match_rules(examples, itemsets)
        .groupBy("tokens")
        .agg(
            count_if("bad").alias("support"),
            avg(col("bad").cast("int")).alias("confidence"),
            count_if(~col("bad")).alias("n_good"),
        )
        .filter(col("support") >= min_count)
    )


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate Apriori candidates: sorted ``tokens`` with all immediate subsets in ``itemsets``."""
    prefix_and_last = itemsets.selectExpr(
        "slice(tokens, 1, size(tokens) - 1)", "element_at(tokens, -1)"
    )
    pairs = (
        prefix_and_last.toDF("stem", "a")
        .join(prefix_and_last.toDF("stem", "b"), "stem")
        .filter("a < b")
    )
    candidates = pairs.selectExpr("concat(stem, array(a, b)) AS tokens")
    return _prune_by_subsets(candidates, itemsets).select("tokens")


def _prune_by_subsets(candidates: DataFrame, previous_itemsets: DataFrame) -> DataFrame:
    """Keep the candidates whose immediate subsets are all in ``previous_itemsets``.

    Adds ``fewest_good``, the minimum ``n_good`` of those subsets.
    """
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    subset_counts = previous_itemsets.selectExpr(
        "tokens AS subset", "n_good AS subset_good"
    )
    return (
        candidates.withColumn("subset", explode(subsets))
        .join(subset_counts, "subset")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_subsets"), F.min("subset_good").alias("fewest_good"))
        .filter("n_subsets = size(tokens)")
    )


def _mine_frequent_itemsets(
    bad_urls: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Use FP-growth to find all sets of up to ``max_tokens`` tokens in at least ``min_count`` URLs.

    The result may include a few false positives.
    """
    occurrences = bad_urls.select(
        xxhash64("held").alias("id"), explode("held").alias("token")
    )
    occurrences = occurrences.groupBy("id", "token").agg(F.count("*").alias("n_urls"))
    frequent_tokens = (
        occurrences.groupBy("token")
        .agg(F.sum("n_urls").alias("n"))
        .filter(f"n >= {min_count}")
    )
    baskets = (
        skew_safe_join(occurrences, frequent_tokens, "token")
        .groupBy("id")
        .agg(
            sort_array(collect_list("token")).alias("items"),
            F.max("n_urls").alias("n_urls"),
        )
    )
    # Cap each basket at ``min_count`` copies, since more cannot make another itemset frequent.
    copies = explode(sequence(lit(1), least("n_urls", lit(min_count))))
    baskets, n_baskets = materialize_and_count(
        _split_long_baskets(baskets, max_tokens).select("items", copies).select("items")
    )
    if not n_baskets:
        return baskets.select(col("items").alias("tokens"))
    n_tasks = task_count(bad_urls.sparkSession)
    model = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets, numPartitions=n_tasks
    ).fit(baskets)
    itemsets = model.freqItemsets.filter(F.size("items") <= max_tokens)
    return itemsets.select(sort_array("items").alias("tokens"))


def _split_long_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split long baskets into chunks and emit one basket per combination of ``max_tokens`` chunks.

    FP-growth enumerates every frequent subset, which is intractable for a long, recurring URL. Each
    set of up to ``max_tokens`` tokens still occurs in one of the short baskets, so none is lost.
    """
    items = col("items")
    selected_items = col("chosen")
    n_chunks = greatest(
        F.ceil(F.size(items) / CHUNK_TOKENS).cast("int"), lit(max_tokens)
    )
    baskets = baskets.withColumns({"chunk": lit(-1), "chosen": F.slice(items, 1, 0)})
    for n_to_choose in range(max_tokens, 0, -1):
        chunk_indices = sequence(col("chunk") + 1, n_chunks - n_to_choose)
        chunk_items = F.slice(items, col("chunk") * CHUNK_TOKENS + 1, CHUNK_TOKENS)
        baskets = baskets.withColumn("chunk", explode(chunk_indices))
        baskets = baskets.withColumn("chosen", concat(selected_items, chunk_items))
    return baskets.select(selected_items.alias("items"), "n_urls")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of ``held``, via an inverted index.

    Each rule is indexed only by its rarest token across all rules, so that common tokens such as
    ``host:com`` produce few candidate matches.
    """
    rules, n_rules = materialize_and_count(rules)
    postings = rules.withColumn("token", explode("tokens"))
    inverted_index = (
        skew_safe_join(postings, postings.groupBy("token").count(), "token")
        .groupBy(*rules.columns)
        .agg(F.min(struct("count", "token")).token.alias("token"))
    )
    return (
        df.withColumn("token", explode_outer("held"))
        .join(broadcast_if_few(inverted_index, n_rules), "token")
        .filter(F.size(array_except("tokens", "held")) == 0)
    )
