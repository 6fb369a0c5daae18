"""Exact top-k item selection per subject, over ranked lists that may be very long."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from colophon import session
from colophon.operators.ranking import top_k_per_group
from colophon.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
    materialize_with_metrics,
    union_materialized,
)


def select_top_k_items(
    list_weights: DataFrame,
    item_scores: DataFrame,
    eligible: Callable[[DataFrame], DataFrame] | None,
    k: int,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` eligible ``item`` values per ``subject``, with their rank as ``place``.

    ``list_weights`` holds a subject's weight (``strength``) for a ``list``, and ``item_scores`` the
    ``score`` of an item on a list. Items are ranked by the maximum product of the two, with ties
    broken by the smaller item. ``eligible`` filters rows of ``subject`` and ``item`` and preserves
    other columns. Exclusions that can be enumerated are cheaper to pass as ``barred`` pairs of
    ``subject`` and ``item``.

    Initially only a prefix of each list is read. A truncated list ends in a sentinel that carries
    the score of its next item and is ranked with the items. If a sentinel reaches a subject's top
    ``k``, a better item may be further down, so that subject is retried with longer prefixes
    (Fagin et al., 2001).
    """
    list_weights = materialize(list_weights)
    item_scores = materialize(item_scores)
    depth, attempts = 3 * k, []
    while True:
        candidates, n_rows = _leaders(
            list_weights, item_scores, barred, depth, depth if eligible else k + 1
        )
        attempt, metrics = materialize_with_metrics(
            _best(candidates, n_rows, eligible, k), n_open=count_if("is_open")
        )
        delete_materialized(candidates)
        attempts.append(attempt)
        if metrics["n_open"] == 0:
            break
        list_weights = materialize(
            list_weights.join(attempt.filter("is_open"), "subject", "left_semi")
        )
        item_scores = item_scores.join(list_weights, "list", "left_semi")
        depth = depth * 16
    return (
        union_materialized(attempts)
        .filter(~col("is_open"))
        .select("subject", posexplode("items").alias("place", "item"))
        .withColumn("place", col("place") + 1)
    )


def _leaders(
    list_weights: DataFrame,
    item_scores: DataFrame,
    barred: DataFrame | None,
    depth: int,
    max_candidates: int,
) -> tuple[DataFrame, int]:
    """Return each subject's top candidates from the list prefixes. The last becomes a sentinel.

    Candidates are counted before the join expands them, to bound the rows per task. To handle skew,
    a list with many subjects is salted by subject, and a subject with many lists is salted by item.
    """
    prefixes, metrics = materialize_with_metrics(
        top_k_per_group(item_scores, ["list"], depth, desc("score"), "item")
        .join(list_weights.groupBy("list").count(), "list")
        .selectExpr("list", "item", "score", f"place = {depth} AS is_marker", "count"),
        n_contenders=F.sum("count"),
    )
    n_tasks = session.task_count(list_weights.sparkSession, metrics["n_contenders"])

    def find_skewed_keys(df: DataFrame, key: str, row_count: Column) -> DataFrame:
        n_salts = least(ceil(row_count / session.ROWS_PER_TASK), lit(n_tasks)).alias(
            "n_lanes"
        )
        return broadcast(df.groupBy(key).agg(n_salts).filter("n_lanes > 1"))

    def salt_by(column: str) -> Column:
        return pmod(xxhash64(column), coalesce("n_lanes", lit(1)))

    skewed_lists = find_skewed_keys(prefixes, "list", F.sum("count"))
    salted_weights = list_weights.join(skewed_lists, "list", "left").withColumn(
        "lane", salt_by("subject")
    )
    all_salts = expr("explode(sequence(0, coalesce(n_lanes, 1) - 1))")
    replicated_prefixes = prefixes.join(skewed_lists, "list", "left").withColumn(
        "lane", all_salts
    )
    candidates = (
        salted_weights.repartition(n_tasks, "list", "lane")
        .join(
            replicated_prefixes.repartition(n_tasks, "list", "lane").hint(
                "shuffle_hash"
            ),
            ["list", "lane"],
        )
        .selectExpr("subject", "item", "is_marker", "strength * score AS worth")
    )
    if barred is not None:
        candidates = candidates.union(
            barred.selectExpr("subject", "item", "false", "NULL")
        )
    allowed = (
        candidates.join(
            find_skewed_keys(list_weights, "subject", count("*") * depth),
            "subject",
            "left",
        )
        .withColumn("lane", salt_by("item"))
        .repartition(n_tasks, "subject", "lane")
        .groupBy("subject", "lane", "item", "is_marker")
        .agg(F.max("worth").alias("worth"), bool_or(isnull("worth")).alias("is_barred"))
        .filter(~col("is_barred"))
    )
    ranked = top_k_per_group(
        allowed, ["subject", "lane"], max_candidates, desc("worth"), "item"
    )
    is_sentinel = col("is_marker") | (col("place") == max_candidates)
    top_candidates, n_rows = materialize_and_count(
        ranked.select("subject", "item", is_sentinel.alias("is_marker"), "worth")
    )
    delete_materialized(prefixes)
    return top_candidates, n_rows


def _best(
    candidates: DataFrame,
    n_rows: int,
    eligible: Callable[[DataFrame], DataFrame] | None,
    k: int,
) -> DataFrame:
    if eligible:
        candidates = candidates.filter("is_marker").unionByName(
            eligible(candidates.filter("NOT is_marker"))
        )
    candidates = candidates.repartition(
        session.task_count(candidates.sparkSession, n_rows), "subject"
    )
    top_k = top_k_per_group(candidates, ["subject"], k, desc("worth"), "item")
    return top_k.groupBy("subject").agg(
        sort_array(collect_list(struct("place", "item")))["item"].alias("items"),
        bool_or("is_marker").alias("is_open"),
    )
