"""Approximate betweenness centrality by sampling shortest paths.

The fraction of random shortest paths that pass through an author estimates their betweenness, with
an error that depends on the number of paths and not on the size of the graph (Riondato and
Kornaropoulos, 2016). Each path is found by a bidirectional BFS that always expands the frontier
with fewer edges, so hubs are rarely expanded (Borassi and Natale, "KADABRA", 2016).

Only *distant* pairs, which are connected but not adjacent, have intermediate nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    min_by,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
)

from colophon.functions.chance import hash_uniform
from colophon.graph.components import coauthor_components
from colophon.graph.network import CoauthorGraph, coauthor_graph, weighted_sum
from colophon.operators.joins import broadcast_if_few, is_few
from colophon.operators.sequences import scan_groups
from colophon.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
    union_materialized,
)


def bridge_authors(papers: DataFrame, n_paths: int = 2000) -> DataFrame:
    """Estimate each author's betweenness, with a standard error up to about ``0.5 / sqrt(n_paths)``.

    Pairs are sampled from all authors. If the graph is so fragmented or so dense that this yields
    too few distant pairs, they are resampled within connected components.
    """
    with coauthor_graph(papers) as graph:
        n = graph.n_authors
        n_samples = n_paths * 3 // 2
        degrees = materialize(graph.degrees())
        trials = papers.sparkSession.range(n_samples, numPartitions=1).toDF("trial")
        ends = trials.select(
            "trial", _sample_distinct_pair(lit(max(n, 2))).alias("side", "id")
        )
        paths, n_found = _sample_shortest_paths(graph, degrees, ends)
        n_distant_pairs = n * (n - 1) * n_found / n_samples
        if n_found < n_paths:
            members = (
                coauthor_components(papers)
                .join(graph.authors, "author")
                .join(degrees, "id")
            )
            ends, n_distant_pairs = _sample_pairs_within_components(members, n_paths)
            paths, n_found = _sample_shortest_paths(graph, degrees, ends)

    weight = n_distant_pairs / max((n - 1) * (n - 2) * n_found, 1)
    estimates = (
        paths.select(explode("between").alias("id"))
        .groupBy("id")
        .agg(least(count("*") * weight, lit(1.0)).alias("approx_betweenness"))
    )
    return graph.for_every_author(estimates).fillna(0.0)


def _sample_distinct_pair(size: Column) -> Column:
    """Generate two rows per ``trial``, each with a side and a distinct random index < ``size``."""
    first = floor(hash_uniform("trial", lit("first")) * size)
    second = (
        first + 1 + floor(hash_uniform("trial", lit("second")) * (size - 1))
    ) % size
    return posexplode(array(first, second))


def _weighted_sampling_key() -> Column:
    """Return a random key whose minimum selects a row in proportion to its ``n_paths``."""
    return -log(hash_uniform("trial", "id")) / col("n_paths")


def _sample_pairs_within_components(
    members: DataFrame, n_paths: int
) -> tuple[DataFrame, float]:
    """Sample pairs so that about ``n_paths`` are distant, and count all ordered distant pairs."""
    n_distant = col("component_size") - 1 - col("degree")
    eligible, totals = materialize_with_metrics(
        members.select("component", "id", n_distant.alias("n_distant")).filter(
            "n_distant > 0"
        ),
        n_distant=coalesce(F.sum(col("n_distant").cast("double")), lit(0.0)),
    )
    size = col("count")
    expected_samples = size * (size - 1.0) * n_paths / max(totals["n_distant"], 1.0)
    samples = (
        eligible.groupBy("component")
        .count()
        .withColumn("n_draws", floor(expected_samples + hash_uniform("component")))
        .filter("n_draws > 0")
        .withColumn("draw", explode(sequence(lit(1), "n_draws")))
        .withColumn("trial", xxhash64("component", "draw"))
        .select("component", "trial", _sample_distinct_pair(size).alias("side", "seat"))
    )
    indexed = scan_groups(
        eligible, ["component"], "id", shiftright("id", 20), row_no="seat"
    )
    ends = samples.join(indexed, ["component", "seat"]).select("trial", "side", "id")
    return ends, totals["n_distant"]


def _sample_shortest_paths(
    graph: CoauthorGraph, degrees: DataFrame, ends: DataFrame
) -> tuple[DataFrame, int]:
    """Sample one shortest path per distant pair; return its ``between`` nodes and the pair count.

    A trial's state is the two latest BFS layers of each side, indexed by ``age``. Each row holds
    the number of shortest paths from that side's endpoint, and one of them as ``path``. Where the
    two searches meet, ``side`` is null and the paths connect both endpoints.

    A trial's last layer is by far its largest, and only its meeting points are needed. An expensive
    step therefore probes for those first, and expands only the trials that have none.
    """

    def materialize_state(df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        return materialize_with_metrics(
            df.join(degrees, "id"),
            n_rows=count("*"),
            n_links=expr("sum(if(age = 0, degree, 0))"),
        )

    state, metrics = materialize_state(
        ends.selectExpr("*", "0 AS age", "1D AS n_paths", "array(id) AS path")
    )
    states, n_endpoints = [state], metrics["n_rows"]
    while metrics["n_rows"]:
        active = state.join(
            broadcast_if_few(_choose_search_sides(state), n_endpoints), "trial"
        )
        if not is_few(metrics["n_links"]):
            opposite_frontier = active.filter("side != turn AND age = 0").select(
                "trial", "id"
            )
            probed = _expand_frontier(
                graph, active, broadcast_if_few(opposite_frontier, metrics["n_rows"])
            )
            meeting_points, _ = materialize_state(probed.filter("side IS NULL"))
            states.append(meeting_points)
            active = active.join(meeting_points, "trial", "left_anti")
        state, metrics = materialize_state(_expand_frontier(graph, active))
        states.append(state)
    return materialize_and_count(
        union_materialized(states)
        .filter("side IS NULL AND size(path) > 2")
        .groupBy("trial")
        .agg(
            min_by(
                expr("slice(path, 2, size(path) - 2)"), _weighted_sampling_key()
            ).alias("between")
        )
    )


def _choose_search_sides(state: DataFrame) -> DataFrame:
    """Pick the cheaper side to expand, as ``turn``, for each active trial.

    A trial is active until its frontiers meet or one of them is empty.
    """
    return (
        state.filter("age = 0")
        .groupBy("trial")
        .agg(
            expr(
                "int(sum(degree) FILTER (WHERE side = 0) > sum(degree * side)) AS turn"
            ),
            expr("min(side) < max(side) AND count(side) = count(*) AS searching"),
        )
        .filter("searching")
    )


def _expand_frontier(
    graph: CoauthorGraph, state: DataFrame, listeners: DataFrame | None = None
) -> DataFrame:
    """Expand the ``turn`` side by one BFS layer, restricted to ``listeners`` if given."""
    reached = graph.gather(
        state.filter("side = turn AND age = 0").withColumn(
            "lot", _weighted_sampling_key()
        ),
        weighted_sum("n_paths"),
        expr("min_by(path, lot) AS path"),
        expr("min(lot) AS lot"),
        by=["trial", "side"],
        listeners=listeners,
    )
    visited = state.withColumn("age", expr("age + int(side = turn)"))
    outcome = """
        CASE WHEN old.side IS NULL THEN
                 struct(new.side, 0 AS age, new.n_paths, array_append(new.path, id) AS path)
             WHEN old.side != new.side THEN
                 struct(NULL AS side, 0 AS age, new.n_paths * old.n_paths AS n_paths,
                        concat(new.path, reverse(old.path)) AS path)
             ELSE struct(old.side, old.age, old.n_paths, old.path)
        END AS outcome"""
    return (
        reached.alias("new")
        .join(visited.alias("old"), ["trial", "id"], "full")
        .selectExpr("trial", "id", outcome)
        .select("trial", "id", "outcome.*")
        .filter("age < 2")
    )
