"""Co-author graph representation for iterative message-passing algorithms."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit

from colophon.operators.joins import broadcast_if_few, is_few, skew_safe_join
from colophon.operators.numbering import encode_authors
from colophon.operators.pairs import symmetrize_pairs
from colophon.operators.ties import Ties, build_coauthor_edges
from colophon.session import task_count
from colophon.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
    union_materialized,
    temporarily,
)

# A peer with more edges than this has them split across several salt buckets (lanes).
LINKS_PER_LANE = 100_000

# BFS prunes its edges once at most this fraction of their destination authors is unvisited.
PRUNE_THRESHOLD = 0.5


@dataclass(frozen=True)
class CoauthorGraph:
    """Integer-encoded authors and the edges over which they receive messages from co-authors.

    ``authors``: ``author`` and ``id``, the rank of the name, so ids sort in name order.
    ``links``: edges from ``peer`` to the author ``id``, weighted by ``n_links`` and ``n_papers``.
    ``crowds``: maps each crowd ``peer`` to its member ``id`` values; None if there are no crowds.
    ``hubs``: the salt bucket count ``n_lanes`` of each high-degree ``peer``; None if not salted.
    ``n_links``: the row count of ``links`` when the graph was built.

    A peer is either an author or a crowd, a supernode with a negative id. A crowd sends one
    aggregated message for all its members, so a long author list needs only about one edge per
    author. Members therefore also receive their own value, which a self-loop with negative
    weights cancels in any weighted sum.
    """

    authors: DataFrame
    n_authors: int
    links: DataFrame
    crowds: DataFrame | None
    hubs: DataFrame | None
    n_links: int

    def gather(
        self,
        values: DataFrame,
        *aggregates: Column,
        by: Sequence[str] = (),
        at_most: int | None = None,
        bulky: bool = False,
        listeners: DataFrame | None = None,
        by_author: bool = False,
    ) -> DataFrame:
        """For each author ``id``, aggregate the rows that their co-authors have in ``values``.

        Each aggregate must be aliased to its input column and be safe to reapply to its partial
        results. Sums must be weighted, as in ``weighted_sum``; other aggregates may include the
        author's own row. ``at_most`` is an upper bound on the row count of ``values``; pass it for
        narrow rows so that small inputs can be broadcast. ``bulky`` marks values that are much
        larger in memory than on disk, which are never broadcast. ``listeners`` restricts the output
        to the given groups, keyed by ``id`` and any of the ``by`` columns. ``by_author`` partitions
        the result by ``id`` alone, which saves a shuffle when comparing an author's groups.
        """
        senders = values.withColumnRenamed("id", "peer")
        join_keys = ["peer"]
        if self.crowds is not None:
            crowd_values = (
                values.join(self.crowds, "id").groupBy("peer", *by).agg(*aggregates)
            )
            senders = senders.select(crowd_values.columns).union(crowd_values)
        if self.hubs is not None and not is_few(at_most):
            all_salts = expr("explode(sequence(0, coalesce(n_lanes, 1) - 1))")
            senders = senders.join(self.hubs, "peer", "left").withColumn(
                "lane", all_salts
            )
            join_keys.append("lane")
        senders = senders.hint("merge") if bulky else broadcast_if_few(senders, at_most)
        messages = self.links.join(senders, join_keys)
        if listeners is not None:
            messages = messages.join(listeners, listeners.columns, "left_semi")
        if by_author:
            messages = messages.repartition(
                task_count(messages.sparkSession, self.n_links), "id"
            )
        return messages.groupBy("id", *by).agg(*aggregates)

    def degrees(self, weight: str = "n_links") -> DataFrame:
        """Return the weighted ``degree`` of every author with at least one edge."""
        if self.hubs is None and not is_few(self.n_authors):
            # Avoid shuffling all edges in a join: only edges from crowds need a size lookup.
            links = self.links.filter("peer >= 0").select(
                "id", weight, lit(1).alias("degree")
            )
            if self.crowds is not None:
                crowd_sizes = self.crowds.groupBy("peer").count()
                crowd_links = skew_safe_join(
                    self.links.filter("peer < 0"), crowd_sizes, "peer"
                )
                links = links.union(crowd_links.select("id", weight, "count"))
            return links.groupBy("id").agg(weighted_sum("degree", weight))
        ones = self.authors.select("id", lit(1).alias("degree"))
        return self.gather(ones, weighted_sum("degree", weight), at_most=self.n_authors)

    def flood(
        self,
        seeds: DataFrame,
        expand_frontier: Callable[["CoauthorGraph", DataFrame], DataFrame],
    ) -> DataFrame:
        """Run a breadth-first search from the seeds and return the visited authors with ``hops``.

        ``expand_frontier`` maps the frontier's rows to one row of the same form per neighbour in
        the graph it is given. Edges into visited authors are periodically pruned from that graph,
        so the many small frontiers at the end of a search scan only the remaining edges.
        """
        frontier, frontier_size = materialize_and_count(
            seeds.withColumn("hops", lit(0))
        )
        layers = [frontier]
        n_unvisited = self.n_authors - frontier_size
        subgraph, n_receivers = self, self.n_authors
        with ExitStack() as stack:
            while frontier_size and n_unvisited:
                if n_unvisited <= n_receivers * PRUNE_THRESHOLD:
                    links = subgraph.links.join(
                        union_materialized(layers), "id", "left_anti"
                    )
                    subgraph = replace(
                        self, links=stack.enter_context(temporarily(links))
                    )
                    n_receivers = n_unvisited
                # A neighbour of the frontier is unvisited unless it is in one of the last two layers.
                discovered = expand_frontier(subgraph, frontier).join(
                    union_materialized(layers[-2:]), "id", "left_anti"
                )
                frontier, frontier_size = materialize_and_count(
                    discovered.withColumn("hops", lit(len(layers)))
                )
                layers.append(frontier)
                n_unvisited -= frontier_size
        return union_materialized(layers)

    def for_every_author(self, results: DataFrame) -> DataFrame:
        """Key the results by author name instead of id, with nulls for authors without a result."""
        return self.authors.join(results, "id", "left").drop("id")


@contextmanager
def coauthor_graph(
    papers: DataFrame, always_factor: bool = False, lanes: bool = True
) -> Iterator[CoauthorGraph]:
    """Build the co-author graph. Its edges are released on exit; its authors remain usable.

    If there are too many authors to broadcast their values, the edges are salted, partitioned and
    cached once, so that each iteration shuffles only the values. Jobs that partition the edges
    themselves can skip this with ``lanes=False``.
    """
    encoded = encode_authors(papers)
    edges = build_coauthor_edges(encoded.papers, always_factor=always_factor)
    pairs = symmetrize_pairs(edges.listed)
    links = pairs.selectExpr("a AS id", "b AS peer", "1 AS n_links", "n_papers")
    crowds = None
    if edges.factored:
        links = links.union(_crowd_links(edges))
        members = edges.crowds.selectExpr("author", "~crowd", "1", "1")
        crowds = materialize(members.toDF(*links.columns))

    if is_few(encoded.n_authors):
        # Clustering the edges by author lets nearly all aggregation happen before the shuffle.
        links = links.hint("rebalance", "id").sortWithinPartitions("id")
        lanes = False
    materialized_links, n_links = materialize_and_count(links)
    links, hubs = (
        _salt_links(materialized_links, n_links)
        if lanes
        else (materialized_links, None)
    )
    try:
        yield CoauthorGraph(
            encoded.authors, encoded.n_authors, links, crowds, hubs, n_links
        )
    finally:
        links.unpersist()
        delete_materialized(materialized_links)


def weighted_sum(column: str, weight: str = "n_links") -> Column:
    """Sum a column over co-authors, counting each once or once per shared paper."""
    return F.sum(col(column) * col(weight)).alias(column)


def _salt_links(links: DataFrame, n_links: int) -> tuple[DataFrame, DataFrame]:
    """Return the edges cached by ``peer`` and the salt ``lane`` to avoid skew, and the hubs."""
    n_salts = ceil(count("*") / LINKS_PER_LANE).alias("n_lanes")
    hubs = materialize(links.groupBy("peer").agg(n_salts).filter("n_lanes > 1"))
    salted_links = (
        links.join(hubs, "peer", "left")
        .select(*links.columns, expr("id % coalesce(n_lanes, 1) AS lane"))
        .repartition(task_count(links.sparkSession, n_links), "peer", "lane")
        .sortWithinPartitions("peer", "lane")
        .cache()
    )
    # Spark uses the partitioning of a cached table only once the cache is populated.
    salted_links.count()
    return salted_links, hubs


def _crowd_links(edges: Ties) -> DataFrame:
    """Build the edges from crowds, plus negative-weight edges that cancel any overcounting."""
    blocks = edges.blocks.withColumn("own", col("crowd_a") == col("crowd_b"))
    member_blocks = edges.members("a").join(blocks, "crowd_a")
    double_counted = symmetrize_pairs(edges.doubled)
    return (
        member_blocks.selectExpr("a", "~crowd_b", "1", "n_papers")
        .union(member_blocks.filter("own").selectExpr("a", "a", "-1", "-n_papers"))
        .union(double_counted.selectExpr("a", "b", "-1", "0"))
    )
