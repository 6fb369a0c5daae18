"""Exact co-author graph that avoids enumerating the pairs of long author lists.

A list of k authors produces k(k-1)/2 pairs. That is cheap for ordinary papers but prohibitive for
a consortium, so long lists are kept in factored form. Authors who are on exactly the same long
lists form an equivalence class (a *crowd*), and one *block* row represents all edges between two
crowds. A paper with 50,000 authors then reduces to one crowd and one block.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    left,
    lit,
    md5,
    right,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from colophon.operators.pairs import (
    symmetrize_pairs,
    explode_list_pairs,
    explode_short_list_pairs,
)
from colophon.sources.scratch import materialize, materialize_with_metrics

# Author lists above this length count as long and are eligible for factoring.
LONG_LIST = 32

# Up to this total number of pairs, exploding the long lists is faster than factoring them.
PAIR_BUDGET_SETTING = "spark.colophon.pairBudget"
DEFAULT_PAIR_BUDGET = 500_000


@dataclass(frozen=True)
class Ties:
    """Co-author edges grouped by the ``scope`` columns, which are present in every DataFrame.

    ``listed``: explicit pairs ``a < b`` with aggregates over their shared, unfactored papers.
    ``crowds``: ``author``, their ``crowd`` (identified by its minimum author) and its ``size``.
    ``blocks``: ``crowd_a``, ``crowd_b``, their sizes and aggregates over their shared long lists.
    Each block is stored in both directions, and each crowd has a block with itself.
    ``doubled``: explicit pairs that are also covered by a block, with ``crowd_a`` and ``crowd_b``.

    The last three are None if nothing was factored.
    """

    scope: list[str]
    listed: DataFrame
    crowds: DataFrame | None = None
    blocks: DataFrame | None = None
    doubled: DataFrame | None = None

    @property
    def factored(self) -> bool:
        return self.crowds is not None

    def members(self, end: str) -> DataFrame:
        """Return the author-to-crowd mapping, with columns aliased for endpoint ``end``."""
        return self.crowds.select(
            *self.scope, col("author").alias(end), col("crowd").alias(f"crowd_{end}")
        )

    def with_crowds(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``crowd_a`` and ``crowd_b`` to pairs ``a``, ``b``."""
        for end in "ab":
            pairs = pairs.join(self.members(end), [*self.scope, end], how)
        return pairs

    def inside_blocks(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a``, ``b`` that share a long list, with their crowds."""
        block_keys = [*self.scope, "crowd_a", "crowd_b"]
        return self.with_crowds(pairs).join(self.blocks, block_keys, "left_semi")

    def outside_blocks(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a``, ``b`` that are not covered by any block."""
        if not self.factored:
            return pairs
        # Fall back to the author name when there is no crowd, since null would be a hot join key.
        crowd_keys = {f"crowd_{end}": coalesce(f"crowd_{end}", end) for end in "ab"}
        return (
            self.with_crowds(pairs, "left")
            .withColumns(crowd_keys)
            .join(self.blocks, [*self.scope, *crowd_keys], "left_anti")
            .drop(*crowd_keys)
        )

    def loose(self) -> DataFrame:
        """Return explicit pairs outside blocks. With the blocks, they cover each edge once."""
        if self.doubled is None:
            return self.listed
        return self.listed.join(self.doubled, [*self.scope, "a", "b"], "left_anti")

    def stored(self) -> "Ties":
        """Return an equivalent graph with its pairs materialized for reuse."""
        if self.factored:
            return replace(self, doubled=materialize(self.inside_blocks(self.listed)))
        return replace(self, listed=materialize(self.listed))

    def settled(self) -> "Ties":
        """Return a copy with ``listed`` deduplicated against the blocks and materialized."""
        return replace(self, listed=materialize(self.loose()), doubled=None)

    def untied(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs ``a < b`` to those that have never co-authored a paper."""
        return self.outside_blocks(
            pairs.join(self.listed, [*self.scope, "a", "b"], "left_anti")
        )

    def collaborator_counts(self, flags: Sequence[str] = ()) -> DataFrame:
        """Compute ``n_collaborators`` for every author with at least one collaborator.

        If ``flags`` names boolean columns, ``n_<flag>`` instead counts the edges with each set.
        """
        weights = {f"n_{flag}": col(flag).cast("int") for flag in flags}
        weights = weights or {"n_collaborators": lit(1)}
        totals = [F.sum(name).alias(name) for name in weights]

        def scale_weights(multiplier: Column | int) -> list[Column]:
            return [
                (weight * multiplier).alias(name) for name, weight in weights.items()
            ]

        def explode_endpoints(pairs: DataFrame, multiplier: int) -> DataFrame:
            author = explode(array("a", "b")).alias("author")
            return pairs.select(*self.scope, author, *scale_weights(multiplier))

        deltas = explode_endpoints(self.listed, 1)
        if self.doubled is not None:
            deltas = deltas.union(explode_endpoints(self._doubled_with(flags), -1))
        if self.factored:
            n_others = col("size_b") - (col("crowd_a") == col("crowd_b")).cast("int")
            crowd = col("crowd_a").alias("crowd")
            degrees = self.blocks.select(*self.scope, crowd, *scale_weights(n_others))
            degrees = degrees.groupBy(*self.scope, "crowd").agg(*totals)
            members = self.crowds.join(degrees, [*self.scope, "crowd"])
            deltas = deltas.union(members.select(*deltas.columns))
        return deltas.groupBy("author", *self.scope).agg(*totals)

    def _doubled_with(self, flags: Sequence[str]) -> DataFrame:
        """Return ``doubled`` with each flag true only if set on both the pair and its block."""
        if not flags:
            return self.doubled
        block_keys = [*self.scope, "crowd_a", "crowd_b"]
        blocks = self.blocks.select(
            *block_keys, *[col(flag).alias(f"block_{flag}") for flag in flags]
        )
        shared_flags = {flag: col(flag) & col(f"block_{flag}") for flag in flags}
        return (
            materialize(self.doubled).join(blocks, block_keys).withColumns(shared_flags)
        )


def pairs_in_block() -> Column:
    """Return the number of unordered author pairs represented by a block row."""
    within = expr("size_a * (size_a - 1) div 2")
    across = col("size_a") * col("size_b")
    return when(col("crowd_a") == col("crowd_b"), within).otherwise(across)


def build_coauthor_edges(
    papers: DataFrame,
    scope: Sequence[str] = (),
    *,
    using: Sequence[str] = (),
    facts: Sequence[Column] = (),
    always_factor: bool = False,
) -> Ties:
    """Build co-author edges from the ``authors`` column, separately for each value of ``scope``.

    Every edge has ``n_papers``. Additional ``facts`` are aggregates over the paper columns named
    in ``using``, where a row represents ``n_papers`` identical papers. Jobs that go on to join
    pairs with pairs set ``always_factor`` to factor long lists even within the pair budget.
    """
    scope, paper_cols = list(scope), [*scope, *using, "authors"]
    facts = [F.sum("n_papers").alias("n_papers"), *facts]
    n_authors = size("authors")
    short_lists = papers.filter(n_authors <= LONG_LIST).select(
        *paper_cols, lit(1).alias("n_papers")
    )
    long_lists, metrics = materialize_with_metrics(
        papers.filter(n_authors > LONG_LIST)
        .groupBy(*paper_cols)
        .agg(count("*").alias("n_papers")),
        n_pairs=F.sum(n_authors * (n_authors - 1.0) / 2),
    )

    def aggregate_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*scope, "a", "b").agg(*facts)

    pairs = explode_short_list_pairs(short_lists)
    budget = int(
        papers.sparkSession.conf.get(PAIR_BUDGET_SETTING, str(DEFAULT_PAIR_BUDGET))
    )
    if (metrics["n_pairs"] or 0) <= (0 if always_factor else budget):
        return Ties(
            scope, aggregate_pairs(pairs.union(explode_short_list_pairs(long_lists)))
        )

    authorships = long_lists.withColumn("list_id", md5(to_json(struct(*paper_cols))))
    authorships = authorships.withColumn("author", explode("authors")).drop("authors")
    crowds = _group_equivalent_authors(authorships, scope)
    edges = Ties(
        scope,
        materialize(aggregate_pairs(pairs)),
        crowds,
        _build_blocks(authorships, crowds, scope, facts),
    )
    return replace(edges, doubled=edges.inside_blocks(edges.listed))


def _group_equivalent_authors(authorships: DataFrame, scope: list[str]) -> DataFrame:
    """Group authors by a 128-bit digest of their set of lists, to avoid collecting the sets."""
    crowd_window = Window.partitionBy(*scope, "digest_high", "digest_low")
    return materialize(
        authorships.groupBy(*scope, "author")
        .agg(
            bit_xor(xxhash64(left("list_id", lit(16)))).alias("digest_high"),
            bit_xor(xxhash64(right("list_id", lit(16)))).alias("digest_low"),
        )
        .select(
            *scope,
            "author",
            F.min("author").over(crowd_window).alias("crowd"),
            count("*").over(crowd_window).alias("size"),
        )
    )


def _build_blocks(
    authorships: DataFrame, crowds: DataFrame, scope: list[str], facts: list[Column]
) -> DataFrame:
    """Convert each long list to a list of crowds, then aggregate ``facts`` per crowd pair."""
    representatives = crowds.filter(col("author") == col("crowd"))
    list_crowds = authorships.join(representatives, [*scope, "author"])
    list_cols = authorships.drop("author").columns
    crowd = struct("crowd", "size")
    lists = list_crowds.groupBy(*list_cols).agg(collect_list(crowd).alias("crowds"))
    self_pairs = list_crowds.select(*list_cols, crowd.alias("a"), crowd.alias("b"))
    endpoint_cols = [
        col(f"{end}.{field}").alias(f"{field}_{end}")
        for field in ("crowd", "size")
        for end in "ab"
    ]
    pairs = symmetrize_pairs(explode_list_pairs(lists, "crowds")).unionByName(
        self_pairs
    )
    return materialize(pairs.groupBy(*scope, *endpoint_cols).agg(*facts))
