"""Incremental counts of conference papers, maintained under inserts, updates and deletes."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, transform, when
from pyspark.sql.streaming import DataStreamWriter

from colophon.operators.keyed import CHANGE_ORDER, clean_changes, latest_per_key
from colophon.operators.labels import assign_area
from colophon.operators.papers import (
    filter_conference_papers,
    normalize_papers,
    with_kind,
)
from colophon.operators.ranking import top_k_per_group
from colophon.schema import INPROCEEDINGS, UNKNOWN
from colophon.sources.catalog import Catalog
from colophon.sources.scratch import temporarily
from colophon.streaming.job import StreamJob
from colophon.streaming.ledger import StateTable, hash_bucket


class PaperCounter(StreamJob):
    """Count papers per group. Subclasses implement ``groups`` to define the grouping keys.

    A state table tracks the groups of each paper's current version. A newer change decrements the
    old groups and increments the new ones, so a micro-batch reads only the buckets containing its
    papers and writes only deltas.
    """

    def __init__(
        self,
        changes: DataFrame,
        inproceedings: DataFrame,
        venue_areas: DataFrame,
        output: Catalog,
    ):
        super().__init__(output)
        initial_papers = with_kind(inproceedings, INPROCEEDINGS).withColumns(
            {
                "changed_at": lit(None).cast("timestamp"),
                "change_id": lit(None).cast("long"),
                "deleted": lit(False),
            }
        )
        initial_state = self._versions(initial_papers, venue_areas)
        self.changes = self._versions(
            filter_conference_papers(clean_changes(changes)), venue_areas
        )
        paper_bucket = hash_bucket(output, "pub_key")
        self.papers = StateTable(
            output, "paper_groups", initial_state.schema, _latest_versions, paper_bucket
        )
        self.papers.open_with(initial_state)
        deltas = _count_deltas(self.papers.entries(before=0), "groups", 1)
        group_bucket = hash_bucket(output, *deltas.drop("n_papers").columns)
        self.counts = StateTable(
            output, "counts", deltas.schema, _sum_deltas, group_bucket
        )
        self.counts.open_with(_sum_deltas(deltas))

    @abstractmethod
    def groups(self) -> Column:
        """Return an array with one struct per group of a labelled corpus row, or null if none."""

    def writer(self) -> DataStreamWriter:
        return self.changes.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(_latest_versions(batch_df)) as incoming:
            # Read only earlier batches, so a replay sees the same state as the first attempt.
            existing = self.papers.find(incoming, ["pub_key"], before=batch_id)
            newer_versions = (
                _latest_versions(existing)
                .toDF("pub_key", "old_groups", "old_stamp")
                .join(incoming, "pub_key", "right")
                .filter(col("old_stamp").isNull() | (col("stamp") > col("old_stamp")))
            )
            with temporarily(newer_versions) as updates:
                deltas = _count_deltas(updates, "groups", 1).union(
                    _count_deltas(updates, "old_groups", -1)
                )
                self.counts.add(batch_id, deltas)
                self.papers.add(batch_id, updates.select(*incoming.columns))

    def _versions(self, papers: DataFrame, venue_areas: DataFrame) -> DataFrame:
        return normalize_papers(assign_area(papers, venue_areas, "venue")).select(
            "pub_key",
            when(~col("deleted"), self.groups()).alias("groups"),
            struct(*CHANGE_ORDER).alias("stamp"),
        )


def _latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["pub_key"], ["stamp"])


def _count_deltas(versions: DataFrame, groups_col: str, delta: int) -> DataFrame:
    return versions.select(
        inline(groups_col), lit(delta).cast("long").alias("n_papers")
    )


def _sum_deltas(credits: DataFrame) -> DataFrame:
    return (
        credits.groupBy(*credits.drop("n_papers").columns)
        .agg(F.sum("n_papers").alias("n_papers"))
        .filter(col("n_papers") != 0)
    )


class AreaDecadeCounts(PaperCounter):
    """Count conference papers by area and decade, excluding undated papers."""

    def groups(self) -> Column:
        return when(col("decade").isNotNull(), array(struct("area", "decade")))

    def result(self) -> DataFrame:
        return self.counts.read()


class TopAuthors(PaperCounter):
    """Write the top ``k`` authors of each known area to ``ranking`` after every micro-batch.

    The ``leaders`` table holds the top authors per bucket, so only changed buckets are re-ranked.
    """

    def __init__(
        self,
        changes: DataFrame,
        inproceedings: DataFrame,
        venue_areas: DataFrame,
        output: Catalog,
        k: int = 20,
    ):
        super().__init__(changes, inproceedings, venue_areas, output)
        self.k = k

    def groups(self) -> Column:
        author_groups = transform(
            "authors", lambda name: struct("area", name.alias("author"))
        )
        return when(col("area") != UNKNOWN, author_groups)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        changed_buckets = self.counts.touched_by(batch_id)
        unchanged = self._leaders().filter(~col("bucket").isin(changed_buckets))
        changed = self._best_per_bucket(
            _sum_deltas(self.counts.entries(buckets=changed_buckets))
        )
        self.output.write("leaders", unchanged.unionByName(changed))
        self.output.write("ranking", self._ranking())

    def result(self) -> DataFrame:
        return self.output.write_once("ranking", self._ranking)

    def _leaders(self) -> DataFrame:
        return self.output.write_once(
            "leaders", lambda: self._best_per_bucket(self.counts.read())
        )

    def _best_per_bucket(self, counts: DataFrame) -> DataFrame:
        return self._best(counts.withColumn("bucket", self.counts.bucket), "bucket")

    def _best(self, counts: DataFrame, *extra_keys: str) -> DataFrame:
        return top_k_per_group(
            counts, ["area", *extra_keys], self.k, desc("n_papers"), "author"
        )

    def _ranking(self) -> DataFrame:
        return self._best(self._leaders()).select("area", "place", "author", "n_papers")
