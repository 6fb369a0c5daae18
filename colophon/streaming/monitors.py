"""Streaming jobs that monitor the change feeds and report on their activity."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from colophon.functions.fields import credited_authors, null_safe_not_equal, utc_date
from colophon.operators.keyed import CHANGE_ORDER, clean_changes, earliest_per_key
from colophon.operators.labels import assign_area
from colophon.operators.pairs import explode_list_pairs
from colophon.operators.papers import filter_conference_papers
from colophon.operators.ties import Ties, build_coauthor_edges
from colophon.sources.catalog import Catalog
from colophon.sources.scratch import materialize, scratch_scope, temporarily
from colophon.streaming.job import StreamJob
from colophon.streaming.ledger import INITIAL_BATCH_ID, StateTable, hash_bucket


class NewCoauthors(StreamJob):
    """Detect coauthor pairs that appear in the change feed but not in the corpus.

    The corpus's coauthor edges are stored on the first run, with long author lists in factored form.
    """

    def __init__(self, changes: DataFrame, papers: DataFrame, output: Catalog):
        super().__init__(output)
        self.sightings = (
            clean_changes(changes)
            .filter(~col("deleted"))
            .select(
                *CHANGE_ORDER,
                "pub_key",
                credited_authors(col("authors")).alias("authors"),
            )
        )
        pair_bucket = hash_bucket(output, "a", "b")
        author_bucket = hash_bucket(output, "author")
        schema = explode_list_pairs(self.sightings).schema
        self.pairs = StateTable(
            output, "new_pairs", schema, _earliest_per_pair, pair_bucket
        )
        self.listed = StateTable(
            output, "known_pairs", "a string, b string", bucket=pair_bucket
        )
        self.blocks = StateTable(
            output, "known_blocks", "a string, b string", bucket=pair_bucket
        )
        self.crowds = StateTable(
            output, "crowds", "author string, crowd string", bucket=author_bucket
        )
        if not self.listed.has(INITIAL_BATCH_ID):
            with scratch_scope():
                edges = build_coauthor_edges(papers, always_factor=True)
                if edges.factored:
                    self.crowds.open_with(edges.crowds.select("author", "crowd"))
                    self.blocks.open_with(
                        edges.blocks.selectExpr("crowd_a AS a", "crowd_b AS b")
                    )
                self.listed.open_with(edges.listed.select("a", "b"))

    def writer(self) -> DataStreamWriter:
        return self.sightings.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            author_lists = earliest_per_key(batch_df, ["authors"], CHANGE_ORDER)
            pairs = materialize(_earliest_per_pair(explode_list_pairs(author_lists)))
            authors = batch_df.select(explode("authors").alias("author"))
            known_edges = Ties(
                [], self.listed.find(pairs, "ab"), self.crowds.find(authors, ["author"])
            )
            group_pairs = known_edges.with_crowds(pairs).selectExpr(
                "crowd_a AS a", "crowd_b AS b"
            )
            blocks = self.blocks.find(materialize(group_pairs), "ab").toDF(
                "crowd_a", "crowd_b"
            )
            self.pairs.add(batch_id, replace(known_edges, blocks=blocks).untied(pairs))

    def result(self) -> DataFrame:
        return self.pairs.read().selectExpr(
            "a AS author_a", "b AS author_b", "changed_at AS first_seen_at", "pub_key"
        )


def _earliest_per_pair(pairs: DataFrame) -> DataFrame:
    return earliest_per_key(pairs, ["a", "b"], CHANGE_ORDER)


class DailyChanges(StreamJob):
    """Count upserts, deletes, distinct changed papers and late arrivals per UTC day and kind.

    Deduplication state is partitioned by day, and a micro-batch reads only the days of its changes.
    Each change is counted exactly once however late it arrives, and unaffected days cost nothing.
    """

    COUNTS = ("n_puts", "n_deletes", "n_papers", "n_late")

    def __init__(
        self,
        changes: DataFrame,
        output: Catalog,
        late_after: timedelta = timedelta(hours=24),
    ):
        super().__init__(output)
        # Explode each change into two fact rows: one for the change and one for its paper on that
        # day. With both in one stream, a single deduplication serves all four distinct counts.
        delay = unix_micros("received_at") - unix_micros("changed_at")
        is_change = col("is_change")
        fact = struct(
            "kind",
            when(is_change, col("change_id")).alias("change_id"),
            when(is_change, col("deleted")).alias("deleted"),
            when(is_change, delay > _to_microseconds(late_after)).alias("late"),
            when(~is_change, col("pub_key")).alias("pub_key"),
        )
        self.facts = (
            clean_changes(changes)
            .withColumn("is_change", explode(lit([True, False])))
            .select(
                utc_date(col("changed_at")).alias("change_date"), fact.alias("fact")
            )
        )
        self.counted = StateTable(
            output, "facts", self.facts.schema, bucket=unix_date("change_date")
        )
        self.figures = StateTable(
            output, "daily_changes", self._count(self.facts).schema, self._add_up
        )

    def writer(self) -> DataStreamWriter:
        return self.facts.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(batch_df.distinct()) as incoming:
            duplicates = self.counted.find(incoming, incoming.columns, before=batch_id)
            with temporarily(
                incoming.join(duplicates, incoming.columns, "left_anti")
            ) as new_facts:
                self.figures.add(batch_id, self._count(new_facts))
                self.counted.add(batch_id, new_facts)

    def result(self) -> DataFrame:
        return self.figures.read()

    def _count(self, facts: DataFrame) -> DataFrame:
        deleted = col("fact.deleted")
        conditions = (
            ~deleted,
            deleted,
            col("fact.pub_key").isNotNull(),
            col("fact.late"),
        )
        counts = [
            count_if(cond).alias(name) for name, cond in zip(self.COUNTS, conditions)
        ]
        return facts.groupBy("change_date", "fact.kind").agg(*counts)

    def _add_up(self, partial_counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self.COUNTS]
        return partial_counts.groupBy("change_date", "kind").agg(*sums)


class CorrectionsAfterChange(StreamJob):
    """Find area corrections made ``within`` a given interval after a conference paper's upsert.

    Both feeds are bucketed into periods of that length, and a micro-batch reads only the periods of
    its rows, so events match however late they arrive. The job uses a regular batch join, which
    lets adaptive query execution split a skewed paper key across many tasks.
    """

    KEY = ["pub_key", "period"]

    def __init__(
        self,
        changes: DataFrame,
        area_updates: DataFrame,
        venue_areas: DataFrame,
        output: Catalog,
        within: timedelta = timedelta(hours=168),
    ):
        super().__init__(output)
        self.within = _to_microseconds(within)

        def to_events(
            df: DataFrame, id_col: str, timestamp_col: str, is_upsert: bool
        ) -> DataFrame:
            period = expr(f"unix_micros({timestamp_col}) div {self.within}")
            # A matching correction falls in the same period as the change or in the next one.
            periods = array(period, period + 1) if is_upsert else array(period)
            return df.select(
                "pub_key",
                explode(periods).alias("period"),
                lit(is_upsert).alias("is_put"),
                col(id_col).alias("number"),
                "area",
                unix_micros(timestamp_col).alias("moment"),
            )

        upserts = filter_conference_papers(clean_changes(changes)).filter(
            ~col("deleted")
        )
        upserts = to_events(
            assign_area(upserts, venue_areas, "venue"), "change_id", "changed_at", True
        )
        self.events = upserts.union(
            to_events(area_updates, "update_id", "updated_at", False)
        )
        self.seen = StateTable(
            output, "events", self.events.schema, bucket=col("period")
        )
        empty_df = self.seen.entries(buckets=[]).withColumn("is_new", lit(True))
        self.matches = StateTable(
            output, "corrections_after_change", self.match(empty_df).schema
        )

    def writer(self) -> DataStreamWriter:
        return self.events.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(batch_df.distinct()) as incoming:
            existing = self.seen.find(incoming, self.KEY, before=batch_id).selectExpr(
                "*", "false"
            )
            flagged = incoming.selectExpr("*", "true AS is_new").union(existing)
            events = flagged.groupBy(incoming.columns).agg(
                bool_and("is_new").alias("is_new")
            )
            with temporarily(events) as events:
                self.matches.add(batch_id, self.match(events))
                self.seen.add(batch_id, events.filter("is_new").drop("is_new"))

    def match(self, events: DataFrame) -> DataFrame:
        """Join upserts to corrections in deduplicated events where either side ``is_new``."""
        upserts = events.filter("is_put").alias("put")
        corrections = events.filter("NOT is_put").alias("fix")
        return (
            upserts.join(corrections, self.KEY)
            .filter("put.is_new OR fix.is_new")
            .filter((col("fix.moment") - col("put.moment")).between(0, self.within))
            .select(
                col("put.number").alias("change_id"),
                col("fix.number").alias("update_id"),
                "pub_key",
                col("put.area").alias("assigned_area"),
                col("fix.area").alias("corrected_area"),
                null_safe_not_equal(col("fix.area"), col("put.area")).alias(
                    "overruled"
                ),
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
