"""Streaming upserts into the paper tables.

Each job persists only the changes from each micro-batch. Its ``snapshot`` method writes the full
tables in the format that the analyses and batch jobs read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from colophon.operators import keyed
from colophon.operators.labels import (
    assign_area_by_kind,
    apply_area_corrections,
    require_labels,
)
from colophon.operators.papers import union_paper_tables, extract_paper_table
from colophon.schema import PAPER_FIELDS, PAPER_KEY, QUARANTINE_TABLE, TABLE_BY_KIND
from colophon.sources.catalog import Catalog
from colophon.sources.dump_records import accepted, parse_records, quarantined
from colophon.sources.scratch import temporarily
from colophon.sources.tables import write_papers
from colophon.streaming.job import StreamJob
from colophon.streaming.ledger import StateTable, hash_bucket


class RecordLoader(StreamJob):
    """Ingest and label streamed dump records, keeping the lowest ``record_no`` per key."""

    def __init__(self, records: DataFrame, venue_areas: DataFrame, output: Catalog):
        super().__init__(output)
        self.parsed = parse_records(records)
        self.venue_areas = venue_areas
        self.quarantine = StateTable(
            output, QUARANTINE_TABLE, quarantined(self.parsed).schema
        )
        key_bucket = hash_bucket(output, "pub_key")
        schemas = {
            kind: self._papers(self.parsed, kind).schema for kind in TABLE_BY_KIND
        }
        self.tables = {
            kind: StateTable(
                output, name, schemas[kind], _deduplicate_records, key_bucket
            )
            for kind, name in TABLE_BY_KIND.items()
        }

    def writer(self) -> DataStreamWriter:
        return self.parsed.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(batch_df) as parsed:
            self.quarantine.add(batch_id, quarantined(parsed))
            for kind, table in self.tables.items():
                table.add(batch_id, self._papers(parsed, kind))

    def result(self) -> DataFrame:
        return union_paper_tables(
            *[table.read() for table in self.tables.values()]
        ).drop("record_no")

    def snapshot(self, catalog: Catalog) -> DataFrame:
        """Write the papers ingested so far as new versions of the catalog's two paper tables."""
        return write_papers(catalog, self.result())

    def _papers(self, parsed: DataFrame, kind: str) -> DataFrame:
        return extract_paper_table(
            assign_area_by_kind(accepted(parsed, "record_no"), self.venue_areas), kind
        )


def _deduplicate_records(papers: DataFrame) -> DataFrame:
    return keyed.earliest_per_key(papers, ["pub_key"], ["record_no"])


class ChangeApplier(StreamJob):
    """Maintain a labelled table of current papers from a change feed of upserts and deletes.

    Deletes leave a tombstone so that a late-arriving older change cannot restore the paper.
    The table starts empty or is seeded from ``stored``, the union of the paper tables. Any change
    takes precedence over a seeded row.
    """

    def __init__(
        self,
        changes: DataFrame,
        venue_areas: DataFrame,
        output: Catalog,
        stored: DataFrame | None = None,
    ):
        super().__init__(output)
        self.changes = changes
        self.venue_areas = venue_areas
        self.quarantine = StateTable(
            output, QUARANTINE_TABLE, keyed.get_invalid_changes(changes).schema
        )
        schema = self._versions(changes).schema
        key_bucket = hash_bucket(output, "pub_key")
        self.papers = StateTable(
            output, "papers", schema, keyed.latest_changes, key_bucket
        )
        if stored is not None:
            labelled = assign_area_by_kind(stored, venue_areas)
            self.papers.open_with(labelled.withColumn("deleted", lit(False)))

    def writer(self) -> DataStreamWriter:
        return self.changes.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(batch_id, keyed.get_invalid_changes(batch_df))
        self.papers.add(batch_id, self._versions(batch_df))

    def result(self) -> DataFrame:
        active_papers = self.papers.read().filter(~col("deleted"))
        return active_papers.select(*PAPER_KEY, *PAPER_FIELDS, "area", "change_id")

    def snapshot(self, catalog: Catalog) -> DataFrame:
        """Write the current papers as new versions of the catalog's two paper tables."""
        return write_papers(catalog, self.result().drop("change_id"))

    def _versions(self, changes: DataFrame) -> DataFrame:
        return assign_area_by_kind(keyed.clean_changes(changes), self.venue_areas)


class AreaCorrector(StreamJob):
    """Apply a stream of manual area corrections to a labelled conference table.

    The state holds only the initial labels, written once, and the corrections that match a paper.
    Titles and authors are not read until a ``snapshot`` is taken.
    """

    def __init__(self, area_updates: DataFrame, labelled: DataFrame, output: Catalog):
        super().__init__(output)
        self.area_updates = area_updates
        self.labelled = require_labels(labelled)
        assigned = labelled.select("pub_key", col("area").alias("assigned_area"))
        key_bucket = hash_bucket(output, "pub_key")
        self.assigned = StateTable(
            output, "assigned_areas", assigned.schema, bucket=key_bucket
        )
        self.assigned.open_with(assigned)
        schema = area_updates.join(assigned, "pub_key").schema
        self.applied = StateTable(
            output, "applied_updates", schema, DataFrame.distinct, key_bucket
        )

    def writer(self) -> DataStreamWriter:
        return self.area_updates.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.applied.add(
            batch_id,
            batch_df.join(self.assigned.find(batch_df, ["pub_key"]), "pub_key"),
        )

    def result(self) -> DataFrame:
        """Return each corrected paper's assigned area, current area and correction count."""
        latest = max_by(struct("area", "updated_at"), struct("updated_at", "update_id"))
        return (
            self.applied.read()
            .groupBy("pub_key", "assigned_area")
            .agg(latest.alias("latest"), count("*").alias("n_updates"))
            .select("pub_key", "assigned_area", "latest.*", "n_updates")
        )

    def table(self) -> DataFrame:
        """Return all conference papers with their current labels."""
        return apply_area_corrections(self.labelled, self.applied.entries()).select(
            self.labelled.columns
        )

    def snapshot(self, catalog: Catalog) -> DataFrame:
        """Write the current ``table`` to the catalog as a new version."""
        return catalog.write("inproceedings", self.table())
