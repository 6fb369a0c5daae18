"""Table maintenance jobs: append, merge, relabel and refresh counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from colophon.analyses.questions import collaborators_per_author_decade
from colophon.functions.fields import null_safe_not_equal
from colophon.operators import keyed
from colophon.operators.labels import assign_area, assign_area_by_kind
from colophon.operators.papers import (
    authorship,
    filter_has_year,
    normalize_papers,
    filter_by_kind,
    union_paper_tables,
    extract_paper_table,
)
from colophon.schema import (
    KINDS,
    PAPER_FIELDS,
    PAPER_KEY,
    QUARANTINE_TABLE,
    TABLE_BY_KIND,
    TABLE_SCHEMAS,
)
from colophon.sources.catalog import Catalog
from colophon.sources.dump_records import accepted, check_delivery, quarantined
from colophon.sources.scratch import materialize, materialize_and_count
from colophon.sources.tables import (
    has_stored_labels,
    read_venue_areas,
    read_with_stored_labels,
    write_papers,
)

REJECTED_TABLE = "refused"
COLLABORATOR_COUNTS_TABLE = "collaborator_counts"

_COUNT_KEY = ["author", "decade"]


def append_papers(incoming: DataFrame, source: Catalog, output: Catalog) -> DataFrame:
    """Append combined papers with distinct keys to the ``output`` tables and return all papers.

    A table missing from ``output`` is first copied from ``source``. All keys are checked before any
    paper is written, and papers whose key already exists go to ``refused`` instead, so an
    interrupted append is safe to retry. ``origin`` distinguishes existing papers from new ones.
    Papers appended to a labelled table are labelled too.
    """
    tables = TABLE_BY_KIND.values()
    existing_dfs = [
        (output if output.has_written(table) else source).read(table)
        for table in tables
    ]
    existing_keys = union_paper_tables(*existing_dfs).select(
        *PAPER_KEY, lit("key_exists").alias("reason")
    )
    validated = materialize(incoming.join(existing_keys, PAPER_KEY, "left"))

    output.write(REJECTED_TABLE, validated.filter(col("reason").isNotNull()))
    new_papers = validated.filter(col("reason").isNull()).drop("reason")
    if has_stored_labels(output):
        new_papers = assign_area_by_kind(new_papers, read_venue_areas(source))
    for kind, table in TABLE_BY_KIND.items():
        if not output.has_written(table):
            output.write(table, source.read(table).withColumn("origin", lit("stored")))
        output.append(
            table,
            extract_paper_table(new_papers, kind).withColumn("origin", lit("appended")),
        )
    updated_dfs = [
        output.read(table, TABLE_SCHEMAS[table] + ", origin string") for table in tables
    ]
    return union_paper_tables(*updated_dfs).fillna({"origin": "stored"})


def append_delivery(records: DataFrame, source: Catalog, output: Catalog) -> DataFrame:
    """Append a delivery's valid records with ``append_papers``, and quarantine the rest."""
    validated = check_delivery(records)
    papers = append_papers(accepted(validated), source, output)
    output.write(QUARANTINE_TABLE, quarantined(validated))
    return papers


def merge_release(
    existing: DataFrame, incoming: DataFrame, venue_areas: DataFrame, output: Catalog
) -> DataFrame:
    """Upsert a newer release into combined papers, relabel, and write both tables with a status."""
    journal, conference = (
        keyed.upsert(
            filter_by_kind(existing, kind), filter_by_kind(incoming, kind), ["pub_key"]
        ).withColumn("kind", lit(kind))
        for kind in KINDS
    )
    merged = assign_area_by_kind(journal.unionByName(conference), venue_areas)
    return write_papers(output, merged).select(
        *PAPER_KEY, *PAPER_FIELDS, "area", "status"
    )


def merge_changes(
    existing: DataFrame, changes: DataFrame, output: Catalog
) -> DataFrame:
    """Merge a change feed of upserts and deletes into combined papers, and write both tables."""
    output.write(QUARANTINE_TABLE, keyed.get_invalid_changes(changes))
    latest_changes = materialize(keyed.latest_changes(keyed.clean_changes(changes)))
    return write_papers(output, keyed.apply_changes(existing, latest_changes))


def relabel(catalog: Catalog, venue_areas: DataFrame) -> DataFrame:
    """Overwrite the stored labels from a new venue mapping; return papers whose area changed."""
    relabelled = assign_area(
        read_with_stored_labels(catalog).withColumnRenamed("area", "old_area"),
        venue_areas,
    )
    catalog.write("inproceedings", relabelled.drop("old_area"))
    return relabelled.filter(null_safe_not_equal(col("old_area"), col("area"))).select(
        "pub_key", "booktitle", "old_area", col("area").alias("new_area")
    )


def refresh_collaborator_counts(
    existing: DataFrame,
    changes: DataFrame,
    output: Catalog,
    max_incremental_fraction: float = 0.01,
) -> DataFrame:
    """Update the stored collaborator counts from a change feed, and return those that changed.

    If ``output`` has no counts yet, those of the combined papers in ``existing`` are written
    first, and the new ones are computed in the same pass. Otherwise, if the feed touches at most
    ``max_incremental_fraction`` of the papers, only the affected authors and decades are
    recomputed. Above that, those authors are on so many other papers that a full recompute is
    cheaper. The feed must contain every change missing from ``existing``, including those from
    earlier refreshes.
    """
    existing = existing.select(*PAPER_KEY, "authors", "year")
    latest_changes, n_changed = materialize_and_count(
        keyed.latest_changes(keyed.clean_changes(changes).drop("title", "venue"))
    )
    if not output.has_written(COLLABORATOR_COUNTS_TABLE):
        return _initialize_collaborator_counts(existing, latest_changes, output)

    counts = output.read(COLLABORATOR_COUNTS_TABLE)
    merged = filter_has_year(
        normalize_papers(keyed.apply_changes(existing, latest_changes))
    )
    if n_changed > max_incremental_fraction * existing.count():
        old_counts = counts
        new_counts = collaborators_per_author_decade(merged)
    else:
        old_versions = existing.join(latest_changes, PAPER_KEY, "left_semi")
        all_versions = old_versions.union(latest_changes.select(existing.columns))
        affected_keys = materialize(
            authorship(
                filter_has_year(normalize_papers(all_versions)), "decade"
            ).distinct()
        )
        old_counts = counts.join(affected_keys, _COUNT_KEY, "left_semi")
        new_counts = _recompute_collaborator_counts(merged, affected_keys)

    changed_counts = materialize(
        old_counts.withColumnRenamed("n_collaborators", "n_before")
        .join(
            new_counts.withColumnRenamed("n_collaborators", "n_after"),
            _COUNT_KEY,
            "full",
        )
        .fillna(0, ["n_before", "n_after"])
        .filter(col("n_before") != col("n_after"))
    )
    upserts = changed_counts.filter(col("n_after") > 0).select(*_COUNT_KEY, "n_after")
    output.write(
        COLLABORATOR_COUNTS_TABLE,
        counts.join(changed_counts, _COUNT_KEY, "left_anti").union(upserts),
    )
    return changed_counts


def _initialize_collaborator_counts(
    existing: DataFrame, latest_changes: DataFrame, output: Catalog
) -> DataFrame:
    """Write the counts before and after the changes, generating each paper's author pairs once."""
    papers = normalize_papers(
        keyed.apply_changes(existing, latest_changes, keep_old=True)
    )
    counts = materialize(collaborators_per_author_decade(papers, ["before", "after"]))

    def select_counts(count_col: str) -> DataFrame:
        count = col(count_col)
        return counts.filter(count > 0).select(
            *_COUNT_KEY, count.alias("n_collaborators")
        )

    output.write_once(COLLABORATOR_COUNTS_TABLE, lambda: select_counts("n_before"))
    output.write(COLLABORATOR_COUNTS_TABLE, select_counts("n_after"))
    return counts.filter(col("n_before") != col("n_after"))


def _recompute_collaborator_counts(
    papers: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Recompute the counts for the affected (author, decade) keys, using only their papers."""
    affected_authorship = authorship(papers, *PAPER_KEY, "decade").join(
        affected_keys, _COUNT_KEY, "left_semi"
    )
    affected_papers = papers.join(
        affected_authorship.select(*PAPER_KEY).distinct(), PAPER_KEY, "left_semi"
    )
    counts = collaborators_per_author_decade(
        materialize(affected_papers.drop(*PAPER_KEY))
    )
    return counts.join(affected_keys, _COUNT_KEY, "left_semi")
