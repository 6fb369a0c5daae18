"""Updates, upserts and deletes by key, expressed as joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from colophon.functions.fields import dedupe_authors, empty_to_null
from colophon.schema import KINDS, PAPER_KEY

CHANGE_ORDER = ["changed_at", "change_id"]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key.

    With partial aggregation, each task shuffles only one row per key, regardless of skew.
    """
    return _one_per_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key."""
    return _one_per_key(df, keys, order_by, min_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_columns), struct(*order_by)).alias("chosen")
    return (
        df.groupBy(*keys)
        .agg(selected_row)
        .select(*keys, "chosen.*")
        .select(*df.columns)
    )


def update_by_key(
    target: DataFrame, updates: DataFrame, key: str, column: str
) -> DataFrame:
    """Update one column on matching rows, including to null, and flag those rows as ``updated``.

    ``updates`` must have one row per key, as returned by ``latest_per_key``. Unmatched updates are
    ignored, and the column is added if ``target`` does not have it.
    """
    new_values = updates.select(
        key, col(column).alias("new_value"), lit(True).alias("updated")
    )
    old_value = col(column) if column in target.columns else lit(None)
    other_columns = [name for name in target.columns if name not in (column, "updated")]
    return (
        target.drop("updated")
        .join(new_values, key, "left")
        .select(
            *other_columns,
            when(col("updated"), col("new_value")).otherwise(old_value).alias(column),
            col("updated").isNotNull().alias("updated"),
        )
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace or insert whole rows by key, recording each row's outcome in ``status``."""
    fields = struct(*[name for name in source.columns if name not in keys])
    old, new = col("old"), col("new")
    status = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "absent")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        target.select(*keys, fields.alias("old"))
        .join(source.select(*keys, fields.alias("new")), list(keys), "full")
        .select(*keys, coalesce(new, old).alias("final"), status.alias("status"))
        .select(*keys, "final.*", "status")
    )


def _change_rejection_reason() -> Column:
    return when(~col("kind").isin(*KINDS), "other_kind").when(
        col("pub_key").isNull(), "missing_key"
    )


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return changes that do not identify a journal or conference paper, with the ``reason``."""
    return changes.withColumn("reason", _change_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def clean_changes(changes: DataFrame) -> DataFrame:
    """Return valid changes with a ``deleted`` flag, normalized by the same rules as a load."""
    cleaned_columns = {
        name: empty_to_null(col(name)) for name in ("title", "venue", "year")
    }
    cleaned_columns["authors"] = dedupe_authors(col("authors"))
    cleaned_columns["deleted"] = col("change_type") == "delete"
    return (
        changes.filter(_change_rejection_reason().isNull())
        .withColumns(cleaned_columns)
        .drop("change_type")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest of the cleaned changes for each paper, including deletes."""
    return latest_per_key(changes, PAPER_KEY, CHANGE_ORDER)


def apply_changes(
    papers: DataFrame, deduped_changes: DataFrame, keep_old: bool = False
) -> DataFrame:
    """Apply each paper's latest change to the combined papers table as an upsert or delete.

    With ``keep_old``, replaced and deleted rows are retained, and two flags indicate whether each
    row exists ``before`` and ``after`` the changes.
    """
    keys = deduped_changes.select(*PAPER_KEY)
    upserts = deduped_changes.filter(~col("deleted")).select(*papers.columns)
    if not keep_old:
        return papers.join(keys, PAPER_KEY, "left_anti").unionByName(upserts)

    # Use a shuffle hash join built on the changed keys, which are unique, to avoid sorting papers.
    changed_keys = keys.withColumn("changed", lit(True)).hint("shuffle_hash")
    existing_papers = (
        papers.join(changed_keys, PAPER_KEY, "left")
        .withColumns({"before": lit(True), "after": col("changed").isNull()})
        .drop("changed")
    )
    return existing_papers.unionByName(
        upserts.withColumns({"before": lit(False), "after": lit(True)})
    )
