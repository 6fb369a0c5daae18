"""The history of each conference paper's area, as a type 2 slowly changing dimension."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct, unix_seconds, when

from colophon.functions.fields import null_safe_not_equal
from colophon.operators.labels import require_labels
from colophon.operators.sequences import scan_groups
from colophon.sources.scratch import materialize


def build_label_history(
    labelled_papers: DataFrame, area_updates: DataFrame
) -> DataFrame:
    """Return one row per paper and area version, valid from ``valid_from`` until ``valid_to``.

    Version 0 is the assigned label and has a null ``valid_from``; the current version has a null
    ``valid_to``. An update creates a version only if it changes the area. Each paper's updates are
    bucketed by minute, so even a hot key is spread over many tasks.
    """
    initial_labels = require_labels(labelled_papers).select("pub_key", "area")
    minute_bucket = floor(unix_seconds("valid_from") / 60)
    updates = (
        area_updates.groupBy("pub_key", col("updated_at").alias("valid_from"))
        .agg(max_by("area", "update_id").alias("area"))
        .join(initial_labels.withColumnRenamed("area", "assigned"), "pub_key")
    )
    # The struct distinguishes a previous update that set the label to null from no previous update.
    updates_with_previous = scan_groups(
        materialize(updates),
        ["pub_key"],
        "valid_from",
        minute_bucket,
        previous={"last": struct("area")},
    )
    previous_area = when(col("last").isNull(), col("assigned")).otherwise(
        col("last.area")
    )
    changes = updates_with_previous.filter(
        null_safe_not_equal(col("area"), previous_area)
    ).drop("assigned", "last")
    changes = materialize(changes)

    later_versions = scan_groups(
        changes,
        ["pub_key"],
        "valid_from",
        minute_bucket,
        following={"valid_to": col("valid_from")},
        row_no="version_no",
    ).withColumn("version_no", (col("version_no") + 1).cast("int"))
    first_change = changes.groupBy("pub_key").agg(F.min("valid_from").alias("valid_to"))
    return (
        initial_labels.join(first_change, "pub_key", "left")
        .withColumn("version_no", lit(0))
        .unionByName(later_versions, allowMissingColumns=True)
        .select("pub_key", "version_no", "area", "valid_from", "valid_to")
    )


def labels_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each paper's area as of ``timestamp``."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    not_expired = col("valid_to").isNull() | (col("valid_to") > timestamp)
    return history.filter(has_started & not_expired).select("pub_key", "area")
