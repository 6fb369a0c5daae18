"""Mix data sources according to target weights that vary over the course of training.

A source's *schedule* lists its weight at two or more evenly spaced times from the start (0) to the
end (1) of training, with linear interpolation in between. The integral of the schedule is the
source's overall weight, which determines its target size. The integral up to a given time, scaled
to that target, is the cumulative demand for its words. Each source's documents are repeated once
per epoch in a seeded random order, and each copy is positioned at the time when cumulative demand
reaches its midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    floor,
    greatest,
    isnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from colophon.functions.chance import hash_uniform
from colophon.llm.documents import bind_once, temp_column_name, text_or_empty, words
from colophon.operators.joins import skew_safe_join
from colophon.operators.sequences import scan_groups
from colophon.session import task_count
from colophon.sources.scratch import materialize

# Decaying, constant and late ramp-up schedules, with overall weights 5, 2 and 1.
SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.25, 0.75, 2.25))

BUCKETS_PER_TASK = 4


def word_count() -> Column:
    return F.size(words(text_or_empty())).cast("long")


def assign_round_robin_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    with_sort_key = sources.withColumn(
        "order", struct(isnull("source").alias("last"), "source")
    )
    partitioned = materialize(
        with_sort_key.repartitionByRange("order").withColumn(
            "range", spark_partition_id()
        )
    )
    schedule_array = array(
        *[lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    return scan_groups(partitioned, [], "order", col("range"), row_no="rank").select(
        "source", schedule_array[col("rank") % len(schedules)].alias("schedule")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its ``source_size`` and ``target``, and its copies' ``positions``.

    ``size`` defaults to the word count. The budget is ``budget_share`` of the total size and is
    allocated to sources by weight. Each source is capped at ``max_epochs`` times its own size, and
    any excess is redistributed. Documents are never split, so a source misses its target by at most
    half a document.

    A null source is treated like any other, and a source without a schedule gets no budget. Rows of
    size 0, such as those with null or empty text, are never sampled. Rows with duplicate or null
    ids all count; ties are broken by size, then by text hash. Existing columns with the output
    names are overwritten and all others are preserved. Empty input returns no rows.
    """
    random_key = hash_uniform(lit(seed), "doc_id")
    text_hash = xxhash64("text") if "text" in docs.columns else lit(0)
    # Buckets are contiguous ranges of the sort order, so their count only affects task size.
    bucketed = docs.select(
        struct("*").alias("row"),
        struct("source").alias("key"),
        coalesce(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        floor(random_key * BUCKETS_PER_TASK * task_count(docs.sparkSession)).alias(
            "bucket"
        ),
        random_key.alias("draw"),
        text_hash.alias("tie"),
    )
    bucket_sizes = materialize(
        bucketed.groupBy("key", "bucket").agg(F.sum("size").alias("bucket_size"))
    )
    source_targets = _allocate_source_targets(
        bucket_sizes, schedules, budget_share, max_epochs
    )
    bucket_offsets = bucket_sizes.withColumn(
        "carried", _exclusive_running_sum("bucket_size", ["key"], ["bucket"])
    )
    offset_in_bucket = _exclusive_running_sum(
        "size", ["key", "bucket"], ["draw", "size", "tie"]
    )

    temp_col = temp_column_name()
    output_cols = ["size", "source_size", "target", "positions"]
    return (
        bucketed.join(
            materialize(bucket_offsets.join(source_targets, "key")), ["key", "bucket"]
        )
        .withColumn("middle", col("carried") + offset_in_bucket + col("size") / 2)
        .withColumn("positions", _copy_positions())
        .select("row.*", struct(*output_cols).alias(temp_col))
        .withColumns({name: col(temp_col)[name] for name in output_cols})
        .drop(temp_col)
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per copy, with its ``epoch``, globally sorted by ``position``."""
    epoch_col = temp_column_name()
    position_col = temp_column_name()
    return (
        plan.select("*", posexplode_outer("positions").alias(epoch_col, position_col))
        .withColumns({"epoch": col(epoch_col), "position": col(position_col)})
        .drop(epoch_col, position_col)
        .filter("epoch IS NOT NULL")
        .orderBy("position", "doc_id", "epoch")
    )


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_rows), lit(0))


def _cumulative_integrals(schedule: Column) -> Column:
    """Integrate a schedule up to each of its points, using the trapezoidal rule with unit spacing."""

    def integrate_to(weight: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(schedule, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return total - (schedule[0] + weight) / 2

    return transform(schedule, integrate_to)


def _allocate_source_targets(
    bucket_sizes: DataFrame,
    schedules: DataFrame,
    budget_share: float,
    max_epochs: float,
) -> DataFrame:
    """Allocate the budget by water-filling.

    Raises the size per unit of weight until the uncapped sources absorb the remaining budget.
    """
    source_sizes = bucket_sizes.groupBy("key").agg(
        F.sum("bucket_size").alias("source_size")
    )
    source_schedules = schedules.groupBy(struct("source").alias("key")).agg(
        F.max(col("schedule").cast("array<double>")).alias("schedule")
    )
    weight = try_divide(try_element_at("integrals", lit(-1)), F.size("schedule") - 1)
    sources = materialize(
        skew_safe_join(source_sizes, source_schedules, "key", "left")
        .withColumn("integrals", _cumulative_integrals(col("schedule")))
        .withColumn("weight", coalesce(weight, lit(0.0)))
    )
    cap = col("source_size") * float(max_epochs)
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * rate > cap
        n_capped, budget, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget_share,
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(col("weight") * rate, cap))
        rate = max(rate, (budget - capped_total) / uncapped_weight)
        prev_n_capped = n_capped


def _copy_positions() -> Column:
    midpoint = col("middle")
    source_size = col("source_size")
    target = col("target")
    epochs = sequence(lit(0).cast("long"), ceil((target - midpoint) / source_size) - 1)
    positions = transform(
        epochs, lambda epoch: _time_at_share((midpoint + epoch * source_size) / target)
    )
    return when((col("size") > 0) & (midpoint < target), positions).otherwise(array())


def _time_at_share(share: Column) -> Column:
    """Return the time at which cumulative demand reaches ``share`` of the target.

    Within each segment of the schedule, cumulative demand is quadratic in time.
    """
    schedule = col("schedule")
    integrals = col("integrals")
    demand = share * element_at(integrals, -1)

    def solve_quadratic(segment: Column) -> Column:
        remaining = demand - integrals[segment]
        weight = schedule[segment]
        slope = schedule[segment + 1] - weight
        sqrt_discriminant = sqrt(
            greatest(weight * weight + 2 * slope * remaining, lit(0.0))
        )
        return (segment + 2 * remaining / (weight + sqrt_discriminant)) / (
            F.size(schedule) - 1
        )

    return bind_once(
        F.size(F.filter(integrals, lambda integral: integral < demand)) - 1,
        solve_quadratic,
    )
