"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative jobs reuse the same generated code after running many other plans.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# This many narrow rows can be sorted or grouped in a few hundred megabytes of memory.
ROWS_PER_TASK = 2_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings do not affect results, so any session works."""
    builder = SparkSession.builder.appName("colophon").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def task_count(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return the parallelism for work whose size Spark cannot estimate from its input bytes.

    Given ``n_rows``, the expanded row count, the number of tasks scales to keep task size bounded.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    min_tasks = ceil((n_rows or 0) / ROWS_PER_TASK)
    return max(
        spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0), min_tasks
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for selecting literals without starting a Python worker."""
    return spark.range(1, numPartitions=1)
