"""Spark execution metrics and synthetic bibliographies for performance tests."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from tests.compare import settings


@dataclass
class ExecutionMetrics:
    read_rows: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_tasks: int = 0
    most_stage_memory: int = 0


@contextmanager
def costs_of(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect execution metrics for a ``with`` block, with automatic broadcast joins disabled."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = ExecutionMetrics()
    sc.addJobTag(tag)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            yield metrics
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first; they don't affect the metrics.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics.read_rows += stage.inputRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.most_tasks = max(metrics.most_tasks, stage.numCompleteTasks())
            metrics.most_stage_memory = max(
                metrics.most_stage_memory, stage.peakExecutionMemory()
            )


def random_author_lists(
    n_authors: int, n_papers: int, authors_per_paper: int, name_length: int = 12
) -> list[list[str]]:
    """Generate author lists of random names that compress poorly."""
    rng = random.Random(0)
    names = [rng.randbytes(name_length // 2).hex() for _ in range(n_authors)]
    return [rng.sample(names, authors_per_paper) for _ in range(n_papers)]
