"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate
size statistics, so it is broadcast only when it is actually small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Thread
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from colophon.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Timeout for observed metrics to arrive after a write completes.
METRICS_WAIT_SECONDS = 10

_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[Folder]] = ContextVar("scratch_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="colophon-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/colophon-{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch files and read them back. Files are deleted on application exit.

    Filters on the ``partition_by`` column benefit from partition pruning. That column moves to the
    end of the schema, and the write sorts by it unless the rows are already in that order.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    rows.write.parquet(folder.path, partitionBy=partition_by)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized] = folder
    _scoped_folders.get([]).append(folder)
    return materialized


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass.

    Spark delivers observed metrics through an event queue that drops events under load. To avoid
    hanging the job, they are recomputed from the materialized table after a timeout.
    """
    observation, observed_metrics = Observation(), {}
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(rows.observe(observation, *aggregates))
    metrics_thread = Thread(
        target=lambda: observed_metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(METRICS_WAIT_SECONDS)
    return (
        materialized,
        observed_metrics or materialized.agg(*aggregates).first().asDict(),
    )


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]


def union_materialized(tables: list[DataFrame]) -> DataFrame:
    """Union any number of materialized tables with the same schema in a single scan."""
    first = tables[0]
    paths = [_materialized_folders[table].path for table in tables]
    return first.sparkSession.read.schema(first.schema).parquet(*paths)


def delete_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. The tables must not be read again."""
    for table in tables:
        _delete_folder(_materialized_folders.pop(table))


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block."""
    materialized = materialize(rows)
    try:
        yield materialized
    finally:
        delete_materialized(materialized)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch tables created in a ``with`` block on exit. Use in long-lived sessions.

    Results are backed by scratch tables, so write or collect them inside the block.
    """
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            _delete_folder(folder)


def _delete_folder(folder: Folder) -> None:
    folder.file_system.cancelDeleteOnExit(folder.hadoop_path)
    folder.file_system.delete(folder.hadoop_path, True)
