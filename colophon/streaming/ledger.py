"""Incremental state tables whose update cost scales with the data each micro-batch affects."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from colophon.session import task_count
from colophon.sources.catalog import Catalog
from colophon.sources.folders import COMMIT_MARKER, parse_partition_number

# Batch ID reserved for a table's initial state, written before the stream starts.
INITIAL_BATCH_ID = -1

BUCKETS_SETTING = "spark.colophon.streamBuckets"


def hash_bucket(catalog: Catalog, *key_cols: str) -> Column:
    """Return a key's hash bucket. An output directory's bucket count is fixed on the first run."""
    if not catalog.folder.numbers("buckets"):
        n_buckets = catalog.spark.conf.get(BUCKETS_SETTING, None) or task_count(
            catalog.spark
        )
        (catalog.folder / f"buckets={n_buckets}").create()
    return pmod(xxhash64(*key_cols), catalog.folder.numbers("buckets")[0])


class StateTable:
    """A merge-on-read Parquet table partitioned by micro-batch and ``bucket``.

    ``merge_fn`` reduces rows to one per key, and must return the same result whether or not some
    rows were already merged. All rows of a key belong to one bucket. Writes are idempotent, so
    replaying a micro-batch after a failure adds no duplicates. Once a bucket has gained
    ``compact_every`` partitions, the next micro-batch compacts it into a full snapshot, and readers
    skip the older partitions.
    """

    def __init__(
        self,
        catalog: Catalog,
        name: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        bucket: Column | None = None,
        compact_every: int = 64,
    ):
        self.spark = catalog.spark
        self.folder = catalog.folder / name
        self.schema = schema
        self.merge = merge_fn
        self.bucket = lit(0) if bucket is None else bucket
        self.compact_every = compact_every
        self._listings: dict[str, list[list[str]]] = {}

    def has(self, batch_id: int) -> bool:
        return bool(
            (self.folder / f"batch={batch_id}").numbers("version", committed=True)
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a micro-batch unless it is already committed."""
        if self.merge is None:
            self._publish(batch_id, df)
            return
        to_compact = [
            bucket
            for bucket, paths in self._parts().items()
            if len(paths) > self.compact_every
        ]
        df = self.entries(buckets=to_compact).unionByName(df) if to_compact else df
        self._publish(batch_id, self.merge(df), whole=to_compact)

    def open_with(self, df: DataFrame) -> None:
        """Write the initial state, on the first run only. ``df`` must have one row per key."""
        self._publish(INITIAL_BATCH_ID, df)

    def entries(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read unmerged rows, optionally limited to batch IDs below ``before`` and to ``buckets``."""
        partitions = self._parts(before)
        selected = partitions if buckets is None else buckets
        paths = [
            path for bucket in selected for path in partitions.get(bucket, {}).values()
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def find(
        self, df: DataFrame, key_cols: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return entries that match ``df`` on ``key_cols``, reading only the relevant buckets."""
        bucket_rows = (
            df.select(self.bucket).distinct().collect() if self._parts(before) else []
        )
        return self.entries(before, [row[0] for row in bucket_rows]).join(
            df, list(key_cols), "left_semi"
        )

    def touched_by(self, batch_id: int) -> list[int]:
        """Return the buckets written by ``batch_id``, which must be the latest micro-batch."""
        return [
            bucket
            for bucket, batch_paths in self._parts().items()
            if batch_id in batch_paths
        ]

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        is_merged = all(len(paths) == 1 for paths in self._parts().values())
        return (
            self.entries()
            if is_merged or not self.merge
            else self.merge(self.entries())
        )

    def _publish(self, batch_id: int, df: DataFrame, whole: Sequence[int] = ()) -> None:
        if not self.has(batch_id):
            bucketed = df.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
            bucketed = bucketed.withColumn(
                "whole", col("bucket").isin(*whole).cast("int")
            )
            writer = bucketed.write.partitionBy("whole", "bucket")
            (self.folder / f"batch={batch_id}").publish(writer.parquet)

    def _parts(self, before: int | None = None) -> dict[int, dict[int, str]]:
        """Return the active partition paths as ``{bucket: {batch_id: path}}``."""
        commits = self.folder.matching(f"batch=*/version=*/{COMMIT_MARKER}")
        partitions = defaultdict(dict)
        for batch_dir, version_dir, _ in sorted(
            commits, key=lambda segments: parse_partition_number(segments[0])
        ):
            if before is not None and parse_partition_number(batch_dir) >= before:
                break
            commit_dir = f"{batch_dir}/{version_dir}"
            if commit_dir not in self._listings:
                self._listings[commit_dir] = (self.folder / commit_dir).matching(
                    "whole=*/bucket=*"
                )
            for snapshot_flag, bucket_dir in self._listings[commit_dir]:
                batch_paths = partitions[parse_partition_number(bucket_dir)]
                if parse_partition_number(snapshot_flag):
                    batch_paths.clear()
                batch_paths[parse_partition_number(batch_dir)] = (
                    f"{self.folder.path}/{commit_dir}/{snapshot_flag}/{bucket_dir}"
                )
        return partitions
