"""A directory-based catalog of Parquet tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.schema import TABLE_SCHEMAS
from colophon.sources.folders import Folder
from colophon.sources.scratch import new_scratch_path

# Limits micro-batch size, which also bounds the rows per key that reach a stateful operator.
BYTES_PER_BATCH = 8 << 30

# By default, Spark skips files with a timestamp more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


class Catalog:
    """The tables in one directory, read with their declared schemas.

    External input tables are stored at ``<name>.parquet``, as a single file or a directory. Tables
    written by jobs are stored at ``<name>/version=<n>``; the highest committed version is current.
    Nothing is ever overwritten, so a job can replace a table that it reads, a failed write leaves
    the table unchanged, and a DataFrame stays pinned to the version that it was opened on.
    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None) -> "Catalog":
        """Return the catalog at ``path``, or a new one in the shared scratch directory."""
        return cls(spark, path or new_scratch_path(spark, "output"))

    def has(self, name: str) -> bool:
        return self._location(name).exists()

    def has_written(self, name: str) -> bool:
        """Return whether a job has committed a version of the table."""
        return bool((self.folder / name).numbers("version", committed=True))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version of a table."""
        return self.spark.read.load(
            self._location(name).path,
            format="parquet",
            schema=schema or TABLE_SCHEMAS.get(name),
        )

    def read_whole(self, name: str) -> DataFrame:
        """Read the current version of a table, inferring the schema from its files."""
        return self.spark.read.parquet(self._location(name).path)

    def read_stream(
        self, name: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Read an external input table as a file stream."""
        # The braces make the path a glob, so it can match either a single file or a directory.
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .parquet(f"{self.folder.path}/{{{name}.parquet}}")
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's next version and read it back."""
        (self.folder / name).publish(df.write.parquet)
        return self.read(name, df.schema)

    def write_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table, or read it if an earlier run already committed it."""
        return (
            self.read(name) if self.has_written(name) else self.write(name, build_fn())
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append to the current version of a written table without rewriting existing files."""
        self._location(name).add_files(df)

    def _location(self, name: str) -> Folder:
        versions = (self.folder / name).numbers("version", committed=True)
        return self.folder / (
            f"{name}/version={versions[-1]}" if versions else f"{name}.parquet"
        )
