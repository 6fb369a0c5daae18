"""Directory operations on Hadoop-compatible file systems."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Most Spark output committers write this file themselves as the final step of a commit.
COMMIT_MARKER = "_SUCCESS"


def parse_partition_number(name: str) -> int:
    """Parse the number from a directory name of the form ``key=<number>``."""
    return int(name.partition("=")[2])


class Folder:
    """A path on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def matching(self, pattern: str) -> list[list[str]]:
        """Return the relative paths that match a glob, each as a list of path segments."""
        statuses = self.file_system.globStatus((self / pattern).hadoop_path) or []
        depth = pattern.count("/") + 1
        return [status.getPath().toString().split("/")[-depth:] for status in statuses]

    def numbers(self, key: str, committed: bool = False) -> list[int]:
        """Return the numbers of the ``key=<number>`` subdirectories in ascending order."""
        matches = self.matching(f"{key}=*/{COMMIT_MARKER}" if committed else f"{key}=*")
        return sorted(parse_partition_number(segments[0]) for segments in matches)

    def stamp(self) -> str:
        """Return a file fingerprint made of its path, size and modification time."""
        status = self.file_system.getFileStatus(self.hadoop_path)
        return f"{self.path} {status.getLen()} {status.getModificationTime()}"

    def publish(self, write_fn: Callable[[str], None]) -> "Folder":
        """Call ``write_fn`` on the next unused ``version=<n>`` path, then add the commit marker.

        This avoids a directory rename, which is a copy on object stores. Output from a failed
        write has no marker, so readers ignore it.
        """
        version_dir = self / f"version={max(self.numbers('version'), default=0) + 1}"
        write_fn(version_dir.path)
        self.file_system.createNewFile((version_dir / COMMIT_MARKER).hadoop_path)
        return version_dir

    def add_files(self, df: DataFrame) -> None:
        """Append ``df`` to this directory as Parquet files, adding each file atomically.

        Spark's append mode would also commit leftover files from an interrupted append.
        """
        with self._pending(df) as staging_dir:
            for status in self.file_system.globStatus(
                (staging_dir / "*.parquet").hadoop_path
            ):
                self._rename(status.getPath(), self / status.getPath().getName())

    @contextmanager
    def _pending(self, df: DataFrame) -> Iterator["Folder"]:
        """Write ``df`` to a staging subdirectory that readers ignore, and delete it on exit."""
        staging_dir = self / f"_pending-{uuid4().hex}"
        try:
            df.write.parquet(staging_dir.path)
            yield staging_dir
        finally:
            self.file_system.delete(staging_dir.hadoop_path, True)

    def _rename(self, source: JavaObject, target: "Folder") -> None:
        if not self.file_system.rename(source, target.hadoop_path):
            raise OSError(f"could not rename {source} to {target.path}")
