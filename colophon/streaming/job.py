"""Base class for streaming jobs, which keep their tables and checkpoint in one output directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from colophon.sources.catalog import Catalog


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same output."""

    def __init__(self, output: Catalog):
        self.output = output

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured, without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.output.folder / "checkpoint"
        return (
            self.writer().trigger(**trigger).start(checkpointLocation=checkpoint.path)
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()
