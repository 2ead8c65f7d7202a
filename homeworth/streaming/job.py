"""Base class for streaming jobs, with one directory for checkpoints and output, and two trigger modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from homeworth.session import apply_defaults


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that resumes from its checkpoints when restarted with the same ``folder``."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint directory name."""
        return {"progress": self._writer(stream)}

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Trigger a micro-batch every ``interval`` (e.g. '1 minute'). If unset, process available input and stop."""
        apply_defaults(self.spark)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.folder}/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self._writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()
