"""Base class for streaming jobs: checkpointing, triggers and startup validation."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanstream.errors import MissingProgressError
from loanstream.runtime.folders import Folder
from loanstream.runtime.scratch import scratch_scope
from loanstream.runtime.settings import listing_settings, session_settings
from loanstream.schema import BATCH_SECONDS
from loanstream.streaming.tables import MergedTable

PUBLISH_INTERVAL_SECONDS = 600
# For unbounded state: RocksDB keeps it on disk, and each trigger checkpoints only its changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A trigger's rows are cached for only a few seconds, so compression is not worth the overhead.
_TRIGGER_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


class Source(Protocol):
    """A streaming source, such as a topic or a landing directory."""

    def stream(self, spark: SparkSession, progress: Folder) -> DataFrame: ...


class StreamJob(ABC):
    """A streaming job that writes each trigger's results to tables under ``output``.

    Spark replays an unfinished trigger with the same rows and ID. `process` writes only to paths
    derived from that ID, so a replay overwrites the first attempt, giving exactly-once semantics.
    Only the first trigger after startup can be a replay, which ``may_repeat`` tracks.
    Concurrent jobs must not share an output directory.
    """

    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = Folder(spark, output)
        self.progress = self.output / "progress"
        self.may_repeat = True

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Unused columns are pruned from the source read."""

    @abstractmethod
    def process(self, df: DataFrame, trigger_id: int) -> None:
        """Write the prepared rows for one trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its tables, as of the last completed trigger."""

    def has_output(self) -> bool:
        """Return whether any trigger has already written output."""
        return self.output.has("*/trigger_id=*") or self.output.has(
            "*/_parts/trigger_id=*"
        )

    def publish(self) -> None:
        """Compact the job's merged tables and publish snapshots for plain Parquet readers."""
        for table in vars(self).values():
            if isinstance(table, MergedTable):
                table.consolidate()
                table.publish()

    def subscribe(self, source: Source) -> DataFrame:
        """Open the source. When starting from the latest offset, the first call pins it."""
        if not self.progress.has("checkpoint/offsets/[0-9]*") and self.has_output():
            raise MissingProgressError(
                f"{self.progress} holds no saved progress, so triggers would be numbered from 0 "
                "and overwrite what an earlier run stored; restore it or use new folders"
            )
        return source.stream(self.spark, self.progress)

    def start(
        self, source: Source, interval_seconds: float = BATCH_SECONDS
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(
            source, processingTime=f"{round(interval_seconds * 1000)} milliseconds"
        )

    def run(
        self,
        source: Source,
        interval_seconds: float = BATCH_SECONDS,
        publish_interval_seconds: float = PUBLISH_INTERVAL_SECONDS,
    ) -> None:
        """Start the query and block until it terminates, calling `publish` periodically."""
        query = self.start(source, interval_seconds)
        while not query.awaitTermination(publish_interval_seconds):
            self.publish()
        self.publish()

    def drain(self, source: Source) -> DataFrame:
        """Process all available data, stop, `publish`, and return the `result`."""
        with session_settings(self.spark, listing_settings(self.spark)):
            query = self._start(source, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        self.publish()
        return self.result()

    def _run_trigger(self, df: DataFrame, trigger_id: int) -> None:
        with scratch_scope():
            self.process(df, trigger_id)
        self.may_repeat = False

    def _start(self, source: Source, **trigger_options) -> StreamingQuery:
        self.may_repeat = True
        writer = (
            self.prepare(self.subscribe(source))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.progress}/checkpoint")
            .trigger(**trigger_options)
            .foreachBatch(self._run_trigger)
        )
        with session_settings(self.spark, {**_TRIGGER_SETTINGS, **self.settings}):
            return writer.start()
