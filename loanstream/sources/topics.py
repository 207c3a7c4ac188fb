"""The loan topic: a Kafka topic, or a directory of Parquet messages that emulates one.

Both produce the columns of `MESSAGE_SCHEMA`, so every job runs on either.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    current_timestamp,
    expr,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    substring,
    timestamp_add,
    when,
)

from loanstream.operators.decoding import decode_utf8
from loanstream.operators.offsets import (
    POSITION_SCHEMA,
    get_end_offsets,
    filter_from_offsets,
)
from loanstream.runtime.folders import Folder, file_stream_reader
from loanstream.runtime.local_rows import empty_table
from loanstream.runtime.scratch import broadcast_if_small
from loanstream.schema import BATCH_SECONDS, MESSAGE_SCHEMA

START_POSITIONS = ("earliest", "latest")
MAX_BYTES_PER_TRIGGER = 256 << 30
MAX_MESSAGES_PER_TRIGGER = 500_000_000
LINES_PER_BLOCK = 1000

_CREATE_TIME, _LOG_APPEND_TIME = 0, 1
_ROW_ID_BITS = 33
_EARLIEST_OFFSET = -2
_LINE_HEADER = "line_no"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``start_at`` applies to a job's first start only; after that it resumes from its checkpoint.
    When the partition count ``partitions`` is set, reads can start at specific offsets, and a
    published file is distributed round-robin across all partitions in blocks of ``block_lines``.
    """

    brokers: str
    topic: str
    start_at: str = "latest"
    max_messages_per_trigger: int | None = MAX_MESSAGES_PER_TRIGGER
    min_partitions: int | None = None
    group_prefix: str = "loan-ingest"
    partitions: int | None = None
    block_lines: int = LINES_PER_BLOCK

    def stream_options(self) -> dict[str, str]:
        """Return the Kafka source options for a streaming read."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": self.start_at,
            "groupIdPrefix": self.group_prefix,
            "maxOffsetsPerTrigger": self.max_messages_per_trigger,
            "minPartitions": self.min_partitions,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def stream(self, spark: SparkSession, progress_dir: Folder) -> DataFrame:
        """Subscribe to the topic."""
        records = (
            spark.readStream.format("kafka").options(**self.stream_options()).load()
        )
        # Spark checkpoints each trigger's timestamp, so a replayed trigger yields the same batches.
        return from_kafka(records, default_arrival=current_timestamp())

    def read_options(
        self, offsets: Mapping[int, int] | None = None, since: datetime | None = None
    ) -> dict[str, str]:
        """Return the Kafka source options for a batch `read`."""
        options = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.topic}
        if offsets and self.partitions:
            start_offsets = {
                p: offsets.get(p, _EARLIEST_OFFSET) for p in range(self.partitions)
            }
            options["startingOffsets"] = json.dumps({self.topic: start_offsets})
        elif since:
            options["startingTimestamp"] = str(int(since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return options

    def read(
        self,
        spark: SparkSession,
        offsets: Mapping[int, int] | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Read the retained messages. Those before ``offsets`` or ``since`` may be skipped."""
        records = (
            spark.read.format("kafka")
            .options(**self.read_options(offsets, since))
            .load()
        )
        return from_kafka(records, default_arrival=col("timestamp"))

    def partition_ids(self, messages: DataFrame) -> DataFrame:
        """Return each ``partition_id``, from the configured count or else from ``messages``."""
        if self.partitions:
            return messages.sparkSession.range(self.partitions).toDF("partition_id")
        return messages.select("partition_id").distinct()

    def write_options(self, has_line_numbers: bool) -> dict[str, str]:
        """Return the Kafka sink options for messages with or without line numbers."""
        options = {"kafka.bootstrap.servers": self.brokers, "topic": self.topic}
        if has_line_numbers and not self.partitions:
            # Let the producer spread batches itself; hashing the key would create a hot partition.
            options["kafka.partitioner.ignore.keys"] = "true"
        return options

    def publish(self, messages: DataFrame) -> None:
        """Send each ``msg_key`` and ``msg_value`` at least once, any ``line_no`` as a header."""
        writer = to_kafka(messages, self.partitions, self.block_lines).write.format(
            "kafka"
        )
        writer.options(**self.write_options(_LINE_HEADER in messages.columns)).save()


@dataclass(frozen=True)
class FolderTopic:
    """Messages stored as Parquet, in a single file or in a directory that may keep growing.

    A trigger reads whole files, oldest first, up to ``max_files_per_trigger`` if set and up to
    ``max_bytes_per_trigger`` otherwise. With neither limit, it reads all available files.

    Setting ``messages_per_batch`` simulates a slow producer: it starts a new file after that many
    messages and advances the timestamp by one batch interval. Odd partitions lag by one batch.
    """

    path: str
    start_at: str = "earliest"
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER
    messages_per_batch: int = 0

    def __post_init__(self) -> None:
        if self.start_at not in START_POSITIONS:
            raise ValueError(
                f"start_at must be one of {START_POSITIONS}, not {self.start_at!r}"
            )

    def stream(self, spark: SparkSession, progress_dir: Folder) -> DataFrame:
        """Stream the messages. Starting at ``latest`` saves the offsets in ``progress_dir``."""
        reader = file_stream_reader(spark).schema(MESSAGE_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        elif self.max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_trigger)
        messages = reader.parquet(self._stream_path(spark))
        if self.start_at == "earliest":
            return messages
        offsets_dir = progress_dir / "start_offsets"
        if not offsets_dir.is_complete():
            offsets_dir.replace(get_end_offsets(self.read(spark)))
        return filter_from_offsets(messages, offsets_dir.read(POSITION_SCHEMA))

    def read(
        self,
        spark: SparkSession,
        offsets: Mapping[int, int] | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Read all published messages. File pruning relies on the caller's filters."""
        return Folder(spark, self.path).required().read(MESSAGE_SCHEMA)

    def partition_ids(self, messages: DataFrame) -> DataFrame:
        """Return the ``partition_id`` of each non-empty partition, scanning only that column."""
        return self.read(messages.sparkSession).select("partition_id").distinct()

    def read_numbered(self, spark: SparkSession) -> DataFrame:
        """Like `read`, but include each message's producer-assigned ``line_no``, if any."""
        return (
            Folder(spark, self.path)
            .required()
            .read(f"{MESSAGE_SCHEMA}, {_LINE_HEADER} bigint")
        )

    def publish(self, messages: DataFrame) -> None:
        """Append each ``msg_key``, ``msg_value`` and optional ``line_no``.

        Each task writes to its own partition, starting at that partition's end offset. Concurrent
        producers are not supported.
        """
        payload_cols = [
            "msg_key",
            "msg_value",
            *{_LINE_HEADER}.intersection(messages.columns),
        ]
        partitioned = messages.select(
            spark_partition_id().cast("long").alias("partition_id"),
            pmod(monotonically_increasing_id(), lit(1 << _ROW_ID_BITS)).alias(
                "position"
            ),
            *payload_cols,
        )
        sent_at = current_timestamp()
        if self.messages_per_batch:
            batch = col("partition_id") % 2 + floor(
                col("position") / self.messages_per_batch
            )
            sent_at = timestamp_add("second", batch * BATCH_SECONDS, sent_at)
        folder = Folder(messages.sparkSession, self.path)
        end_offsets = empty_table(folder.spark, POSITION_SCHEMA)
        if folder.has_data():
            end_offsets = broadcast_if_small(get_end_offsets(self.read(folder.spark)))
        records = partitioned.join(end_offsets, "partition_id", "left").select(
            "partition_id",
            (coalesce("next_offset", lit(0)) + col("position")).alias("msg_offset"),
            *payload_cols,
            sent_at.alias("created_at"),
            sent_at.alias("arrived_at"),
        )
        folder.append(records, self.messages_per_batch)

    def _stream_path(self, spark: SparkSession) -> str:
        """Return the path, as a glob for a single file: file streams need a directory or glob."""
        if not Folder(spark, self.path).is_file():
            return self.path
        return f"{self.path[:-1]}[{self.path[-1]}]"


Topic = KafkaTopic | FolderTopic


def from_kafka(records: DataFrame, default_arrival: Column) -> DataFrame:
    """Map the Kafka source columns to the message schema.

    A record has either a producer timestamp (CreateTime) or a broker timestamp (LogAppendTime).
    Without the broker timestamp, ``arrived_at`` falls back to ``default_arrival``.
    """
    ts = col("timestamp")
    ts_type = col("timestampType")
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        decode_utf8(col("key")).alias("msg_key"),
        decode_utf8(col("value")).alias("msg_value"),
        when(ts_type == _CREATE_TIME, ts).alias("created_at"),
        when(ts_type == _LOG_APPEND_TIME, ts)
        .otherwise(default_arrival)
        .alias("arrived_at"),
    )


def to_kafka(
    messages: DataFrame,
    partitions: int | None = None,
    block_lines: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Map messages to the Kafka sink columns.

    If ``partitions`` is set, messages with a ``line_no`` get an explicit partition: each key's
    blocks of consecutive lines are assigned round-robin, starting from a hash of the key. This
    spreads a file of any size evenly while preserving its key, and a retried task sends each line
    to the same partition.
    """
    columns = [
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
    ]
    if _LINE_HEADER in messages.columns:
        line_no = col(_LINE_HEADER).cast("string").cast("binary")
        header = struct(lit(_LINE_HEADER).alias("key"), line_no.alias("value"))
        columns.append(array(header).alias("headers"))
        if partitions:
            key_hash = conv(substring(md5(coalesce("msg_key", lit(""))), 1, 7), 16, 10)
            slot = key_hash.cast("long") + expr(
                f"({_LINE_HEADER} - 1) div {block_lines:d}"
            )
            columns.append(pmod(slot, lit(partitions)).cast("int").alias("partition"))
    return messages.select(*columns)
