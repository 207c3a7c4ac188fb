"""Jobs that publish loan files, aggregate them, and load them using their headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length, when

from loanstream.operators.file_repair import read_by_header
from loanstream.operators.parsing import (
    SPLIT,
    LineFormat,
    classify_lines,
    drop_unparsed,
    filter_rejected,
)
from loanstream.operators.totals import FUNDING_FIELDS, format_totals, aggregate_lines
from loanstream.runtime.scratch import cached
from loanstream.runtime.versions import VersionedOutput
from loanstream.schema import DEFAULT_STATE, LINE_KEY, LOAN_SCHEMA
from loanstream.sources.loan_files import read_lines
from loanstream.sources.topics import LINES_PER_BLOCK, FolderTopic, Topic, to_kafka


def publish_files(spark: SparkSession, input_path: str, topic: Topic) -> None:
    """Publish each line of the input files, unchanged, as one message.

    The message key is the file ID, so each file appears as one producer. The line number is sent
    separately, and large files are distributed across the topic's partitions.
    """
    topic.publish(_to_messages(read_lines(spark, input_path)))


def estimate_partition_loads(
    spark: SparkSession,
    input_path: str,
    num_partitions: int,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Estimate the load `publish_files` would put on each Kafka partition, without publishing."""
    records = to_kafka(
        _to_messages(read_lines(spark, input_path)), num_partitions, lines_per_block
    )
    return records.groupBy(col("partition").alias("partition_id")).agg(
        count("*").alias("message_count"),
        count_distinct("key").alias("file_count"),
        F.sum(octet_length("value")).alias("value_bytes"),
    )


def read_published_lines(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Return the file ID, line number and value of each message sent by `publish_files`."""
    file_id = col("msg_key").try_cast("long").alias("file_id")
    return topic.read_numbered(spark).select(file_id, "line_no", "msg_value")


def file_totals(
    spark: SparkSession,
    input_path: str,
    state: str = DEFAULT_STATE,
    line_format: LineFormat = SPLIT,
) -> DataFrame:
    """Scan the files once and return one row: line count, record count and ``state``'s funding."""
    lines = read_lines(spark, input_path, numbered=False)
    classified = classify_lines(lines, "line", FUNDING_FIELDS, line_format)
    return format_totals(aggregate_lines(classified, (), state))


def load_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load files with any column layout using their headers, and return the stored loans.

    Writes a new version under ``output_path`` with two tables: ``loans`` for parsed records and
    ``set_aside`` for rejected lines.
    """
    versions = VersionedOutput(spark, output_path)
    draft = versions.draft()
    rejected_line = when(col("reason").isNotNull(), col("line"))
    lines = read_by_header(read_lines(spark, input_path))
    with cached(lines.withColumn("line", rejected_line)) as rows:
        drop_unparsed(rows).drop("line").write.parquet(f"{draft}/loans")
        filter_rejected(rows).select(*LINE_KEY, "line", "reason").write.parquet(
            f"{draft}/set_aside"
        )
    versions.publish(draft)
    return (draft / "loans").read(f"file_id bigint, line_no bigint, {LOAN_SCHEMA}")


def _to_messages(lines: DataFrame) -> DataFrame:
    key = col("file_id").cast("string").alias("msg_key")
    return lines.select(key, "line_no", col("line").alias("msg_value"))
