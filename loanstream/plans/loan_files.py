"""Queries over the raw lines of the source files."""

from pyspark.sql import DataFrame, SparkSession

from loanstream.jobs import files, reconcile
from loanstream.operators import delivery, file_checks, file_repair, parsing
from loanstream.runtime.scratch import create_scratch_folder
from loanstream.sources.tables import read_table, table_path
from loanstream.sources.topics import FolderTopic


def loan_file_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the files' line count, record count and Illinois funded total in batch mode."""
    return files.file_totals(spark, table_path(data_dir, "loan_file_lines"))


def publish_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each line as one message, then read the messages back from the topic."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    files.publish_files(spark, table_path(data_dir, "loan_file_lines"), topic)
    return files.read_published_lines(spark, topic)


def publish_partition_loads(
    spark: SparkSession, data_dir: str, partitions: int = 16
) -> DataFrame:
    """Estimate the messages, files and bytes that publishing would send to each topic partition."""
    return files.estimate_partition_loads(
        spark, table_path(data_dir, "loan_file_lines"), partitions
    )


def reconcile_stream_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that publishing, streaming and archiving the files reproduces the batch totals."""
    lines_path = table_path(data_dir, "loan_file_lines")
    return reconcile.reconcile_stream_with_batch(
        spark, lines_path, create_scratch_folder(spark, "reconcile")
    )


def parse_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines into the nine-column loan table by repairing commas and splitting."""
    return parsing.parse_loans(_read_lines(spark, data_dir), "line").drop("line")


def parse_loans_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nine loan columns as strict CSV, so commas and quotes do not misalign fields."""
    lines = _read_lines(spark, data_dir)
    return parsing.parse_loans(lines, "line", line_format=parsing.CSV).drop("line")


def load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with different layouts, resolving columns by header name."""
    lines_path = table_path(data_dir, "loan_file_lines")
    return files.load_files(spark, lines_path, create_scratch_folder(spark, "load"))


def comma_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of comma repair on each line it modifies."""
    return file_checks.comma_repair_audit(_read_lines(spark, data_dir))


def parser_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records where the comma-repair and strict CSV parsers produce different results."""
    return file_checks.parser_disagreements(_read_lines(spark, data_dir))


def footer_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's funding per policy code with the control total in its footer."""
    return file_checks.footer_control_totals(_read_lines(spark, data_dir))


def header_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's header has its columns at the expected positions."""
    return file_checks.header_layout_check(_read_lines(spark, data_dir))


def rejoin_broken_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline records split by a line break inside a quoted field."""
    return file_repair.rejoin_broken_lines(_read_lines(spark, data_dir))


def publish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic with the source files to find missing, duplicate or unexpected lines."""
    messages = read_table(spark, data_dir, "loan_messages")
    return delivery.publish_audit(_read_lines(spark, data_dir), messages)


def reconcile_topic_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-state record counts and funding between the topic and the source files."""
    messages = read_table(spark, data_dir, "loan_messages")
    return delivery.reconcile_by_state(_read_lines(spark, data_dir), messages)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_file_lines")
