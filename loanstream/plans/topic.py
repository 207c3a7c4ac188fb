"""Batch queries over stored topic messages, consumer offsets and rejected records."""

from pyspark.sql import DataFrame, SparkSession

from loanstream.jobs import recovery
from loanstream.operators import decoding, loan_versions, offsets, parsing
from loanstream.runtime.folders import Folder
from loanstream.runtime.scratch import create_scratch_folder
from loanstream.sources.archive import Archive
from loanstream.sources.tables import read_table, table_path
from loanstream.sources.topics import FolderTopic


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary message values to text lines, flagging invalid UTF-8."""
    payloads_df = read_table(spark, data_dir, "loan_payloads")
    return decoding.decode_payloads(payloads_df.select("capture_id", "value_bytes"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every message that is not a loan record, with its rejection reason."""
    quarantine = Folder(spark, create_scratch_folder(spark, "rejects")) / "quarantine"
    return recovery.quarantine_rejects(
        _read_messages(spark, data_dir), quarantine
    ).drop("arrived_at")


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse rejected lines as strict CSV and archive the valid loan records."""
    output_dir = Folder(spark, create_scratch_folder(spark, "recover"))
    rejected_df = parsing.find_rejected_lines(
        _read_messages(spark, data_dir), "msg_value"
    )
    archive = Archive(spark, f"{output_dir}/loans")
    return recovery.recover_rejects(rejected_df, archive, output_dir / "quarantine")


def downtime_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive with loans published while no consumer was running."""
    runs_df = read_table(spark, data_dir, "consumer_runs")
    archive = Archive(spark, create_scratch_folder(spark, "backfill"))
    return recovery.backfill_downtime(_read_messages(spark, data_dir), runs_df, archive)


def replay_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay into the archive from the ingest group's committed offsets and commit the new ones."""
    output_dir = Folder(spark, create_scratch_folder(spark, "replay"))
    commits_df = read_table(spark, data_dir, "offset_commits")
    archive = Archive(spark, f"{output_dir}/loans")
    topic = FolderTopic(table_path(data_dir, "loan_messages"))
    return recovery.replay(topic, commits_df, archive, output_dir / "commits")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per partition."""
    commits_df = read_table(spark, data_dir, "offset_commits")
    return offsets.compute_consumer_lag(_read_messages(spark, data_dir), commits_df)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition, which may indicate message loss."""
    return offsets.offset_gaps(_read_messages(spark, data_dir))


def loan_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's history of state, funded amount and rate, with validity periods."""
    return loan_versions.change_history(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_messages")
