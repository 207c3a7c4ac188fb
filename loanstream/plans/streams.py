"""Queries that replay the stored topic through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from loanstream.analytics.borrowers import income_limits
from loanstream.runtime.scratch import create_scratch_folder
from loanstream.sources.tables import read_table, table_path
from loanstream.sources.topics import FolderTopic
from loanstream.streaming.alerts import IncomeAlerts, LateMessages, RepeatBorrowers
from loanstream.streaming.customers import CustomerAlerts
from loanstream.streaming.ingest import LoanIngest
from loanstream.streaming.ordered import drain_in_order
from loanstream.streaming.states import DedupTotals, DistinctBorrowers, StateTotals
from loanstream.streaming.timelines import (
    BatchLedger,
    BatchStateStats,
    PublisherSessions,
    SlidingFunding,
)
from loanstream.streaming.upsert import LatestLoans


def loan_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each 20-second batch and report record counts, Illinois funding and running totals."""
    return LoanIngest(spark, create_scratch_folder(spark, "ingest")).drain(
        _open_topic(data_dir)
    )


def micro_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's valid records and its rejected messages by reason."""
    return BatchLedger(spark, create_scratch_folder(spark, "ledger")).drain(
        _open_topic(data_dir)
    )


def batch_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and funding by batch and state, with running totals per state."""
    return BatchStateStats(spark, create_scratch_folder(spark, "stats")).drain(
        _open_topic(data_dir)
    )


def latest_loan_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each loan, handling updates, duplicates and late messages."""
    return LatestLoans(spark, create_scratch_folder(spark, "latest")).drain(
        _open_topic(data_dir)
    )


def stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running record count and funded total per state."""
    return StateTotals(spark, create_scratch_folder(spark, "totals")).drain(
        _open_topic(data_dir)
    )


def stream_sliding_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum funding per state over five-minute publish-time windows that slide every minute."""
    return SlidingFunding(spark, create_scratch_folder(spark, "sliding")).drain(
        _open_topic(data_dir)
    )


def stream_dedup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state totals over deduplicated lines, and the amount duplicates would add."""
    return DedupTotals(spark, create_scratch_folder(spark, "dedup")).drain(
        _open_topic(data_dir)
    )


def stream_publisher_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each publisher's messages and report the headers and footers received."""
    return PublisherSessions(spark, create_scratch_folder(spark, "sessions")).drain(
        _open_topic(data_dir)
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages more than two minutes out of order by publish time within their partition."""
    job = LateMessages(spark, create_scratch_folder(spark, "late"))
    return drain_in_order(job, _open_topic(data_dir), col("msg_offset"))


def stream_customer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records where a member's loan enters a grace period, late or charged-off status."""
    job = CustomerAlerts(spark, create_scratch_folder(spark, "customers"))
    return drain_in_order(job, _open_topic(data_dir), unix_micros("arrived_at"))


def stream_income_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming loans with income above their state's 99th percentile in the archive."""
    thresholds = income_limits(read_table(spark, data_dir, "loan_archive"))
    return IncomeAlerts(
        spark, create_scratch_folder(spark, "incomes"), thresholds
    ).drain(_open_topic(data_dir))


def stream_repeat_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose member had a different loan in the preceding ten minutes."""
    return RepeatBorrowers(spark, create_scratch_folder(spark, "repeats")).drain(
        _open_topic(data_dir)
    )


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct loan and member counts per state and overall."""
    return DistinctBorrowers(spark, create_scratch_folder(spark, "distinct")).drain(
        _open_topic(data_dir)
    )


def _open_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "loan_messages"))
