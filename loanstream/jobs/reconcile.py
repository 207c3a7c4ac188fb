"""End-to-end reconciliation of streaming and batch totals."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from loanstream.errors import VerificationError
from loanstream.jobs.files import file_totals, publish_files
from loanstream.operators.totals import OpeningBalance, compute_balance
from loanstream.runtime.folders import Folder
from loanstream.runtime.local_rows import create_local_table
from loanstream.schema import DEFAULT_STATE, TOTAL
from loanstream.sources.topics import MAX_BYTES_PER_TRIGGER, FolderTopic
from loanstream.streaming.ingest import LoanIngest

# Triggers consume whole files, so an exact split would leave a few files for an extra trigger.
_TRIGGER_SLACK = 0.4
_SCHEMA = (
    f"batch_count bigint, stream_count bigint, batch_funded {TOTAL}, stream_funded {TOTAL}, "
    "totals_agree boolean"
)


def reconcile_stream_with_batch(
    spark: SparkSession,
    input_path: str,
    work_dir: str,
    state: str = DEFAULT_STATE,
    steps: int = 2,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Compare the files' batch totals with the totals after publishing, streaming and archiving.

    ``work_dir`` must be empty. Messages are published there in several batches and consumed in
    about ``steps`` triggers, or more if a trigger would exceed ``max_bytes_per_trigger``. Returns
    both sets of totals. Raises `VerificationError` if the archive or the stream's final report
    differs from the batch totals.
    """
    topic_dir = Folder(spark, work_dir) / "topic"
    if topic_dir.exists():
        raise FileExistsError(
            f"{work_dir} holds an earlier run, whose messages would count again"
        )
    batch_totals = file_totals(spark, input_path, state).first()
    batch_size = math.ceil(batch_totals.line_count / steps)
    publish_files(
        spark, input_path, FolderTopic(topic_dir.path, messages_per_batch=batch_size)
    )

    trigger_bytes = min(
        max_bytes_per_trigger, math.ceil(topic_dir.size() / (steps - _TRIGGER_SLACK))
    )
    ingest = LoanIngest(spark, f"{work_dir}/ingest", state)
    report = ingest.drain(
        FolderTopic(topic_dir.path, max_bytes_per_trigger=trigger_bytes)
    )

    expected = OpeningBalance(batch_totals.record_count, batch_totals.funded_total)
    running_totals = report.orderBy(desc("batch_start")).select(
        "cumulative_count", "cumulative_funded"
    )
    compare_totals(spark, expected, OpeningBalance(*(running_totals.first() or ())))
    return compare_totals(
        spark, expected, compute_balance(ingest.archive.batches(), state)
    )


def compare_totals(
    spark: SparkSession, batch: OpeningBalance, stream: OpeningBalance
) -> DataFrame:
    """Return both sets of totals as one row. Raises `VerificationError` unless they match exactly."""
    if batch != stream:
        raise VerificationError(f"the batch run gives {batch}, but the stream {stream}")
    row = (
        batch.record_count,
        stream.record_count,
        batch.funded_total,
        stream.funded_total,
        True,
    )
    return create_local_table(spark, [row], _SCHEMA)
