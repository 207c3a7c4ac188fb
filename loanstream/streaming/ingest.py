"""The main job: archive the loans in each 20-second batch and report on them."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loanstream.errors import VerificationError
from loanstream.operators.parsing import (
    SPLIT,
    LineFormat,
    classify_lines,
    drop_unparsed,
    filter_rejected,
)
from loanstream.operators.totals import (
    FUNDING_FIELDS,
    OpeningBalance,
    compute_balance,
    with_batch_id,
)
from loanstream.runtime.scratch import cached
from loanstream.schema import DEFAULT_STATE, LOAN_COLUMNS, MESSAGE_KEY, REJECT_SCHEMA
from loanstream.sources.archive import Archive
from loanstream.sources.inventory import TRIGGER_PREFIX
from loanstream.streaming.job import StreamJob
from loanstream.streaming.report import RunningReport
from loanstream.streaming.tables import TriggerLog

logger = logging.getLogger(__name__)


def print_report(report: DataFrame) -> None:
    """Print one line per batch."""
    for batch in report.toLocalIterator():
        cumulative = f"in all {batch.cumulative_count} records, {batch.funded_text}"
        print(
            f"batch {batch.batch_number or '?'} of {batch.batch_start}: {batch.record_count} "
            f"records, ${batch.funded_total} funded in the state; "
            f"{'the archive could not be totalled' if batch.funded_text is None else cumulative}",
            flush=True,
        )


class LoanIngest(StreamJob):
    """Parse the topic's lines, archive valid records, quarantine the rest and report statistics.

    Under ``output``, ``loans`` is the archive unless ``archive`` overrides the path, ``rejects``
    holds rejected messages and ``batch_stats`` holds statistics per batch and state. Cumulative
    totals cover the whole archive at report time, so loans that other jobs add or copy in appear in
    the next report. The totals are null while the archive cannot be aggregated.

    ``reporter`` receives the report rows for the batches that a trigger wrote to. Reporter and
    archive aggregation failures are logged and the stream continues. A failure to write the loans,
    rejects or statistics stops the stream, so that a restart replays the trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str = DEFAULT_STATE,
        archive: str | None = None,
        line_format: LineFormat = SPLIT,
        reporter: Callable[[DataFrame], None] = print_report,
    ) -> None:
        super().__init__(spark, output)
        self.state = state
        self.line_format = line_format
        self.reporter = reporter
        self.archive = Archive(spark, archive or f"{self.output}/loans")
        self.rejects = TriggerLog(self.output / "rejects", REJECT_SCHEMA)
        self.report = RunningReport(self.output, self.archive, state)

    def has_output(self) -> bool:
        return super().has_output() or self.archive.has_load(TRIGGER_PREFIX)

    def publish(self) -> None:
        """Compact old report directories so that a restart reads fewer. Failures are logged."""
        try:
            self.report.stats.consolidate()
            self.report.additions.consolidate()
        except Exception:
            logger.exception("the report's history stays as it is for now")

    def prepare(self, messages: DataFrame) -> DataFrame:
        batched = with_batch_id(messages)
        classified = classify_lines(batched, "msg_value", line_format=self.line_format)
        rejected_text = when(col("reason").isNotNull(), col("msg_value")).alias(
            "msg_value"
        )
        return classified.select(
            "batch_id",
            *MESSAGE_KEY,
            "arrived_at",
            "reason",
            rejected_text,
            *LOAN_COLUMNS,
        )

    def process(self, rows: DataFrame, trigger_id: int) -> None:
        load_id = f"{TRIGGER_PREFIX}{trigger_id}"
        with cached(rows):
            loans = drop_unparsed(rows)
            if self.may_repeat:
                self.report.open(trigger_id)
            replay_trigger_id = trigger_id if self.may_repeat else None
            batch_ids = self.archive.write_messages(loans, load_id, replay_trigger_id)
            self.rejects.write(filter_rejected(rows), trigger_id)
            report = self.report.record(loans, batch_ids, trigger_id)
        if report is not None:
            try:
                self.reporter(report)
            except Exception:
                logger.exception(
                    "no report for trigger %d; its loans are archived", trigger_id
                )

    def result(self) -> DataFrame:
        """Return the running report, with one row per batch that contains a record."""
        return self.report.history()

    def verify(self) -> None:
        """Reconcile the archive totals with the report, raising `VerificationError` on a mismatch.

        This scans every batch, so run it while the stream is stopped. The comparison is skipped
        until the first report exists.
        """
        actual = OpeningBalance()
        if self.archive.has_loans():
            actual = compute_balance(self.archive.read(FUNDING_FIELDS), self.state)
        expected = self.report.expected_balance()
        if actual != expected and self.report.stats.folder.exists():
            raise VerificationError(
                f"the archive holds {actual}, but the report {expected}"
            )
