"""Test harness that keeps an ingest query running while a test operates on its archive."""

from pathlib import Path

from loanstream.jobs import recovery
from loanstream.schema import LOAN_SCHEMA, RUN_SCHEMA
from loanstream.sources.topics import FolderTopic
from loanstream.streaming.ingest import LoanIngest
from tests.builders import (
    BASE_LOAN,
    publish_messages,
    make_df,
    make_loan_line,
    make_message,
    make_messages_df,
    collect_sorted_tuples,
    write_parquet,
)

METRIC_COLUMNS = ("batch_number", "record_count", "cumulative_count", "funded_text")


def make_loan_message(offset, arrival_seconds):
    """Build a message with amount ``10**offset``, so a total identifies the loans it includes."""
    return make_message(
        offset, make_loan_line(funded_amt=str(10**offset)), arrival_seconds
    )


def backfill(spark, archive, *messages):
    empty_runs_df = make_df(spark, [], RUN_SCHEMA)
    recovery.backfill_downtime(
        make_messages_df(spark, messages), empty_runs_df, archive
    )


def write_external_file(path, *amounts):
    """Write an archive file with only the nine loan columns, simulating an external writer."""
    write_parquet(
        path, [BASE_LOAN | {"funded_amt": amount} for amount in amounts], LOAN_SCHEMA
    )


class IngestHarness:
    """Run `LoanIngest` in a directory, recording every report row in ``emitted``."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = Path(folder)
        self.emitted = []
        self.loans = self.folder / "out" / "loans"
        self.topic = FolderTopic(str(self.folder / "topic"), max_files_per_trigger=1)
        (self.folder / "topic").mkdir(parents=True)
        self._start()

    def arrive(self, *messages):
        """Process the messages in a single trigger and return its last report row."""
        publish_messages(self.folder / "waiting", messages)
        (staged_file,) = (self.folder / "waiting").iterdir()
        staged_file.rename(f"{self.topic.path}/{len(self.emitted)}.parquet")
        self.query.processAllAvailable()
        return self.emitted[-1]

    def restart(self):
        self.query.stop()
        self._start()

    def history(self):
        return collect_sorted_tuples(self.job.result(), *METRIC_COLUMNS)

    def _start(self):
        def record_report(report_df):
            self.emitted += collect_sorted_tuples(report_df, *METRIC_COLUMNS)

        self.job = LoanIngest(
            self.spark, str(self.folder / "out"), reporter=record_report
        )
        self.query = self.job.start(self.topic, interval_seconds=0.05)
