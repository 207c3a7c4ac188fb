"""The command line: ``python -m loanstream <command> ...``, also under ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanstream.analytics.borrowers import income_limits
from loanstream.jobs import archive as archive_jobs
from loanstream.jobs import files as file_jobs
from loanstream.jobs import recovery
from loanstream.jobs.health import check_file_health
from loanstream.jobs.reconcile import reconcile_stream_with_batch
from loanstream.operators.parsing import PARSERS, LineFormat
from loanstream.operators.totals import build_archive_report
from loanstream.plans.catalog import get_named_queries
from loanstream.runtime.folders import Folder
from loanstream.runtime.local_rows import empty_table
from loanstream.runtime.scratch import materialize
from loanstream.runtime.settings import listing_settings, session_settings
from loanstream.schema import BATCH_SECONDS, COMMIT_SCHEMA, DEFAULT_STATE, RUN_SCHEMA
from loanstream.sources.archive import Archive
from loanstream.sources.loan_files import LandingFolder
from loanstream.sources.topics import (
    START_POSITIONS,
    MAX_MESSAGES_PER_TRIGGER,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from loanstream.streaming.alerts import IncomeAlerts, LateMessages, RepeatBorrowers
from loanstream.streaming.customers import CustomerAlerts
from loanstream.streaming.files import FileIngest
from loanstream.streaming.ingest import LoanIngest
from loanstream.streaming.job import Source, StreamJob
from loanstream.streaming.states import DedupTotals, DistinctBorrowers, StateTotals
from loanstream.streaming.timelines import (
    BatchLedger,
    BatchStateStats,
    PublisherSessions,
    SlidingFunding,
)
from loanstream.streaming.upsert import LatestLoans

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

MONITORS = {
    "ledger": BatchLedger,
    "batch-stats": BatchStateStats,
    "sliding-funding": SlidingFunding,
    "sessions": PublisherSessions,
    "state-totals": StateTotals,
    "dedup-totals": DedupTotals,
    "distinct-borrowers": DistinctBorrowers,
    "latest-loans": LatestLoans,
    "late-messages": LateMessages,
    "repeat-borrowers": RepeatBorrowers,
    "customer-alerts": CustomerAlerts,
}

_OPTIONS = {
    "input": {
        "help": "a loan text file, a folder of them, or a .parquet table of lines"
    },
    "landing": {"help": "the folder into which loan files are moved"},
    "output": {"help": "the folder for the job's tables and progress"},
    "archive": {"help": "the archive's root folder"},
    "target": {"help": "the root folder of the new archive"},
    "runs": {"help": "a Parquet table of the consumer's runs"},
    "rejects": {"help": "a folder of rejects, such as an ingest's"},
    "quarantine": {"help": "the folder for the rejects that stay rejected"},
    "commit_log": {"help": "the folder in which replays save their offsets"},
    "monitor": {"choices": MONITORS},
    "data_dir": {"help": "the folder that holds the Parquet tables"},
    "--archive": {"help": "an archive to add to, instead of <output>/loans"},
    "--commits": {"help": "a Parquet table of offsets that consumer groups saved"},
    "--group": {"default": recovery.INGEST_GROUP, "help": "the consumer group"},
    "--state": {
        "default": DEFAULT_STATE,
        "help": "the state whose funding is reported",
    },
    "--parser": {
        "choices": PARSERS,
        "default": PARSERS[0],
        "help": "how lines are read",
    },
    "--start-at": {
        "choices": START_POSITIONS,
        "help": "default: latest on Kafka, else earliest",
    },
    "--interval": {
        "type": float,
        "default": BATCH_SECONDS,
        "help": "seconds between triggers",
    },
    "--max-messages": {
        "type": int,
        "default": MAX_MESSAGES_PER_TRIGGER,
        "help": "per Kafka trigger",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "skip what arrived before this ISO time",
    },
    "--before": {
        "type": date.fromisoformat,
        "help": "the first UTC day to leave; default: today",
    },
    "--max-files": {
        "type": int,
        "help": "the most files of a folder that a trigger takes",
    },
    "--drain": {"action": "store_true", "help": "process what is waiting, then stop"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}
_FILE_STREAM_OPTIONS = ("--interval", "--max-files", "--drain")
_TOPIC_STREAM_OPTIONS = ("--start-at", "--max-messages", *_FILE_STREAM_OPTIONS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanstream").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("loanstream").getOrCreate()
    with session_settings(spark, listing_settings(spark)):
        result = args.run(spark, args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="loanstream", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, *options: str, topic: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        command.set_defaults(run=run)
        if topic:
            where = command.add_mutually_exclusive_group(required=True)
            where.add_argument("--kafka", nargs=2, metavar=("BROKERS", "TOPIC"))
            where.add_argument(
                "--folder", help="a folder of Parquet messages, instead of Kafka"
            )
            command.add_argument(
                "--partitions", type=int, help="how many the Kafka topic has"
            )
        for option in (*options, "--save"):
            command.add_argument(option, **_OPTIONS[option])
        return command

    add(
        ingest,
        "output",
        "--archive",
        "--state",
        "--parser",
        *_TOPIC_STREAM_OPTIONS,
        topic=True
    )
    add(verify, "output", "--archive", "--state")
    add(
        ingest_files,
        "landing",
        "output",
        "--archive",
        "--state",
        "--parser",
        *_FILE_STREAM_OPTIONS
    )
    add(publish, "input", topic=True)
    add(totals, "input", "--state", "--parser")
    add(reconcile, "input", "output", "--state")
    add(load, "input", "output")
    add(preview, "archive")
    add(report, "archive", "--state")
    add(migrate, "archive", "target")
    add(compact, "archive", "output", "--state")
    add(compact_days, "archive", "--before", "--state")
    add(replaced, "archive")
    add(damaged, "archive")
    add(validate, "archive", "output")
    add(backfill, "runs", "archive", "--since", topic=True)
    add(replay, "commit_log", "archive", "--commits", "--group", "--state", topic=True)
    add(recover, "rejects", "archive", "quarantine")
    add(watch, "monitor", "output", *_TOPIC_STREAM_OPTIONS, topic=True)
    add(watch_incomes, "archive", "output", *_TOPIC_STREAM_OPTIONS, topic=True)
    named = add(query, "data_dir")
    named.add_argument("name", choices=get_named_queries(), metavar="name")
    return parser


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Archive the topic's loans batch by batch, and report the figures."""
    job = LoanIngest(
        spark, args.output, args.state, args.archive, LineFormat(args.parser)
    )
    return _run_stream(job, _build_subscription(args), args)


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail unless a stopped ingest's archive adds up to its last report."""
    LoanIngest(spark, args.output, args.state, args.archive).verify()


def ingest_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Archive loan files as they land in a folder."""
    job = FileIngest(
        spark, args.output, args.state, args.archive, LineFormat(args.parser)
    )
    return _run_stream(job, LandingFolder(args.landing, args.max_files), args)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish loan files to the topic, one message per line."""
    file_jobs.publish_files(spark, args.input, _build_topic(args))


def totals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the records in loan files and total one state's funding."""
    return file_jobs.file_totals(spark, args.input, args.state, LineFormat(args.parser))


def reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fail unless streaming loan files gives the totals of a batch run."""
    return reconcile_stream_with_batch(spark, args.input, args.output, args.state)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load loan files of any layout by their headers."""
    return file_jobs.load_files(spark, args.input, args.output)


def preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print twenty archived loans."""
    archive_jobs.preview(spark, args.archive)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the running report from the archive."""
    return build_archive_report(Archive(spark, args.archive).read(), args.state)


def migrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy batch_<n> folders to an archive partitioned by batch."""
    return archive_jobs.migrate(spark, args.archive, args.target)


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the archive into a few files per day."""
    copy = archive_jobs.compact(spark, args.archive, args.output)
    return archive_jobs.compaction_summary(copy, args.state)


def compact_days(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the archive's closed days in place, also while the ingest runs."""
    copy = archive_jobs.compact_closed_days(spark, args.archive, args.before)
    return archive_jobs.compaction_summary(copy, args.state)


def replaced(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths whose loans a compaction holds, for a retention policy."""
    archive = Archive(spark, args.archive)
    for part in archive.replaced_parts():
        print(archive.root / part)


def damaged(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the archive's files that cannot be read to their end."""
    return check_file_health(spark, args.archive).filter("damaged").drop("damaged")


def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split the archive into a typed table and a quarantine."""
    return archive_jobs.validate(spark, args.archive, args.output)


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive the loans that were published while no consumer ran."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(args.runs)
    messages = _build_topic(args).read(spark, since=args.since)
    if args.since:
        messages = messages.filter(messages.arrived_at >= args.since)
    if args.kafka:
        messages = materialize(messages)
    return recovery.backfill_downtime(messages, runs, Archive(spark, args.archive))


def replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive the topic's loans from a group's saved offsets on."""
    commits = empty_table(spark, COMMIT_SCHEMA)
    if args.commits:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(args.commits)
    archive = Archive(spark, args.archive)
    log = Folder(spark, args.commit_log)
    return recovery.replay(
        _build_topic(args), commits, archive, log, args.group, args.state
    )


def recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive the rejects that are loans when read as strict CSV."""
    rejects = recovery.read_quarantine(Folder(spark, args.rejects).required())
    archive = Archive(spark, args.archive)
    quarantine = Folder(spark, args.quarantine)
    return recovery.recover_rejects(rejects, archive, quarantine)


def watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one of the monitoring streams on the topic."""
    return _run_stream(
        MONITORS[args.monitor](spark, args.output), _build_subscription(args), args
    )


def watch_incomes(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Alert on incomes above the 99th percentile archived for their state."""
    limits = income_limits(
        Archive(spark, args.archive).read(["address_state", "annual_income"])
    )
    return _run_stream(
        IncomeAlerts(spark, args.output, limits), _build_subscription(args), args
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    return get_named_queries()[args.name](spark, args.data_dir)


def _build_topic(args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(*args.kafka, partitions=args.partitions)
    return FolderTopic(args.folder)


def _build_subscription(args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(*args.kafka, args.start_at or "latest", args.max_messages)
    return FolderTopic(args.folder, args.start_at or "earliest", args.max_files)


def _run_stream(
    job: StreamJob, source: Source, args: argparse.Namespace
) -> DataFrame | None:
    if args.drain:
        return job.drain(source)
    job.run(source, args.interval)
    return None
