"""Ingest jobs: archiving, rejected records, reporting and failure recovery."""

import logging
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from loanstream.errors import MissingProgressError, VerificationError
from loanstream.functions import times
from loanstream.operators.parsing import CSV
from loanstream.schema import LOAN_COLUMNS, LOAN_SCHEMA
from loanstream.sources.loan_files import LandingFolder
from loanstream.sources.topics import FolderTopic, KafkaTopic
from loanstream.streaming.files import FileIngest
from loanstream.streaming.ingest import LoanIngest
from tests.builders import (
    BASE_LOAN,
    FOOTER,
    KAFKA_SCHEMA,
    START,
    at,
    publish_messages,
    make_header_line,
    make_loan_line,
    make_message,
    make_messages_df,
    collect_sorted_tuples,
    write_parquet,
)
from tests.crashing import crash_after_trigger

FIRST_BATCH = int(START.timestamp()) // 20
MESSAGE_BATCHES = [
    [
        make_message(0, make_header_line(), arrived=0),
        make_message(1, make_loan_line(), arrived=1),
        make_message(2, make_loan_line(), arrived=19.999999),
    ],
    [make_message(3, None, arrived=20), make_message(4, FOOTER, arrived=39)],
    [
        make_message(5, make_loan_line(address_state="CA"), arrived=40),
        make_message(
            6, make_loan_line(address_state="il", funded_amt="10d"), arrived=60
        ),
        make_message(7, make_loan_line(funded_amt="0.25"), arrived=61),
    ],
]
EXPECTED_REPORT = [
    (at(0), 1, 2, Decimal("19000.00"), 0, 2, Decimal("19000.00"), "$19000.00"),
    (at(40), 2, 1, Decimal("0.00"), 0, 3, Decimal("19000.00"), "$19000.00"),
    (at(60), 3, 2, Decimal("0.25"), 1, 5, Decimal("19000.25"), "$19000.25"),
]
EXPECTED_ARCHIVED_OFFSETS = [(1,), (2,), (5,), (6,), (7,)]
EXPECTED_REJECTS = [(0, "header"), (3, "null_payload"), (4, "footer")]


@pytest.fixture
def topic(spark, tmp_path):
    for messages in MESSAGE_BATCHES:
        publish_messages(tmp_path / "topic", messages)
    return FolderTopic(str(tmp_path / "topic"), max_files_per_trigger=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_batches_are_archived_and_reported_incrementally(
    spark, topic, output, tmp_path
):
    emitted = []
    job = LoanIngest(
        spark,
        output,
        reporter=lambda report_df: emitted.append(collect_sorted_tuples(report_df)),
    )
    assert collect_sorted_tuples(job.drain(topic)) == EXPECTED_REPORT
    assert emitted == [EXPECTED_REPORT[:1], EXPECTED_REPORT[1:]]
    assert (
        collect_sorted_tuples(job.rejects.read(), "msg_offset", "reason")
        == EXPECTED_REJECTS
    )

    partition_dirs = sorted(
        path.name for path in (tmp_path / "out" / "loans").glob("batch_id=*")
    )
    assert partition_dirs == [f"batch_id={FIRST_BATCH + i}" for i in (0, 2, 3)]
    parquet_file = pq.ParquetFile(
        next((tmp_path / "out" / "loans").glob("*/*/*.parquet"))
    )
    assert set(LOAN_COLUMNS) <= set(parquet_file.schema.names)
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"


@pytest.mark.parametrize("failing_trigger", [0, 2])
def test_restart_does_not_lose_or_duplicate_records(
    spark, topic, output, failing_trigger
):
    crash_after_trigger(LoanIngest(spark, output), topic, failing_trigger)
    for _ in range(2):
        job = LoanIngest(spark, output)
        assert collect_sorted_tuples(job.drain(topic)) == EXPECTED_REPORT
        assert (
            collect_sorted_tuples(job.archive.batches(), "msg_offset")
            == EXPECTED_ARCHIVED_OFFSETS
        )
        assert (
            collect_sorted_tuples(job.rejects.read(), "msg_offset", "reason")
            == EXPECTED_REJECTS
        )


def test_job_with_new_checkpoint_cannot_overwrite_archive(
    spark, topic, output, tmp_path
):
    LoanIngest(spark, output).drain(FolderTopic(topic.path))
    with pytest.raises(MissingProgressError):
        LoanIngest(spark, str(tmp_path / "other"), archive=f"{output}/loans").drain(
            topic
        )


def test_reporter_failure_is_logged_and_next_report_is_complete(
    spark, topic, output, caplog
):
    emitted = []

    def fail_once(report_df):
        emitted.append(collect_sorted_tuples(report_df))
        if len(emitted) == 1:
            raise OSError("the printer is on fire")

    with caplog.at_level(logging.ERROR, "loanstream"):
        LoanIngest(spark, output, reporter=fail_once).drain(topic)
    assert "the printer is on fire" in caplog.text
    assert emitted[-1][-1] == EXPECTED_REPORT[-1]


def test_archive_write_failure_stops_job(spark, topic, output, tmp_path):
    (tmp_path / "blocked").write_text("a file where the archive should be")
    with pytest.raises(StreamingQueryException):
        LoanIngest(spark, output, archive=str(tmp_path / "blocked" / "loans")).drain(
            topic
        )
    assert (
        collect_sorted_tuples(LoanIngest(spark, output).drain(FolderTopic(topic.path)))
        == EXPECTED_REPORT
    )


def test_cumulative_metrics_include_previous_runs(spark, topic, output, tmp_path):
    existing_file = tmp_path / "archive" / "batch_0" / "old.parquet"
    write_parquet(
        existing_file, [BASE_LOAN, BASE_LOAN | {"address_state": None}], LOAN_SCHEMA
    )
    original_bytes = existing_file.read_bytes()

    job = LoanIngest(spark, output, archive=str(tmp_path / "archive"))
    job.drain(FolderTopic(topic.path))
    restarted_job = LoanIngest(spark, output, archive=str(tmp_path / "archive"))
    for report_df in (job.result(), restarted_job.result()):
        assert collect_sorted_tuples(report_df, "cumulative_count", "funded_text")[
            -1
        ] == (7, "$28500.25")
    assert existing_file.read_bytes() == original_bytes
    job.verify()

    write_parquet(existing_file.with_name("stray.parquet"), [BASE_LOAN], LOAN_SCHEMA)
    with pytest.raises(VerificationError):
        job.verify()


def test_state_filter_and_parser_are_configurable(spark, output, tmp_path):
    publish_messages(
        tmp_path / "topic",
        [make_message(0, make_loan_line(address_state="CA", job_title="CEO,"))],
    )
    job = LoanIngest(spark, output, state="ca", line_format=CSV)
    assert collect_sorted_tuples(
        job.drain(FolderTopic(str(tmp_path / "topic"))), "funded_text"
    ) == [("$9500.00",)]


def test_stream_starts_at_latest_offset_and_resumes_from_checkpoint(
    spark, output, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"), start_at="latest")

    def publish_loan(amount):
        topic.publish(
            make_messages_df(
                spark, [make_message(0, make_loan_line(funded_amt=amount))]
            )
        )

    publish_loan("1")
    job = LoanIngest(spark, output)
    query = job.start(topic, interval_seconds=0.2)
    try:
        publish_loan("20")
        query.processAllAvailable()
    finally:
        query.stop()
    publish_loan("300")
    report_df = LoanIngest(spark, output).drain(topic)
    last_start, last_total = collect_sorted_tuples(
        report_df, "batch_start", "funded_text"
    )[-1]
    assert last_total == "$320.00"
    assert last_start.timestamp() == pytest.approx(time.time(), abs=600)


def test_kafka_records_keep_batch_id_on_trigger_retry(
    spark, output, tmp_path, monkeypatch
):
    # Stub the Kafka connector with a file stream that has the Kafka source schema.
    record = {
        "value": make_loan_line().encode(),
        "partition": 0,
        "offset": 0,
        "timestampType": 0,
    }
    write_parquet(tmp_path / "kafka" / "records.parquet", [record], KAFKA_SCHEMA)
    stream_df = spark.readStream.schema(KAFKA_SCHEMA).parquet(str(tmp_path / "kafka"))
    monkeypatch.setattr(DataStreamReader, "load", lambda _: stream_df)
    monkeypatch.setattr(times, "BATCH_SECONDS", 1)
    topic = KafkaTopic("broker:9092", "loans")

    job = LoanIngest(spark, output)
    crash_after_trigger(job, topic, 0)
    first_attempt = collect_sorted_tuples(
        job.archive.batches(), "batch_id", "msg_offset"
    )
    time.sleep(1)
    assert collect_sorted_tuples(
        LoanIngest(spark, output).drain(topic), "funded_text"
    ) == [("$9500.00",)]
    assert (
        collect_sorted_tuples(job.archive.batches(), "batch_id", "msg_offset")
        == first_attempt
    )


def test_landing_files_are_ingested_exactly_once(spark, output, tmp_path):
    landing_dir = tmp_path / "landing"

    def write_landing_file(file_id, *lines):
        (landing_dir / f"file_id={file_id}").mkdir(parents=True)
        (landing_dir / f"file_id={file_id}" / "loans.csv").write_text(
            "\n".join(lines) + "\n"
        )

    write_landing_file(
        1, make_header_line(), make_loan_line(), "", make_loan_line(address_state="CA")
    )
    write_landing_file(2, FOOTER)
    crash_after_trigger(FileIngest(spark, output), LandingFolder(str(landing_dir)), 0)
    write_landing_file(
        3, make_header_line(), make_loan_line(), "", make_loan_line(address_state="CA")
    )
    job = FileIngest(spark, output)
    assert collect_sorted_tuples(job.drain(LandingFolder(str(landing_dir)))) == [
        (1, 4, 2, 1, Decimal("9500.00")),
        (2, 1, 0, 0, Decimal("0.00")),
        (3, 4, 2, 1, Decimal("9500.00")),
    ]
    archived = collect_sorted_tuples(job.archive.batches(), "file_id", "address_state")
    assert archived == [(1, "CA"), (1, "IL"), (3, "CA"), (3, "IL")]
    rejects = collect_sorted_tuples(job.rejects.read(), "file_id", "reason")
    assert rejects == [
        (1, "empty"),
        (1, "header"),
        (2, "footer"),
        (3, "empty"),
        (3, "header"),
    ]
