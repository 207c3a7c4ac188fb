"""Tests that an archive shared by ingestion, backfill and compaction stores each loan once."""

import pytest

from loanstream.jobs.archive import compact
from loanstream.operators.totals import build_archive_report
from loanstream.runtime.versions import VersionedOutput
from loanstream.schema import ARCHIVE_SCHEMA
from loanstream.sources.archive import Archive
from loanstream.sources.topics import FolderTopic
from loanstream.streaming.ingest import LoanIngest
from loanstream.streaming.tables import TriggerLog
from tests.builders import (
    make_archive_row,
    publish_messages,
    collect_sorted_tuples,
    write_parquet,
)
from tests.crashing import crash_after_trigger
from tests.live_ingest import METRIC_COLUMNS, backfill, make_loan_message


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"), max_files_per_trigger=1)


def test_ingest_and_backfill_into_compacted_archive(spark, topic, tmp_path):
    source_dir, compacted_dir, output_dir = (
        str(tmp_path / name) for name in ("old", "new", "out")
    )
    write_parquet(
        tmp_path / "old" / "table.parquet",
        [make_archive_row(funded_amt="0.5")],
        ARCHIVE_SCHEMA,
    )
    publish_messages(topic.path, [make_loan_message(0, 0)])
    publish_messages(topic.path, [make_loan_message(1, 20)])
    crash_after_trigger(LoanIngest(spark, output_dir, archive=source_dir), topic, 1)
    for _ in range(2):
        compact(spark, source_dir, compacted_dir)
    Archive(spark, source_dir).read().write.parquet(
        VersionedOutput(spark, compacted_dir).draft().path
    )

    publish_messages(topic.path, [make_loan_message(2, 40)])
    job = LoanIngest(spark, output_dir, archive=compacted_dir)
    assert collect_sorted_tuples(job.drain(topic), *METRIC_COLUMNS) == [
        (1, 1, 2, "$1.50"),
        (2, 1, 3, "$11.50"),
        (3, 1, 4, "$111.50"),
    ]
    backfill(
        spark,
        job.archive,
        make_loan_message(0, 0),
        make_loan_message(2, 40),
        make_loan_message(3, 50),
    )
    job.verify()
    assert collect_sorted_tuples(job.archive.read(["msg_offset"])) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (None,),
    ]
    report_df = build_archive_report(job.archive.read())
    assert collect_sorted_tuples(report_df, "cumulative_count", "funded_text")[-1] == (
        5,
        "$1111.50",
    )
    with pytest.raises(ValueError):
        compact(spark, compacted_dir, f"file://{compacted_dir}/")


def test_backfilled_loans_appear_in_next_report_and_restart_preserves_history(
    spark, topic, tmp_path, monkeypatch
):
    emitted, output_dir = [], str(tmp_path / "out")
    job = LoanIngest(
        spark,
        output_dir,
        reporter=lambda df: emitted.extend(collect_sorted_tuples(df, *METRIC_COLUMNS)),
    )
    query = job.start(topic, interval_seconds=0.1)

    def publish_and_process(*messages):
        publish_messages(tmp_path / "waiting", messages)
        (staged_file,) = (tmp_path / "waiting").iterdir()
        staged_file.rename(f"{topic.path}/{len(emitted)}.parquet")
        query.processAllAvailable()

    try:
        publish_and_process(make_loan_message(0, 0))
        backfill(spark, job.archive, make_loan_message(1, -500))
        publish_and_process(make_loan_message(2, 20))
        with monkeypatch.context() as patch:
            patch.delattr(TriggerLog, "read")
            patch.delattr(Archive, "read")
            publish_and_process(make_loan_message(3, 40))
    finally:
        query.stop()
    assert emitted == [(1, 1, 1, "$1.00"), (2, 1, 3, "$111.00"), (3, 1, 4, "$1111.00")]

    backfill(spark, job.archive, make_loan_message(4, -900))
    publish_messages(topic.path, [make_loan_message(5, 60)])
    restarted_job = LoanIngest(spark, output_dir)
    assert collect_sorted_tuples(restarted_job.drain(topic), *METRIC_COLUMNS) == [
        *emitted,
        (4, 1, 6, "$111111.00"),
    ]
    restarted_job.verify()


def test_retried_trigger_preserves_original_report_row(spark, topic, tmp_path):
    publish_messages(topic.path, [make_loan_message(0, 0)])
    job = LoanIngest(spark, str(tmp_path / "out"))
    crash_after_trigger(job, topic, 0)
    backfill(spark, job.archive, make_loan_message(1, -500))
    publish_messages(topic.path, [make_loan_message(2, 20)])
    report_df = LoanIngest(spark, str(tmp_path / "out")).drain(topic)
    assert collect_sorted_tuples(report_df, *METRIC_COLUMNS) == [
        (1, 1, 1, "$1.00"),
        (2, 1, 3, "$111.00"),
    ]


def test_late_batch_is_reported_at_its_chronological_position(
    spark, topic, tmp_path, capsys
):
    for offset, arrival_time in enumerate([100, 9000, 0, 9001]):
        publish_messages(topic.path, [make_loan_message(offset, arrival_time)])
    LoanIngest(spark, str(tmp_path / "out")).drain(topic)
    printed_totals = [
        (line.split()[1], line.split()[-1])
        for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_totals == [
        ("1", "$1.00"),
        ("2", "$11.00"),
        ("1", "$100.00"),
        ("3", "$1111.00"),
    ]
