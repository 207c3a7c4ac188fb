"""Tests that ingestion tolerates failures to compute archive totals and counts every archive file.

The corrupt files in these tests are synthetic.
"""

import logging
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException

from loanstream.jobs.health import check_file_health
from loanstream.runtime.folders import Folder
from loanstream.sources import inventory
from loanstream.sources.archive import Archive
from loanstream.sources.topics import FolderTopic
from loanstream.streaming.ingest import LoanIngest
from loanstream.streaming.tables import TriggerLog
from tests.builders import publish_messages, collect_sorted_tuples, write_parquet
from tests.crashing import crash_after_trigger
from tests.live_ingest import (
    METRIC_COLUMNS,
    backfill,
    write_external_file,
    make_loan_message,
)

CORRUPT_PARQUET_BYTES = b"PAR1 and nothing that a reader could use"


def corrupt_file(path):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(CORRUPT_PARQUET_BYTES)
    return path


@pytest.fixture
def totalled(monkeypatch):
    """Spy on `Archive.totals` and record the paths passed to each call."""
    calls, original_totals = [], Archive.totals

    def spy_totals(archive, parts):
        calls.append(sorted(parts))
        return original_totals(archive, parts)

    monkeypatch.setattr(Archive, "totals", spy_totals)
    return calls


def test_corrupt_file_nulls_only_cumulative_metrics(live, caplog, totalled):
    assert live.arrive(make_loan_message(0, 0)) == (1, 1, 1, "$1.00")
    write_external_file(live.loans / "batch_3" / "a.parquet", "0.25", "0.25")
    corrupt_path = corrupt_file(live.loans / "batch_3" / "b.parquet")
    with caplog.at_level(logging.ERROR, "loanstream"):
        assert live.arrive(make_loan_message(1, 20)) == (2, 1, None, None)
    assert "batch_3/b.parquet" in caplog.text

    live.restart()
    assert live.arrive(make_loan_message(2, 40)) == (3, 1, None, None)
    totalled.clear()
    assert live.arrive(make_loan_message(3, 60)) == (4, 1, None, None)
    assert totalled == [["batch_3/b.parquet"]]

    corrupt_path.unlink()
    assert live.arrive(make_loan_message(4, 80)) == (5, 1, 7, "$11111.50")
    assert live.history() == live.emitted
    live.job.verify()


def test_trigger_retried_after_repair_keeps_null_totals(spark, tmp_path, capsys):
    topic = FolderTopic(str(tmp_path / "topic"), max_files_per_trigger=1)
    output_dir = tmp_path / "out"
    corrupt_path = corrupt_file(output_dir / "loans" / "batch_0" / "b.parquet")
    publish_messages(topic.path, [make_loan_message(0, 0), make_loan_message(1, 20)])
    crash_after_trigger(LoanIngest(spark, str(output_dir)), topic, 0)
    stdout = capsys.readouterr().out
    assert (
        "1 records, $10.00 funded in the state; the archive could not be totalled"
        in stdout
    )

    write_external_file(corrupt_path, "0.5")
    publish_messages(topic.path, [make_loan_message(2, 39)])
    report_df = LoanIngest(spark, str(output_dir)).drain(topic)
    assert collect_sorted_tuples(report_df, *METRIC_COLUMNS) == [
        (1, 1, None, None),
        (2, 2, 4, "$111.50"),
    ]


def test_corrupt_batch_stats_null_batch_number_and_totals_until_repaired(live):
    live.arrive(make_loan_message(0, 0))
    corrupt_path = corrupt_file(
        live.folder / "out" / "batch_stats" / "trigger_id=0" / "b.parquet"
    )
    live.restart()
    assert live.arrive(make_loan_message(1, 20)) == (None, 1, None, None)
    corrupt_path.unlink()
    assert live.arrive(make_loan_message(2, 40)) == (3, 1, 3, "$111.00")


def test_batch_stats_write_failure_stops_job_without_double_counting(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(str(tmp_path / "topic"), max_files_per_trigger=1)
    output_dir = tmp_path / "out"
    write_external_file(output_dir / "loans" / "batch_0" / "a.parquet", "0.5")
    publish_messages(topic.path, [make_loan_message(0, 0)])
    job = LoanIngest(spark, str(output_dir))
    monkeypatch.setattr(job.report.stats, "write", None)
    with pytest.raises(StreamingQueryException):
        job.drain(topic)

    corrupt_path = corrupt_file(output_dir / "loans" / "batch_0" / "b.parquet")
    LoanIngest(spark, str(output_dir)).drain(topic)
    corrupt_path.unlink()
    publish_messages(topic.path, [make_loan_message(1, 20)])
    report_df = LoanIngest(spark, str(output_dir)).drain(topic)
    assert collect_sorted_tuples(report_df, *METRIC_COLUMNS) == [
        (1, 1, None, None),
        (2, 1, 3, "$11.50"),
    ]


def test_backfill_that_crashes_after_write_is_counted_once(spark, live, monkeypatch):
    # Disable the periodic rescan so only a write notice makes the job revisit a known folder.
    monkeypatch.setattr(inventory, "SWEPT_FOLDERS", 0)
    live.arrive(make_loan_message(0, 0))
    original_mark = Folder.mark

    def fail_on_done_marker(folder, name):
        if name.startswith("done_"):
            raise OSError("killed")
        original_mark(folder, name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(Folder, "mark", fail_on_done_marker)
        backfill(spark, live.job.archive, make_loan_message(1, 5))
    assert live.arrive(make_loan_message(2, 20)) == (2, 1, 3, "$111.00")
    backfill(spark, live.job.archive, make_loan_message(1, 5), make_loan_message(3, 6))
    assert live.arrive(make_loan_message(4, 40)) == (3, 1, 5, "$11111.00")
    assert [notice.done for notice in live.job.archive.notices.read()] == [True, True]
    live.job.verify()


def test_totals_track_added_and_deleted_archive_files(live, monkeypatch, totalled):
    live.arrive(make_loan_message(0, 0))
    first_path = live.loans / "batch_7" / "a.parquet"
    second_path = live.loans / "batch_7" / "b [1].parquet"
    write_external_file(first_path, "0.1")
    second_path.touch()
    assert live.arrive(make_loan_message(1, 20)) == (2, 1, 3, "$11.10")

    write_external_file(second_path, "0.01", "0.01")
    with monkeypatch.context() as patch:
        patch.delattr(TriggerLog, "read")
        assert live.arrive(make_loan_message(2, 40)) == (3, 1, 6, "$111.12")
    assert totalled == [["batch_7/a.parquet"], ["batch_7/b [1].parquet"]]

    first_path.unlink()
    assert live.arrive(make_loan_message(3, 60)) == (4, 1, 6, "$1111.02")
    assert live.history() == live.emitted
    live.job.verify()


@pytest.mark.parametrize("folder", ["batch_7", "batch_id=7/load=by-hand"])
def test_totals_are_recomputed_for_overwritten_file(live, folder):
    external_path = live.loans / folder / "my loans.parquet"
    write_external_file(external_path, "0.1")
    assert live.arrive(make_loan_message(0, 0)) == (1, 1, 2, "$1.10")
    original_size = external_path.stat().st_size
    write_external_file(external_path, "0.2")
    assert external_path.stat().st_size == original_size
    assert live.arrive(make_loan_message(1, 20)) == (2, 1, 3, "$11.20")

    corrupt_file(external_path)
    assert live.arrive(make_loan_message(2, 40)) == (3, 1, None, None)
    write_external_file(external_path, "0.3", "0.04")
    assert live.arrive(make_loan_message(3, 60)) == (4, 1, 6, "$1111.34")
    assert live.history() == live.emitted
    live.job.verify()


def test_health_check_reports_all_corrupt_files(spark, tmp_path):
    root = tmp_path / "my loans"
    write_external_file(root / "batch_0" / "sound.parquet", "1", "2")
    write_external_file(root / "batch_0" / "empty.parquet")
    corrupt_file(root / "batch_0" / "no footer.parquet")
    corrupt_file(root / "batch_id=4" / "load=backfill" / "part-0.parquet")
    corrupt_page_path = root / "batch_1" / "torn.parquet"
    write_parquet(
        corrupt_page_path,
        [{"fundedAmt": str(n)} for n in range(50)],
        "fundedAmt string",
    )
    corrupt_page_path.write_bytes(
        b"PAR1" + bytes(60) + corrupt_page_path.read_bytes()[64:]
    )

    actual = collect_sorted_tuples(check_file_health(spark, str(root)))
    assert sorted(
        (unquote(path).rpartition("/")[2], *rest) for path, *rest in actual
    ) == [
        ("no footer.parquet", None, 0, True),
        ("part-0.parquet", None, 0, True),
        ("sound.parquet", 2, 2, False),
        ("torn.parquet", 50, 0, True),
    ]
