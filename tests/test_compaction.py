"""In-place compaction of closed days: rows appear exactly once before, during and after a run."""

import os
import shutil
from datetime import UTC, datetime, timedelta

import pytest

from loanstream.errors import MissingProgressError, VerificationError
from loanstream.jobs import archive as archive_jobs
from loanstream.jobs.archive import compact, compact_closed_days
from loanstream.runtime.versions import VersionedOutput
from loanstream.sources.archive import Archive
from loanstream.sources.loan_files import LandingFolder
from loanstream.sources.topics import FolderTopic
from loanstream.streaming.files import FileIngest
from loanstream.streaming.ingest import LoanIngest
from tests.builders import (
    make_archive_df,
    make_archive_row,
    at,
    publish_messages,
    make_loan_line,
    collect_sorted_tuples,
)
from tests.crashing import crash_after_trigger
from tests.live_ingest import (
    METRIC_COLUMNS,
    backfill,
    write_external_file,
    make_loan_message,
)

SECONDS_PER_DAY = 86_400
FUTURE_DATE = datetime.now(UTC).date() + timedelta(days=2)


def day(day_offset):
    return at(day_offset * SECONDS_PER_DAY).date()


def write_load(archive, load_id, *batches_and_days):
    rows = [
        make_archive_row(batch, day_offset * SECONDS_PER_DAY, funded_amt=load_id)
        for batch, day_offset in batches_and_days
    ]
    loans_df = make_archive_df(archive.spark, rows).withColumnRenamed(
        "batch_no", "batch_id"
    )
    archive.write(loans_df, load_id)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def apply_retention(archive):
    for path in (f"{archive.root}/{part}" for part in archive.replaced_parts()):
        (shutil.rmtree if os.path.isdir(path) else os.remove)(path)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "loan archive"


@pytest.fixture
def archive(spark, folder):
    """Build a three-day archive where batch 1 spans two days and day 0 has a legacy folder."""
    archive = Archive(spark, str(folder))
    write_load(archive, "trigger-0", (0, 0), (0, 0), (1, 0))
    write_load(archive, "trigger-1", (1, 1), (2, 2))
    write_external_file(folder / "batch_9" / "old é.parquet", "9")
    os.utime(folder / "batch_9" / "old é.parquet", (at(0).timestamp(),) * 2)
    return archive


def test_compaction_rewrites_only_newly_closed_days(spark, archive, folder):
    expected = collect_sorted_tuples(archive.read())
    compacted_df = compact_closed_days(spark, str(folder), day(1))
    assert collect_sorted_tuples(compacted_df, "write_date") == [(day(0),)] * 4
    assert len(set(collect_sorted_tuples(compacted_df, "file"))) == 1
    assert collect_sorted_tuples(archive.read()) == expected

    mtimes_before = get_file_mtimes(folder)
    assert compact_closed_days(spark, str(folder), day(1)).isEmpty()
    assert get_file_mtimes(folder) == mtimes_before
    assert collect_sorted_tuples(
        compact_closed_days(spark, str(folder), day(2)), "write_date"
    ) == [(day(1),)]
    assert get_file_mtimes(folder).items() >= mtimes_before.items()
    assert archive.parts() == {
        f"version=1/write_date={day(0)}",
        f"version=2/write_date={day(1)}",
        "batch_id=2/load=trigger-1",
    }
    assert len(archive.replaced_parts()) == 4
    apply_retention(archive)
    assert collect_sorted_tuples(archive.read()) == expected


def test_late_data_is_visible_immediately_and_compacted_on_next_run(
    spark, archive, folder
):
    compact_closed_days(spark, str(folder), day(3))
    apply_retention(archive)
    write_load(archive, "late", (0, 0))
    write_external_file(folder / "batch_9" / "more.parquet", "8")
    expected = collect_sorted_tuples(archive.read())
    assert len(expected) == 8
    assert collect_sorted_tuples(
        compact_closed_days(spark, str(folder), day(3)), "funded_amt"
    ) == [("late",)]
    assert archive.manifest().replaced == {"batch_id=0/load=late"}
    assert collect_sorted_tuples(archive.read()) == expected


def test_failed_compaction_leaves_archive_unchanged(
    spark, archive, folder, monkeypatch
):
    expected_rows = collect_sorted_tuples(archive.read())
    expected_parts = archive.parts()
    with monkeypatch.context() as publish_patch, pytest.raises(TypeError):
        publish_patch.setattr(VersionedOutput, "publish", None)
        compact_closed_days(spark, str(folder), day(2))
    with monkeypatch.context() as data_loss_patch, pytest.raises(VerificationError):
        data_loss_patch.setattr(
            archive_jobs, "_one_task_per_file", lambda df, _: df.limit(4)
        )
        compact_closed_days(spark, str(folder), day(2))
    assert archive.parts() == expected_parts and archive.replaced_parts() == []
    assert compact_closed_days(spark, str(folder), day(2)).count() == 5
    assert collect_sorted_tuples(archive.read()) == expected_rows


def test_compaction_skips_pending_loads_and_loads_with_open_days(spark, folder):
    archive = Archive(spark, str(folder))
    write_load(archive, "two-days", (0, 0), (0, 1))
    write_load(archive, "slow", (0, 0))
    with archive.notices.announce("slow", 0, 0):
        assert compact_closed_days(spark, str(folder), day(1)).isEmpty()
    assert collect_sorted_tuples(
        compact_closed_days(spark, str(folder), day(1)), "funded_amt"
    ) == [("slow",)]
    with pytest.raises(ValueError, match="lost"):
        compact(spark, f"{folder}/version=1", str(folder))


def test_running_ingest_continues_without_scanning_compacted_data(
    spark, live, monkeypatch
):
    live.arrive(make_loan_message(0, 0))
    write_external_file(live.loans / "batch_0" / "counted.parquet", "0.1")
    assert live.arrive(make_loan_message(1, 20)) == (2, 1, 3, "$11.10")
    backfill(spark, live.job.archive, make_loan_message(2, -100))
    assert compact_closed_days(spark, str(live.loans), FUTURE_DATE).count() == 4
    assert live.arrive(make_loan_message(3, 39)) == (2, 2, 5, "$1111.10")

    apply_retention(live.job.archive)
    backfill(
        spark, live.job.archive, make_loan_message(0, 0), make_loan_message(2, -100)
    )
    live.job.verify()
    (compacted_file,) = live.loans.glob("version=1/write_date=*/*.parquet")
    # Corrupt the file so that recomputing totals would fail if it read the compacted loans.
    compacted_file.write_bytes(bytes(compacted_file.stat().st_size))
    live.restart()
    assert live.arrive(make_loan_message(4, 40)) == (3, 1, 6, "$11111.10")

    assert compact_closed_days(spark, str(live.loans), FUTURE_DATE).count() == 2
    monkeypatch.delattr(Archive, "totals")
    assert live.arrive(make_loan_message(5, 60)) == (4, 1, 7, "$111111.10")


def test_trigger_retry_after_compaction_is_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), max_files_per_trigger=1)
    output = tmp_path / "out"
    publish_messages(topic.path, [make_loan_message(0, 0)])
    job = LoanIngest(spark, str(output))
    crash_after_trigger(job, topic, 0)
    compact_closed_days(spark, f"{output}/loans", FUTURE_DATE)
    apply_retention(job.archive)
    with pytest.raises(MissingProgressError):
        LoanIngest(spark, str(tmp_path / "other"), archive=f"{output}/loans").drain(
            topic
        )

    publish_messages(topic.path, [make_loan_message(1, 20)])
    report_df = LoanIngest(spark, str(output)).drain(topic)
    assert collect_sorted_tuples(report_df, *METRIC_COLUMNS) == [
        (1, 1, 1, "$1.00"),
        (2, 1, 2, "$11.00"),
    ]
    assert collect_sorted_tuples(job.archive.read(["msg_offset"])) == [(0,), (1,)]


def test_compacted_load_is_not_overwritten_or_duplicated(spark, tmp_path):
    landing = LandingFolder(str(tmp_path / "landing"))
    output = str(tmp_path / "out")
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "loans.csv").write_text(make_loan_line())
    job = FileIngest(spark, output)
    crash_after_trigger(job, landing, 0)
    for load_id in ("first", "second"):
        write_load(job.archive, load_id, (0, 0))
        compact_closed_days(spark, f"{output}/loans", FUTURE_DATE)
        apply_retention(job.archive)
    FileIngest(spark, output).drain(landing)
    with pytest.raises(ValueError, match="compacted"):
        write_load(job.archive, "first", (0, 0), (0, 0))
    assert collect_sorted_tuples(job.archive.read(["funded_amt"])) == [
        ("9500",),
        ("first",),
        ("second",),
    ]


def test_new_file_at_replaced_path_is_visible_and_not_marked_replaced(
    spark, archive, folder
):
    compact_closed_days(spark, str(folder), day(3))
    apply_retention(archive)
    write_external_file(folder / "batch_9" / "old é.parquet", "7", "8")
    assert archive.replaced_parts() == []
    expected = collect_sorted_tuples(archive.read())
    assert len(expected) == 8

    compacted_df = compact_closed_days(spark, str(folder), FUTURE_DATE)
    assert collect_sorted_tuples(compacted_df, "funded_amt") == [("7",), ("8",)]
    assert archive.replaced_parts() == ["batch_9/old é.parquet"]
    assert collect_sorted_tuples(archive.read()) == expected


def test_archive_copy_with_different_mtimes_has_same_rows(spark, archive, tmp_path):
    compact_closed_days(spark, archive.root.path, day(3))
    shutil.copytree(
        archive.root.path, tmp_path / "mirror", copy_function=shutil.copyfile
    )
    assert collect_sorted_tuples(
        Archive(spark, str(tmp_path / "mirror")).read()
    ) == collect_sorted_tuples(archive.read())


def test_running_ingest_counts_new_file_at_replaced_path(spark, live):
    reused_path = live.loans / "batch_0" / "part-0.parquet"
    write_external_file(reused_path, "0.1")
    live.arrive(make_loan_message(0, 0))
    compact_closed_days(spark, str(live.loans), FUTURE_DATE)
    assert live.arrive(make_loan_message(1, 20)) == (2, 1, 3, "$11.10")
    apply_retention(live.job.archive)
    write_external_file(reused_path, "0.01", "0.01")
    assert live.arrive(make_loan_message(2, 40)) == (3, 1, 6, "$111.12")
    compact_closed_days(spark, str(live.loans), FUTURE_DATE)
    assert live.arrive(make_loan_message(3, 60)) == (4, 1, 7, "$1111.12")
    live.job.verify()


def test_stored_totals_are_invalidated_when_partition_files_change(spark, live):
    live.arrive(make_loan_message(0, 0))
    compact_closed_days(spark, str(live.loans), FUTURE_DATE)
    assert live.arrive(make_loan_message(1, 20)) == (2, 1, 2, "$11.00")
    (compacted_file,) = live.loans.glob("version=1/write_date=*/*.parquet")
    original_bytes = compacted_file.read_bytes()
    # Simulate corruption by truncating the file before its Parquet footer.
    compacted_file.write_bytes(original_bytes[:100])
    assert live.arrive(make_loan_message(2, 40)) == (3, 1, None, None)
    compacted_file.unlink()
    assert live.arrive(make_loan_message(3, 60)) == (4, 1, 3, "$1110.00")
    compacted_file.write_bytes(original_bytes)
    assert live.arrive(make_loan_message(4, 80)) == (5, 1, 5, "$11111.00")
    live.job.verify()


def test_compaction_skips_corrupt_parts_and_compacts_rest_of_day(
    spark, archive, folder, caplog
):
    expected = collect_sorted_tuples(archive.read())
    corrupt_paths = [
        folder / "batch_9" / "cut.parquet",
        folder / "batch_id=0/load=trigger-0/a.parquet",
    ]
    for path in corrupt_paths:
        # Simulate a corrupt Parquet file.
        path.write_bytes(b"PAR1 and no footer")
    assert compact_closed_days(spark, str(folder), day(1)).count() == 2
    assert "batch_9/cut.parquet" in caplog.text
    assert archive.replaced_parts() == [
        "batch_9/old é.parquet",
        "batch_id=1/load=trigger-0",
    ]

    for path in corrupt_paths:
        path.unlink()
    assert compact_closed_days(spark, str(folder), day(1)).count() == 2
    assert collect_sorted_tuples(archive.read()) == expected


def test_concurrently_modified_part_is_not_replaced(
    spark, archive, folder, monkeypatch
):
    original_draft = VersionedOutput.draft
    load_dir = folder / "batch_id=1" / "load=trigger-0"

    def draft_with_concurrent_write(versioned_output):
        shutil.copyfile(next(load_dir.glob("*.parquet")), load_dir / "late.parquet")
        return original_draft(versioned_output)

    with monkeypatch.context() as patch, pytest.raises(
        VerificationError, match="changed"
    ):
        patch.setattr(VersionedOutput, "draft", draft_with_concurrent_write)
        compact_closed_days(spark, str(folder), day(1))
    assert archive.read().count() == 7
    assert compact_closed_days(spark, str(folder), day(1)).count() == 5
    assert archive.read().count() == 7


def test_empty_archive_compacts_to_empty_version(spark, tmp_path):
    make_archive_df(spark, []).write.parquet(str(tmp_path / "empty"))
    assert compact(spark, str(tmp_path / "empty"), str(tmp_path / "copy")).isEmpty()
    compacted = Archive(spark, str(tmp_path / "copy"))
    assert compacted.read().isEmpty() and compacted.totals(compacted.parts()).isEmpty()
