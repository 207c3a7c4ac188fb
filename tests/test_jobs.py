"""Tests for batch jobs: stored output, error handling and idempotency."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from loanstream.errors import VerificationError
from loanstream.jobs import archive as archive_jobs
from loanstream.jobs import files, recovery
from loanstream.jobs.reconcile import compare_totals, reconcile_stream_with_batch
from loanstream.operators.parsing import find_rejected_lines
from loanstream.operators.totals import OpeningBalance
from loanstream.runtime.folders import Folder
from loanstream.runtime.versions import VersionedOutput
from loanstream.schema import (
    ARCHIVE_COLUMNS,
    ARCHIVE_SCHEMA,
    COMMIT_SCHEMA,
    LOAN_COLUMNS,
    LOAN_SCHEMA,
    RUN_SCHEMA,
)
from loanstream.sources.archive import Archive
from loanstream.sources.topics import FolderTopic
from loanstream.streaming.timelines import PublisherSessions
from tests.awkward_tables import generate_fuzz_archive
from tests.builders import (
    BASE_LOAN,
    FOOTER,
    make_archive_df,
    make_archive_row,
    at,
    publish_messages,
    make_df,
    make_header_fields,
    make_header_line,
    make_loan_fields,
    make_loan_line,
    make_message,
    make_messages_df,
    collect_sorted_tuples,
    write_parquet,
)

FILE_LINES = [
    "Loan extract",
    make_header_line(),
    make_loan_line(),
    make_loan_line(funded_amt="n/a"),
    "",
    FOOTER,
]


@pytest.fixture
def loan_files(tmp_path):
    (tmp_path / "files").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "files" / name).write_text("\n".join(FILE_LINES) + "\n")
    return str(tmp_path / "files")


@pytest.fixture
def numbered_folders(spark, tmp_path):
    rows = generate_fuzz_archive()
    for batch_no in {row["batch_no"] for row in rows}:
        batch = [row for row in rows if row["batch_no"] == batch_no]
        write_parquet(
            tmp_path / "old" / f"batch_{batch_no}" / "loans.parquet", batch, LOAN_SCHEMA
        )
    return str(tmp_path / "old")


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def test_file_totals_aggregates_text_files(spark, loan_files):
    totals_df = files.file_totals(spark, loan_files, "il")
    assert collect_sorted_tuples(totals_df) == [
        (12, 4, 8, 4, Decimal("19000.00"), 2, "$19000.00")
    ]


def test_text_files_are_published_line_by_line(spark, loan_files, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    files.publish_files(spark, loan_files, topic)
    published_df = files.read_published_lines(spark, topic)
    assert collect_sorted_tuples(published_df, "line_no", "msg_value") == sorted(
        [*enumerate(FILE_LINES, 1)] * 2
    )
    sessions_df = PublisherSessions(spark, str(tmp_path / "sessions")).drain(topic)
    assert sessions_df.count() == 2


def test_streaming_totals_match_batch_totals(spark, loan_files, tmp_path):
    comparison_df = reconcile_stream_with_batch(
        spark, loan_files, str(tmp_path / "work"), steps=3
    )
    assert collect_sorted_tuples(comparison_df) == [
        (4, 4, Decimal("19000.00"), Decimal("19000.00"), True)
    ]
    assert len(list(tmp_path.glob("work/ingest/rejects/trigger_id=*"))) > 1
    assert len(list(tmp_path.glob("work/ingest/loans/batch_id=*"))) > 1


def test_compare_totals_raises_on_one_cent_mismatch(spark):
    with pytest.raises(VerificationError):
        compare_totals(
            spark,
            OpeningBalance(4, Decimal("1.00")),
            OpeningBalance(4, Decimal("1.01")),
        )


def test_load_files_maps_columns_by_header(spark, tmp_path):
    def make_line_with_extra_column(fields):
        return ",".join([*fields[:20], '"new"', *fields[20:]])

    lines = [
        make_loan_line(),
        make_line_with_extra_column(make_header_fields()),
        make_line_with_extra_column(make_loan_fields()),
        '"torn',
        "short",
        "id,member_id",
        make_loan_line(),
    ]
    (tmp_path / "loans.csv").write_text("\n".join(lines))
    for _ in range(2):
        loans_df = files.load_files(
            spark, str(tmp_path / "loans.csv"), str(tmp_path / "out")
        )
        assert collect_sorted_tuples(loans_df, "line_no", *BASE_LOAN) == [
            (n, *BASE_LOAN.values()) for n in (1, 3)
        ]
    rejects_df = spark.read.parquet(
        f"{VersionedOutput(spark, str(tmp_path / 'out')).current()}/set_aside"
    )
    reasons = ["header", "malformed", "short", "header", "incomplete_header"]
    assert collect_sorted_tuples(rejects_df, "line_no", "reason") == list(
        zip([2, 4, 5, 6, 7], reasons)
    )


def test_preview_truncates_long_values(spark, tmp_path, capsys):
    edge_case_loan = BASE_LOAN | {
        "grade": None,
        "term": "é" * 21,
        "home_ownership": "x" * 20,
    }
    write_parquet(tmp_path / "batch_0" / "loans.parquet", [edge_case_loan], LOAN_SCHEMA)
    write_parquet(
        tmp_path / "batch_id=1" / "loans.parquet", [BASE_LOAN] * 2, LOAN_SCHEMA
    )
    truncated_loan = edge_case_loan | {"term": "é" * 17 + "..."}
    expected = [tuple(loan.values()) for loan in (BASE_LOAN, BASE_LOAN, truncated_loan)]
    assert collect_sorted_tuples(archive_jobs.preview(spark, str(tmp_path))) == expected
    assert truncated_loan["term"] in capsys.readouterr().out


def test_preview_is_limited_to_twenty_rows(spark, numbered_folders):
    assert archive_jobs.preview(spark, numbered_folders).count() == 20


def test_migration_preserves_rows_and_is_idempotent(spark, numbered_folders, tmp_path):
    source_snapshot = {path: path.read_bytes() for path in tmp_path.glob("old/*/*")}
    expected = collect_sorted_tuples(
        make_archive_df(spark, generate_fuzz_archive()), "batch_no", *LOAN_COLUMNS
    )
    for _ in range(2):
        migrated_df = archive_jobs.migrate(
            spark, numbered_folders, str(tmp_path / "new")
        )
        assert collect_sorted_tuples(migrated_df) == expected
    assert {
        path: path.read_bytes() for path in tmp_path.glob("old/*/*")
    } == source_snapshot
    source_df, target_df = (
        Archive(spark, str(tmp_path / name)).read() for name in ("old", "new")
    )
    assert collect_sorted_tuples(target_df) == collect_sorted_tuples(source_df)


def test_migration_rejects_same_source_and_target(spark, numbered_folders):
    with pytest.raises(ValueError):
        archive_jobs.migrate(spark, numbered_folders, numbered_folders)


def test_verify_counts_raises_on_per_batch_mismatch(spark):
    source_df = make_archive_df(spark, [make_archive_row(0), make_archive_row(1)])
    with pytest.raises(VerificationError):
        archive_jobs.verify_counts(
            source_df, make_archive_df(spark, [make_archive_row(0)] * 2), "batch_no"
        )


def test_compaction_preserves_rows_and_splits_large_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_jobs, "MIN_ROWS_PER_FILE", 400)
    rows = generate_fuzz_archive() + [make_archive_row(3, 0)] * 900
    write_parquet(tmp_path / "archive.parquet", rows, ARCHIVE_SCHEMA)
    for _ in range(2):
        compacted_df = archive_jobs.compact(
            spark, str(tmp_path / "archive.parquet"), str(tmp_path / "out")
        )
    for root in (
        str(tmp_path / "out"),
        VersionedOutput(spark, str(tmp_path / "out")).current().path,
    ):
        assert collect_sorted_tuples(
            Archive(spark, root).read()
        ) == collect_sorted_tuples(make_archive_df(spark, rows))

    expected = []
    for day in sorted({row["written_at"].date() for row in rows}):
        day_rows = [row for row in rows if row["written_at"].date() == day]
        writes = {(row["batch_no"], row["written_at"]) for row in day_rows}
        distinct_loans = {tuple(row[name] for name in LOAN_COLUMNS) for row in day_rows}
        expected.append(
            (
                day,
                len(writes),
                len(day_rows),
                len(distinct_loans),
                -(-len(day_rows) // 400),
            )
        )
    assert (
        collect_sorted_tuples(
            archive_jobs.compaction_summary(compacted_df).drop("funded_total")
        )
        == expected
    )


def test_compaction_reads_batch_folders(spark, numbered_folders, tmp_path):
    compacted_df = archive_jobs.compact(spark, numbered_folders, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        compacted_df, *ARCHIVE_COLUMNS
    ) == collect_sorted_tuples(Archive(spark, numbered_folders).read())
    assert len(compacted_df.inputFiles()) == 1


def test_compaction_is_not_published_when_verification_fails(
    spark, numbered_folders, tmp_path, monkeypatch
):
    archive_jobs.compact(spark, numbered_folders, str(tmp_path / "out"))
    monkeypatch.setattr(
        archive_jobs,
        "_one_task_per_file",
        lambda df, _: df.withColumn("grade", lit("A")),
    )
    with pytest.raises(VerificationError):
        archive_jobs.compact(spark, numbered_folders, str(tmp_path / "out"))
    assert (
        VersionedOutput(spark, str(tmp_path / "out"))
        .current()
        .path.endswith("version=1")
    )


def test_validation_quarantines_invalid_rows_with_raw_values(spark, tmp_path):
    rows = [
        make_archive_row(address_state="il"),
        make_archive_row(term="3 years", funded_amt="$7"),
    ]
    write_parquet(tmp_path / "archive.parquet", rows, ARCHIVE_SCHEMA)
    archive_jobs.validate(
        spark, str(tmp_path / "archive.parquet"), str(tmp_path / "out")
    )
    version = VersionedOutput(spark, str(tmp_path / "out")).current()
    valid_df = spark.read.parquet(f"{version}/status=valid")
    assert collect_sorted_tuples(valid_df, "address_state", "funded_amt", "term") == [
        ("IL", Decimal(9500), 36)
    ]
    quarantined_df = spark.read.parquet(f"{version}/status=quarantined")
    actual = collect_sorted_tuples(
        quarantined_df, "failed_columns", "original.funded_amt", "original.term"
    )
    assert actual == [("funded_amt,term", "$7", "3 years")]


def test_quarantine_rejects_does_not_write_duplicates(spark, tmp_path):
    quarantine = Folder(spark, str(tmp_path / "quarantine"))
    messages = [
        make_message(0, ""),
        make_message(1, make_loan_line()),
        make_message(2, ""),
    ]
    for end in (2, 3):
        quarantined_df = recovery.quarantine_rejects(
            make_messages_df(spark, messages[:end]), quarantine
        )
    assert collect_sorted_tuples(quarantined_df, "msg_offset") == [(0,), (2,)]


def test_recover_rejects_is_idempotent(spark, archive, tmp_path):
    values = [
        make_loan_line(job_title="member_id"),
        ", ".join(make_loan_fields()),
        make_header_line(),
        None,
        '"x',
    ]
    messages_df = make_messages_df(
        spark, [make_message(n, value) for n, value in enumerate(values)]
    )
    quarantine = Folder(spark, str(tmp_path / "quarantine"))
    rejects_df = find_rejected_lines(messages_df, "msg_value")
    for _ in range(2):
        recovered_df = recovery.recover_rejects(rejects_df, archive, quarantine)
        assert collect_sorted_tuples(recovered_df, "msg_offset", "reason") == [
            (0, "header"),
            (1, "short"),
        ]
    assert collect_sorted_tuples(archive.batches(), "msg_offset", "address_state") == [
        (0, "IL"),
        (1, "IL"),
    ]
    assert collect_sorted_tuples(
        recovery.read_quarantine(quarantine), "msg_offset"
    ) == [(2,), (3,), (4,)]


def test_backfill_inserts_only_missing_records(spark, archive):
    messages = [
        make_message(n, make_loan_line(), arrival_time)
        for n, arrival_time in enumerate([-9e5, 10, 20, 9e5])
    ]
    runs_df = make_df(
        spark, [{"run_id": 1, "started_at": at(10), "stopped_at": at(20)}], RUN_SCHEMA
    )
    for end in (3, 4, 4):
        missed_df = recovery.backfill_downtime(
            make_messages_df(spark, messages[:end]), runs_df, archive
        )
    assert collect_sorted_tuples(missed_df, "msg_offset", "resumed_at") == [
        (0, at(10)),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_tuples(archive.batches(), "msg_offset") == [(0,), (2,), (3,)]


def test_replay_commits_offsets_only_after_writing_records(
    spark, archive, tmp_path, monkeypatch
):
    publish_messages(
        tmp_path / "topic",
        [make_message(n, make_loan_line(), partition=n % 2) for n in range(4)],
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    commit = {"partition_id": 0, "group_name": "loan-ingest", "next_offset": 1}
    commits_df = make_df(spark, [commit | {"committed_at": at(1e10)}], COMMIT_SCHEMA)
    commit_log = Folder(spark, str(tmp_path / "commits"))

    def run_replay():
        summary_df = recovery.replay(topic, commits_df, archive, commit_log)
        return collect_sorted_tuples(
            summary_df, "partition_id", "start_offset", "record_count", "next_offset"
        )

    with monkeypatch.context() as patch:
        patch.setattr(archive, "write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_replay()
    assert run_replay() == [(0, 1, 1, 3), (1, None, 2, 4)]
    assert run_replay() == [(0, 3, 0, 3), (1, 4, 0, 4)]
    assert collect_sorted_tuples(archive.batches(), "msg_offset") == [(1,), (2,), (3,)]
