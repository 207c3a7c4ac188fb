"""Tests for streaming sink tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from loanstream.runtime.folders import Folder
from loanstream.streaming import tables
from loanstream.streaming.tables import MergedTable, TriggerLog, merge_by_aggregation
from tests.builders import make_df, collect_sorted_tuples

SCHEMA = "key bigint, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return MergedTable(
        Folder(spark, str(tmp_path / "table")), SCHEMA, merge_by_aggregation("key")
    )


def make_single_row_df(spark, key, amount):
    return make_df(spark, [{"key": key, "amount": amount}], SCHEMA)


def test_merged_table_add_is_idempotent_and_compacts_parts(spark, table):
    assert table.read().isEmpty()
    expected = Counter()
    for trigger_id in range(9):
        expected[trigger_id % 3] += 10**trigger_id
        for _ in range(1 + trigger_id % 2):
            table.add(
                make_single_row_df(spark, trigger_id % 3, 10**trigger_id), trigger_id
            )
        current_df = table.read()
        assert collect_sorted_tuples(current_df) == sorted(expected.items())
        folders = {path.rpartition("/")[0] for path in current_df.inputFiles()}
        assert len(folders) == (trigger_id + 1).bit_count()


def test_read_ignores_uncommitted_trigger(spark, table, tmp_path):
    table.add(make_single_row_df(spark, 1, 5), 0)
    (tmp_path / "table" / "_parts" / "trigger_id=1" / "_temporary").mkdir(parents=True)
    assert collect_sorted_tuples(table.read()) == [(1, 5)]


def test_merged_folders_are_removed_only_by_the_run_that_wrote_them(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "_GRACE_TRIGGERS", 1)
    table.add(make_single_row_df(spark, 1, 1), 0)
    restarted_table = MergedTable(table.folder, SCHEMA, table.merge)
    for trigger_id in range(1, 5):
        restarted_table.add(make_single_row_df(spark, 1, 1), trigger_id)
    assert table.parts.numbers("trigger_id=") == [0, 3, 4]
    assert collect_sorted_tuples(restarted_table.read()) == [(1, 5)]


def test_published_snapshot_has_one_row_per_key_across_restarts(spark, table):
    for trigger_id in range(3):
        restarted_table = MergedTable(table.folder, SCHEMA, table.merge)
        restarted_table.add(make_single_row_df(spark, 1, 10**trigger_id), trigger_id)
        restarted_table.publish()
    assert collect_sorted_tuples(
        spark.read.parquet(table.folder.path), "key", "amount"
    ) == [(1, 111)]


def test_span_limits_compaction_per_trigger(spark, table):
    bounded_table = MergedTable(table.folder, SCHEMA, table.merge, span=2)
    for trigger_id in range(4):
        bounded_table.add(make_single_row_df(spark, trigger_id, 1), trigger_id)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{bounded_table.parts}/trigger_id=3")
    ) == [(2, 1), (3, 1)]
    assert collect_sorted_tuples(bounded_table.read()) == [(key, 1) for key in range(4)]


def test_consolidate_compacts_old_folders_outside_triggers(spark, table):
    bounded_table = MergedTable(table.folder, SCHEMA, table.merge, span=1)
    for trigger_id in range(10):
        bounded_table.add(
            make_single_row_df(spark, trigger_id % 2, 10**trigger_id), trigger_id
        )
        if trigger_id >= 4:
            bounded_table.consolidate()
    reloaded_df = MergedTable(table.folder, SCHEMA, table.merge, span=1).read()
    assert collect_sorted_tuples(reloaded_df) == [(0, 101010101), (1, 1010101010)]
    assert len({path.rpartition("/")[0] for path in reloaded_df.inputFiles()}) == 3
    assert bounded_table.parts.numbers("merged_through=") == [7]


@pytest.mark.parametrize("step", ["write", "switch"])
def test_failed_publish_preserves_previous_snapshot(spark, table, monkeypatch, step):
    def read_snapshot():
        return collect_sorted_tuples(
            spark.read.parquet(table.folder.path), "key", "amount"
        )

    def failing_move(folder, target, original_move_to=Folder.move_to):
        if folder.has("_THROUGH_1_*"):
            raise OSError("killed")
        original_move_to(folder, target)

    table.add(make_single_row_df(spark, 1, 1), 0)
    table.publish()
    table.add(make_single_row_df(spark, 1, 10), 1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="killed"):
        if step == "write":
            failing_df = table.read().withColumn(
                "key", raise_error("killed").cast("long")
            )
            patch.setattr(table, "read", lambda _: failing_df)
        else:
            patch.setattr(Folder, "move_to", failing_move)
        table.publish()
    assert read_snapshot() == [(1, 1)]
    table.publish()
    assert read_snapshot() == [(1, 11)]


def test_publish_skips_unchanged_table_and_removes_only_own_snapshots(spark, table):
    table.add(make_single_row_df(spark, 1, 1), 0)
    table.publish()
    original_files = spark.read.parquet(table.folder.path).inputFiles()
    restarted_table = MergedTable(table.folder, SCHEMA, table.merge)
    restarted_table.publish()
    assert spark.read.parquet(table.folder.path).inputFiles() == original_files
    for trigger_id in (1, 2):
        restarted_table.add(make_single_row_df(spark, 1, 1), trigger_id)
        restarted_table.publish()
    assert collect_sorted_tuples((table.folder / "_snapshots").read(SCHEMA)) == [(1, 1)]


def test_trigger_log_overwrites_replayed_trigger(spark, tmp_path):
    log = TriggerLog(Folder(spark, str(tmp_path / "log")), SCHEMA)
    for trigger_id, amount in [(0, 1), (1, 2), (1, 3)]:
        log.write(make_single_row_df(spark, 7, amount), trigger_id)
    assert collect_sorted_tuples(log.read()) == [(7, 1), (7, 3)]


def test_trigger_log_compaction_preserves_rows_and_reduces_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "CHUNK_TRIGGERS", 3)
    log = TriggerLog(Folder(spark, str(tmp_path / "log")), SCHEMA)
    trigger_ids = [0, 1, 2, 3, 5, 6]
    for trigger_id in trigger_ids:
        log.write(make_single_row_df(spark, trigger_id, 1), trigger_id)
        log.consolidate()
    assert len(log.read().inputFiles()) == 3
    for df in (log.read(), spark.read.parquet(log.folder.path)):
        assert collect_sorted_tuples(df, "key") == [(key,) for key in trigger_ids]
    assert collect_sorted_tuples(log.read(through=3), "key") == [(0,), (1,), (2,), (3,)]
