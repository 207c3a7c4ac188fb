"""Tests for text file sources, topics, archive layouts and scratch directories."""

import gzip
import json
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from loanstream.jobs.files import publish_files
from loanstream.runtime.folders import Folder
from loanstream.runtime.scratch import (
    CHECKPOINT_SETTING,
    broadcast_if_small,
    create_scratch_folder,
    scratch_scope,
)
from loanstream.runtime.settings import session_settings
from loanstream.schema import LOAN_COLUMNS
from loanstream.sources.archive import Archive
from loanstream.sources.loan_files import read_lines
from loanstream.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.builders import (
    BASE_LOAN,
    KAFKA_SCHEMA,
    make_archive_df,
    make_archive_row,
    at,
    collect_dicts,
    make_df,
    make_message,
    make_messages_df,
    collect_sorted_tuples,
    write_parquet,
)

CAMEL_CASE_NAMES = (
    "addressState annualIncome fundedAmt grade homeOwnership intRate loanAmt policyCode term"
).split()


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path):
    lines = [f"é {number}" * (number % 4) for number in range(900)]
    folder = tmp_path / "file_id=7"
    folder.mkdir()
    for name, part in [("a.txt", lines[:700]), ("b.txt", lines[700:])]:
        (folder / name).write_bytes("".join(f"{line}\r\n" for line in part).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = collect_sorted_tuples(read_lines(spark, str(tmp_path)))
    assert actual == [(7, line_no, line) for line_no, line in enumerate(lines, 1)]


def test_line_numbers_are_stable_when_parallelism_changes(spark, tmp_path):
    (tmp_path / "loans.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 3001))
    )
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    open_cost_key = "spark.sql.files.openCostInBytes"
    with session_settings(spark, {parallelism_key: "4", open_cost_key: "1"}):
        lines_df = read_lines(spark, str(tmp_path))
    with session_settings(spark, {parallelism_key: "3", open_cost_key: "1"}):
        assert collect_sorted_tuples(lines_df, "line_no", "line") == [
            (n, str(n)) for n in range(1, 3001)
        ]


def test_files_with_identical_content_get_distinct_ids(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(b" one \n\n\xfftwo")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b" one \n\n\xfftwo"))
    lines_df = read_lines(spark, str(tmp_path))
    assert collect_sorted_tuples(lines_df, "line_no", "line") == sorted(
        [(1, " one "), (2, ""), (3, "\ufffdtwo")] * 2
    )
    assert len(set(collect_sorted_tuples(lines_df, "file_id"))) == 2


def test_folder_topic_offsets_continue_across_publishes(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for values in (["a", None, ""], ["a"]):
        topic.publish(
            make_messages_df(
                spark, [make_message(0, value) for value in values]
            ).coalesce(1)
        )
    actual = collect_sorted_tuples(
        topic.read(spark), "partition_id", "msg_offset", "msg_value"
    )
    assert actual == [(0, 0, "a"), (0, 1, None), (0, 2, ""), (0, 3, "a")]


def test_missing_folder_topic_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderTopic(str(tmp_path / "absent")).read(spark)


def test_kafka_subscription_starts_at_latest_offset():
    assert KafkaTopic(
        "broker:9092", "loans", max_messages_per_trigger=500
    ).stream_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "loans",
        "startingOffsets": "latest",
        "groupIdPrefix": "loan-ingest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_read_starts_at_saved_offsets_or_timestamp():
    topic = KafkaTopic("broker:9092", "loans", partitions=3)
    starting_offsets = json.loads(
        topic.read_options({0: 7, 2: 2**40})["startingOffsets"]
    )
    assert starting_offsets == {"loans": {"0": 7, "1": -2, "2": 2**40}}
    assert topic.read_options(since=at(0))["startingTimestamp"] == "1709337540000"
    assert "startingOffsets" not in KafkaTopic("broker:9092", "loans").read_options(
        {0: 7}
    )


def test_line_number_is_sent_as_kafka_header(spark):
    line_df = make_messages_df(spark, [make_message(0, "a", key="7")]).withColumn(
        "line_no", lit(12)
    )
    assert collect_dicts(to_kafka(line_df))[0]["headers"] == [
        {"key": "line_no", "value": b"12"}
    ]


def test_large_file_is_partitioned_round_robin_by_block_and_keeps_key(spark):
    lines_df = spark.range(1, 2401).selectExpr(
        "'7' msg_key", "id line_no", "string(id) msg_value"
    )
    records_df = to_kafka(lines_df.repartition(5), partitions=6, block_lines=100)
    actual = collect_sorted_tuples(
        records_df, col("value").cast("string").cast("int"), "partition", "key"
    )
    first_partition = actual[0][1]
    assert actual == [
        (n, (first_partition + (n - 1) // 100) % 6, b"7") for n in range(1, 2401)
    ]
    assert dict(records_df.dtypes)["partition"] == "int"

    small_files_df = spark.range(600).selectExpr(
        "string(id) msg_key", "1L line_no", "'' msg_value"
    )
    partition_sizes = collect_sorted_tuples(
        to_kafka(small_files_df, partitions=6).groupBy("partition").count(), "count"
    )
    assert len(partition_sizes) == 6 and partition_sizes[-1][0] < 130


@pytest.mark.parametrize("partitions", [None, 4])
def test_kafka_publish_does_not_partition_by_key(
    spark, tmp_path, monkeypatch, partitions
):
    captured = {}

    def capture_options(writer, **options):
        captured.update(options)
        return writer

    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: captured.update(writer._df.dtypes)
    )
    (tmp_path / "loans.csv").write_text("a\nb\n")
    publish_files(
        spark, str(tmp_path), KafkaTopic("broker:9092", "loans", partitions=partitions)
    )
    assert captured["topic"] == "loans"
    assert ("partition" in captured) == bool(partitions)
    assert ("kafka.partitioner.ignore.keys" in captured) != bool(partitions)


def test_from_kafka_converts_records_to_messages(spark):
    base_record = {"partition": 3, "timestamp": at(5)}
    records = [
        base_record
        | {
            "offset": 0,
            "key": b"desk",
            "value": b"caf\xc3\xa9\xff",
            "timestampType": 1,
        },
        base_record | {"offset": 1, "timestampType": 0},
    ]
    messages_df = from_kafka(
        make_df(spark, records, KAFKA_SCHEMA), default_arrival=lit(at(8))
    )
    append_time_message, create_time_message = collect_dicts(
        messages_df.orderBy("msg_offset")
    )
    assert append_time_message == make_message(
        0, "café\ufffd", arrived=5, partition=3, key="desk"
    )
    assert create_time_message == make_message(
        1, None, arrived=8, partition=3, created=5
    )


def test_to_kafka_converts_messages_to_records(spark):
    records_df = to_kafka(
        make_messages_df(
            spark, [make_message(0, "café", key="1:2"), make_message(1, "")]
        )
    )
    assert collect_sorted_tuples(records_df) == [(b"1:2", "café".encode()), (None, b"")]


def test_both_archive_layouts_read_as_one_table(spark, tmp_path):
    camel_case_row = dict(zip(CAMEL_CASE_NAMES, BASE_LOAN.values()))
    schema = ", ".join(f"{name} string" for name in CAMEL_CASE_NAMES)
    write_id = "0f8fad5b-d9cb-469f-a165-70867728950e"
    for task in (0, 1):
        path = tmp_path / "batch_12" / f"part-0000{task}-{write_id}-c000.snappy.parquet"
        write_parquet(path, [camel_case_row], schema)
        os.utime(path, (at(task).timestamp(),) * 2)
    archive = Archive(spark, str(tmp_path))
    new_layout_df = make_archive_df(
        spark, [make_archive_row(2**33, 9)]
    ).withColumnRenamed("batch_no", "batch_id")
    for _ in range(2):
        archive.write(new_layout_df, "test")
    loan = tuple(BASE_LOAN[name] for name in LOAN_COLUMNS)
    assert collect_sorted_tuples(archive.read()) == [
        (12, at(0), *loan),
        (12, at(0), *loan),
        (2**33, at(9), *loan),
    ]


def test_archive_normalizes_column_names_across_batch_folders(spark, tmp_path):
    for batch_no, name in enumerate(["fundedAmt", "funded_amt"]):
        write_parquet(
            tmp_path / f"batch_{batch_no}" / "a.parquet",
            [{name: name}],
            f"{name} string",
        )
    archive_df = Archive(spark, str(tmp_path)).read(["batch_no", "funded_amt"])
    assert collect_sorted_tuples(archive_df) == [(0, "fundedAmt"), (1, "funded_amt")]


@pytest.mark.parametrize("name", ["", "absent"])
def test_missing_archive_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        Archive(spark, str(tmp_path / name)).read()


def test_scratch_folders_are_created_under_shared_directory(spark):
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(shared_dir or tempfile.gettempdir())
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    unscoped_folder = Folder(spark, create_scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_folder = Folder(spark, create_scratch_folder(spark, "test"))
        assert scoped_folder.exists()
    assert (unscoped_folder.exists(), scoped_folder.exists()) == (True, False)


def test_scratch_folder_on_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session, "test")


@pytest.mark.parametrize(
    ("rows", "text_length", "broadcast"),
    [(10, 10, True), (1000, 0, False), (2, 5000, False)],
)
def test_lookup_table_is_broadcast_only_when_small(
    spark, capsys, rows, text_length, broadcast
):
    lookup_df = spark.range(rows).selectExpr(
        "id", f"repeat('x', {text_length}) AS state"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(100).join(broadcast_if_small(lookup_df, 10_000), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
