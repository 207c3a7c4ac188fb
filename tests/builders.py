"""Builders for small test inputs. All loans, members and files are synthetic."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanstream.schema import (
    ARCHIVE_SCHEMA,
    DETAIL_POSITIONS,
    LINE_SCHEMA,
    LOAN_POSITIONS,
    MESSAGE_SCHEMA,
)

START = datetime(2024, 3, 1, 23, 59, tzinfo=UTC)
FIELD_POSITIONS = LOAN_POSITIONS | DETAIL_POSITIONS
FOOTER = "Total amount funded in policy code 1: 0"
KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)

BASE_LOAN = {
    "address_state": "IL",
    "annual_income": "55000",
    "funded_amt": "9500",
    "grade": "C",
    "home_ownership": "RENT",
    "int_rate": "12.62",
    "loan_amt": "10000",
    "policy_code": "1",
    "term": "36 months",
}
_RAW_FIELD_VALUES = {
    "term": " 36 months",
    "int_rate": " 12.62%",
    "job_title": "Teacher",
}


def at(seconds):
    """Return the timestamp ``seconds`` after `START`, a batch start one minute before midnight."""
    return START + timedelta(seconds=seconds)


def make_loan_fields(**overrides):
    """Build a line's 54 quoted fields. Unset fields hold their index to expose column shifts."""
    fields = [f"F{position}" for position in range(54)]
    for name, value in (BASE_LOAN | _RAW_FIELD_VALUES | overrides).items():
        fields[FIELD_POSITIONS[name]] = value
    return ['"' + field.replace('"', '""') + '"' for field in fields]


def make_loan_line(**overrides):
    return ",".join(make_loan_fields(**overrides))


def make_header_fields():
    header_names = {name: name for name in FIELD_POSITIONS} | {"member": "member_id"}
    return make_loan_fields(**header_names)


def make_header_line():
    return ",".join(make_header_fields())


def make_message(offset, value, arrived=0, partition=0, created=None, key=None):
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "msg_key": key,
        "msg_value": value,
        "created_at": None if created is None else at(created),
        "arrived_at": at(arrived),
    }


def make_archive_row(batch_no=0, written=0, **overrides):
    return {"batch_no": batch_no, "written_at": at(written)} | BASE_LOAN | overrides


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing keys with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_messages_df(spark, rows):
    return make_df(spark, rows, MESSAGE_SCHEMA)


def make_archive_df(spark, rows):
    return make_df(spark, rows, ARCHIVE_SCHEMA)


def make_lines_df(spark, *files):
    """Create a DataFrame from one list of lines per file, numbering files and lines from 1."""
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, rows, LINE_SCHEMA)


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def publish_messages(topic_dir, rows):
    """Write one message file to a folder topic, with a later mtime than the existing files."""
    file_index = len(list(Path(topic_dir).glob("*.parquet")))
    path = Path(topic_dir) / f"delivery-{file_index:04}.parquet"
    write_parquet(path, rows, MESSAGE_SCHEMA)
    mtime = START.timestamp() + file_index
    os.utime(path, (mtime, mtime))


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    table = df.toArrow()
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
