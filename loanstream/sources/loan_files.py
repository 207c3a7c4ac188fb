"""Read loan files as a DataFrame of lines.

Files are UTF-8 text; a leading byte-order mark is not part of the first line. A file's id is a
hash of its path. A multipart file is stored in a directory named ``file_id=<n>``, and its parts,
sorted by name, make up file n.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    make_valid_utf8,
    monotonically_increasing_id,
    substring_index,
    when,
    xxhash64,
)

from loanstream.operators.scans import sum_before, window_scan
from loanstream.runtime.folders import Folder, file_stream_reader
from loanstream.runtime.scratch import broadcast_if_small, materialize
from loanstream.schema import LINE_SCHEMA


@dataclass(frozen=True)
class LandingFolder:
    """A streaming source over a landing directory into which complete loan files are moved."""

    path: str
    max_files_per_trigger: int | None = None

    def stream(self, spark: SparkSession, progress_dir: Folder) -> DataFrame:
        """Stream each new file's lines with ``file_id`` and ``arrived_at`` (modification time)."""
        reader = file_stream_reader(spark)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        text_df = reader.text(self.path)
        modified_at = col("_metadata.file_modification_time")
        return text_df.select(
            _file_id_column(), _line_column(), modified_at.alias("arrived_at")
        )


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read ``file_id``, ``line_no`` and ``line`` from text files or from a table of lines.

    A path ending in ``.parquet`` is read as a table. Numbering text files materializes a temporary
    copy of them; ``numbered=False`` avoids that cost by omitting ``line_no``.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines = spark.read.schema(LINE_SCHEMA).parquet(path)
        return lines if numbered else lines.drop("line_no")
    text_df = Folder(spark, path).load(
        spark.read.option("recursiveFileLookup", True), "text"
    )
    return (
        _number_lines(text_df)
        if numbered
        else text_df.select(_file_id_column(), _line_column())
    )


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number each file's lines without shuffling the file into a single task.

    A task reads each of its splits sequentially, so row ids are consecutive within a split. Split
    boundaries depend on the available cores, so the text is scanned once and materialized with its
    split metadata. Only the per-split line counts are shuffled.
    """
    scanned = text_df.select(
        _file_id_column(),
        col("_metadata.file_path").alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        _line_column(),
    )
    lines = materialize(scanned)
    split_key = ["file_id", "part", "split_start"]
    splits = lines.groupBy(*split_key).agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("line_count")
    )
    splits = window_scan(
        splits,
        ["file_id"],
        ["part", "split_start"],
        lines_above=sum_before(col("line_count")),
    )
    line_no = col("lines_above") + col("row_id") - col("first_row_id") + 1
    return lines.join(broadcast_if_small(splits), split_key).select(
        "file_id", line_no.alias("line_no"), "line"
    )


def _file_id_column() -> Column:
    path = col("_metadata.file_path")
    id_text = substring_index(substring_index(path, "/file_id=", -1), "/", 1)
    explicit_id = when(path.contains("/file_id="), id_text.try_cast("long"))
    return coalesce(explicit_id, xxhash64(path)).alias("file_id")


def _line_column() -> Column:
    return make_valid_utf8("value").alias("line")
