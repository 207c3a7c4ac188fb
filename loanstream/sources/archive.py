"""The loan archive: Snappy-compressed Parquet, partitioned by batch.

Batches are written to ``batch_id=<n>/load=<name>``. The load name identifies the writer (a stream
trigger, a backfill or a migration), so a rerun overwrites only that writer's files.

Three other layouts can also be read, alone or mixed with this one: ``batch_<n>`` folders containing
only the nine loan columns, ``version=<n>`` folders written by compaction, and a plain table with
``batch_no`` and ``written_at`` columns. The `inventory` module determines which files are active.
"""

import math
import re
import uuid
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from loanstream.operators.totals import (
    FUNDING_FIELDS,
    STATE_SUMS_SCHEMA,
    aggregate_by_state,
)
from loanstream.runtime.folders import Folder
from loanstream.runtime.local_rows import empty_table
from loanstream.runtime.scratch import broadcast_if_small, cached
from loanstream.runtime.versions import VERSION_PREFIX, VersionedOutput
from loanstream.schema import ARCHIVE_COLUMNS, LOAN_COLUMNS, LOAN_SCHEMA, MESSAGE_KEY
from loanstream.sources.inventory import (
    BATCH_PREFIX,
    TRIGGER_PREFIX,
    Manifest,
    LoadMarkerStore,
    folder_of,
    sum_part_sizes,
    list_part_files,
    list_stored_parts,
)

RETAINED_COLUMNS = (*ARCHIVE_COLUMNS, "load", *MESSAGE_KEY, "file_id")
TOTALS_TABLE = "_totals"
TOTALS_SCHEMA = f"load string, {STATE_SUMS_SCHEMA}"

_BATCH_FOLDERS = f"{BATCH_PREFIX}*"
_NUMBERED_FOLDERS = "batch_[0-9]*"
_NUMBERED = re.compile("batch_[0-9]")
# Lineage columns stored alongside the loan columns; null when the writer does not provide them.
_ORIGIN_TYPES = {
    "written_at": "timestamp",
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "file_id": "bigint",
}
_ORIGIN_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _ORIGIN_TYPES.items())
_CAMEL_CASE = {
    name: re.sub("_(.)", lambda m: m[1].upper(), name) for name in LOAN_COLUMNS
}
# Each file in a batch_<n> folder may use either snake_case or camelCase column names.
COLUMN_NAME_VARIANTS = tuple(dict.fromkeys([*_CAMEL_CASE, *_CAMEL_CASE.values()]))
NUMBERED_SCHEMA = ", ".join(
    [*(f"{name} string" for name in COLUMN_NAME_VARIANTS), _ORIGIN_SCHEMA]
)
_BATCH_SCHEMA = f"batch_id bigint, load string, path string, position bigint, {LOAN_SCHEMA}, {_ORIGIN_SCHEMA}"
_ROWS_PER_TASK = 4_000_000
_FEW_BATCHES = 3


class Archive:
    """Reader and writer for the loan archive under a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.notices = LoadMarkerStore(self.root)

    def write(self, df: DataFrame, load: str, batch_ids: Collection[int] = ()) -> None:
        """Write loans to their ``batch_id`` partitions, overwriting this load's files in each.

        Loads other than ingest triggers write a load marker first, so a running ingest detects
        them immediately even if the writer fails. Passing ``batch_ids`` avoids an extra scan to
        find the marker's batch range. Raises `ValueError` if such a load has already been
        compacted, since it can no longer be overwritten.
        """
        load_marker = nullcontext()
        if not load.startswith(TRIGGER_PREFIX):
            if any(m.load == load for m in self.notices.read()) and self.has_compacted(
                load
            ):
                raise ValueError(
                    f"the load {load!r} is compacted already; use another name"
                )
            ids = (
                batch_ids
                or df.agg(F.min("batch_id"), F.max("batch_id")).fillna(0).first()
            )
            load_marker = self.notices.announce(load, min(ids), max(ids))
        lineage_columns = _origin_columns(df, current_timestamp())
        with load_marker:
            (
                df.select(
                    *LOAN_COLUMNS, *lineage_columns, "batch_id", lit(load).alias("load")
                )
                .write.partitionBy("batch_id", "load")
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.root.path, compression="snappy")
            )

    def write_messages(
        self, df: DataFrame, load: str, retry_trigger_id: int | None = None
    ) -> list[int]:
        """Write loans consumed from the topic and return their batch IDs.

        A live trigger spans one or two batches and is written without repartitioning. A backlog
        spans many and is range-partitioned first, so each task does not write to every folder.
        This also splits a very large batch across tasks. ``df`` should be cached or materialized.

        Pass ``retry_trigger_id`` if this may be a retry of that trigger, to skip messages that
        have already been compacted.
        """
        batch_counts = dict(df.groupBy("batch_id").count().collect())
        output_df = df.select("batch_id", *MESSAGE_KEY, *LOAN_COLUMNS)
        if retry_trigger_id is not None and (
            parts := self._compacted_since(retry_trigger_id)
        ):
            compacted_df = self.read(["load", *MESSAGE_KEY], parts).filter(
                col("load") == load
            )
            output_df = output_df.join(compacted_df, list(MESSAGE_KEY), "left_anti")
        if len(batch_counts) > _FEW_BATCHES:
            min_tasks = min(
                len(batch_counts), self.spark.sparkContext.defaultParallelism
            )
            num_tasks = max(
                min_tasks, math.ceil(sum(batch_counts.values()) / _ROWS_PER_TASK)
            )
            output_df = output_df.repartitionByRange(
                num_tasks, "batch_id", *MESSAGE_KEY
            )
        if batch_counts:
            self.write(output_df, load, batch_counts)
        return sorted(batch_counts)

    def add_missing(self, df: DataFrame, label: str) -> None:
        """Append loans whose message is not yet archived. ``df`` should be cached or materialized.

        Only one job may use a ``label`` at a time, so this closes any load markers that failed
        jobs left open under it.
        """
        self.notices.close(f"{label}-")
        load = f"{label}-{uuid.uuid4().hex}"
        if not self.has_loans():
            self.write_messages(df, load)
            return
        # Limit the shuffle to archived messages within the incoming offset ranges.
        offset_ranges_df = df.groupBy("partition_id").agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        keys_df = self.read(MESSAGE_KEY).join(
            broadcast_if_small(offset_ranges_df), "partition_id"
        )
        existing_df = keys_df.filter("msg_offset BETWEEN first_offset AND last_offset")
        with cached(df.join(existing_df, list(MESSAGE_KEY), "left_anti")) as missing_df:
            self.write_messages(missing_df, load)

    def has_load(self, prefix: str) -> bool:
        """Return whether any stored or recently compacted batch has a load with this prefix."""
        is_replaced = any(
            f"/load={prefix}" in part for part in self._published().replaced
        )
        return is_replaced or self.root.has(f"{_BATCH_FOLDERS}/load={prefix}*")

    def has_compacted(self, load: str) -> bool:
        """Return whether any loans from the given non-trigger load have been compacted."""
        day_parts = list_stored_parts(self.root, self._published().versions)
        return (
            bool(day_parts)
            and not self.totals(day_parts).filter(col("load") == load).isEmpty()
        )

    def has_loans(self) -> bool:
        """Return whether the archive contains data in any layout."""
        return self.root.exists() and (
            self.root.is_file() or self.root.has(_BATCH_FOLDERS) or bool(self.parts())
        )

    def has_only_versions(self) -> bool:
        """Return whether all data is in compacted versions, which a full rebuild would replace."""
        uncompacted = (
            part
            for part in list_stored_parts(self.root)
            if not part.startswith(VERSION_PREFIX)
        )
        return not (self.root.is_file() or any(uncompacted))

    def has_numbered_batches(self) -> bool:
        """Return whether any ``batch_<n>`` folder exists."""
        return self.root.has(_NUMBERED_FOLDERS)

    def manifest(self) -> Manifest:
        """Return the latest published compaction manifest, reconciled with the current files."""
        published = self._published()
        return published.given(self._sizes(published.replaced_files))

    def parts(self) -> set[str]:
        """Return the active parts, which together contain each stored record exactly once."""
        stored_parts = list_stored_parts(self.root)
        return set(filter(self.manifest().counts, stored_parts))

    def replaced_parts(self) -> list[str]:
        """Return the parts that were superseded by compaction but are still in storage.

        They are never deleted automatically. A retention policy may delete them once all readers
        that started before the compaction have finished.
        """
        return sorted(list_stored_parts(self.root) & self.manifest().replaced)

    def read(
        self,
        columns: Sequence[str] = ARCHIVE_COLUMNS,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all active parts, or only ``parts``, across layouts and without deduplicating.

        In addition to `RETAINED_COLUMNS`, ``columns`` may include ``path`` (the source file) and
        ``position`` (the row index in that file). ``load`` defaults to an empty string and lineage
        columns to null. A missing archive or an unreadable file raises an error.
        """
        layout_dfs = []
        if self.root.is_file():
            layout_dfs.append(
                _to_batch_schema(self.spark.read.parquet(self.root.path), "batch_no")
            )
        elif parts is None:
            parts = self.parts()
            if not (parts or self.root.has("{_SUCCESS,_loads,batch_*,version=*}")):
                raise FileNotFoundError(f"no loan archive at {self.root}")
        for layout, group in groupby(
            sorted(parts or (), key=_get_layout_key), _get_layout_key
        ):
            layout_dfs.append(self._open(layout, list(group), "written_at" in columns))
        dfs = layout_dfs or [empty_table(self.spark, _BATCH_SCHEMA)]
        renamed_dfs = (df.withColumnRenamed("batch_id", "batch_no") for df in dfs)
        return reduce(
            DataFrame.unionByName, (df.select(*columns) for df in renamed_dfs)
        )

    def totals(self, parts: Collection[str]) -> DataFrame:
        """Return the `aggregate_by_load` totals for ``parts``, in `TOTALS_SCHEMA`.

        A load may have several rows. Compaction precomputes the totals for each day partition, so
        a day is rescanned only if its size differs from the published size, meaning that a file
        was lost, truncated or added.
        """
        actual_sizes = self._sizes(
            {part for part in parts if part.startswith(VERSION_PREFIX)}
        )
        published_sizes = self._published().sizes if actual_sizes else {}
        intact_days = {
            day
            for day, size in actual_sizes.items()
            if published_sizes.get(day) == size
        }
        versions_with_totals = {
            v
            for v in set(map(folder_of, intact_days))
            if (self.root / v).has(TOTALS_TABLE)
        }
        precomputed_days = {
            day for day in intact_days if folder_of(day) in versions_with_totals
        }
        computed_df = aggregate_by_load(
            self.read(["load", *FUNDING_FIELDS], set(parts) - precomputed_days)
        )
        if not precomputed_days:
            return computed_df
        paths = (f"{version}/{TOTALS_TABLE}/rows" for version in versions_with_totals)
        reader = self.spark.read.schema(f"part string, {TOTALS_SCHEMA}")
        stored_df = self.root.load_entries(paths, reader).filter(
            col("part").isin(*precomputed_days)
        )
        return computed_df.unionByName(stored_df.drop("part"))

    def batches(self, load: str | None = None) -> DataFrame:
        """Read ``batch_id=<n>`` partitions, including superseded ones, optionally for one load."""
        pattern = _BATCH_FOLDERS if load is None else f"{_BATCH_FOLDERS}/load={load}"
        if not self.root.has(pattern):
            return empty_table(self.spark, _BATCH_SCHEMA)
        reader = self.spark.read.option("basePath", self.root.path)
        return _to_batch_schema(self.root.load_matching(pattern, reader), "batch_id")

    def numbered_batches(self, timed: bool = False) -> DataFrame:
        """Read ``batch_<n>`` folders with n as ``batch_id``; derive ``written_at`` if ``timed``."""
        if not self.has_numbered_batches():
            return empty_table(self.spark, _BATCH_SCHEMA)
        reader = self.spark.read.schema(NUMBERED_SCHEMA)
        return _numbered(self.root.load_matching(_NUMBERED_FOLDERS, reader), timed)

    def _published(self) -> Manifest:
        return Manifest.of(VersionedOutput(self.spark, self.root.path).newest())

    def _sizes(self, parts: Collection[str]) -> dict[str, int]:
        return sum_part_sizes(list_part_files(self.root, parts).items())

    def _open(self, layout: str, parts: list[str], timed: bool) -> DataFrame:
        reader = self.spark.read.option("ignoreCorruptFiles", False)
        if layout == "numbered":
            return _numbered(
                self.root.load_entries(parts, reader.schema(NUMBERED_SCHEMA)), timed
            )
        if layout != "compacted":
            reader = reader.option("basePath", self.root.path)
        batch_column = "batch_no" if layout in ("compacted", "plain") else "batch_id"
        return _to_batch_schema(self.root.load_entries(parts, reader), batch_column)

    def _compacted_since(self, trigger_id: int) -> set[str]:
        """Return compacted day partitions that may contain loans from ``trigger_id`` onwards."""
        last_triggers = self._published().versions.items()
        versions = {
            v
            for v, last_id in last_triggers
            if last_id is None or last_id >= trigger_id
        }
        return list_stored_parts(self.root, versions) if versions else set()


def get_load_part(batch_id: int, load: str) -> str:
    """Return the relative partition path for a batch and load."""
    return f"{BATCH_PREFIX}{batch_id}/load={load}"


def is_batch_part(part: str) -> bool:
    """Return whether the part belongs to a ``batch_id=<n>`` or ``batch_<n>`` folder."""
    return _get_layout_key(part) not in ("compacted", "plain")


def aggregate_by_load(
    df: DataFrame, group_keys: Sequence[str | Column] = ()
) -> DataFrame:
    """Apply `aggregate_by_state` per ``load``, grouping trigger and unnamed loads under ''."""
    load = when(col("load").startswith(TRIGGER_PREFIX), "").otherwise(col("load"))
    return aggregate_by_state(df, [*group_keys, load.alias("load")])


def _get_layout_key(part: str) -> str:
    """Return the part's storage layout. Parts with the same layout can be read together."""
    if part.startswith(BATCH_PREFIX):
        return "loads" if "/load=" in part else "batches"
    if part.startswith(VERSION_PREFIX):
        return "compacted"
    return "numbered" if _NUMBERED.match(part) else "plain"


def _to_batch_schema(df: DataFrame, batch_column: str) -> DataFrame:
    """Conform stored loans to `_BATCH_SCHEMA`."""
    return df.select(
        col(batch_column).cast("long").alias("batch_id"),
        (col("load").cast("string") if "load" in df.columns else lit("")).alias("load"),
        *_file_position_columns(),
        *_loan_columns(df),
        *_origin_columns(df, col("_metadata.file_modification_time")),
    )


def _numbered(df: DataFrame, timed: bool) -> DataFrame:
    """Conform loans from ``batch_<n>`` folders to `_BATCH_SCHEMA`."""
    batch_id = substring_index(
        substring_index("_metadata.file_path", "/batch_", -1), "/", 1
    )
    loans_df = df.select(
        batch_id.cast("long").alias("batch_id"),
        lit("").alias("load"),
        *_file_position_columns(),
        *_loan_columns(df),
        *_origin_columns(df, lit(None)),
    )
    if timed:
        return loans_df.drop("written_at").join(
            broadcast_if_small(_get_write_times(df)), "path"
        )
    return loans_df


def _loan_columns(df: DataFrame) -> list[Column]:
    """Return the nine loan columns, coalescing variants like ``funded_amt`` and ``fundedAmt``."""
    variants = {
        name: {name, camel} & set(df.columns) for name, camel in _CAMEL_CASE.items()
    }
    return [
        coalesce(*sorted(cols or [name])).alias(name) for name, cols in variants.items()
    ]


def _origin_columns(df: DataFrame, default_time: Column) -> list[Column]:
    """Return lineage columns, defaulting ``written_at`` to ``default_time`` and others to null."""
    cols = {"written_at": default_time} | {name: col(name) for name in df.columns}
    return [
        cols.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in _ORIGIN_TYPES.items()
    ]


def _file_position_columns() -> list[Column]:
    metadata = col("_metadata")
    return [
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("position"),
    ]


def _get_write_times(df: DataFrame) -> DataFrame:
    """Return each file's write time: the earliest modification time within the same write.

    Spark names the files of a single write ``part-<task>-<write id>...``.
    """
    files_df = df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("modified_at"),
    ).distinct()
    write_key = regexp_replace("path", r"/part-[0-9]+-([0-9a-f-]{36})[^/]*\z", "/$1")
    min_modified_at = F.min("modified_at").over(Window.partitionBy(write_key))
    return files_df.select("path", min_modified_at.alias("written_at"))
