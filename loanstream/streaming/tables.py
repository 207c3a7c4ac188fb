"""Parquet sink tables for streaming jobs, partitioned by trigger ID."""

import math
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from loanstream.runtime.folders import Folder
from loanstream.runtime.local_rows import empty_table

Merge = Callable[[DataFrame], DataFrame]

MERGED_TRIGGERS = 64
CHUNK_TRIGGERS = 1024

_PARTITION_PREFIX = "trigger_id="
_CHUNKS, _CHUNK_PREFIX = "_chunks", "chunk="
# Number of triggers to retain a superseded partition, for readers that have already listed it.
_GRACE_TRIGGERS = 90


class TriggerLog:
    """An append-only table. A replayed trigger overwrites its own partition."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema = schema

    def write(self, rows: DataFrame, trigger_id: int) -> DataFrame:
        """Write one trigger's rows and return them as read back from storage."""
        self.part(trigger_id).replace(_cast_to_schema(rows, self.schema))
        return self.read_part(trigger_id)

    def clear(self, trigger_id: int) -> None:
        """Truncate the trigger's partition if an earlier attempt created it."""
        if self.part(trigger_id).exists():
            self.write(empty_table(self.folder.spark, self.schema), trigger_id)

    def read_part(self, trigger_id: int) -> DataFrame:
        """Read one trigger's partition."""
        return self.part(trigger_id).read(self.schema)

    def part(self, trigger_id: int) -> Folder:
        """Return the partition directory for a trigger."""
        return self.folder / f"{_PARTITION_PREFIX}{trigger_id}"

    def read(self, through: int | None = None) -> DataFrame:
        """Read the rows of all triggers, or only those up to and including ``through``."""
        last = math.inf if through is None else through
        chunks = {n for n in self._chunks() if (n + 1) * CHUNK_TRIGGERS - 1 <= last}
        triggers = (n for n in self.folder.numbers(_PARTITION_PREFIX) if n <= last)
        uncompacted = [
            f"{_PARTITION_PREFIX}{n}"
            for n in triggers
            if n // CHUNK_TRIGGERS not in chunks
        ]
        return self._scan(
            [*uncompacted, *(f"{_CHUNKS}/{_CHUNK_PREFIX}{n}" for n in chunks)]
        )

    def consolidate(self) -> None:
        """Compact each completed range of `CHUNK_TRIGGERS` into a hidden copy that `read` prefers.

        Intended for logs with few rows per trigger, where small-file overhead dominates read time.
        """
        groups = groupby(
            self.folder.numbers(_PARTITION_PREFIX), lambda n: n // CHUNK_TRIGGERS
        )
        closed_chunks = [(chunk, list(triggers)) for chunk, triggers in groups][:-1]
        compacted = self._chunks()
        for chunk, triggers in closed_chunks:
            if chunk not in compacted:
                chunk_df = self._scan(
                    [f"{_PARTITION_PREFIX}{n}" for n in triggers]
                ).repartition(1)
                (self.folder / f"{_CHUNKS}/{_CHUNK_PREFIX}{chunk}").replace(chunk_df)

    def _chunks(self) -> set[int]:
        chunks_dir = self.folder / _CHUNKS
        chunk_ids = chunks_dir.numbers(_CHUNK_PREFIX)
        return {
            n for n in chunk_ids if (chunks_dir / f"{_CHUNK_PREFIX}{n}").is_complete()
        }

    def _scan(self, entries: list[str]) -> DataFrame:
        if not entries:
            return empty_table(self.folder.spark, self.schema)
        return self.folder.load_entries(
            entries, self.folder.spark.read.schema(self.schema)
        )


class MergedTable:
    """A table with one row per key, updated by merging in each trigger's rows.

    Rewriting the full table on every trigger is expensive, and never merging would leave thousands
    of small files. Partitions are therefore compacted in power-of-two tiers: every second trigger
    merges the last two triggers, every fourth merges the last four, and so on. After n triggers
    the table has at most log2(n) + 1 active partitions. For tables that grow with the data,
    ``span`` (a power of two) caps the number of triggers rewritten at once. Larger merges are
    deferred to `consolidate`, which does not block triggers. Each trigger reads only earlier
    partitions and writes only its own, so replays are idempotent.

    The partitions are hidden under ``_parts``. A plain Parquet read of the table directory returns
    the last snapshot written by `publish`, with one row per key.

    ``merge`` reduces rows to one per key, and its result must not depend on how they are grouped.
    Every trigger must call `add`, even if it has no rows.
    """

    def __init__(
        self, folder: Folder, schema: str, merge: Merge, span: int = 1 << 62
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.merge = merge
        self.span = span
        self.parts = folder / "_parts"
        self._written: set[int] = set()
        self._consolidated: set[int] = set()
        self._own_snapshot: str | None = None

    def add(self, rows: DataFrame, trigger_id: int) -> None:
        """Merge one trigger's rows into the table. The rows must already be unique by key."""
        if parts_to_merge := self._absorbed_by(trigger_id):
            existing_df = self._scan(list(map(self._part, parts_to_merge)))
            rows = self.merge(
                existing_df.unionByName(_cast_to_schema(rows, self.schema))
            )
        self._part(trigger_id).replace(_cast_to_schema(rows, self.schema))
        self._written.add(trigger_id)
        for stale_id in self._written.intersection(
            self._absorbed_by(trigger_id - _GRACE_TRIGGERS)
        ):
            self._part(stale_id).discard()
            self._written.remove(stale_id)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of a recent trigger, defaulting to the last fully written one."""
        folders = list(
            self._folders(self._last_written() if through is None else through)
        )
        df = self._scan(folders)
        return _cast_to_schema(self.merge(df), self.schema) if len(folders) > 1 else df

    def consolidate(self) -> None:
        """Run the compactions deferred by ``span`` to keep the partition count low."""
        last = self._last_written() - 1
        active_paths = {folder.path for folder in self._folders(last)}
        for stale_id in [
            end
            for end in self._consolidated
            if self._merged(end).path not in active_paths
        ]:
            self._merged(stale_id).discard()
            self._consolidated.remove(stale_id)
        while last >= 0:
            first = _get_merge_range_start(last)
            if len(folders := list(self._folders(last, first))) > 1:
                self._merged(last).replace(
                    _cast_to_schema(self.merge(self._scan(folders)), self.schema)
                )
                self._consolidated.add(last)
            last = first - 1

    def publish(self) -> None:
        """Write a full snapshot for plain Parquet readers if the table has changed.

        The snapshot is staged in a hidden directory and swapped in with two renames, so an
        in-progress or failed publish leaves the previous one in place. A snapshot from an earlier
        run is retained under ``_snapshots``. Publishing does not block triggers.
        """
        through = self._last_written()
        latest_dir = self.folder / "snapshot=latest"
        if latest_dir.has(f"_THROUGH_{through}_*"):
            return
        staging_dir, backup_dir = (
            self.folder / f"_snapshots/{uuid.uuid4().hex}" for _ in range(2)
        )
        marker = f"_THROUGH_{through}_{staging_dir.name}"
        staging_dir.replace(self.read(through))
        staging_dir.mark(marker)
        if latest_dir.exists():
            latest_dir.move_to(backup_dir)
        try:
            staging_dir.move_to(latest_dir)
        except Exception:
            if backup_dir.exists():
                backup_dir.move_to(latest_dir)
            raise
        if self._own_snapshot and backup_dir.has(self._own_snapshot):
            backup_dir.discard()
        self._own_snapshot = marker

    def _last_written(self) -> int:
        parts_desc = reversed(self.parts.numbers(_PARTITION_PREFIX))
        return next((part for part in parts_desc if self._part(part).is_complete()), -1)

    def _scan(self, folders: list[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )

    def _folders(self, last: int, first: int = 0) -> Iterator[Folder]:
        """Yield the minimal set of directories covering triggers ``first`` through ``last``."""
        while last >= first:
            if (
                _get_merge_range_start(last) < self._first_covered(last)
                and self._merged(last).is_complete()
            ):
                yield self._merged(last)
                last = _get_merge_range_start(last) - 1
            else:
                yield self._part(last)
                last = self._first_covered(last) - 1

    def _merged(self, trigger_id: int) -> Folder:
        return self.parts / f"merged_through={trigger_id}"

    def _part(self, trigger_id: int) -> Folder:
        return self.parts / f"{_PARTITION_PREFIX}{trigger_id}"

    def _first_covered(self, trigger_id: int) -> int:
        """Return the ID of the earliest trigger included in this trigger's partition."""
        return max(
            _get_merge_range_start(trigger_id), trigger_id - trigger_id % self.span
        )

    def _parts_through(self, trigger_id: int) -> list[int]:
        """Return the IDs of the partitions covering triggers 0 through ``trigger_id``."""
        parts = []
        while trigger_id >= 0:
            parts.append(trigger_id)
            trigger_id = self._first_covered(trigger_id) - 1
        return parts

    def _absorbed_by(self, trigger_id: int) -> list[int]:
        first = self._first_covered(trigger_id)
        return [part for part in self._parts_through(trigger_id - 1) if part >= first]


def merge_by_aggregation(*keys: str, **overrides: Callable[[str], Column]) -> Merge:
    """Return a merge function that sums each non-key column, or uses its ``overrides`` entry."""

    def merge(rows: DataFrame) -> DataFrame:
        agg_funcs = {
            name: overrides.get(name, F.sum)
            for name in rows.columns
            if name not in keys
        }
        return rows.groupBy(*keys).agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )

    return merge


def merge_by_max(key: str, column: str) -> Merge:
    """Return a merge function that keeps the row with the maximum ``column`` value per key."""

    def merge(rows: DataFrame) -> DataFrame:
        max_rows = rows.groupBy(key).agg(
            max_by(struct(*rows.columns), column).alias("row")
        )
        return max_rows.select("row.*")

    return merge


def _get_merge_range_start(trigger_id: int) -> int:
    """Return the start of the longest aligned range of 2 ** k triggers ending at ``trigger_id``."""
    return trigger_id & (trigger_id + 1)


def _cast_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    return rows.select(
        *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema))
    )
