"""Archive maintenance jobs: preview, migration, compaction and validation."""

import logging
import math
from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    lit,
    pmod,
    substring_index,
    when,
)

from loanstream.errors import VerificationError
from loanstream.functions.numbers import total
from loanstream.functions.text import truncate_text
from loanstream.functions.times import utc_date
from loanstream.jobs.health import find_corrupt_parts, is_read_failure
from loanstream.operators.archive_checks import checksum, validate_and_cast_loans
from loanstream.operators.totals import sum_state_funding
from loanstream.runtime.folders import FileSignature
from loanstream.runtime.local_rows import empty_table, create_local_table
from loanstream.runtime.versions import VersionedOutput
from loanstream.schema import (
    ARCHIVE_COLUMNS,
    ARCHIVE_SCHEMA,
    DEFAULT_STATE,
    LOAN_COLUMNS,
    WRITE_KEY,
)
from loanstream.sources.archive import (
    RETAINED_COLUMNS,
    TOTALS_TABLE,
    Archive,
    is_batch_part,
    aggregate_by_load,
)
from loanstream.sources.inventory import (
    TRIGGER_PREFIX,
    Manifest,
    part_of,
    list_part_files,
    list_stored_parts,
)

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20
MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 10_000_000

_MIGRATION_LOAD_ID = "migrated"
_COMPACTION_INPUT_COLUMNS = (*RETAINED_COLUMNS, "position")
_COMPACTED_SCHEMA = f"{ARCHIVE_SCHEMA}, write_date date"


def preview(
    spark: SparkSession, archive_path: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Print and return up to ``rows`` archived loans, with long values truncated."""
    loans = Archive(spark, archive_path).read(LOAN_COLUMNS)
    truncated = loans.withColumns(
        {name: truncate_text(col(name), PREVIEW_WIDTH) for name in LOAN_COLUMNS}
    )
    preview_df = spark.createDataFrame(truncated.limit(rows).toArrow())
    preview_df.show(rows, truncate=False)
    return preview_df


def migrate(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Copy ``batch_<n>`` folders into an archive partitioned by ``batch_id``, and return the copy.

    The source folders are not modified. Each already holds one batch, so no shuffle is needed. File
    modification times are preserved as ``written_at``. Raises `VerificationError` if any batch's
    row count differs between the source and the copy.
    """
    old_archive = Archive(spark, old_path)
    new_archive = Archive(spark, new_path)
    if new_archive.has_numbered_batches():
        raise ValueError(
            f"{new_archive.root} holds batch_<n> folders, whose rows would then count twice"
        )
    if (
        old_archive.root.required().has_data()
        and not old_archive.has_numbered_batches()
    ):
        raise FileNotFoundError(f"no batch_<n> folders in {old_archive.root}")
    source = old_archive.numbered_batches(timed=True).select(
        "batch_id", "written_at", *LOAN_COLUMNS
    )
    new_archive.write(source, _MIGRATION_LOAD_ID)
    migrated = new_archive.batches(_MIGRATION_LOAD_ID).select("batch_id", *LOAN_COLUMNS)
    verify_counts(source, migrated, "batch_id")
    return migrated


def verify_counts(source: DataFrame, copy: DataFrame, key: str) -> None:
    """Raise `VerificationError` unless both DataFrames have the same row count per ``key``."""
    signed = source.select(key, lit(1).alias("sign")).union(copy.select(key, lit(-1)))
    mismatches = (
        signed.groupBy(key).agg(F.sum("sign").alias("missing")).filter("missing != 0")
    )
    if examples := mismatches.take(5):
        raise VerificationError(
            f"the copy differs from its source, for example in {examples}"
        )


def compact(spark: SparkSession, archive_path: str, output: str) -> DataFrame:
    """Compact the archive into a few files per UTC day, and return it with a ``file`` column.

    The result is a new version under ``output``. It is published only after each day's row count
    and checksum match the source, so readers never see partial or incorrect output. Rows keep their
    load ID and message key, so ingestion and backfills can continue writing to ``output``. Once
    they have, use `compact_closed_days` to compact it.
    """
    archive = Archive(spark, archive_path)
    target = Archive(spark, output)
    in_place = archive.root.is_same(target.root)
    if in_place and not archive.has_only_versions():
        raise ValueError(
            f"{output} holds loans beside its versions, which would then count twice"
        )
    if not in_place and target.manifest().replaced:
        raise ValueError(
            f"{output} holds compacted loans of its own, which would then be lost"
        )
    return _publish_version(
        archive.read(_COMPACTION_INPUT_COLUMNS), target, Manifest(), {}
    )


def compact_closed_days(
    spark: SparkSession, archive_path: str, before: date | None = None
) -> DataFrame:
    """Compact in place the batches written before a UTC date (default: today), and return them.

    The result is a new version whose manifest lists the replaced parts and the retained earlier
    versions. Compaction is therefore incremental: it processes only the days closed since the last
    run, while ingestion and other writers continue. After the same verification as `compact`, a
    single marker commits the version atomically. Readers see each row exactly once before and after
    the commit, and an interrupted or repeated run has no effect.

    Late-arriving data for a closed day is compacted by the next run. A part with a corrupt file is
    logged and skipped until it is repaired; the rest of its day is still compacted. Plain tables
    and incomplete loads are skipped, and nothing is deleted (see `Archive.replaced_parts`).
    Raises `VerificationError` if a part changes while it is being copied.
    """
    archive = Archive(spark, archive_path)
    stored_parts = list_stored_parts(archive.root.required())
    previous_manifest = archive.manifest()
    incomplete_suffixes = tuple(
        f"/load={n.load}" for n in archive.notices.read() if not n.done
    )
    batch_parts = filter(is_batch_part, stored_parts - previous_manifest.replaced)
    candidate_parts = {
        part for part in batch_parts if not part.endswith(incomplete_suffixes)
    }
    manifest = previous_manifest.without(previous_manifest.replaced - stored_parts)
    cutoff = before or datetime.now(UTC).date()
    try:
        return _replace_closed_parts(archive, candidate_parts, cutoff, manifest)
    except Exception as exc:
        if not (
            is_read_failure(exc)
            and (corrupt_parts := find_corrupt_parts(archive, candidate_parts))
        ):
            raise
    logger.error(
        "not compacted, for a damaged file: %s", ", ".join(sorted(corrupt_parts))
    )
    return _replace_closed_parts(
        archive, candidate_parts - corrupt_parts, cutoff, manifest
    )


def compaction_summary(compacted: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Summarize a compacted archive by day: writes, rows, distinct rows, funding and files."""
    distinct_loans = compacted.select("write_date", *LOAN_COLUMNS).distinct()
    distinct_counts = distinct_loans.groupBy("write_date").agg(
        count("*").alias("distinct_count")
    )
    partial_totals = compacted.groupBy("write_date", *WRITE_KEY, "file").agg(
        count("*").alias("record_count"), sum_state_funding(state)
    )
    daily_stats = partial_totals.groupBy("write_date").agg(
        count_distinct(*WRITE_KEY).alias("write_count"),
        F.sum("record_count").alias("record_count"),
        total("funded_total").alias("funded_total"),
        count_distinct("file").alias("file_count"),
    )
    return daily_stats.join(distinct_counts, "write_date").select(
        "write_date",
        "write_count",
        "record_count",
        "distinct_count",
        "funded_total",
        "file_count",
    )


def validate(spark: SparkSession, archive_path: str, output: str) -> DataFrame:
    """Validate and cast the archive's columns, and return every row with its ``failed_columns``.

    Writes a new version under ``output`` in one pass. The ``status=valid`` partition holds the
    typed rows, and ``status=quarantined`` holds the invalid rows with their original text.
    """
    validated = validate_and_cast_loans(
        Archive(spark, archive_path).read(["batch_no", *LOAN_COLUMNS])
    )
    status = when(col("failed_columns") == "", "valid").otherwise("quarantined")
    versions = VersionedOutput(spark, output)
    draft = versions.draft()
    validated.withColumn("status", status).write.partitionBy("status").parquet(
        draft.path
    )
    versions.publish(draft)
    return draft.read(validated.schema.toDDL()).drop("original")


def _replace_closed_parts(
    archive: Archive, parts: set[str], cutoff: date, manifest: Manifest
) -> DataFrame:
    """Publish a compacted version that replaces the parts written before ``cutoff``."""
    if not (closed_parts := _find_parts_written_before(archive, parts, cutoff)):
        return empty_table(archive.spark, f"{_COMPACTED_SCHEMA}, file string")
    files = list_part_files(archive.root, closed_parts)
    return _publish_version(
        archive.read(_COMPACTION_INPUT_COLUMNS, closed_parts), archive, manifest, files
    )


def _find_parts_written_before(
    archive: Archive, parts: set[str], cutoff: date
) -> set[str]:
    """Return the non-empty parts whose loans were all written before ``cutoff``."""
    by_file = archive.read(["path", "written_at"], parts).groupBy("path")
    max_dates = dict(by_file.agg(F.max(utc_date("written_at"))).collect())
    closed_parts, open_parts = set(), set()
    for path, max_date in zip(
        archive.root.relative(max_dates), max_dates.values(), strict=True
    ):
        (closed_parts if max_date and max_date < cutoff else open_parts).add(
            part_of(path)
        )
    return closed_parts - open_parts


def _publish_version(
    source: DataFrame,
    target: Archive,
    manifest: Manifest,
    replaced: Mapping[str, FileSignature],
) -> DataFrame:
    """Write, verify and publish a version partitioned by day, alongside those in the manifest.

    It supersedes the target's ``replaced`` files, whose signatures were captured before the read.
    """
    source = source.withColumn("write_date", utc_date("written_at"))
    expected_stats = _collect_daily_stats(source)
    versions = VersionedOutput(target.spark, target.root.path)
    draft = versions.draft()
    (
        _one_task_per_file(
            source, {day: stats.size for day, stats in expected_stats.items()}
        )
        .select("write_date", *RETAINED_COLUMNS)
        .write.partitionBy("write_date")
        .option("maxRecordsPerFile", 0)
        .parquet(draft.path, compression="snappy")
    )
    compacted = draft.read(f"load string, {_COMPACTED_SCHEMA}", partitioned=True)
    if _collect_daily_stats(compacted) != expected_stats:
        raise VerificationError(
            f"{draft} does not hold the rows of its source; not published"
        )
    part = format_string(
        f"{draft.name}/write_date=%s", col("write_date").cast("string")
    )
    aggregate_by_load(compacted, [part.alias("part")]).write.parquet(
        f"{draft}/{TOTALS_TABLE}/rows"
    )
    last_trigger = max(
        (stats.last_trigger for stats in expected_stats.values()), default=-1
    )
    written_files = target.root.stamps([draft.name])
    manifest.replacing(replaced).adding(draft.name, last_trigger, written_files).write(
        draft
    )
    if list_part_files(target.root, set(map(part_of, replaced))) != replaced:
        raise VerificationError(
            f"the source of {draft} changed while it was copied; not published"
        )
    versions.publish(draft)
    return compacted.withColumn("file", col("_metadata.file_name")).drop("load")


def _one_task_per_file(rows: DataFrame, daily_counts: dict[date, int]) -> DataFrame:
    """Repartition to one task per output file, sized to use all cores within fixed row limits.

    Rows are assigned by hashing their write key and position in the source file. This avoids skew
    from duplicate rows and keeps the assignment deterministic across task retries.
    """
    spark = rows.sparkSession
    target_rows = sum(daily_counts.values()) // (
        2 * spark.sparkContext.defaultParallelism
    )
    rows_per_file = min(max(target_rows, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)
    plan, total_files = [], 0
    for day, row_count in daily_counts.items():
        plan.append((day, total_files, math.ceil(row_count / rows_per_file)))
        total_files += plan[-1][-1]
    # The plan has one row per day, so it is small enough to broadcast.
    plan_df = broadcast(
        create_local_table(
            spark, plan, "write_date date, first_file int, file_count int"
        )
    )
    file_index = col("first_file") + pmod(
        F.hash(*WRITE_KEY, "position"), col("file_count")
    )
    return rows.join(plan_df, "write_date").repartitionById(
        max(total_files, 1), file_index
    )


def _collect_daily_stats(rows: DataFrame) -> dict:
    """Collect each day's row count (``size``), checksum and ``last_trigger`` (-1 if none)."""
    trigger_id = when(
        col("load").startswith(TRIGGER_PREFIX), substring_index("load", "-", -1)
    )
    daily_stats = rows.groupBy("write_date").agg(
        count("*").alias("size"),
        checksum([*ARCHIVE_COLUMNS, "load"]),
        coalesce(F.max(trigger_id.try_cast("long")), lit(-1)).alias("last_trigger"),
    )
    return {stats.write_date: stats for stats in daily_stats.collect()}
