"""Health checks for corrupt files that prevent an archive from being read or aggregated."""

from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, octet_length

from loanstream.runtime.local_rows import empty_table, create_local_table
from loanstream.runtime.scratch import materialize
from loanstream.sources.archive import NUMBERED_SCHEMA, COLUMN_NAME_VARIANTS, Archive
from loanstream.sources.inventory import part_of

HEALTH_SCHEMA = "path string, stated_rows bigint, readable_rows bigint, damaged boolean"

_READ_FAILURE_ERROR_CLASS = "FAILED_READ_FILE"


def check_file_health(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return each file's ``path``, footer row count, readable row count and ``damaged`` flag.

    A failed read reports only the first corrupt file; this read-only check finds them all in one
    pass. ``stated_rows`` is null if the footer is unreadable. Valid empty files and files replaced
    by compaction are excluded.
    """
    archive = Archive(spark, archive_path)
    if not (parts := archive.parts()):
        archive.root.required()
        return empty_table(spark, HEALTH_SCHEMA)
    return _check_parts_health(archive, parts)


def find_corrupt_parts(archive: Archive, parts: Collection[str]) -> set[str]:
    """Return the parts with a corrupt file (see `check_file_health`). ``parts`` must be non-empty."""
    corrupt_files = (
        _check_parts_health(archive, parts).filter("damaged").select("path").collect()
    )
    return set(map(part_of, archive.root.relative(path for (path,) in corrupt_files)))


def is_read_failure(exc: Exception) -> bool:
    """Check whether the exception is a Spark file read error."""
    return _READ_FAILURE_ERROR_CLASS in str(exc)


def _check_parts_health(archive: Archive, parts: Collection[str]) -> DataFrame:
    spark = archive.spark
    rows = _open(archive, parts, tolerant=True)
    by_file = rows.groupBy(col("_metadata.file_path").alias("path"))
    # A plain count only reads footer metadata. This count forces every value to be decoded.
    readable_count = count_if(
        octet_length(concat_ws("", *COLUMN_NAME_VARIANTS)) >= 0
    ).alias("readable_rows")
    joined = by_file.agg(count("*").alias("stated_rows")).join(
        by_file.agg(readable_count), "path", "left"
    )
    row_counts = materialize(joined.fillna(0, ["readable_rows"]))

    input_files = rows.inputFiles()
    file_uris = dict(zip(archive.root.relative(input_files), input_files, strict=True))
    files_with_rows = archive.root.relative(
        path for (path,) in row_counts.select("path").collect()
    )
    unreadable_files = _unreadable(archive, sorted(file_uris.keys() - files_with_rows))
    unreadable_df = create_local_table(
        spark,
        ((file_uris[name], None, 0, True) for name in unreadable_files),
        HEALTH_SCHEMA,
    )
    return row_counts.withColumn("damaged", expr("readable_rows < stated_rows")).union(
        unreadable_df
    )


def _open(archive: Archive, entries: Iterable[str], tolerant: bool) -> DataFrame:
    reader = archive.spark.read.schema(NUMBERED_SCHEMA)
    options = {"recursiveFileLookup": True, "ignoreCorruptFiles": tolerant}
    return archive.root.load_entries(entries, reader.options(**options))


def _unreadable(archive: Archive, files: list[str]) -> Iterator[str]:
    """Yield files with corrupt footers, bisecting failed reads to rule out valid empty files."""
    try:
        if files:
            _open(archive, files, tolerant=False).count()
    except Exception as exc:
        if not is_read_failure(exc):
            raise
        if len(files) == 1:
            yield files[0]
        else:
            for half in (files[: len(files) // 2], files[len(files) // 2 :]):
                yield from _unreadable(archive, half)
