"""Queries that inspect and maintain the archive."""

from pyspark.sql import DataFrame, SparkSession

from loanstream.jobs import archive as jobs
from loanstream.operators import archive_checks, runs, totals
from loanstream.runtime.scratch import create_scratch_folder
from loanstream.schema import DEFAULT_STATE
from loanstream.sources.tables import read_table, table_path


def preview_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return 20 archived loans."""
    return jobs.preview(spark, table_path(data_dir, "loan_archive"))


def state_loans(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return one state's archived loans with a numeric funded amount."""
    loans = totals.filter_state(_archive(spark, data_dir).drop("written_at"), state)
    return totals.with_funded_amount(loans)


def archive_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history of batch and cumulative reports from the archive alone."""
    return totals.build_archive_report(_archive(spark, data_dir))


def archive_rows_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise archive folders by run. Runs share folders because batch counters restart at 0."""
    return runs.summarise_archive_by_run(
        _archive(spark, data_dir), read_table(spark, data_dir, "consumer_runs")
    )


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes that fully duplicate an earlier one and the amount they add to the Illinois total."""
    return archive_checks.find_duplicate_writes(_archive(spark, data_dir))


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine loan columns for blank, invalid and misaligned values."""
    return archive_checks.profile_fields(_archive(spark, data_dir))


def typed_loan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid loans to a typed table, quarantine invalid ones, and return both as typed rows."""
    return jobs.validate(
        spark,
        table_path(data_dir, "loan_archive"),
        create_scratch_folder(spark, "typed"),
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a few files per day and summarise the verified copy."""
    compacted = jobs.compact(
        spark,
        table_path(data_dir, "loan_archive"),
        create_scratch_folder(spark, "compact"),
    )
    return jobs.compaction_summary(compacted)


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_archive")
