"""Individual steps of the ingest pipeline, run in batch mode.

These queries expose intermediate results for debugging incorrect totals. Parsing steps read the
source files, and reporting steps read the stored topic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, replace, when

from loanstream.functions import tokens
from loanstream.functions.times import batch_start
from loanstream.operators import parsing, totals
from loanstream.runtime.scratch import cached, create_scratch_folder
from loanstream.schema import LINE_KEY, LOAN_COLUMNS, MESSAGE_KEY
from loanstream.sources.archive import Archive
from loanstream.sources.tables import read_table


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty lines."""
    return parsing.drop_empty(_read_lines(spark, data_dir), "line")


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines containing the header marker."""
    return parsing.drop_header(_read_lines(spark, data_dir), "line")


def drop_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines containing the footer marker."""
    return parsing.drop_footer(_read_lines(spark, data_dir), "line")


def mask_comma_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first comma repair pass to every line."""
    return _read_lines(spark, data_dir).withColumn(
        "line", tokens.mask_comma_space(col("line"))
    )


def strip_letter_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both comma repair passes to every line."""
    return _read_lines(spark, data_dir).withColumn(
        "line", tokens.repair_commas(col("line"))
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repaired line's tokens, ignoring trailing empty ones, and flag complete records."""
    line_tokens = col(parsing.TOKENS)
    line = col("line")
    token_count = when(line == "", 1).otherwise(
        tokens.token_count(tokens.repair_commas(line))
    )
    return parsing.split_lines(_read_lines(spark, data_dir), "line").select(
        *LINE_KEY,
        token_count.cast("long").alias("piece_count"),
        parsing.SPLIT.is_complete(line_tokens).alias("complete"),
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's nine fields with quotes removed, before any further cleaning."""
    tokenized = parsing.split_lines(
        parsing.drop_noise(_read_lines(spark, data_dir), "line"), "line"
    )
    fields = parsing.project_fields(parsing.drop_short(tokenized)).drop("line")
    return fields.withColumns({name: replace(name, lit('"')) for name in LOAN_COLUMNS})


def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned values of each `project_fields` field that cleaning modifies."""
    unpivoted = project_fields(spark, data_dir).unpivot(
        LINE_KEY, LOAN_COLUMNS, "column_name", "token"
    )
    cleaned = parsing.clean_fields(
        unpivoted.withColumn("value", col("token")), ["value"]
    )
    return cleaned.filter(col("token") != col("value"))


def drop_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's messages into loans, dropping rejected messages."""
    classified_lines = parsing.classify_lines(
        read_table(spark, data_dir, "loan_messages"), "msg_value"
    )
    return parsing.drop_unparsed(classified_lines).select(*MESSAGE_KEY, *LOAN_COLUMNS)


def filter_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's Illinois loans."""
    return totals.filter_state(drop_unparsed(spark, data_dir))


def funded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funded amount of each loan in the topic, as a string and as a number."""
    return totals.with_funded_amount(
        drop_unparsed(spark, data_dir).select(*MESSAGE_KEY, "funded_amt")
    )


def micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's messages per 20-second micro-batch."""
    batches = (
        _read_batched_messages(spark, data_dir)
        .groupBy("batch_id")
        .agg(count("*").alias("message_count"))
    )
    return batches.select(
        "batch_id", batch_start().alias("batch_start"), "message_count"
    )


def archive_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's loans to a separate folder, then read the archive back."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    loans = parsing.parse_loans(_read_batched_messages(spark, data_dir), "msg_value")
    with cached(loans.select("batch_id", *MESSAGE_KEY, *LOAN_COLUMNS)) as cached_loans:
        archive.write_messages(cached_loans, "batch")
    return archive.batches().select("batch_id", *LOAN_COLUMNS)


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records across all states for each batch with at least one message."""
    return _compute_batch_totals(spark, data_dir).select("batch_id", "record_count")


def batch_state_funded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Illinois record count and funded total for each batch with at least one message."""
    return _compute_batch_totals(spark, data_dir).select(
        "batch_id", "state_count", "funded_total"
    )


def skip_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches with at least one record. Only these get a folder and a report."""
    return totals.skip_empty_batches(batch_count(spark, data_dir))


def number_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each batch its sequence number in the report, or null if it has no records."""
    return totals.number_batches(batch_count(spark, data_dir))


def cumulative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative archived record count up to and including each batch."""
    return _compute_cumulative_totals(spark, data_dir).select(
        "batch_id", "cumulative_count"
    )


def cumulative_state_funded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative archived Illinois funding up to and including each batch."""
    return _compute_cumulative_totals(spark, data_dir).select(
        "batch_id", "cumulative_funded"
    )


def format_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each batch's Illinois funded total as it appears in the report."""
    return totals.format_totals(_compute_batch_totals(spark, data_dir)).select(
        "batch_id", "funded_text"
    )


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming job's report in a single batch run."""
    loans = parsing.parse_loans(
        _read_batched_messages(spark, data_dir), "msg_value", totals.FUNDING_FIELDS
    )
    return totals.build_batch_report(totals.aggregate_by_state(loans, ["batch_id"]))


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_file_lines")


def _read_batched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.with_batch_id(read_table(spark, data_dir, "loan_messages"))


def _compute_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = _read_batched_messages(spark, data_dir)
    classified_lines = parsing.classify_lines(
        messages, "msg_value", totals.FUNDING_FIELDS
    )
    return totals.aggregate_lines(classified_lines, ["batch_id"])


def _compute_cumulative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.with_cumulative_totals(
        totals.skip_empty_batches(_compute_batch_totals(spark, data_dir))
    )
