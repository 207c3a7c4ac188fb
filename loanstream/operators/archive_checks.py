"""Data quality checks on the archive: column profiling, type casting and duplicate writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    struct,
    substring_index,
    when,
    xxhash64,
)

from loanstream.functions.numbers import sum_counts, to_number
from loanstream.functions.text import ascii_upper, is_graded, join_matching_names
from loanstream.operators.columns import with_columns_evaluated_once
from loanstream.operators.totals import sum_state_funding
from loanstream.runtime.local_rows import create_values_table
from loanstream.runtime.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
)
from loanstream.schema import DEFAULT_STATE, LOAN_COLUMNS, WRITE_KEY

_NUMERIC_COLUMNS = ("annual_income", "funded_amt", "int_rate", "loan_amt")
_STATE_CODE = r"\A[A-Za-z]{2}\z"
_TERM = r"(?i)\A[0-9]{1,3} months\z"
_ORIGINAL_KEY = ("original_written_at", "original_batch_no")


def profile_fields(archive: DataFrame) -> DataFrame:
    """Profile each loan column: null, blank, distinct and numeric counts, max length and mode."""
    unpivoted = archive.unpivot([], list(LOAN_COLUMNS), "column_name", "value")
    all_columns = create_values_table(archive.sparkSession, "column_name", LOAN_COLUMNS)
    value_counts = unpivoted.groupBy("column_name", "value").count()
    value, count = col("value"), col("count")
    most_frequent = F.min(when(value.isNotNull(), struct(-count, value)))
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_counts(count).alias("row_count"),
            sum_counts(when(value.isNull(), count)).alias("null_count"),
            sum_counts(when(value == "", count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            sum_counts(when(to_number(value).isNotNull(), count)).alias(
                "numeric_count"
            ),
            F.max(length(value)).cast("long").alias("max_length"),
            most_frequent.getField("value").alias("top_value"),
            coalesce(F.max(when(value.isNotNull(), count)), lit(0)).alias("top_count"),
        )
    )


def validate_and_cast_loans(archive: DataFrame) -> DataFrame:
    """Cast the loan columns to their types, replacing values that fail validation with null.

    ``failed_columns`` lists the invalid columns. Invalid rows keep their raw text in ``original``.
    """
    state = col("address_state")
    term = col("term")
    cast_exprs = {name: to_number(name) for name in _NUMERIC_COLUMNS} | {
        "address_state": when(state.rlike(_STATE_CODE), ascii_upper(state)),
        "grade": when(is_graded(), ascii_upper(col("grade"))),
        "term": when(term.rlike(_TERM), substring_index(term, " ", 1).cast("int")),
    }
    typed = with_columns_evaluated_once(
        archive.withColumn("original", struct(*LOAN_COLUMNS)), **cast_exprs
    )
    failed_columns = join_matching_names(
        {name: col(name).isNull() for name in cast_exprs}
    )
    original = when(col("failed_columns") != "", col("original")).alias("original")
    return typed.withColumn("failed_columns", failed_columns).select(
        "batch_no", *LOAN_COLUMNS, "failed_columns", original
    )


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum that ignores row order but is sensitive to duplicate rows."""
    # xxhash64 skips null arguments, so hash each column's null flag too.
    row_hash = xxhash64(*columns, *(col(name).isNull() for name in columns))
    return F.sum(row_hash.cast("decimal(20,0)"))


def find_duplicate_writes(
    archive: DataFrame, state: str = DEFAULT_STATE, fingerprint: Column | None = None
) -> DataFrame:
    """Return writes that exactly duplicate an earlier write, each paired with the earliest match.

    A fingerprint, by default a `checksum`, finds candidates in one pass. Only their rows are
    shuffled to confirm the match. Candidates that differ from the first write with the same
    fingerprint are then compared with each other, so hash collisions only affect performance.
    """
    fingerprint = checksum(LOAN_COLUMNS) if fingerprint is None else fingerprint
    writes = archive.groupBy(*WRITE_KEY).agg(
        F.count("*").alias("record_count"),
        sum_state_funding(state),
        fingerprint.alias("fingerprint"),
    )
    pending_writes, duplicates = writes, None
    while True:
        candidates = materialize(_find_duplicate_candidates(pending_writes))
        mismatched, mismatch_count = materialize_with_count(
            _find_mismatched_writes(archive, candidates)
        )
        matched = candidates.join(mismatched, list(WRITE_KEY), "left_anti")
        duplicates = matched if duplicates is None else duplicates.unionByName(matched)
        if mismatch_count < 2:
            return duplicates.select(
                *WRITE_KEY, *_ORIGINAL_KEY, "record_count", "funded_total"
            )
        pending_writes = candidates.join(mismatched, list(WRITE_KEY)).select(
            writes.columns
        )


def _find_duplicate_candidates(writes: DataFrame) -> DataFrame:
    """Pair each later write with the first write that has the same row count and fingerprint."""
    partition_cols = ["record_count", "fingerprint"]
    write_key = struct(*WRITE_KEY)
    return (
        writes.withColumn(
            "first", F.min(write_key).over(Window.partitionBy(*partition_cols))
        )
        .filter(write_key != col("first"))
        .withColumns(
            {new: col("first")[old] for new, old in zip(_ORIGINAL_KEY, WRITE_KEY)}
        )
        .drop("first")
    )


def _find_mismatched_writes(archive: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the keys of candidates whose row frequencies differ from their original write's."""
    key_mapping = dict(zip(WRITE_KEY, _ORIGINAL_KEY))
    originals = candidates.select(
        *(col(new).alias(old) for old, new in key_mapping.items())
    )
    keys_to_compare = broadcast_if_small(candidates.select(*WRITE_KEY).union(originals))
    row_counts = (
        archive.join(keys_to_compare, list(WRITE_KEY), "left_semi")
        .groupBy(*WRITE_KEY, struct(*LOAN_COLUMNS).alias("row"))
        .count()
    )
    original_row_counts = row_counts.withColumnsRenamed(key_mapping)
    # Both writes have the same row count, so an anti join in one direction is enough.
    return (
        row_counts.join(candidates.select(*WRITE_KEY, *_ORIGINAL_KEY), list(WRITE_KEY))
        .join(original_row_counts, [*_ORIGINAL_KEY, "row", "count"], "left_anti")
        .select(*WRITE_KEY)
        .distinct()
    )
