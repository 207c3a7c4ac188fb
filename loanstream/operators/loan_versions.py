"""Loan versions and change history. Republishing a loan under the same ID creates a new version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from loanstream.functions.times import event_time
from loanstream.operators.parsing import parse_loans
from loanstream.operators.scans import (
    HOT_KEY_ROWS,
    Scan,
    first_after,
    last_before,
    max_before,
    scan_per_key,
    sum_before,
)
from loanstream.runtime.scratch import materialize
from loanstream.schema import LINE_KEY, LOAN_COLUMNS, MESSAGE_KEY

VERSION_ORDER = ("version_at", "arrived_at", *MESSAGE_KEY)
TRACKED_FIELDS = ("address_state", "funded_amt", "int_rate")


def parse_loan_versions(
    messages: DataFrame, fields: tuple[str, ...] = LOAN_COLUMNS
) -> DataFrame:
    """Parse records with their ``loan_id``, which may be blank, and version ordering columns."""
    records = parse_loans(messages, "msg_value", ("loan_id", *fields))
    return records.withColumn("version_at", event_time()).select(
        "loan_id", *VERSION_ORDER, *fields
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each loan, with ``message_count`` summed over its versions.

    The output schema matches the input, so partial results can be merged again in any grouping.
    """
    latest = F.max(struct(*VERSION_ORDER, *LOAN_COLUMNS)).alias("last")
    merged = versions.groupBy("loan_id").agg(
        latest, F.sum("message_count").alias("message_count")
    )
    return merged.select("loan_id", "last.*", "message_count")


def get_latest_file_records(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Return the fields of each loan's latest file record, skipping records without an ID."""
    records = parse_loans(lines, "line", ("loan_id", *fields)).filter(
        col("loan_id") != ""
    )
    latest = F.max(struct(*LINE_KEY, *fields)).alias("last")
    return (
        records.groupBy("loan_id")
        .agg(latest)
        .select(*(f"last.{name}" for name in fields))
    )


def change_history(messages: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of each loan's address state, funded amount and interest rate."""
    versions = materialize(parse_loan_versions(messages, TRACKED_FIELDS)).filter(
        col("loan_id") != ""
    )
    return scan_per_key(versions, "loan_id", _build_change_history, hot_key_rows)


def status_changes(versions: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return versions whose ``status`` differs from the loan's ``previous_status``.

    Versions are compared in arrival order. A version older than one that has already arrived is
    stale and is ignored.
    """
    return scan_per_key(
        materialize(versions), "loan_id", _detect_status_changes, hot_key_rows
    )


def _detect_status_changes(versions: DataFrame, scan: Scan) -> DataFrame:
    arrival_order = ("arrived_at", *MESSAGE_KEY)
    version_at = col("version_at")
    with_watermark = scan(
        versions, ["loan_id"], arrival_order, newest=max_before(version_at)
    )
    in_order = with_watermark.filter(version_at >= coalesce("newest", version_at)).drop(
        "newest"
    )
    with_previous = scan(
        in_order, ["loan_id"], arrival_order, previous_status=last_before(col("status"))
    )
    return with_previous.filter(~col("status").eqNullSafe(col("previous_status")))


def _build_change_history(versions: DataFrame, scan: Scan) -> DataFrame:
    terms = struct(*TRACKED_FIELDS)
    with_previous = scan(
        versions, ["loan_id"], VERSION_ORDER, previous_terms=last_before(terms)
    )
    changes = with_previous.filter(~terms.eqNullSafe(col("previous_terms"))).drop(
        "previous_terms"
    )
    history = scan(
        changes,
        ["loan_id"],
        VERSION_ORDER,
        earlier=sum_before(lit(1)),
        valid_to=first_after(col("version_at")),
    )
    return history.select(
        "loan_id",
        (col("earlier") + 1).alias("version_no"),
        *TRACKED_FIELDS,
        col("version_at").alias("valid_from"),
        "valid_to",
    )
