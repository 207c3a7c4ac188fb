"""Realized returns on closed loans and expected losses on open loans.

Each loan is represented by its latest record in the files. Reports include only loans with an id,
a grade from A to G, a two-letter state and valid numbers in all required amount columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from loanstream.functions.numbers import safe_divide, total
from loanstream.functions.text import ascii_upper, is_graded
from loanstream.operators.columns import with_numeric_columns
from loanstream.operators.loan_versions import get_latest_file_records
from loanstream.schema import GRAND_TOTAL

CLOSED_STATUSES = ("Fully Paid", "Charged Off")

_RECEIPT_COLUMNS = ("principal_paid", "interest_paid", "late_fees", "recoveries")


def closed_loan_returns(lines: DataFrame) -> DataFrame:
    """Compute the net gain on closed loans per grade: receipts minus recovery fees and funding.

    ``net_return`` is the net gain divided by the funded total, or null if that total is zero.
    """
    cash_flow_columns = (*_RECEIPT_COLUMNS, "recovery_fees")
    closed_df = _parse_valid_loans(lines, ("funded_amt", *cash_flow_columns)).filter(
        "closed"
    )
    totals_df = closed_df.groupBy("grade").agg(
        count("*").alias("loan_count"),
        total("funded_amt").alias("funded_total"),
        *(total(name).alias(name) for name in cash_flow_columns),
    )
    net_gain = (
        sum(map(col, _RECEIPT_COLUMNS)) - col("recovery_fees") - col("funded_total")
    )
    net_return = safe_divide(net_gain, col("funded_total"))
    return totals_df.withColumns(
        {"net_gain": net_gain.cast(GRAND_TOTAL), "net_return": net_return}
    )


def open_loan_exposure(lines: DataFrame) -> DataFrame:
    """Compute outstanding principal and expected loss per state and grade.

    A grade's loss rate is the fraction of its closed-loan funding, across all states, that was
    neither repaid nor recovered. ``expected_loss`` is null for grades with no closed-loan funding.
    The input is scanned once.
    """
    loans = _parse_valid_loans(
        lines, ("funded_amt", "principal_owed", "principal_paid", "recoveries")
    )
    is_closed = col("closed")
    funded = col("funded_amt")
    totals_df = loans.groupBy("state", "grade").agg(
        count_if(~is_closed).alias("open_count"),
        total(when(~is_closed, col("principal_owed"))).alias("exposure"),
        total(when(is_closed, funded)).alias("lent"),
        total(
            when(is_closed, funded - col("principal_paid") - col("recoveries"))
        ).alias("lost"),
    )
    # Window partitions stay small: each grade has at most one row per two-letter state code.
    grade_window = Window.partitionBy("grade")
    loss_rate = safe_divide(
        F.sum("lost").over(grade_window), F.sum("lent").over(grade_window)
    )
    exposure_df = totals_df.withColumn(
        "expected_loss", col("exposure").cast("double") * loss_rate
    )
    return exposure_df.filter("open_count > 0").drop("lent", "lost")


def _parse_valid_loans(lines: DataFrame, amount_columns: Sequence[str]) -> DataFrame:
    """Return each valid loan's ``state``, ``grade``, ``closed`` flag and parsed amounts."""
    loans = get_latest_file_records(
        lines, ("address_state", "grade", "loan_status", *amount_columns)
    )
    valid_df = loans.filter(
        is_graded() & col("address_state").rlike(r"\A[A-Za-z]{2}\z")
    )
    return (
        with_numeric_columns(valid_df, **{name: name for name in amount_columns})
        .select(
            ascii_upper(col("address_state")).alias("state"),
            ascii_upper(col("grade")).alias("grade"),
            col("loan_status").isin(*CLOSED_STATUSES).alias("closed"),
            *amount_columns,
        )
        .dropna()
    )
