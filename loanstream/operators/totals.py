"""Record counts and funded totals: per batch, per state and cumulative."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from loanstream.functions.numbers import sum_counts, format_dollars, to_number, total
from loanstream.functions.text import ascii_upper, normalize_category, is_state
from loanstream.functions.times import to_batch_id, batch_start
from loanstream.schema import DEFAULT_STATE, GRAND_TOTAL, TOTAL, WRITE_KEY

FUNDING_FIELDS = ("address_state", "funded_amt")
STATE_SUMS = ("record_count", "funded_total", "bad_amount_count")
STATE_SUMS_SCHEMA = (
    f"state string, record_count bigint, funded_total {TOTAL}, bad_amount_count bigint"
)
BATCH_STATS_SCHEMA = f"batch_id bigint, {STATE_SUMS_SCHEMA}"
REPORT_COLUMNS = (
    "batch_number",
    "record_count",
    "funded_total",
    "bad_amount_count",
    "cumulative_count",
    "cumulative_funded",
    "funded_text",
)


class OpeningBalance(NamedTuple):
    """Initial values for the cumulative record count and one state's funded total."""

    record_count: int = 0
    funded_total: Decimal = Decimal(0)


def with_batch_id(messages: DataFrame) -> DataFrame:
    """Add the ``batch_id`` of the 20-second interval in which each message arrived."""
    return messages.withColumn("batch_id", to_batch_id("arrived_at"))


def filter_state(loans: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Filter loans by state, ignoring ASCII case. A null state never matches."""
    return loans.filter(is_state(state))


def with_funded_amount(loans: DataFrame) -> DataFrame:
    """Add ``funded_amount``: ``funded_amt`` parsed as a number, or null if it is invalid."""
    return loans.withColumn("funded_amount", to_number("funded_amt"))


def sum_state_funding(state: str = DEFAULT_STATE) -> Column:
    """Return the sum of one state's valid funded amounts, aliased as ``funded_total``."""
    return total(_state_amount(state)).alias("funded_total")


def aggregate_funding(
    loans: DataFrame, keys: Sequence[str] = (), state: str = DEFAULT_STATE
) -> DataFrame:
    """Aggregate each group's record count, plus one state's count, funding and invalid amounts."""
    return loans.groupBy(*keys).agg(
        count("*").alias("record_count"), *_state_measures(state)
    )


def aggregate_lines(
    classified_lines: DataFrame, keys: Sequence[str] = (), state: str = DEFAULT_STATE
) -> DataFrame:
    """Compute the `aggregate_funding` measures for classified lines, plus line and reject counts."""
    return classified_lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        (count("*") - count("reason")).alias("record_count"),
        count("reason").alias("rejected_count"),
        *_state_measures(state),
    )


def aggregate_by_state(
    loans: DataFrame, keys: Sequence[str | Column] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate records, funding, invalid amounts and any ``extra`` measures by keys and state."""
    return (
        with_funded_amount(loans)
        .groupBy(*keys, normalize_category("address_state").alias("state"))
        .agg(
            count("*").alias("record_count"),
            total("funded_amount").alias("funded_total"),
            (count("*") - count("funded_amount")).alias("bad_amount_count"),
            *extra,
        )
    )


def compute_balance(loans: DataFrame, state: str = DEFAULT_STATE) -> OpeningBalance:
    """Return the table's total record count and the given state's funded total."""
    return OpeningBalance(
        *aggregate_funding(loans, (), state).select(*OpeningBalance._fields).first()
    )


def skip_empty_batches(batches: DataFrame) -> DataFrame:
    """Drop batches with no records, which get no folder, batch number or report."""
    return batches.filter(col("record_count") > 0)


def number_batches(
    batches: DataFrame, order: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Number non-empty batches consecutively from 1. Empty batches get null."""
    has_records = col("record_count") > 0
    batch_number = count_if(has_records).over(_cumulative_window(order))
    return batches.withColumn("batch_number", when(has_records, batch_number))


def with_cumulative_totals(
    batches: DataFrame,
    order: Sequence[str] = ("batch_id",),
    per: Sequence[str] = (),
    opening: OpeningBalance = OpeningBalance(),
) -> DataFrame:
    """Add the cumulative record count and funded total, including the current batch."""
    window = _cumulative_window(order, per)
    cumulative_funded = F.sum("funded_total").over(window) + lit(
        opening.funded_total
    ).cast(TOTAL)
    return batches.withColumns(
        {
            "cumulative_count": F.sum("record_count").over(window)
            + opening.record_count,
            "cumulative_funded": cumulative_funded.cast(GRAND_TOTAL),
        }
    )


def format_totals(totals: DataFrame, amount_col: str = "funded_total") -> DataFrame:
    """Add ``funded_text``: ``amount_col`` formatted as dollars with two decimal places."""
    return totals.withColumn("funded_text", format_dollars(col(amount_col)))


def build_running_report(
    batches: DataFrame,
    order: Sequence[str] = ("batch_id",),
    opening: OpeningBalance = OpeningBalance(),
) -> DataFrame:
    """Build a numbered report with cumulative totals from per-batch `aggregate_funding` rows."""
    numbered = number_batches(skip_empty_batches(batches), order)
    return format_totals(
        with_cumulative_totals(numbered, order, opening=opening), "cumulative_funded"
    )


def summarise_state_batches(stats: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Roll up `aggregate_by_state` rows to each batch's record count and one state's totals."""
    is_target_state = col("state") == ascii_upper(lit(state))
    return stats.groupBy("batch_id").agg(
        F.sum("record_count").alias("record_count"),
        total(when(is_target_state, col("funded_total"))).alias("funded_total"),
        sum_counts(when(is_target_state, col("bad_amount_count"))).alias(
            "bad_amount_count"
        ),
    )


def build_batch_report(stats: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Build a state's running report from per-batch `aggregate_by_state` rows, not raw loans."""
    report = build_running_report(summarise_state_batches(stats, state))
    return report.select(batch_start().alias("batch_start"), *REPORT_COLUMNS)


def build_archive_report(archive: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Build a running report with one row per archive write, across all runs."""
    writes = aggregate_funding(archive, WRITE_KEY, state)
    return build_running_report(writes, WRITE_KEY).select(*WRITE_KEY, *REPORT_COLUMNS)


def _state_measures(state: str) -> list[Column]:
    amount = _state_amount(state)
    state_count = count_if(is_state(state))
    return [
        state_count.alias("state_count"),
        total(amount).alias("funded_total"),
        (state_count - count(amount)).alias("bad_amount_count"),
    ]


def _state_amount(state: str) -> Column:
    return when(is_state(state), to_number("funded_amt"))


def _cumulative_window(order: Sequence[str], per: Sequence[str] = ()) -> WindowSpec:
    """Return a cumulative window over one row per batch: 4,320 rows a day at any loan volume."""
    return (
        Window.partitionBy(*per)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
