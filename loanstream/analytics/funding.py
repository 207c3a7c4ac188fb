"""Funding reports by state, month, grade and policy code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    posexplode,
    rank,
    when,
)

from loanstream.functions.numbers import safe_divide, to_number, total
from loanstream.functions.text import normalize_category
from loanstream.functions.times import parse_month
from loanstream.operators.columns import (
    with_columns_evaluated_once,
    with_numeric_columns,
)
from loanstream.operators.totals import aggregate_by_state
from loanstream.runtime.local_rows import create_local_table
from loanstream.schema import AMOUNT, GRAND_TOTAL, TOTAL

PERCENTILES = (25, 50, 75, 90, 99)
TOP_N = 10

# A sketch of this size keeps the quantile rank error below 0.1%.
_SKETCH_SIZE = 4_096


def state_funding_totals(loans: DataFrame) -> DataFrame:
    """Compute each state's record count, funded total, share of all funding and rank.

    The unpartitioned window processes only one row per state, regardless of the number of loans.
    """
    funded = col("funded_total")
    rank_window = Window.orderBy(funded.desc())
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return aggregate_by_state(loans).withColumns(
        {
            "funded_share": safe_divide(funded, F.sum(funded).over(total_window)),
            "funded_rank": rank().over(rank_window).cast("long"),
        }
    )


def portfolio_rollup(loans: DataFrame) -> DataFrame:
    """Sum requested and funded amounts by state, grade and home ownership, with all subtotals.

    Rolled-up dimensions are null; missing values are empty strings. The cube runs on pre-aggregated
    totals to avoid expanding every loan into eight grouping sets.
    """
    dimensions = {
        "state": "address_state",
        "grade": "grade",
        "home_ownership": "home_ownership",
    }
    base_totals_df = loans.groupBy(*dimensions.values()).agg(
        count("*").alias("record_count"),
        total(to_number("loan_amt")).alias("requested_total"),
        total(to_number("funded_amt")).alias("funded_total"),
    )
    agg_exprs = [
        F.sum("record_count").alias("record_count"),
        total("requested_total").alias("requested_total"),
        total("funded_total").alias("funded_total"),
    ]
    normalized_df = base_totals_df.withColumns(
        {name: normalize_category(column) for name, column in dimensions.items()}
    )
    # A cube over empty input has no grand total row, so add a zero row that leaves the sums unchanged.
    zero_row_df = create_local_table(loans.sparkSession, [(0,)], "record_count bigint")
    cube_df = (
        normalized_df.cube(*dimensions)
        .agg(*agg_exprs)
        .unionByName(zero_row_df, allowMissingColumns=True)
    )
    return cube_df.groupBy(*dimensions).agg(*agg_exprs)


def funding_shortfall(loans: DataFrame) -> DataFrame:
    """Count underfunded and overfunded loans and sum the shortfall per policy code and grade."""
    requested = col("requested")
    funded = col("funded")
    return (
        with_numeric_columns(loans, requested="loan_amt", funded="funded_amt")
        .filter((requested > 0) & (funded >= 0))
        .groupBy(
            normalize_category("policy_code").alias("policy_code"),
            normalize_category("grade").alias("grade"),
        )
        .agg(
            count("*").alias("loan_count"),
            count_if(funded < requested).alias("short_count"),
            count_if(funded > requested).alias("over_count"),
            total(when(funded < requested, requested - funded)).alias(
                "shortfall_total"
            ),
            safe_divide(F.sum(funded), F.sum(requested)).alias("funded_ratio"),
        )
    )


def top_loans_per_state(archive: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each state's largest loans, breaking ties by highest rate, then earliest write.

    Spark applies the limit on ``place`` within each task before the shuffle, so even a large state
    shuffles only a few rows per task.
    """
    sort_keys = [
        desc("funded_amount"),
        desc_nulls_last("rate"),
        "written_at",
        "batch_no",
    ]
    row_number = F.row_number().over(Window.partitionBy("state").orderBy(*sort_keys))
    return (
        with_numeric_columns(archive, funded_amount="funded_amt", rate="int_rate")
        .dropna(subset="funded_amount")
        .withColumn("state", normalize_category("address_state"))
        .select(
            "state",
            row_number.alias("place"),
            "funded_amount",
            "rate",
            "written_at",
            "batch_no",
        )
        .filter(col("place") <= top_n)
    )


def funding_quantiles(
    loans: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate funded amount percentiles per state. Each estimate is an observed amount.

    Amounts are added to a mergeable KLL sketch as integer cents to avoid losing precision.
    """
    cents = (col("amount") * 100).cast("long")
    sketches_df = (
        with_numeric_columns(loans, amount="funded_amt")
        .dropna(subset="amount")
        .groupBy(normalize_category("address_state").alias("state"))
        .agg(
            count("*").alias("loan_count"),
            kll_sketch_agg_bigint(cents, _SKETCH_SIZE).alias("sketch"),
        )
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_bigint("sketch", ranks)
    return sketches_df.select("state", "loan_count", posexplode(estimates)).select(
        "state",
        lit(list(percentiles))[col("pos")].alias("percentile"),
        "loan_count",
        (col("col").cast("decimal(20,0)") / 100).cast(AMOUNT).alias("amount"),
    )


def monthly_state_funding(loans: DataFrame) -> DataFrame:
    """Compute funding per state and issue month, with previous-month and running totals."""
    issue_month = col("issue_month")
    dated_df = with_columns_evaluated_once(
        loans, issue_month=parse_month("issue_month")
    ).dropna(subset="issue_month")
    funded = col("funded_total")
    state_window = Window.partitionBy("state").orderBy(issue_month)
    is_consecutive = lag(issue_month).over(state_window) == add_months(issue_month, -1)
    previous_funded = when(is_consecutive, lag(funded).over(state_window)).otherwise(0)
    return aggregate_by_state(dated_df, ["issue_month"]).select(
        "state",
        issue_month,
        "record_count",
        funded,
        previous_funded.cast(TOTAL).alias("previous_funded"),
        F.sum(funded).over(state_window).cast(GRAND_TOTAL).alias("cumulative_funded"),
    )
