"""Interest rate statistics by grade and term, and amortization schedules."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expm1,
    lit,
    log1p,
    sequence,
    substring_index,
    when,
)

from loanstream.functions.numbers import total
from loanstream.functions.text import ascii_upper, is_graded
from loanstream.operators.columns import with_numeric_columns
from loanstream.operators.quantiles import quantile, rank_values
from loanstream.schema import TERMS

PRODUCT_KEY = ["grade", "term"]


def filter_standard_loans(loans: DataFrame, **numeric_columns: str) -> DataFrame:
    """Keep loans graded A to G with a standard term, upper-case the grade and parse numeric columns."""
    standard_df = loans.filter(is_graded() & col("term").isin(*TERMS))
    return with_numeric_columns(
        standard_df.withColumn("grade", ascii_upper(col("grade"))), **numeric_columns
    )


def grade_term_pricing(loans: DataFrame) -> DataFrame:
    """Compute the funding-weighted mean, minimum, median and maximum rate per grade and term."""
    valid_df = filter_standard_loans(
        loans, rate="int_rate", funded="funded_amt"
    ).filter(col("rate").isNotNull() & (col("funded") > 0))
    ranked_df = rank_values(
        valid_df, PRODUCT_KEY, "rate", F.sum("funded").alias("funded")
    )
    weight = col("funded").cast("double")
    return ranked_df.groupBy(*PRODUCT_KEY).agg(
        F.sum("value_count").alias("loan_count"),
        total("funded").alias("funded_total"),
        (F.sum(col("rate") * weight) / F.sum(weight)).alias("weighted_rate"),
        F.min("rate").alias("min_rate"),
        quantile("rate", Fraction(1, 2)).alias("median_rate"),
        F.max("rate").alias("max_rate"),
    )


def rate_outliers(archive: DataFrame) -> DataFrame:
    """Return loans with a rate more than 1.5 IQR below Q1 or above Q3 for their grade and term."""
    valid_df = filter_standard_loans(archive, rate="int_rate").dropna(subset="rate")
    quartiles_df = (
        rank_values(valid_df, PRODUCT_KEY, "rate")
        .groupBy(*PRODUCT_KEY)
        .agg(*(quantile("rate", Fraction(n, 4)).alias(f"q{n}") for n in (1, 3)))
    )
    rate = col("rate")
    q1 = col("q1")
    q3 = col("q3")
    iqr_margin = (q3 - q1) * Decimal("1.5")
    side = when(rate < q1 - iqr_margin, "low").when(rate > q3 + iqr_margin, "high")
    archive_columns = ["batch_no", "written_at", "address_state", "funded_amt"]
    # Safe to broadcast: seven grades and two terms produce at most 14 rows.
    return (
        valid_df.join(broadcast(quartiles_df), PRODUCT_KEY)
        .select(*archive_columns, *PRODUCT_KEY, rate, q1, q3, side.alias("side"))
        .dropna(subset="side")
    )


def scheduled_cash_flow(loans: DataFrame) -> DataFrame:
    """Compute the level-payment balance, interest and principal per grade and month of the term.

    An amortization schedule scales linearly with principal, so loans are pre-aggregated by grade,
    term and rate before being exploded into months.
    """
    pools_df = (
        filter_standard_loans(loans, rate="int_rate", funded="funded_amt")
        .filter((col("funded") > 0) & col("rate").between(0, 100))
        .groupBy(*PRODUCT_KEY, "rate")
        .agg(
            count("*").alias("loan_count"), F.sum("funded").cast("double").alias("lent")
        )
    )
    term_months = substring_index("term", " ", 1).cast("int")
    monthly_rate = col("rate").cast("double") / 1200
    remaining_months = term_months - col("month_no") + 1
    payment = col("lent") / _annuity_factor(monthly_rate, term_months)
    balance = payment * _annuity_factor(monthly_rate, remaining_months)
    return (
        pools_df.withColumn("month_no", explode(sequence(lit(1), term_months)))
        .groupBy("grade", "month_no")
        .agg(
            F.sum("loan_count").alias("loan_count"),
            F.sum(balance).alias("opening_balance"),
            F.sum(balance * monthly_rate).alias("interest_due"),
            F.sum(payment - balance * monthly_rate).alias("principal_due"),
        )
    )


def _annuity_factor(rate: Column, months: Column) -> Column:
    """Return the present value of a payment of 1 at the end of each month."""
    return when(rate == 0, months).otherwise(-expm1(-months * log1p(rate)) / rate)
