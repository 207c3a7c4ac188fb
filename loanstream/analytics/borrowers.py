"""Borrower analytics: income deciles, income limits and frequent job titles."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col

from loanstream.functions.numbers import safe_divide, total
from loanstream.functions.text import ascii_lower, normalize_category
from loanstream.operators.columns import (
    with_columns_evaluated_once,
    with_numeric_columns,
)
from loanstream.operators.quantiles import quantile, rank_values

INCOME_LIMIT_QUANTILE = Fraction(99, 100)


def income_deciles(loans: DataFrame) -> DataFrame:
    """Compute funding and loan-to-income ratio per exact income decile. Ties share a decile."""
    income = col("income")
    valid_df = with_numeric_columns(
        loans, income="annual_income", funded="funded_amt"
    ).filter((income > 0) & (col("funded") > 0))
    ranked_df = rank_values(valid_df, [], "income", F.sum("funded").alias("funded"))
    decile = call_function("div", col("below") * 10, col("group_count")) + 1
    return ranked_df.groupBy(decile.cast("int").alias("decile")).agg(
        F.sum("value_count").alias("loan_count"),
        F.min(income).alias("min_income"),
        F.max(income).alias("max_income"),
        total("funded").alias("funded_total"),
        safe_divide(F.sum("funded"), F.sum(income * col("value_count"))).alias(
            "loan_to_income"
        ),
    )


def income_limits(
    loans: DataFrame, probability: Fraction = INCOME_LIMIT_QUANTILE
) -> DataFrame:
    """Compute the exact quantile of valid incomes at ``probability`` for each state."""
    normalized_df = loans.withColumn("state", normalize_category("address_state"))
    incomes_df = with_numeric_columns(normalized_df, income="annual_income").dropna(
        subset="income"
    )
    ranked_df = rank_values(incomes_df, ["state"], "income")
    return ranked_df.groupBy("state").agg(
        quantile("income", probability).alias("income_limit")
    )


def frequent_job_titles(loans: DataFrame, one_in: int = 100) -> DataFrame:
    """Return the lower-cased job titles found in at least ``1 / one_in`` of records with a title.

    Counts are exact. At most ``one_in`` titles can qualify, so only the top ``one_in`` counts are
    needed, plus the rollup's grand total, which sorts ahead of them.
    """
    title = col("job_title")
    titled_df = with_columns_evaluated_once(loans, job_title=ascii_lower(title)).filter(
        title != ""
    )
    counts_df = titled_df.rollup("job_title").agg(F.count("*").alias("estimated_count"))
    count = col("estimated_count")
    return (
        counts_df.orderBy(count.desc())
        .limit(one_in + 1)
        .withColumn("titled_count", F.max(count).over(Window.partitionBy()))
        .filter(title.isNotNull() & (count * one_in >= col("titled_count")))
    )
