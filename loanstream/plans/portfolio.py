"""Loan portfolio reports."""

from pyspark.sql import DataFrame, SparkSession

from loanstream.analytics import (
    borrowers,
    clipping,
    funding,
    pricing,
    returns,
    sampling,
    survival,
)
from loanstream.operators import delivery
from loanstream.operators.parsing import parse_loans
from loanstream.operators.totals import FUNDING_FIELDS
from loanstream.sources.tables import read_table


def state_funding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's loan count, funded total and rank."""
    return funding.state_funding_totals(_archive(spark, data_dir))


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum requested and funded amounts by state, grade and home ownership, with all subtotals."""
    return funding.portfolio_rollup(_archive(spark, data_dir))


def funding_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of shortfalls from the requested amount, by policy and grade."""
    return funding.funding_shortfall(_archive(spark, data_dir))


def top_loans_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 loans by funded amount in each state."""
    return funding.top_loans_per_state(_archive(spark, data_dir))


def approx_funding_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper-tail quantiles of the funded amount per state."""
    return funding.funding_quantiles(_archive(spark, data_dir))


def monthly_state_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding by state and issue month, with previous-month and running totals."""
    lines = read_table(spark, data_dir, "loan_file_lines")
    loans = parse_loans(lines, "line", ("issue_month", *FUNDING_FIELDS))
    return funding.monthly_state_funding(loans)


def grade_term_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interest rates per grade and term, weighted by funded amount."""
    return pricing.grade_term_pricing(_archive(spark, data_dir))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose interest rate is an outlier for their grade and term."""
    return pricing.rate_outliers(_archive(spark, data_dir))


def scheduled_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled interest and principal by grade and month of the loan term."""
    return pricing.scheduled_cash_flow(_archive(spark, data_dir))


def grade_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the grade distribution of incoming loans relative to the archive."""
    messages = read_table(spark, data_dir, "loan_messages")
    return delivery.grade_mix_drift(_archive(spark, data_dir), messages)


def income_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise funding and loan burden by exact income decile."""
    return borrowers.income_deciles(_archive(spark, data_dir))


def clipped_state_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's typical income after iteratively removing outliers until none remain."""
    return clipping.clipped_incomes(_archive(spark, data_dir))


def frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job titles that appear on at least 1% of the incoming loans with a job title."""
    messages = read_table(spark, data_dir, "loan_messages")
    return borrowers.frequent_job_titles(
        parse_loans(messages, "msg_value", ("job_title",))
    )


def charge_off_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative charge-off probability by loan age for each issue year and grade."""
    return survival.charge_off_curves(read_table(spark, data_dir, "loan_file_lines"))


def closed_loan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return on funding for each grade's closed loans, net of charge-offs and fees."""
    return returns.closed_loan_returns(read_table(spark, data_dir, "loan_file_lines"))


def open_loan_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outstanding principal and expected loss by state and grade."""
    return returns.open_loan_exposure(read_table(spark, data_dir, "loan_file_lines"))


def stratified_archive_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 500 loans per state."""
    return sampling.stratified_sample(_archive(spark, data_dir))


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_archive")
