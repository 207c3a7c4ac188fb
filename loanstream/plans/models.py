"""Queries that fit a model and return its coefficients, segments or scores."""

from pyspark.sql import DataFrame, SparkSession

from loanstream.models.defaults import score_held_out
from loanstream.models.grades import score_latest_day
from loanstream.models.rates import fit_rate_model
from loanstream.models.segments import segment_borrowers
from loanstream.sources.tables import read_table


def interest_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of interest rate on grade, term, loan size and income."""
    return fit_rate_model(read_table(spark, data_dir, "loan_archive"))


def grade_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict grades for the latest day's loans with a model trained on earlier days."""
    return score_latest_day(read_table(spark, data_dir, "loan_archive"))


def borrower_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster loans into five segments by funded amount, income and interest rate."""
    return segment_borrowers(read_table(spark, data_dir, "loan_archive"))


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict charge-off probability for held-out loans, training on the other closed loans."""
    return score_held_out(read_table(spark, data_dir, "loan_file_lines"))
