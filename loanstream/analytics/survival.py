"""Survival analysis of cumulative charge-off risk by loan age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    months_between,
    product,
    year,
)

from loanstream.functions.text import ascii_upper
from loanstream.functions.times import parse_month
from loanstream.operators.loan_versions import get_latest_file_records
from loanstream.schema import GRADES

CHARGED_OFF = "Charged Off"

_FIELDS = ("grade", "issue_month", "last_paid_month", "loan_status")


def charge_off_curves(lines: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves per issue year and grade from each loan's latest file record.

    Loan age is the number of months from issue to last payment. Repaid and active loans are
    right-censored at that age. Loans are excluded unless they have an id, a grade from A to G, and
    valid issue and last payment months in chronological order.
    """
    issue_month = parse_month("issue_month")
    loans = get_latest_file_records(lines, _FIELDS).select(
        year(issue_month).alias("issue_year"),
        ascii_upper(col("grade")).alias("grade"),
        months_between(parse_month("last_paid_month"), issue_month)
        .cast("int")
        .alias("age_months"),
        (col("loan_status") == CHARGED_OFF).alias("failed"),
    )
    age_counts_df = (
        loans.filter(col("grade").isin(*GRADES) & (col("age_months") >= 0))
        .groupBy("issue_year", "grade", "age_months")
        .agg(count("*").alias("ended"), count_if("failed").alias("charged_off"))
    )
    cohort_window = Window.partitionBy("issue_year", "grade")
    at_risk = F.sum("ended").over(cohort_window.orderBy(desc("age_months")))
    survival = product(1 - col("charged_off") / col("at_risk"))
    return age_counts_df.withColumn("at_risk", at_risk).select(
        "issue_year",
        "grade",
        "age_months",
        "at_risk",
        "charged_off",
        (1 - survival.over(cohort_window.orderBy("age_months"))).alias(
            "cumulative_risk"
        ),
    )
