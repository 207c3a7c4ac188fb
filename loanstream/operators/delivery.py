"""Reconcile topic messages against the source files and the archive.

Each comparison unions its two inputs and aggregates once. This avoids a join and lets partial
aggregation combine repeated values before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, when

from loanstream.functions.numbers import sum_counts, total
from loanstream.functions.text import ascii_upper, normalize_category, is_graded
from loanstream.operators.parsing import parse_loans
from loanstream.operators.totals import FUNDING_FIELDS, with_funded_amount
from loanstream.runtime.local_rows import create_values_table
from loanstream.schema import GRADES, GRAND_TOTAL


def publish_audit(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return lines whose occurrence counts differ between the files and the topic."""
    delivered = messages.select(col("msg_value").alias("line")).dropna()
    combined = lines.select("line", "file_id").unionByName(
        delivered, allowMissingColumns=True
    )
    line_count = F.count("file_id")
    message_count = F.count("*") - F.count("file_id")
    mismatch_status = when(message_count < line_count, "lost").otherwise("repeated")
    counts = combined.groupBy("line").agg(
        line_count.alias("line_count"),
        message_count.alias("message_count"),
        when(line_count == 0, "unknown").otherwise(mismatch_status).alias("status"),
        F.min("file_id").alias("first_file_id"),
    )
    return counts.filter(col("line_count") != col("message_count"))


def reconcile_by_state(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare record counts and funded totals per state between the files and the topic."""
    combined = _union_with_source_flag(
        lines.select("line"), messages.select(col("msg_value").alias("line"))
    )
    loans = with_funded_amount(parse_loans(combined, "line", FUNDING_FIELDS))
    in_topic = col("in_topic")
    amount = col("funded_amount")
    totals = loans.groupBy(normalize_category("address_state").alias("state")).agg(
        count_if(~in_topic).alias("file_records"),
        count_if(in_topic).alias("topic_records"),
        total(when(~in_topic, amount)).alias("file_funded"),
        total(when(in_topic, amount)).alias("topic_funded"),
    )
    difference = col("topic_funded") - col("file_funded")
    totals_agree = (col("file_records") == col("topic_records")) & (difference == 0)
    return totals.withColumns(
        {"difference": difference.cast(GRAND_TOTAL), "totals_agree": totals_agree}
    )


def grade_mix_drift(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of grades between the archive and the topic.

    Add-one smoothing keeps the drift finite when a grade is missing from one side.
    """
    topic_grades = parse_loans(messages, "msg_value", ("grade",)).select("grade")
    counts = (
        _union_with_source_flag(archive.select("grade"), topic_grades)
        .groupBy("grade", "in_topic")
        .count()
    )
    all_grades = create_values_table(archive.sparkSession, "grade", GRADES)
    in_topic = col("in_topic")
    count = col("count")
    grade_counts = (
        counts.unionByName(all_grades, allowMissingColumns=True)
        .filter(is_graded())
        .groupBy(ascii_upper(col("grade")).alias("grade"))
        .agg(
            sum_counts(when(~in_topic, count)).alias("archive_count"),
            sum_counts(when(in_topic, count)).alias("topic_count"),
        )
    )
    global_window = (
        Window.partitionBy()
    )  # Only seven grades, so a single partition is safe.

    def smoothed_share(column: str) -> Column:
        return (col(column) + 1) / F.sum(col(column) + 1).over(global_window)

    archive_share = col("archive_share")
    topic_share = col("topic_share")
    return (
        grade_counts.withColumn("archive_share", smoothed_share("archive_count"))
        .withColumn("topic_share", smoothed_share("topic_count"))
        .withColumn(
            "drift",
            F.abs((topic_share - archive_share) * log(topic_share / archive_share)),
        )
        .withColumn("total_drift", F.sum("drift").over(global_window))
    )


def _union_with_source_flag(baseline: DataFrame, topic: DataFrame) -> DataFrame:
    return baseline.withColumn("in_topic", lit(False)).unionByName(
        topic.withColumn("in_topic", lit(True))
    )
