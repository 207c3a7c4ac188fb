"""Exact ranks and quantiles, computed on value counts instead of rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from loanstream.operators.scans import block_scan, sum_after, sum_before, window_scan
from loanstream.runtime.scratch import materialize_with_count

VALUES_PER_TASK = 500_000


def rank_values(
    rows: DataFrame, keys: Sequence[str], value: str, *extra: Column
) -> DataFrame:
    """Rank each group's distinct values in ascending order, returning one row per group and value.

    ``value_count`` is the number of rows with the value, ``below`` the number with a smaller one
    and ``group_count`` the size of the group. ``extra`` aggregates are computed per value.
    """
    counts, distinct_count = materialize_with_count(
        rows.groupBy(*keys, value).agg(count("*").alias("value_count"), *extra)
    )
    value_count = col("value_count")
    measures = {"below": sum_before(value_count), "above": sum_after(value_count)}
    if distinct_count <= VALUES_PER_TASK:
        ranked = window_scan(counts, keys, [value], **measures)
    else:
        # Values have cent precision, which bounds the number of distinct values per block.
        block = floor(col(value) * 100 / VALUES_PER_TASK)
        ranked = block_scan(counts, keys, [value], block, **measures)
    return ranked.withColumn(
        "group_count", col("below") + value_count + col("above")
    ).drop("above")


def quantile(value: str, probability: Fraction) -> Column:
    """Aggregate `rank_values` output to the value at 1-based rank ``ceil(probability * n)``."""
    cumulative_count = col("below") + col("value_count")
    reaches_rank = (
        cumulative_count * probability.denominator
        >= col("group_count") * probability.numerator
    )
    return F.min(when(reaches_rank, col(value)))
