"""Mean income per state, with outliers removed by iterative sigma clipping.

Clipping runs on counts per distinct income, using integer cents and exact arithmetic, so rounding
errors never drop an income that lies exactly on a bound. Each iteration is one aggregation over the
states that have not yet converged. The resulting sums, one row per state, determine the next
bounds. Only that calculation runs in Python, because it would overflow Spark's decimals.
"""

import math
import sys
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

from loanstream.functions.text import normalize_category
from loanstream.operators.columns import with_numeric_columns
from loanstream.runtime.scratch import broadcast_if_small, materialize
from loanstream.schema import AMOUNT

DEVIATIONS = 3

_ITERATION_SCHEMA = "state string, size bigint, mean_income double, low bigint, high bigint, settled boolean"
# Squared cents can overflow a decimal, so values are split into nine-digit parts before squaring.
_SPLIT_BASE = 10**9

# Pickle by value so `_compute_bounds_batches` runs on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clipped_incomes(loans: DataFrame) -> DataFrame:
    """Summarize incomes per state after applying 3-sigma clipping until convergence."""
    cents = (col("income") * 100).cast("long")
    counts_df = materialize(
        with_numeric_columns(loans, income="annual_income")
        .filter(col("income") > 0)
        .groupBy(
            normalize_category("address_state").alias("state"), cents.alias("cents")
        )
        .count()
    )
    inliers_df, iteration_dfs = counts_df, []
    while True:
        iteration_df = materialize(
            _sums_by_state(inliers_df).mapInArrow(
                _compute_bounds_batches, _ITERATION_SCHEMA
            )
        )
        iteration_dfs.append(iteration_df)
        bounds_df = iteration_df.filter("NOT settled").select("state", "low", "high")
        if bounds_df.isEmpty():
            break
        inliers_df = counts_df.join(broadcast_if_small(bounds_df), "state").filter(
            "cents BETWEEN low AND high"
        )

    def get_converged_value(column: str) -> Column:
        return F.max(when(col("settled"), col(column)))

    return (
        reduce(DataFrame.union, iteration_dfs)
        .groupBy("state")
        .agg(
            F.max("size").alias("input_count"),
            get_converged_value("size").alias("kept_count"),
            (F.count("*") - 1).cast("int").alias("rounds"),
            get_converged_value("mean_income").alias("mean_income"),
            (get_converged_value("high").cast("decimal(20,0)") / 100)
            .cast(AMOUNT)
            .alias("max_income"),
        )
    )


def _sums_by_state(counts_df: DataFrame) -> DataFrame:
    cents = col("cents")
    weight = col("count").cast("decimal(18,0)")
    high_digits = call_function("div", cents, lit(_SPLIT_BASE))
    low_digits = cents % _SPLIT_BASE
    terms = [
        lit(1),
        cents,
        high_digits * high_digits,
        high_digits * low_digits,
        low_digits * low_digits,
    ]
    sums = (
        F.sum(weight * term).alias(f"sum_{index}") for index, term in enumerate(terms)
    )
    return counts_df.groupBy("state").agg(F.min(cents), F.max(cents), *sums)


def _compute_bounds_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_compute_clip_bounds(*row.values()) for row in batch.to_pylist()]
        )


def _compute_clip_bounds(
    state: str, min_cents: int, max_cents: int, *sums: Decimal
) -> dict:
    """Compute a state's next clipping bounds in cents, and whether it has converged."""
    count, total, high_part, cross_part, low_part = map(int, sums)
    sum_squares = high_part * _SPLIT_BASE**2 + 2 * cross_part * _SPLIT_BASE + low_part
    scaled_margin = math.isqrt(DEVIATIONS**2 * (count * sum_squares - total**2))
    low = max(min_cents, -((scaled_margin - total) // count))
    high = min(max_cents, (total + scaled_margin) // count)
    return {
        "state": state,
        "size": count,
        "mean_income": total / (100 * count),
        "low": low,
        "high": high,
        "settled": (low, high) == (min_cents, max_cents),
    }
