"""Borrower segmentation using k-means on funded amount, income and interest rate.

A single k-means run can converge to a poor local optimum, so several runs are initialised with
k-means++ and updated together, sharing one pass over the loans per iteration. Runs with higher
error are pruned by successive halving, and the best run continues until its centres converge.
"""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    min_by,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from loanstream.operators.columns import with_numeric_columns
from loanstream.runtime.local_rows import create_local_table
from loanstream.runtime.scratch import materialize, materialize_with_count

DEFAULT_NUM_SEGMENTS = 5
DEFAULT_NUM_STARTS = 16

_FEATURE_COLUMNS = ("amount_z", "income_z", "rate_z")
_SCHEMA = (
    "segment int, amount_z double, income_z double, rate_z double, loan_count bigint, "
    "squared_error double"
)
_STEPS_PER_HALVING = 3
_CONVERGENCE_TOLERANCE = 0.01
_UNIFORM_BITS = 52

Centres = list[list[float]]


class _Segment(NamedTuple):
    """Summary statistics for the loans assigned to one cluster centre."""

    loan_count: int
    error: float
    mean: list[float]


def segment_borrowers(
    loans: DataFrame,
    num_segments: int = DEFAULT_NUM_SEGMENTS,
    seed: int = 0,
    num_starts: int = DEFAULT_NUM_STARTS,
) -> DataFrame:
    """Return one row per segment with its centre (as z-scores), loan count and squared error."""
    parsed = with_numeric_columns(
        loans, amount="funded_amt", income="annual_income", rate="int_rate"
    )
    valid_loans = parsed.filter("amount > 0 AND income > 0 AND rate > 0")
    distinct_points, num_points = materialize_with_count(
        valid_loans.groupBy(
            log("amount").alias("amount_z"),
            log("income").alias("income_z"),
            col("rate").cast("double").alias("rate_z"),
        ).agg(count("*").alias("loans"))
    )
    rows = []
    if num_points:
        points = materialize(_standardise(distinct_points))
        rows = _fit_best_run(
            points,
            _initialise_centres(
                points, min(num_segments, num_points), num_starts, seed
            ),
            seed,
        )
    return create_local_table(loans.sparkSession, rows, _SCHEMA)


def _standardise(points: DataFrame) -> DataFrame:
    def weighted_means(values: dict[str, Column]) -> list[Column]:
        return [
            F.sum(col("loans") * values[name]) / F.sum("loans")
            for name in _FEATURE_COLUMNS
        ]

    means = points.agg(
        *weighted_means({name: col(name) for name in _FEATURE_COLUMNS})
    ).first()
    centred = {
        name: col(name) - mean
        for name, mean in zip(_FEATURE_COLUMNS, means, strict=True)
    }
    variance_exprs = weighted_means(
        {name: diff * diff for name, diff in centred.items()}
    )
    # Rounding error can give a constant column a non-zero variance.
    guarded_exprs = (
        when(F.min(x) < F.max(x), variance)
        for x, variance in zip(_FEATURE_COLUMNS, variance_exprs)
    )
    variances = points.agg(*guarded_exprs).first()
    return points.withColumns(
        {
            name: centred[name] / math.sqrt(variance) if variance else lit(0.0)
            for name, variance in zip(_FEATURE_COLUMNS, variances, strict=True)
        }
    )


def _initialise_centres(
    points: DataFrame, num_segments: int, num_starts: int, seed: int
) -> list[Centres]:
    """Initialise each run with k-means++, sampling centres in proportion to squared distance."""
    runs = [[] for _ in range(num_starts)]
    for _ in range(num_segments):
        next_centres = _sample_next_centres(points, runs, seed)
        runs = [[*centres, next_centres[run]] for run, centres in enumerate(runs)]
    return runs


def _sample_next_centres(
    points: DataFrame, runs: list[Centres], seed: int
) -> dict[int, list[float]]:
    """Select one point per run by weighted sampling, taking the smallest exponential random key."""
    hashed = xxhash64(lit(seed), lit(len(runs[0])), "run", *_FEATURE_COLUMNS)
    uniform = (shiftrightunsigned(hashed, 64 - _UNIFORM_BITS) + 0.5) / 2**_UNIFORM_BITS
    sample_key = try_divide(-log(uniform), col("loans") * col("error"))
    sampled = (
        _assign_segments(points, runs)
        .groupBy("run")
        .agg(*(min_by(x, sample_key) for x in _FEATURE_COLUMNS))
    )
    return {run: point for run, *point in sampled.collect()}


def _fit_best_run(points: DataFrame, runs: list[Centres], seed: int) -> list[tuple]:
    """Run Lloyd's algorithm to convergence and return one row per segment of the best run."""
    steps = 0
    while True:
        summaries = _summarise_segments(points, runs)
        means = [[segment.mean for segment in segments] for segments in summaries]
        if len(runs) == 1 and len(means[0]) == len(runs[0]):
            if max(map(math.dist, means[0], runs[0])) <= _CONVERGENCE_TOLERANCE:
                numbered = enumerate(zip(runs[0], summaries[0], strict=True), 1)
                return [
                    (n, *centre, stats.loan_count, stats.error)
                    for n, (centre, stats) in numbered
                ]
        for run, centres in enumerate(means):
            while len(centres) < len(runs[run]):
                centres.append(_sample_next_centres(points, [centres], seed)[0])
        steps += 1
        errors = [sum(segment.error for segment in segments) for segments in summaries]
        num_to_keep = (
            len(runs) if steps % _STEPS_PER_HALVING else math.ceil(len(runs) / 2)
        )
        runs = [
            centres
            for _, centres in sorted(zip(errors, means, strict=True))[:num_to_keep]
        ]


def _summarise_segments(points: DataFrame, runs: list[Centres]) -> list[list[_Segment]]:
    """Return statistics for each run's non-empty segments, ordered by centre index."""
    loan_count = col("loans")
    segment_stats = (
        _assign_segments(points, runs)
        .groupBy("run", "segment")
        .agg(
            F.sum(loan_count),
            F.sum(loan_count * col("error")),
            array(
                *(
                    F.sum(loan_count * col(name)) / F.sum(loan_count)
                    for name in _FEATURE_COLUMNS
                )
            ),
        )
    )
    summaries = [[] for _ in runs]
    for run, _, *stats in sorted(segment_stats.collect()):
        summaries[run].append(_Segment(*stats))
    return summaries


def _assign_segments(points: DataFrame, runs: list[Centres]) -> DataFrame:
    """Return one row per point and ``run``, with the nearest ``segment`` and squared ``error``."""
    exploded = points.withColumn("run", explode(sequence(lit(0), lit(len(runs) - 1))))
    if not runs[0]:
        return exploded.withColumn("error", lit(1.0))
    # A single constant array of all coordinates keeps the generated code the same across iterations.
    coordinates = [value for centres in runs for centre in centres for value in centre]
    centres_sql = f"from_json('{json.dumps(coordinates)}', 'array<double>')"
    num_segments = len(runs[0])

    def squared_distance(segment: int) -> Column:
        offset = f"(run * {num_segments} + {segment}) * {len(_FEATURE_COLUMNS)}"
        diffs = (
            f"({name} - {centres_sql}[{offset} + {i}])"
            for i, name in enumerate(_FEATURE_COLUMNS)
        )
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    distances_df = exploded.withColumn(
        "distances", array(*map(squared_distance, range(num_segments)))
    )
    error = array_min("distances")
    return distances_df.withColumns(
        {"error": error, "segment": array_position("distances", error)}
    )
