"""Predict the grade of a loan application."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    lit,
    log,
    rint,
    when,
)

from loanstream.functions.numbers import to_number
from loanstream.functions.text import ascii_upper, normalize_category, is_graded
from loanstream.functions.times import SECONDS_PER_DAY, to_interval_id, interval_start
from loanstream.models.features import (
    TYPICAL_INCOME,
    TYPICAL_LOAN,
    clip_and_impute,
    to_feature_vector,
    one_hot_encode,
    linear_score,
)
from loanstream.operators.columns import with_columns_evaluated_once
from loanstream.runtime.local_rows import create_values_table
from loanstream.runtime.scratch import materialize
from loanstream.schema import GRADES

APPLICATION_COLUMNS = (
    "address_state",
    "annual_income",
    "home_ownership",
    "loan_amt",
    "term",
)

_OWNERSHIPS = ("MORTGAGE", "OWN", "RENT")
_PROFILE_COLUMNS = ("loan_size", "income_size", "long_term", "ownership")
_LOG_STEP, _LOG_RANGE = 0.1, 3.0
# Probability mass spread uniformly across grades, so that no grade has zero probability.
_FLOOR = 1e-4


@dataclass(frozen=True)
class GradeModel:
    """A multinomial logistic model, with one row of weights and one intercept per grade."""

    weights: np.ndarray
    intercepts: np.ndarray

    def score(self, applications: DataFrame) -> DataFrame:
        """Add the ``probabilities`` of grades A to G and the most probable ``predicted_grade``."""
        features = _build_features()
        odds = {
            f"odds_{grade}": exp(linear_score(features, weights, intercept))
            for grade, weights, intercept in zip(GRADES, self.weights, self.intercepts)
        }
        total_odds = sum(map(col, odds))
        probs = [
            (1 - _FLOOR) * col(name) / total_odds + _FLOOR / len(GRADES)
            for name in odds
        ]
        argmax = array_position("probabilities", array_max("probabilities")).cast("int")
        return (
            _with_profile(applications)
            .withColumns(odds)
            .withColumn("probabilities", array(*probs))
            .withColumn("predicted_grade", element_at(lit(list(GRADES)), argmax))
            .select(*applications.columns, "predicted_grade", "probabilities")
        )


def fit_grade_model(graded_loans: DataFrame) -> GradeModel:
    """Fit the model on loans whose ``grade`` is one of A to G.

    Loan size and income are bucketed in steps of about 10%, so one pass aggregates the loans into a
    bounded number of weighted profiles and the cost per iteration is independent of data volume.
    One synthetic loan per grade keeps the fit defined when a grade is missing or the input is empty.
    """
    synthetic_loans = create_values_table(graded_loans.sparkSession, "grade", GRADES)
    loans = _with_profile(
        graded_loans.unionByName(synthetic_loans, allowMissingColumns=True)
    )
    label = array_position(lit(list(GRADES)), col("grade")) - 1
    profiles = materialize(loans.groupBy("grade", *_PROFILE_COLUMNS).count())
    training_df = profiles.select(
        to_feature_vector(array(*_build_features())), label.alias("label"), "count"
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=1e-3, tol=1e-4
    )
    model = estimator.fit(training_df)
    return GradeModel(
        model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )


def score_latest_day(archive: DataFrame) -> DataFrame:
    """Score the graded loans from the archive's latest UTC day, training on all earlier days."""
    graded_loans = archive.filter(is_graded()).withColumn(
        "grade", ascii_upper(col("grade"))
    )
    latest_day = graded_loans.agg(
        to_interval_id(F.max("written_at"), SECONDS_PER_DAY)
    ).first()[0]
    is_latest = col("written_at") >= interval_start(
        lit(latest_day or 0), SECONDS_PER_DAY
    )
    columns = [*APPLICATION_COLUMNS, "grade"]
    model = fit_grade_model(graded_loans.filter(~is_latest).select(columns))
    return model.score(graded_loans.filter(is_latest).select(columns))


def _with_profile(applications: DataFrame) -> DataFrame:
    ownership = normalize_category("home_ownership")
    return with_columns_evaluated_once(
        applications,
        loan_size=_log_bucket("loan_amt", TYPICAL_LOAN),
        income_size=_log_bucket("annual_income", TYPICAL_INCOME),
        long_term=coalesce(col("term").startswith("60"), lit(False)),
        ownership=when(ownership.isin(*_OWNERSHIPS), ownership),
    )


def _log_bucket(column: str, baseline: float) -> Column:
    """Return an amount's clipped log ratio to ``baseline``, rounded to a multiple of `_LOG_STEP`."""
    log_ratio = clip_and_impute(
        log(to_number(column)) - math.log(baseline), -_LOG_RANGE, _LOG_RANGE, 0
    )
    return rint(log_ratio / _LOG_STEP) * _LOG_STEP


def _build_features() -> list[Column]:
    loan = col("loan_size")
    income = col("income_size")
    return [
        loan,
        income,
        loan * loan,
        income * income,
        loan * income,
        col("long_term").cast("double"),
        *one_hot_encode(col("ownership"), _OWNERSHIPS),
    ]
