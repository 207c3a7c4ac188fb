"""Predict a loan's charge-off probability from features known at origination."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, exp, lit, log, nullif

from loanstream.functions.numbers import to_number
from loanstream.functions.text import normalize_category
from loanstream.models.features import (
    TYPICAL_INCOME,
    TYPICAL_LOAN,
    clip_and_impute,
    to_feature_vector,
    one_hot_encode,
    linear_score,
)
from loanstream.operators.columns import with_columns_evaluated_once
from loanstream.operators.parsing import parse_loans
from loanstream.runtime.local_rows import create_local_table
from loanstream.runtime.scratch import materialize_with_count
from loanstream.schema import GRADES, LINE_KEY

CHARGED_OFF = "Charged Off"
FULLY_PAID = "Fully Paid"
HELD_OUT_ID_PATTERN = r"[05]\z"

_FIELDS = (
    "loan_id",
    "loan_status",
    "loan_amt",
    "term",
    "int_rate",
    "grade",
    "home_ownership",
    "annual_income",
    "debt_ratio",
    "late_2y",
    "inquiries_6m",
    "public_records",
    "revolving_use",
)
# Regularisation weight as a number of loans: strong on small datasets, negligible on large ones.
_PRIOR_LOANS = 10.0


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model of charge-offs, using features from `prepare_closed_loans`."""

    weights: np.ndarray
    intercept: float

    def risk(self) -> Column:
        """Return the predicted charge-off probability."""
        features = [col("inputs")[index] for index in range(len(self.weights))]
        return 1 / (1 + exp(-linear_score(features, self.weights, self.intercept)))


def prepare_closed_loans(lines: DataFrame) -> DataFrame:
    """Return fully paid and charged-off loans with model ``inputs`` and a ``held_out`` flag.

    The train/test split is by loan id, so a restated loan never appears in both sets. Repayment
    fields are excluded from the features to prevent target leakage.
    """
    status = col("loan_status")
    records = with_columns_evaluated_once(
        parse_loans(lines, "line", _FIELDS), loan_status=status
    )
    return records.filter(status.isin(CHARGED_OFF, FULLY_PAID)).select(
        *LINE_KEY,
        (status == CHARGED_OFF).alias("charged_off"),
        col("loan_id").rlike(HELD_OUT_ID_PATTERN).alias("held_out"),
        array(*_build_features()).alias("inputs"),
    )


def fit_risk_model(loans: DataFrame, approx_count: int) -> RiskModel:
    """Fit the model on about ``approx_count`` rows from `prepare_closed_loans`.

    One synthetic loan per class, with weight 0.5, keeps the fit defined when a class is missing.
    """
    synthetic_loans = create_local_table(
        loans.sparkSession,
        [(outcome, [0.0] * len(_build_features()), 0.5) for outcome in (False, True)],
        "charged_off boolean, inputs array<double>, weight double",
    )
    observed_loans = loans.select("charged_off", "inputs", lit(1.0).alias("weight"))
    label = col("charged_off").cast("double").alias("label")
    features = to_feature_vector(col("inputs"))
    training_df = observed_loans.unionByName(synthetic_loans).select(
        features, label, "weight"
    )
    reg_param = _PRIOR_LOANS / (approx_count + 1)
    model = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-4).fit(
        training_df
    )
    return RiskModel(model.coefficients.toArray(), model.intercept)


def score_held_out(lines: DataFrame) -> DataFrame:
    """Fit on the training split of the closed loans and predict ``risk`` for the held-out split."""
    loans, loan_count = materialize_with_count(prepare_closed_loans(lines))
    model = fit_risk_model(loans.filter(~col("held_out")), loan_count)
    return loans.filter("held_out").select(
        *LINE_KEY, "charged_off", model.risk().alias("risk")
    )


def _build_features() -> list[Column]:
    """Build the feature columns, using a typical value to impute and centre each numeric one."""
    grade = nullif(
        array_position(lit(list(GRADES)), normalize_category("grade")), lit(0)
    )
    return [
        _clip_and_centre(grade, 1, len(GRADES), 3),
        _clip_and_centre(to_number("int_rate"), 0, 40, 13),
        _clip_and_centre(log(to_number("loan_amt")), 6, 12, math.log(TYPICAL_LOAN)),
        _clip_and_centre(
            log(to_number("annual_income")), 9, 14, math.log(TYPICAL_INCOME)
        ),
        _clip_and_centre(to_number("debt_ratio"), 0, 60, 18),
        _clip_and_centre(to_number("revolving_use"), 0, 120, 50),
        _clip_and_centre(to_number("late_2y"), 0, 5, 0),
        _clip_and_centre(to_number("inquiries_6m"), 0, 6, 0),
        _clip_and_centre(to_number("public_records"), 0, 3, 0),
        col("term").startswith("60").cast("double"),
        *one_hot_encode(normalize_category("home_ownership"), ["RENT"]),
    ]


def _clip_and_centre(
    value: Column, lower: float, upper: float, baseline: float
) -> Column:
    return clip_and_impute(value, lower, upper, baseline) - baseline
