"""Linear regression of the interest rate on grade, term, loan size and income."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, covar_pop, log

from loanstream.analytics.pricing import PRODUCT_KEY, filter_standard_loans
from loanstream.runtime.local_rows import create_local_table
from loanstream.schema import LONG_TERM

_SCHEMA = "feature string, coefficient double, training_rows bigint, rmse double"
_NUMERIC_FEATURES = ("ln_loan_amt", "ln_annual_income")
_VARIABLES = (*_NUMERIC_FEATURES, "rate")
_PAIRS = list(combinations_with_replacement(range(len(_VARIABLES)), 2))
# Singular values below this relative cutoff are rounding noise from collinear features.
_RANK_TOLERANCE = 1e-7


def fit_rate_model(loans: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the rate on grade, long term, log loan size and log income.

    A single pass computes the count, means and covariances for each of the 14 grade and term pairs.
    These sufficient statistics give the exact fit and error, with no iteration or second scan.
    """
    parsed = filter_standard_loans(
        loans, rate="int_rate", requested="loan_amt", income="annual_income"
    )
    training_df = parsed.filter("rate > 0 AND requested > 0 AND income > 0").select(
        *PRODUCT_KEY,
        log("requested").alias("ln_loan_amt"),
        log("income").alias("ln_annual_income"),
        col("rate").cast("double"),
    )
    covariances = (covar_pop(_VARIABLES[i], _VARIABLES[j]) for i, j in _PAIRS)
    product_stats = training_df.groupBy(*PRODUCT_KEY).agg(
        count("*").alias("size"),
        array(*map(avg, _VARIABLES)).alias("means"),
        array(*covariances).alias("covariances"),
    )
    return create_local_table(
        loans.sparkSession, _solve_least_squares(product_stats.collect()), _SCHEMA
    )


def _solve_least_squares(product_stats: list[Row]) -> list[tuple]:
    if not product_stats:
        return []
    grades = sorted({product.grade for product in product_stats})
    augmented = np.vstack(
        [_build_equivalent_rows(product, grades) for product in product_stats]
    )
    design_matrix = augmented[:, :-1]
    target = augmented[:, -1]
    coefficients = np.linalg.lstsq(design_matrix, target, rcond=_RANK_TOLERANCE)[0]
    loan_count = sum(product.size for product in product_stats)
    rmse = float(
        np.linalg.norm(design_matrix @ coefficients - target) / np.sqrt(loan_count)
    )
    features = [*(f"grade_{grade}" for grade in grades), "term_60", *_NUMERIC_FEATURES]
    return [
        (name, float(value), loan_count, rmse)
        for name, value in zip(features, coefficients)
    ]


def _build_equivalent_rows(product: Row, grades: list[str]) -> np.ndarray:
    """Build four weighted rows that match the product's total squared error for any coefficients."""
    indicators = [
        *(grade == product.grade for grade in grades),
        product.term == LONG_TERM,
    ]
    covariance = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    for (i, j), value in zip(_PAIRS, product.covariances):
        covariance[i, j] = covariance[j, i] = value
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    cov_factor = (eigenvectors * np.sqrt(eigenvalues.clip(min=0))).T
    mean_row = np.array([*indicators, *product.means], dtype=float)
    cov_rows = np.hstack([np.zeros((len(cov_factor), len(indicators))), cov_factor])
    return np.sqrt(product.size) * np.vstack([mean_row, cov_rows])
