"""Build model features from text fields. Blank and invalid values get a neutral, finite default."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit

TYPICAL_LOAN = 12_000
TYPICAL_INCOME = 65_000


def clip_and_impute(
    value: Column, lower: float, upper: float, fill_value: float
) -> Column:
    """Cast to double, replace nulls with ``fill_value`` and clip to ``[lower, upper]``."""
    imputed = coalesce(value.cast("double"), lit(fill_value))
    return least(greatest(imputed, lit(lower)), lit(upper))


def one_hot_encode(value: Column, categories: Sequence[str]) -> list[Column]:
    """Return one 0/1 indicator per category. Any other value is encoded as all zeros."""
    return [value.eqNullSafe(category).cast("double") for category in categories]


def to_feature_vector(features: Column) -> Column:
    """Convert an array column to the ``features`` vector that Spark ML estimators expect."""
    return array_to_vector(features).alias("features")


def linear_score(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    """Return the weighted sum of the features plus the intercept, as a column expression."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(float(intercept)))
