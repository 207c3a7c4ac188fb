"""Parsing, aggregation and formatting of amounts. Monetary values are exact to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, try_divide, when

from loanstream.schema import AMOUNT, TOTAL

_PADDING_PATTERN = r"[\x00-\x20]*+"
_DIGITS_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A{_PADDING_PATTERN}{_DIGITS_PATTERN}{_PADDING_PATTERN}\z"
_SCIENTIFIC_PATTERN = (
    rf"\A{_PADDING_PATTERN}{_DIGITS_PATTERN}[eE][+-]?+[0-9]++{_PADDING_PATTERN}\z"
)


def to_number(text: Column | str) -> Column:
    """Parse an ASCII decimal, rounding half-up to two places. Return null if invalid or too large.

    A sign, an exponent and surrounding whitespace are allowed. ``9,500``, ``$7200``, ``10d`` and
    ``NaN`` are invalid.
    """
    text = col(text) if isinstance(text, str) else text
    decimal_value = text.try_cast(AMOUNT)
    # Check the magnitude first, because expanding an exponent like 1e-999999999 would stall a task.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 0.001, lit(0).cast(AMOUNT)).when(
        magnitude < 1e17, decimal_value
    )
    return when(text.rlike(_DECIMAL_PATTERN), decimal_value).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific_value
    )


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def format_dollars(amount: Column) -> Column:
    """Format a decimal with a ``$`` prefix and no exponent or thousands separators."""
    return concat(lit("$"), amount.cast("string"))
