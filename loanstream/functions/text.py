"""Cleaning and comparing text fields."""

import itertools
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    replace,
    translate,
    when,
)

from loanstream.schema import GRADES

_SPACE_AND_CONTROLS = "".join(chr(code) for code in range(0x21))
_MAX_CASE_EXPANSION_LENGTH = 3


def clean_field(field: Column) -> Column:
    """Remove quotes and percent signs, then trim U+0000 to U+0020 from both ends."""
    cleaned = replace(replace(field, lit('"')), lit("%"))
    return btrim(cleaned, lit(_SPACE_AND_CONTROLS))


def ascii_upper(text: Column) -> Column:
    """Upper-case ASCII letters only, so non-ASCII letters cannot map to a valid code."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_category(column: str) -> Column:
    """Normalize a text column to a grouping key: upper-cased, untrimmed, null as the empty string."""
    return ascii_upper(coalesce(column, lit("")))


def is_state(state: str, column: str = "address_state") -> Column:
    """Check whether the column equals ``state``, ignoring ASCII case.

    Short codes are matched against a list of their case variants, which allows predicate pushdown
    to Parquet statistics and dictionaries.
    """
    if len(state) > _MAX_CASE_EXPANSION_LENGTH:
        return normalize_category(column) == ascii_upper(lit(state))
    case_variants = [
        {char.upper(), char.lower()} if char.isascii() else {char} for char in state
    ]
    return col(column).isin(
        sorted("".join(chars) for chars in itertools.product(*case_variants))
    )


def is_graded(column: str = "grade") -> Column:
    """Check whether the column is a grade from A to G, ignoring case."""
    return col(column).isin(*GRADES, *(grade.lower() for grade in GRADES))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring`` in ``text``."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("long")


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def truncate_text(text: Column, width: int) -> Column:
    """Truncate text longer than ``width`` characters to that width, including a trailing ``...``."""
    truncated = concat(F.substring(text, 1, width - 3), lit("..."))
    return when(length(text) > width, truncated).otherwise(text)
