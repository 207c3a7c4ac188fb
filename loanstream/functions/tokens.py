"""Split-based parsing of loan lines: repair stray commas, then split on each comma-quote pair.

The repair is lossy, and a misplaced quote shifts subsequent fields. This parser is still the
default because existing archives were built with it and totals must stay comparable.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from loanstream.functions.text import count_occurrences

# Patterns for repairing and splitting lines from the loan feed.
COMMA_SPACE = ", "
COMMA_SPACE_MASK = "|"
LETTER_COMMA = "[a-z],"
SEPARATOR = ',"'

_TRAILING_SEPARATORS_PATTERN = rf"(?<!{SEPARATOR})(?:{SEPARATOR})++\z"


def mask_comma_space(line: Column) -> Column:
    """Replace each comma-space pair with a pipe character."""
    return replace(line, lit(COMMA_SPACE), lit(COMMA_SPACE_MASK))


def strip_letter_comma(line: Column) -> Column:
    """Remove each lowercase ASCII letter followed by a comma, along with the comma."""
    return regexp_replace(line, LETTER_COMMA, "")


def repair_commas(line: Column) -> Column:
    """Repair stray commas by applying `mask_comma_space`, then `strip_letter_comma`."""
    return strip_letter_comma(mask_comma_space(line))


def has_stray_comma(line: Column) -> Column:
    """Check for a comma that is not directly between two quotes. Only such lines may need repair."""
    return replace(line, lit('","')).contains(",")


def split_fields(line: Column) -> Column:
    """Repair a line and split it into tokens. Any remaining quotes are removed during cleaning.

    In most lines every comma is between quotes. These need no repair, and splitting on a plain
    comma gives the same tokens several times faster because it avoids a regex.
    """
    is_irregular = has_stray_comma(line) | line.endswith(SEPARATOR)
    return when(is_irregular, split(repair_commas(line), SEPARATOR)).otherwise(
        split(line, ",")
    )


def has_min_tokens(tokens: Column, min_count: int) -> Column:
    """Check whether there are at least ``min_count`` tokens, ignoring trailing empty tokens."""
    return array_join(F.slice(tokens, min_count, size(tokens)), "") != ""


def token_count(text: Column) -> Column:
    """Count the tokens in the text without repairing it, ignoring trailing empty tokens."""
    trimmed = regexp_replace(text, _TRAILING_SEPARATORS_PATTERN, "")
    return count_occurrences(trimmed, SEPARATOR) + (trimmed != "").cast("long")
