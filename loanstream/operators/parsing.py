"""Parse raw lines into loan records and rejected lines.

Every function supports both batch and streaming DataFrames, requires no shuffle and passes the
input's other columns through.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, when

from loanstream.functions.csv_fields import csv_fields
from loanstream.functions.text import clean_field
from loanstream.functions.tokens import has_min_tokens, split_fields
from loanstream.operators.columns import with_columns_evaluated_once
from loanstream.schema import (
    DETAIL_POSITIONS,
    FOOTER_MARKER,
    HEADER_MARKER,
    LOAN_COLUMNS,
    LOAN_POSITIONS,
    MIN_FIELDS,
)

PARSERS = ("split", "csv")
TOKENS = "tokens"


@dataclass(frozen=True)
class LineFormat:
    """Parsing options: the parser (comma repair and split, or strict CSV) and the field layout."""

    parser: str = "split"
    header_marker: str = HEADER_MARKER
    footer_marker: str = FOOTER_MARKER
    min_fields: int = MIN_FIELDS
    positions: Mapping[str, int] = field(
        default_factory=lambda: LOAN_POSITIONS | DETAIL_POSITIONS
    )

    def __post_init__(self) -> None:
        if self.parser not in PARSERS:
            raise ValueError(f"parser must be one of {PARSERS}, not {self.parser!r}")
        if not all(
            0 <= position < self.min_fields for position in self.positions.values()
        ):
            raise ValueError(
                f"field positions must lie between 0 and {self.min_fields - 1}"
            )

    def split(self, line: Column) -> Column:
        """Split the line into raw tokens, or return null if it cannot be parsed."""
        return csv_fields(line) if self.parser == "csv" else split_fields(line)

    def is_complete(self, tokens: Column) -> Column:
        """Check whether there are enough tokens for a record."""
        if self.parser == "csv":
            return tokens.isNotNull() & (size(tokens) >= self.min_fields)
        return has_min_tokens(tokens, self.min_fields)

    def field_of(self, tokens: Column, name: str) -> Column:
        """Return the token at the named field's position."""
        return get(tokens, self.positions[name])


SPLIT = LineFormat("split")
CSV = LineFormat("csv")


def drop_empty(lines: DataFrame, column: str) -> DataFrame:
    """Drop null and zero-length lines. Whitespace-only lines are kept."""
    return lines.filter(col(column) != "")


def drop_header(
    lines: DataFrame, column: str, marker: str = HEADER_MARKER
) -> DataFrame:
    """Drop lines that contain the header marker anywhere, even inside a valid loan record."""
    return lines.filter(~col(column).contains(marker))


def drop_footer(
    lines: DataFrame, column: str, marker: str = FOOTER_MARKER
) -> DataFrame:
    """Drop lines that contain the footer marker anywhere."""
    return lines.filter(~col(column).contains(marker))


def drop_noise(
    lines: DataFrame, column: str, line_format: LineFormat = SPLIT
) -> DataFrame:
    """Drop empty lines, headers and footers."""
    lines = drop_header(drop_empty(lines, column), column, line_format.header_marker)
    return drop_footer(lines, column, line_format.footer_marker)


def split_lines(
    lines: DataFrame, column: str, line_format: LineFormat = SPLIT
) -> DataFrame:
    """Tokenize each line into the ``tokens`` column used by `project_fields`."""
    return with_columns_evaluated_once(
        lines, **{TOKENS: line_format.split(col(column))}
    )


def drop_short(lines: DataFrame, line_format: LineFormat = SPLIT) -> DataFrame:
    """Drop tokenized lines that have too few fields."""
    return lines.filter(line_format.is_complete(col(TOKENS)))


def project_fields(
    lines: DataFrame,
    fields: Iterable[str] = LOAN_COLUMNS,
    line_format: LineFormat = SPLIT,
) -> DataFrame:
    """Replace the ``tokens`` column with the raw values of the named fields."""
    field_exprs = {name: line_format.field_of(col(TOKENS), name) for name in fields}
    return lines.withColumns(field_exprs).drop(TOKENS)


def clean_fields(df: DataFrame, fields: Iterable[str] = LOAN_COLUMNS) -> DataFrame:
    """Strip quotes, percent signs and surrounding whitespace from the named columns."""
    return df.withColumns({name: clean_field(col(name)) for name in fields})


def parse_loans(
    lines: DataFrame,
    column: str,
    fields: tuple[str, ...] = LOAN_COLUMNS,
    line_format: LineFormat = SPLIT,
) -> DataFrame:
    """Keep the lines that are loan records and add their cleaned fields as string columns."""
    tokenized = split_lines(drop_noise(lines, column, line_format), column, line_format)
    return clean_fields(
        project_fields(drop_short(tokenized, line_format), fields, line_format), fields
    )


def classify_lines(
    lines: DataFrame,
    column: str,
    fields: tuple[str, ...] = LOAN_COLUMNS,
    line_format: LineFormat = SPLIT,
) -> DataFrame:
    """Keep every line, adding a rejection ``reason`` or, for a valid record, its parsed fields.

    The reason is the first match among ``null_payload``, ``empty``, ``header``, ``footer`` and
    ``short``, or null for a valid record. The fields of a rejected line are null.
    """
    line, tokens = col(column), col(TOKENS)
    reason = (
        when(line.isNull(), "null_payload")
        .when(line == "", "empty")
        .when(line.contains(line_format.header_marker), "header")
        .when(line.contains(line_format.footer_marker), "footer")
        .when(~line_format.is_complete(tokens), "short")
    )
    classified = with_columns_evaluated_once(
        split_lines(lines, column, line_format), reason=reason
    )
    with_valid_tokens = classified.withColumn(
        TOKENS, when(col("reason").isNull(), tokens)
    )
    return clean_fields(project_fields(with_valid_tokens, fields, line_format), fields)


def drop_unparsed(classified: DataFrame) -> DataFrame:
    """Return the valid records from classified lines, including those with a blank amount."""
    return classified.filter(col("reason").isNull()).drop("reason")


def filter_rejected(classified: DataFrame) -> DataFrame:
    """Return the classified lines that were rejected."""
    return classified.filter(col("reason").isNotNull())


def find_rejected_lines(
    lines: DataFrame, column: str, line_format: LineFormat = SPLIT
) -> DataFrame:
    """Return the lines that are not loan records, each with its rejection ``reason``."""
    return filter_rejected(classify_lines(lines, column, (), line_format))
