"""Add computed columns that downstream filters do not re-evaluate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from loanstream.functions.numbers import to_number


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression once per row.

    Predicate pushdown inlines projected expressions into the filter, which repeats an expensive
    parse for every reference. A filter cannot be pushed below the generator that produces its
    column, so the values are passed through a single-row generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def with_numeric_columns(rows: DataFrame, **source_cols: str) -> DataFrame:
    """Add numeric columns parsed from text, e.g. ``with_numeric_columns(df, rate="int_rate")``."""
    return with_columns_evaluated_once(
        rows, **{name: to_number(source) for name, source in source_cols.items()}
    )
