"""Skew-tolerant running aggregates (prefix scans) over ordered groups.

A window function processes each group in a single task, and one partition, file or loan may hold
a third of the data. These scans split each group into blocks of consecutive rows instead. Each
block is scanned independently, then combined with a carry-in value computed from one summary row
per block.

Key and order columns must not be null. The order of tied rows is nondeterministic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from loanstream.runtime.scratch import materialize, materialize_with_count

BLOCK_POSITIONS = 1 << 16
HOT_KEY_ROWS = 250_000

_BLOCK = "scan_block"


@dataclass(frozen=True)
class ScanMeasure:
    """An aggregate over the rows strictly before, or strictly after, each row of a group.

    ``fold`` is the window function, ``summarise`` aggregates a block's values and positions, and
    ``combine`` merges the block-local result with the carry-in from the other blocks.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[..., Column]
    looks_ahead: bool = False


class Scan(Protocol):
    """Adds one column per measure to rows grouped by ``keys`` and sorted by ``order``."""

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        **measures: ScanMeasure,
    ) -> DataFrame: ...


def sum_before(value: Column) -> ScanMeasure:
    """Return a measure for the sum of the preceding rows, or 0 if there are none."""
    return ScanMeasure(value, F.sum, lambda column, _: F.sum(column), _null_safe_sum)


def sum_after(value: Column) -> ScanMeasure:
    """Return a measure for the sum of the following rows, or 0 if there are none."""
    return ScanMeasure(
        value, F.sum, lambda column, _: F.sum(column), _null_safe_sum, looks_ahead=True
    )


def max_before(value: Column) -> ScanMeasure:
    """Return a measure for the maximum value in the preceding rows."""
    return ScanMeasure(value, F.max, lambda column, _: F.max(column), _greatest)


def last_before(value: Column) -> ScanMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return ScanMeasure(
        value, _last_non_null, _make_boundary_aggregate(max_by), coalesce
    )


def first_after(value: Column) -> ScanMeasure:
    """Return a measure for the first non-null value in the following rows."""
    return ScanMeasure(
        value,
        _last_non_null,
        _make_boundary_aggregate(min_by),
        coalesce,
        looks_ahead=True,
    )


def position_block(position_col: str, block_size: int = BLOCK_POSITIONS) -> Column:
    """Bucket unique offsets or line numbers into blocks of at most ``block_size`` rows."""
    return col(position_col) - pmod(position_col, lit(block_size))


def window_scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: ScanMeasure
) -> DataFrame:
    """Compute measures with plain window functions. Each group must fit in a single task."""
    return rows.withColumns(
        {
            name: m.combine(_apply_window(m, m.value, keys, order))
            for name, m in measures.items()
        }
    )


def block_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **measures: ScanMeasure,
) -> DataFrame:
    """Compute measures in blocks. ``block`` must be non-decreasing in each group's sort order.

    The input is read twice, so it should be materialized or cheap to compute.
    """
    rows_with_block = rows.withColumn(_BLOCK, block)
    block_keys = [*keys, _BLOCK]
    position = col(order[0]) if len(order) == 1 else struct(*order)
    block_summaries = rows_with_block.groupBy(*block_keys).agg(
        *(m.summarise(m.value, position).alias(name) for name, m in measures.items())
    )
    carry_cols = {name: f"carried_{name}" for name in measures}
    carry_ins = block_summaries.select(
        *block_keys,
        *(
            _apply_window(m, col(n), keys, [_BLOCK]).alias(carry_cols[n])
            for n, m in measures.items()
        ),
    )
    result_exprs = {
        name: m.combine(
            _apply_window(m, m.value, block_keys, order), col(carry_cols[name])
        )
        for name, m in measures.items()
    }
    joined = rows_with_block.join(carry_ins, block_keys, "left")
    return joined.withColumns(result_exprs).select(*rows.columns, *measures)


def range_scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: ScanMeasure
) -> DataFrame:
    """Compute measures over evenly sized range partitions, for orderings with no natural blocks.

    Range boundaries are sampled, so the block assignments are materialized to keep them stable.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "range_id", spark_partition_id()
    )
    scanned = block_scan(
        materialize(partitioned), keys, order, col("range_id"), **measures
    )
    return scanned.drop("range_id")


def scan_per_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, Scan], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``transform(rows, scan)`` to skewed data, processing the few hot keys separately.

    Keys with up to ``hot_key_rows`` rows use `window_scan`, which needs a single shuffle. Hot keys
    use `range_scan`. ``rows`` should be materialized.
    """
    hot_key_counts = rows.groupBy(key).count().filter(col("count") > hot_key_rows)
    hot_keys, num_hot_keys = materialize_with_count(hot_key_counts.select(key))
    if num_hot_keys == 0:
        return transform(rows.repartition(key), window_scan)
    non_skewed = transform(
        rows.join(hot_keys, key, "left_anti").repartition(key), window_scan
    )
    return non_skewed.unionByName(
        transform(rows.join(hot_keys, key, "left_semi"), range_scan)
    )


def _apply_window(
    measure: ScanMeasure, value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    # Spark evaluates unbounded-following frames in quadratic time, so reverse the sort instead.
    direction = desc if measure.looks_ahead else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return measure.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _make_boundary_aggregate(
    agg_func: Callable[[Column, Column], Column],
) -> Callable[[Column, Column], Column]:
    return lambda value, position: agg_func(value, when(value.isNotNull(), position))


def _null_safe_sum(*parts: Column) -> Column:
    return sum(coalesce(part, lit(0)) for part in parts)


def _greatest(*parts: Column) -> Column:
    return greatest(*parts) if len(parts) > 1 else parts[0]
