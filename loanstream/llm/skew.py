"""Lookup joins and top-N ranking for data with skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from loanstream.llm.workers import unique_column_name
from loanstream.runtime.scratch import broadcast_if_small

HOT_KEYS = 4096

_REDUCTION_FACTOR = 16


def join_skewed_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, count_col: str, row_id: Column
) -> DataFrame:
    """Left-join a materialised lookup table, unique on ``key``, with frequencies in ``count_col``.

    The `HOT_KEYS` most frequent keys are joined before the shuffle. Their rows, and rows with a
    null key, are then salted by ``row_id`` so that no single key overloads a task.
    """
    value_cols = [name for name in lookup_df.columns if name != key]
    hot_col, cold_col, salt_col = (unique_column_name() for _ in range(3))
    top_keys_df = lookup_df.orderBy(desc(count_col), key).limit(HOT_KEYS)
    hot_df = broadcast_if_small(
        top_keys_df.select(key, struct(*value_cols).alias(hot_col))
    )
    cold_df = lookup_df.select(
        key, lit(0).cast("long").alias(salt_col), struct(*value_cols).alias(cold_col)
    )
    is_cold_key = col(hot_col).isNull() & col(key).isNotNull()
    joined_df = (
        rows.join(hot_df, key, "left")
        .withColumn(salt_col, when(is_cold_key, 0).otherwise(xxhash64(row_id)))
        .join(cold_df, [key, salt_col], "left")
    )
    lookup_values = coalesce(hot_col, cold_col)
    return joined_df.withColumns(
        {name: lookup_values[name] for name in value_cols}
    ).drop(hot_col, cold_col, salt_col)


def top_n_per_group(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    count: int,
    row_count: int,
) -> DataFrame:
    """Return the top ``count`` rows per ``key`` with a 1-based ``rank``.

    Expects at most ``row_count`` rows, all distinct. Ranking runs in stages over salted buckets, so
    no task ranks much more than 16 times ``count`` rows for a single key.
    """
    num_buckets = row_count / count
    while True:
        num_buckets = max(math.ceil(num_buckets / _REDUCTION_FACTOR), 1)
        salt_cols = (
            [pmod(xxhash64(*rows.columns), lit(num_buckets))] if num_buckets > 1 else []
        )
        rank = row_number().over(Window.partitionBy(key, *salt_cols).orderBy(*order_by))
        ranked_df = rows.withColumn("rank", rank).filter(col("rank") <= count)
        if num_buckets == 1:
            return ranked_df
        rows = ranked_df.drop("rank")
