"""Deterministic sampling of the archive, stratified by state."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from loanstream.functions.text import normalize_category
from loanstream.runtime.scratch import broadcast_if_small, materialize

ROWS_PER_STATE = 500

_HASH_BITS = 52
_ROW_KEY = ("state", "row_hash", "check_hash")


def stratified_sample(
    archive: DataFrame, size: int = ROWS_PER_STATE, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per state, uniformly and without replacement.

    Each row gets an exponential waiting time derived from its content hash, and the rows with the
    shortest times are selected, so the sample is independent of row order and partitioning.
    Duplicate rows are separate candidates, but are counted instead of fully expanded, since only
    the first ``size`` copies can be selected. Sampling runs on the hashes alone, and the full rows
    are joined back only for the selected hashes.
    """
    columns = archive.columns
    hashed_df = with_row_hashes(archive, seed)
    sampled_hashes_df = materialize(sample_row_hashes(hashed_df, size))
    keys_df = broadcast_if_small(sampled_hashes_df.select(*_ROW_KEY).distinct())
    matched_df = hashed_df.join(keys_df, list(_ROW_KEY), "left_semi").distinct()
    weight = (col("state_rows") / least("state_rows", lit(size))).alias("weight")
    return sampled_hashes_df.join(matched_df, list(_ROW_KEY)).select(
        "state", "state_rows", weight, *columns
    )


def with_row_hashes(archive: DataFrame, seed: int) -> DataFrame:
    """Add ``state`` and two content hashes that together identify a distinct row."""
    hash_inputs = [*archive.columns, *(col(name).isNull() for name in archive.columns)]
    return archive.withColumns(
        {
            "state": normalize_category("address_state"),
            "row_hash": xxhash64(lit(seed), *hash_inputs),
            "check_hash": F.hash(*hash_inputs),
        }
    )


def sample_row_hashes(hashed_df: DataFrame, size: int) -> DataFrame:
    """Return ``state``, ``row_hash``, ``check_hash`` and ``state_rows`` for each sampled row."""
    state_counts_df = broadcast_if_small(
        hashed_df.groupBy("state").agg(count("*").alias("state_rows"))
    )
    key_counts_df = hashed_df.groupBy(*_ROW_KEY).agg(count("*").alias("copies"))
    max_copy_index = least("copies", lit(size)) - 1
    cumulative_window = Window.partitionBy(*_ROW_KEY).orderBy("copy")
    rank_window = Window.partitionBy("state").orderBy("wait", "row_hash", "check_hash")
    return (
        key_counts_df.join(state_counts_df, "state")
        .filter(_is_sample_candidate(_next_wait_increment(lit(0)), size))
        .withColumn("copy", explode(sequence(lit(0), max_copy_index)))
        .withColumn(
            "wait", F.sum(_next_wait_increment(col("copy"))).over(cumulative_window)
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= size)
        .select(*_ROW_KEY, "state_rows")
    )


def _next_wait_increment(copy_index: Column) -> Column:
    """Return the waiting time increment for the copy of a row at zero-based ``copy_index``.

    The minimum of k independent unit-rate exponential waiting times is exponential with rate k.
    """
    bits = shiftrightunsigned(
        xxhash64("row_hash", copy_index.cast("long")), 64 - _HASH_BITS
    )
    return -log((bits + 0.5) / 2**_HASH_BITS) / (col("copies") - copy_index)


def _is_sample_candidate(wait_time: Column, size: int) -> Column:
    """Check whether a waiting time passes the pre-sort filter, as in Meng's scalable random sampling.

    By the Chernoff bound, the probability that fewer than ``size`` rows pass is below e**-100.
    """
    expected_rows = size + 100 + math.sqrt(100**2 + 200 * size)
    return -expm1(-wait_time) * col("state_rows") <= expected_rows
