"""Topic offset tracking: committed offsets, consumer lag, offset gaps and late messages."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    raise_error,
    struct,
    when,
)

from loanstream.functions.numbers import sum_counts
from loanstream.functions.times import MICROS_PER_SECOND, micros_between
from loanstream.operators.scans import (
    BLOCK_POSITIONS,
    block_scan,
    last_before,
    max_before,
    position_block,
)
from loanstream.runtime.scratch import broadcast_if_small
from loanstream.schema import MESSAGE_KEY

POSITION_SCHEMA = "partition_id bigint, next_offset bigint"
LATE_SECONDS = 120


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset (last offset + 1) as ``next_offset``."""
    return messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if an earlier offset was higher."""
    latest = F.max(struct("committed_at", "next_offset")).alias("last")
    keys = ["group_name", "partition_id"]
    return commits.groupBy(*keys).agg(latest).select(*keys, "last.*")


def filter_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``next_offset``, or all if it has none."""
    start = col("next_offset")
    joined = messages.join(
        start_offsets.select("partition_id", "next_offset"), "partition_id", "left"
    )
    return joined.filter(start.isNull() | (col("msg_offset") >= start)).drop(
        "next_offset"
    )


def build_offset_predicate(offsets: Mapping[int, int]) -> Column:
    """Build the `filter_from_offsets` predicate in a form that allows Parquet file pruning."""
    partition = col("partition_id")
    offset = col("msg_offset")
    bounds = [
        (partition != partition_id) | (offset >= start)
        for partition_id, start in offsets.items()
    ]
    return reduce(and_, bounds, lit(True))


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the unconsumed messages for each consumer group and partition.

    Committed offsets divide a partition into a few ranges. Messages are counted once per range,
    regardless of the number of groups, and each group sums the ranges from its offset onward.
    """
    committed = get_committed_offsets(commits)
    boundaries = committed.groupBy("partition_id").agg(
        collect_set("next_offset").alias("cuts")
    )
    range_start = array_max(
        F.filter("cuts", lambda boundary: boundary <= col("msg_offset"))
    )
    offset_ranges = (
        messages.join(broadcast_if_small(boundaries), "partition_id", "left")
        .groupBy("partition_id", range_start.alias("stretch_start"))
        .agg(
            count("*").alias("message_count"),
            F.min("arrived_at").alias("oldest_at"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    groups = commits.agg(collect_set("group_name")).scalar()
    is_pending = col("next_offset").isNull() | (
        col("stretch_start") >= col("next_offset")
    )
    return (
        offset_ranges.withColumn("groups", groups)
        .withColumn("group_name", explode("groups"))
        .join(committed, ["group_name", "partition_id"], "left")
        .groupBy("group_name", "partition_id", "next_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            sum_counts(when(is_pending, col("message_count"))).alias("pending_count"),
            F.min(when(is_pending, col("oldest_at"))).alias("oldest_pending_at"),
        )
    )


def offset_gaps(messages: DataFrame, block_size: int = BLOCK_POSITIONS) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    offset = col("msg_offset")
    previous_offset = col("previous_offset")
    with_previous = block_scan(
        messages.select(*MESSAGE_KEY, "arrived_at"),
        ["partition_id"],
        ["msg_offset"],
        position_block("msg_offset", block_size),
        previous_offset=max_before(offset),
        before_at=last_before(col("arrived_at")),
    )
    return with_previous.filter(offset - previous_offset > 1).select(
        "partition_id",
        (previous_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - previous_offset - 1).alias("missing_count"),
        "before_at",
        col("arrived_at").alias("after_at"),
    )


def get_high_watermarks(messages: DataFrame) -> DataFrame:
    """Return the latest publish time and highest offset for each partition."""
    return messages.groupBy("partition_id").agg(
        F.max("created_at").alias("high_mark"), F.max("msg_offset").alias("last_offset")
    )


def find_late_messages(
    messages: DataFrame,
    watermarks: DataFrame,
    late_seconds: int = LATE_SECONDS,
    block_size: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Return messages published more than ``late_seconds`` before one with a lower offset.

    ``watermarks`` is the `get_high_watermarks` output for earlier messages. A message at or below
    its partition's ``last_offset`` fails the job, since earlier results could be wrong.
    """
    timestamped = messages.select(*MESSAGE_KEY, "msg_key", "created_at").dropna(
        subset="created_at"
    )
    with_running_max = block_scan(
        timestamped,
        ["partition_id"],
        ["msg_offset"],
        position_block("msg_offset", block_size),
        own_mark=max_before(col("created_at")),
    )
    ordering_error = raise_error(
        "messages must be delivered in offset order within a partition"
    )
    watermark = when(col("msg_offset") <= col("last_offset"), ordering_error).otherwise(
        greatest("own_mark", "high_mark")
    )
    return (
        with_running_max.join(watermarks, "partition_id", "left")
        .select(*timestamped.columns, watermark.alias("high_mark"))
        .withColumn("behind_micros", micros_between("created_at", "high_mark"))
        .filter(col("behind_micros") > late_seconds * MICROS_PER_SECOND)
    )
