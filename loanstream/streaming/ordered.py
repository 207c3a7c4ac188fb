"""Replay a stored topic through a job that requires ordered messages."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size

from loanstream.runtime.folders import Folder
from loanstream.runtime.scratch import create_scratch_folder
from loanstream.sources.topics import MAX_BYTES_PER_TRIGGER, FolderTopic
from loanstream.streaming.job import StreamJob

MIN_TRIGGERS = 2


def drain_in_order(
    job: StreamJob,
    topic: FolderTopic,
    sort_key: Column,
    trigger_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Run the job over the topic, processing one range of the integer ``sort_key`` per trigger.

    A stored topic's files are unordered, so messages are range-partitioned by quantile into about
    ``trigger_bytes`` or less each. Equal keys stay in the same range. Returns the job's result.
    """
    spark = job.spark
    messages = topic.read(spark)
    num_ranges = max(
        MIN_TRIGGERS, math.ceil(Folder(spark, topic.path).size() / trigger_bytes)
    )
    percentiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = sorted(
        set(messages.agg(percentile_approx(sort_key, percentiles)).first()[0] or [])
    )
    scratch_dir = Folder(spark, create_scratch_folder(spark, "ordered"))
    part_col = size(
        F.filter(lit(bounds).cast("array<long>"), lambda bound: sort_key > bound)
    )
    messages.withColumn("part", part_col).write.partitionBy("part").parquet(
        f"{scratch_dir}/waiting"
    )

    (scratch_dir / "topic").create()
    query = job.start(
        FolderTopic(f"{scratch_dir}/topic", max_bytes_per_trigger=None), 0
    )
    try:
        for part_id in (scratch_dir / "waiting").numbers("part="):
            (scratch_dir / f"waiting/part={part_id}").move_to(
                scratch_dir / f"topic/range-{part_id}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    job.publish()
    return job.result()
