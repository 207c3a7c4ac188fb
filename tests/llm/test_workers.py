"""Arrow batch sizing and partitioning for Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lpad, shiftright, spark_partition_id

from loanstream.llm import packing
from loanstream.llm.workers import BATCH_BYTES, map_batches
from loanstream.runtime.settings import session_settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES, TEXTS = 100_000, 120


def measure_max_batch_bytes(spark):
    """Return the largest batch's text size in bytes, asserting that no rows are lost."""

    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(0, TEXTS, 1, 1).select(
        lpad(col("id").cast("string"), TEXT_BYTES, "x")
    )
    row_counts = [
        count
        for (count,) in map_batches(texts_df, count_batch_rows, "rows long").collect()
    ]
    assert sum(row_counts) == TEXTS
    return max(row_counts) * TEXT_BYTES


def test_batches_respect_default_byte_limit(spark):
    assert measure_max_batch_bytes(spark) == pytest.approx(
        BATCH_BYTES, abs=2 * TEXT_BYTES
    )


def test_session_config_overrides_default_batch_byte_limit(spark):
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: "1000000"}):
        assert measure_max_batch_bytes(spark) == pytest.approx(
            1_000_000, abs=2 * TEXT_BYTES
        )


def test_each_packing_task_gets_one_shard_even_if_ids_are_null(spark):
    pieces_df = spark.range(600).selectExpr(
        "bigint(null) doc_id", "0 piece", "id + 1 length"
    )
    packed_df = packing.pack_pieces(pieces_df, 6)
    partition_shards = packed_df.select(
        spark_partition_id(), shiftright("sequence_id", 32)
    ).collect()
    assert len(partition_shards) == 600
    assert set(map(tuple, partition_shards)) == {(shard, shard) for shard in range(6)}
