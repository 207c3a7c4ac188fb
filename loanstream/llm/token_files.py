"""Parquet storage for a tokenised corpus, supporting range reads without a full scan.

``tokens/`` has one row per document, sorted by document id across files, with token ids in an array
column. Row groups and pages are small and indexed, so filters on id or offset skip most of them.
``manifest/`` has one row per file with its starting token offset, and is written last.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from loanstream.llm.tokens import ID_TYPE, Encoder
from loanstream.llm.workers import (
    map_batches,
    prepare_workers,
    slice_by_bytes,
    sanitise_text,
)
from loanstream.runtime.folders import Folder
from loanstream.runtime.scratch import broadcast_if_small

TOKEN_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>"
)
MANIFEST_SCHEMA = "shard int, tokens_before long, shard_tokens long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet writer settings. Document ids and offsets always use delta encoding."""

    token_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "snappy"

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 16,
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.token_encoding
            == "dictionary",
        }


class TokenFiles:
    """Reader and writer for the token files in a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tokens = Folder(spark, path) / "tokens"
        self._manifest = Folder(spark, path) / "manifest"

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        layout: TokenFileLayout = TokenFileLayout(),
        files: int | None = None,
    ) -> None:
        """Tokenise and write all documents to ``files`` files, or one per shuffle partition.

        Null or empty text is stored as just the end-of-document token. No rows are dropped: null
        ids sort first and duplicate ids sort by text hash. Other columns are ignored, and empty
        input produces an empty corpus. The directory must not already contain a corpus.
        """
        texts_df = docs.select(
            col("doc_id").cast("long"), sanitise_text().alias("text")
        )
        sort_keys = [col("doc_id"), xxhash64("text")]
        partitioned_df = texts_df.repartitionByRange(
            *([files] if files else []), *sort_keys
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
            "shard", spark_partition_id()
        )
        encoded_df = map_batches(
            sorted_df, partial(_encode_shard, encoder), TOKEN_SCHEMA
        )
        encoded_df.write.options(**layout.writer_options()).parquet(self._tokens.path)

        shards_df = (
            self._stored().groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        running_total = F.sum("shard_tokens").over(Window.orderBy("shard"))
        manifest_df = shards_df.withColumn(
            "tokens_before", running_total - col("shard_tokens")
        )
        manifest_df.write.parquet(self._manifest.path)

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to the page indexes, and token ids are only read if
        selected.
        """
        return self._positioned(self._stored(), self._shards())

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Read the tokens at corpus offsets ``[start, stop)``, with the same schema as `read`."""
        shard_offset = col("tokens_before")
        shards_df = self._shards().filter(
            (shard_offset < stop) & (shard_offset + col("shard_tokens") > start)
        )
        first_shard, last_shard, last_offset = shards_df.agg(
            F.min("shard"), F.max("shard"), F.max(shard_offset)
        ).first()
        if first_shard is None or stop <= start:
            return self.read().limit(0)
        starts_before_stop = (col("shard") < last_shard) | (
            col("shard_start") < stop - last_offset
        )
        tokens_df = self._stored().filter(
            col("shard").between(first_shard, last_shard) & starts_before_stop
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        overlapping_df = self._positioned(tokens_df, shards_df).filter(length > 0)
        return overlapping_df.withColumns(
            {"start": slice_start, "n_tokens": length, "token_ids": ids}
        )

    def _stored(self) -> DataFrame:
        return self._tokens.required().read(TOKEN_SCHEMA)

    def _shards(self) -> DataFrame:
        return self._manifest.required().read(MANIFEST_SCHEMA)

    @staticmethod
    def _positioned(tokens_df: DataFrame, shards_df: DataFrame) -> DataFrame:
        start = (col("tokens_before") + col("shard_start")).alias("start")
        joined_df = tokens_df.join(broadcast_if_small(shards_df), "shard")
        return joined_df.select("doc_id", start, "n_tokens", "token_ids")


def ids_checksum(spark: SparkSession, token_ids_col: str = "token_ids") -> Column:
    """Compute the CRC-32 of a token id array encoded as little-endian unsigned 32-bit integers."""
    prepare_workers(spark)
    return arrow_udf(_compute_checksums, "long")(token_ids_col)


def _compute_checksums(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().astype(ID_TYPE)
    spans = pairwise(lists.offsets.to_numpy())
    return pa.array([zlib.crc32(ids[start:stop]) for start, stop in spans], pa.int64())


def _encode_shard(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_start = 0
    for docs in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        ids, offsets = encoder.encode(docs["text"])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "shard": docs["shard"],
                "shard_start": batch_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view(np.int32)
                ),
            }
        )
        batch_start += len(ids)
