"""Pack documents into training sequences using best-fit-decreasing vector bin packing.

A sequence has three capacities: tokens, pieces, and attention cost (the sum of its pieces' squared
lengths). Pieces are grouped into shards of bounded size. Within a shard, they are assigned longest
first to the best-fitting open sequence with enough capacity in all three dimensions. Duplicate
pieces (same document id, piece number and length) never share a sequence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from loanstream.llm.tokens import Encoder, pack_ids
from loanstream.llm.words import prefix_sums
from loanstream.llm.workers import (
    clear_worker_cache,
    map_batches,
    prepare_workers,
    quoted,
    release_memory,
    slice_by_bytes,
    unique_column_name,
    sanitise_text,
)
from loanstream.operators.columns import with_columns_evaluated_once

SHARD_BYTES = 16 << 20
PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, token_ids binary, row_no long"
)

_DOCUMENT_OVERHEAD_BYTES = 512
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits and the scoring rule used to choose a sequence for each piece.

    With each capacity normalised to 1, ``norm`` minimises the weighted norm of the residual
    capacity, and ``dot`` minimises the weighted dot product of that residual and the piece's demand.
    ``weights`` apply to tokens, pieces and attention, in that order.
    """

    tokens: int = 2048
    pieces: int = 256
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.tokens, self.pieces, self.attention) < 1 or self.rule not in (
            "norm",
            "dot",
        ):
            raise ValueError(
                "capacities must be positive, and the rule 'norm' or 'dot'"
            )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenise, split and pack documents into `PIECE_SCHEMA` plus ``sequence_id`` and ``offset``.

    No shuffle is needed: each shard is a range of consecutive rows, so its sequences preserve the
    local source mix. A null or empty text becomes one piece containing the end token id. Every row
    is packed, including duplicates and rows with a null id, which ``row_no`` distinguishes. Other
    columns are ignored, and empty input produces no pieces.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_and_split(encoder, capacity.longest_piece, batches)
        next_sequence_id = None
        for shard in _iter_shards(pieces, shard_bytes):
            # Partitions start billions of row numbers apart, so sequence ids do not collide.
            packed = _pack_shard(
                shard, capacity, next_sequence_id or shard["row_no"][0].as_py()
            )
            next_sequence_id = pc.max(packed["sequence_id"]).as_py() + 1
            yield from packed.to_batches()

    return map_batches(
        _numbered(docs),
        pack_partition,
        f"{PIECE_SCHEMA}, sequence_id long, offset long",
    )


def shard_count(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    """Return the number of shards needed for about ``shard_bytes`` of input text per shard."""
    size = (
        coalesce(octet_length("text"), lit(0)).cast("long") + _DOCUMENT_OVERHEAD_BYTES
    )
    return math.ceil((docs.agg(F.sum(size)).first()[0] or 1) / shard_bytes)


def split_into_pieces(docs: DataFrame, encoder: Encoder, length: int) -> DataFrame:
    """Tokenise each document into pieces of ``length`` tokens; only the last may be shorter.

    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    return map_batches(
        _numbered(docs), partial(_tokenize_and_split, encoder, length), PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, num_shards: int, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Pieces are shuffled into evenly sized shards to minimise partially filled sequences. Other
    columns are preserved and included in the shard hash, so a ``row_no`` column salts duplicate
    rows. Ties are broken by lowest id and earliest sequence, regardless of input order.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    shard_col = unique_column_name()
    new_fields = [StructField(name, LongType()) for name in ("sequence_id", "offset")]

    def pack_group(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        # This worker may still have the tokenizer cached from the splitting stage.
        clear_worker_cache()
        release_memory()
        return _pack_shard(
            rows.drop_columns(shard_col), capacity, key[0].as_py() << _SEQUENCE_BITS
        )

    shard_id = pmod(xxhash64(*map(quoted, pieces.columns)), lit(num_shards)).cast("int")
    # Hash partitioning on the shard id would give some tasks several shards and others none.
    groups = (
        pieces.withColumn(shard_col, shard_id)
        .repartitionById(num_shards, shard_col)
        .groupBy(shard_col)
    )
    return groups.applyInArrow(pack_group, StructType([*pieces.schema, *new_fields]))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and per-piece ``doc_ids`` and ``lengths``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.token_ids", lit(b""), lambda a, b: concat(a, b)).alias(
            "token_ids"
        ),
    )


def best_fit(
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    is_duplicate: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence index and offset of each.

    ``is_duplicate`` flags pieces that duplicate the preceding piece.
    """
    if len(lengths) and lengths.max() > capacity.longest_piece:
        raise ValueError(f"a piece is longer than {capacity.longest_piece} tokens")
    limits = np.array([capacity.tokens, capacity.pieces, capacity.attention])
    scale = np.array(capacity.weights) / np.square(limits, dtype=float)
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    num_open = original_index = 0
    last_original_index = np.full(len(lengths), -1)
    for index, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(
            (remaining[:, :num_open] >= demand[:, None]).all(axis=0)
        )
        if is_duplicate is not None and is_duplicate[index]:
            candidates = candidates[last_original_index[candidates] != original_index]
        else:
            original_index = index
        if len(candidates):
            residual = (remaining[:, candidates] - demand[:, None]).astype(float)
            costs = (
                scale @ residual**2
                if capacity.rule == "norm"
                else (scale * demand) @ residual
            )
            chosen = candidates[costs.argmin()]
        else:
            chosen, num_open = num_open, num_open + 1
        sequences[index], offsets[index] = (
            chosen,
            capacity.tokens - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand
        last_original_index[chosen] = original_index
    return sequences, offsets


def _numbered(docs: DataFrame) -> DataFrame:
    # The generator stops Spark from assigning a local table's ids on the driver as one partition.
    texts = with_columns_evaluated_once(
        docs.select(col("doc_id").cast("long"), "text"), text=sanitise_text()
    )
    return texts.withColumn("row_no", monotonically_increasing_id())


def _iter_shards(
    pieces: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Group consecutive pieces into shards of about ``shard_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in pieces:
        buffer.append(batch)
        buffered_bytes += batch.nbytes + _DOCUMENT_OVERHEAD_BYTES * len(batch)
        if buffered_bytes >= shard_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_shard(
    shard: pa.Table, capacity: SequenceCapacity, first_sequence_id: int
) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    # Sort only the key columns to avoid copying the token ids.
    order = pc.sort_indices(shard, sort_keys).to_numpy()
    keys = [shard[name].take(order) for name, _ in sort_keys]
    equals_prev = [
        pc.equal(key[1:], key[:-1]).fill_null(False).to_numpy() for key in keys
    ]
    assignments = np.empty((2, len(shard)), np.int64)
    assignments[:, order] = best_fit(
        keys[0].to_numpy(), capacity, np.append(False, np.all(equals_prev, 0))
    )
    packed = shard.append_column(
        "sequence_id", pa.array(first_sequence_id + assignments[0])
    )
    return packed.append_column("offset", pa.array(assignments[1]))


def _tokenize_and_split(
    encoder: Encoder, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
    ):
        token_ids, doc_offsets = encoder.encode(docs["text"])
        piece_counts = -(-np.diff(doc_offsets) // length)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        piece_numbers = (
            np.arange(len(doc_indices)) - prefix_sums(piece_counts)[doc_indices]
        )
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_numbers * length, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": piece_numbers.astype(np.int32),
                "start": piece_numbers * length,
                "length": np.diff(piece_offsets),
                "token_ids": pack_ids(token_ids, piece_offsets).cast(pa.binary()),
                "row_no": docs["row_no"].take(doc_indices),
            }
        )
