"""Near-duplicate vector detection using exact all-pairs comparison in int8 tiles.

A unit vector u is quantised to q with error e = |u - q|. By Cauchy-Schwarz, the dot product of two
quantised vectors is within e1 + e2 + e1 * e2 of the true cosine similarity. This bound resolves
nearly every pair; only those whose interval contains the threshold are recomputed in double
precision.

No similar pair is missed, but the cost is quadratic in the number of distinct vectors. Each tile
returns one row per matched vector rather than one per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from loanstream.llm.components import merge_roots, with_components
from loanstream.llm.workers import prepare_workers
from loanstream.runtime.scratch import broadcast_if_small, materialize

BLOCK_VALUES = 1 << 19
MAX_BLOCK_ROWS = 8192

_QUANTIZATION_LEVELS = 127
_STRIP_ROWS = 128
_RECOMPUTED_VALUES = 1 << 21
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantised:
    """Unit vectors with their int8 codes, and each vector's quantisation step size and error."""

    units: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        units = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        steps = np.abs(units).max(axis=1) / _QUANTIZATION_LEVELS
        codes = np.rint(units / steps[:, None]).astype(np.int8)
        return cls(
            units, codes, steps, np.linalg.norm(units - codes * steps[:, None], axis=1)
        )


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Cluster vectors by linking pairs with cosine similarity >= ``threshold``.

    Returns each row's id, ``n_links``, ``component_id`` and ``kept``. A component is identified by
    its minimum id, and that vector is marked as kept.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null id. Vectors of different dimensions are never linked; identical ones always are. Rows
    with the same id have separate link counts but share a component. Other columns are ignored,
    and empty input returns no rows.
    """
    vector = col(vector_column)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        is_finite
        & exists(vector, lambda value: value != 0)
        & col(id_column).isNotNull()
    )
    rows = vectors.select(
        col(id_column).cast("long").alias("id"), when(is_valid, vector).alias("vector")
    )
    grouped = rows.filter("vector IS NOT NULL").groupBy("vector")
    distinct_vectors = materialize(
        grouped.agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        ).withColumn("key", monotonically_increasing_id())
    )
    matches = materialize(_compare_tiles(distinct_vectors, threshold, block_values))
    with_links = distinct_vectors.join(
        matches.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
    )
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    vector_stats = materialize(with_links.select("vector", "first_id", n_links))
    row_stats = materialize(rows.join(vector_stats, "vector", "left").drop("vector"))
    links = matches.select("first_id", "root").union(row_stats.select("id", "first_id"))
    result = with_components(
        row_stats.select("id", "n_links").fillna(0, ["n_links"]), "id", links
    )
    return result.withColumnRenamed("id", id_column)


def find_similar_pairs(
    vectors: Quantised, rows: range, columns: range, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs with row < column and cosine similarity >= ``threshold``."""
    dim = vectors.codes.shape[1]
    # BLAS has no integer matrix multiplication, but floats are exact for integers of this size.
    codes = vectors.codes.astype(
        np.float32 if dim * _QUANTIZATION_LEVELS**2 < 2**24 else np.float64
    )
    steps = vectors.steps
    errors = vectors.errors
    max_error = vectors.errors.max()
    cutoffs = (
        (threshold - errors - max_error - errors * max_error - _ROUNDING_TOLERANCE)
        / steps
    )[:, None]
    for start in rows[::_STRIP_ROWS]:
        row_slice = slice(start, min(start + _STRIP_ROWS, rows.stop))
        column_slice = slice(max(columns.start, start), columns.stop)
        products = codes[row_slice] @ codes[column_slice].T
        products *= steps[column_slice].astype(codes.dtype)
        candidates = np.flatnonzero(products >= cutoffs[row_slice].astype(codes.dtype))
        src, dst = np.divmod(candidates, products.shape[1]) + np.array(
            [[start], [column_slice.start]]
        )
        margin = products.ravel()[candidates] * steps[src] - threshold
        error_bound = (
            errors[src] + errors[dst] + errors[src] * errors[dst] + _ROUNDING_TOLERANCE
        )
        borderline = np.flatnonzero(np.abs(margin) <= error_bound)
        for chunk in np.array_split(
            borderline, 1 + len(borderline) * dim // _RECOMPUTED_VALUES
        ):
            cosines = np.einsum(
                "ij,ij->i", vectors.units[src[chunk]], vectors.units[dst[chunk]]
            )
            margin[chunk] = cosines - threshold
        is_match = (margin >= 0) & (src < dst)
        yield src[is_match], dst[is_match]


def _compare_tiles(
    distinct_vectors: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Hash-partition vectors of each dimension into blocks and compare each block pair (tile)."""
    prepare_workers(distinct_vectors.sparkSession)
    with_width = distinct_vectors.withColumn("width", size("vector"))
    block_rows = least(ceil(block_values / col("width")), lit(MAX_BLOCK_ROWS))
    block_counts = with_width.groupBy("width").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    tiled = (
        with_width.join(broadcast_if_small(block_counts), "width")
        .withColumn("block", pmod(xxhash64("vector"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.sort_by("block"), threshold)

    tiles = tiled.drop("blocks", "partner").groupBy("width", "low", "high")
    return tiles.applyInArrow(compare, "key long, first_id long, links long, root long")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    values = pc.list_flatten(tile["vector"]).to_numpy().astype(np.float64)
    vectors = Quantised.of(values.reshape(len(tile), -1))
    low_block_size = int((tile["block"].to_numpy() == tile["low"][0].as_py()).sum())
    columns = range(
        0 if tile["low"][0] == tile["high"][0] else low_block_size, len(tile)
    )
    copy_counts = tile["copies"].to_numpy()
    ids = tile["first_id"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for src, dst in find_similar_pairs(
        vectors, range(low_block_size), columns, threshold
    ):
        np.add.at(link_counts, src, copy_counts[dst])
        np.add.at(link_counts, dst, copy_counts[src])
        roots = merge_roots(roots, src, dst)
    result = pa.table(
        {"key": tile["key"], "first_id": ids, "links": link_counts, "root": ids[roots]}
    )
    return result.filter(link_counts > 0)
