"""Utilities for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

import loanstream
from loanstream.runtime.folders import Folder
from loanstream.runtime.scratch import create_application_scratch_folder

SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
Kept = TypeVar("Kept")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts = weakref.WeakSet()
_worker_cache: dict[str, Any] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library and limit Arrow batches to `BATCH_BYTES` unless a limit is already set.

    Each batch is held in both the JVM and Python, outside the heap that Spark accounts for. The
    setting is not restored, because the DataFrames that need it are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    context = spark.sparkContext
    package_dir = Path(loanstream.__file__).parent
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    target = (
        Folder(spark, create_application_scratch_folder(spark, "code"))
        / f"{uuid.uuid4().hex}.zip"
    )
    target.write_bytes(buffer.getvalue())
    context.addPyFile(target.path)
    _shipped_contexts.add(context)


def sanitise_text(column: str = "text") -> Column:
    """Return the column as non-null, valid UTF-8 text, the form that every operator reads."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` to limit memory use, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, offsets, offsets[1:])


def map_batches(df: DataFrame, func: BatchMapper, schema: str) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_partition, schema)


def get_or_build_cached(key: str, build: Callable[[str], Kept]) -> Kept:
    """Return ``build(key)``, cached per worker until the key changes or the cache is cleared."""
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = build(key)
    return _worker_cache[key]


def clear_worker_cache() -> None:
    """Clear this worker's cache. A closure referencing the dict directly would serialise a copy."""
    _worker_cache.clear()


def release_memory() -> None:
    """Return unused memory to the OS, so workers that Spark reuses do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_column(
    docs: DataFrame, func: Callable[[pa.Array], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from the texts. Other columns stay in the JVM."""
    prepare_workers(docs.sparkSession)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        clear_worker_cache()
        batches = [
            pa.record_batch(func(texts[chunk])) for chunk in slice_by_bytes(texts)
        ]
        release_memory()
        return pa.concat_batches(batches).to_struct_array()

    # Mark as nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    text_udf = arrow_udf(apply_in_chunks, schema).asNondeterministic()
    result_col = unique_column_name()
    result_df = docs.withColumn(result_col, text_udf(sanitise_text()))
    fields = result_df.schema[result_col].dataType.names
    return result_df.withColumns({name: col(result_col)[name] for name in fields}).drop(
        result_col
    )


def unique_column_name() -> str:
    """Generate a column name that will not collide with any input column."""
    return f"column_{uuid.uuid4().hex}"


def transform_isolated_columns(
    docs: DataFrame, input_cols: list[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``input_cols``, packing the rest in a struct to avoid name clashes."""
    passthrough_cols = [name for name in docs.columns if name not in input_cols]
    struct_col = unique_column_name()
    packed = docs.select(
        *input_cols, struct(*map(quoted, passthrough_cols)).alias(struct_col)
    )
    return transform(packed).select(
        *(
            name if name in input_cols else col(struct_col)[name].alias(name)
            for name in docs.columns
        )
    )


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so names containing dots resolve correctly."""
    return col(f"`{name.replace('`', '``')}`")
