"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from loanstream.runtime.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 16 << 20

_ROW_OVERHEAD_BYTES = 32

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under ``spark.checkpoint.dir``.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    scope = _scoped_folders.get()
    if scope is None:
        return create_application_scratch_folder(spark, label)
    scope.append(_create_folder(spark, label))
    return scope[-1].path


def create_application_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted on application exit."""
    folder = _create_folder(spark, label)
    folder.discard_on_exit()
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so streaming queries do not leak them."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    metrics = Observation()
    df = materialize(rows.observe(metrics, count("*").alias("row_count")))
    return df, metrics.get["row_count"]


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a lookup table and broadcast it if its estimated size is within ``max_bytes``."""
    metrics = Observation()
    df = materialize(
        rows.observe(metrics, F.sum(_estimate_row_bytes(rows)).alias("bytes"))
    )
    return broadcast(df) if (metrics.get["bytes"] or 0) <= max_bytes else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _estimate_row_bytes(rows: DataFrame) -> Column:
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns)).cast("long")
    for field in rows.schema:
        if not isinstance(
            field.dataType, NumericType | BooleanType | TimestampType | DateType
        ):
            row_bytes += coalesce(octet_length(rows[field.name].cast("string")), lit(0))
    return row_bytes


def _create_folder(spark: SparkSession, label: str) -> Folder:
    folder = Folder(
        spark, f"{_get_shared_root(spark)}/loanstream-{label}-{uuid.uuid4().hex}"
    )
    folder.create()
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="loanstream-")
