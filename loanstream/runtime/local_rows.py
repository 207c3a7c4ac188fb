"""Helpers for creating small DataFrames from driver-side data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_values_table(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one string column, for groups a report must show even if empty."""
    return create_local_table(spark, ((value,) for value in values), f"{column} string")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
