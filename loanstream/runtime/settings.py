"""Temporary, job-specific overrides of the Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per core, unless already configured.

    By default Spark starts one task per folder.
    """
    parallelism = spark.conf.get(_LISTING_TASKS, None)
    return {_LISTING_TASKS: parallelism or str(spark.sparkContext.defaultParallelism)}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings within the block. Streaming queries started in it keep the overrides."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
