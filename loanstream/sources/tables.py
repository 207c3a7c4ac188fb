"""Read the tables in a data directory, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from loanstream import schema

TABLE_SCHEMAS = {
    "loan_messages": schema.MESSAGE_SCHEMA,
    "loan_file_lines": schema.LINE_SCHEMA,
    "loan_archive": schema.ARCHIVE_SCHEMA,
    "loan_payloads": schema.PAYLOAD_SCHEMA,
    "offset_commits": schema.COMMIT_SCHEMA,
    "consumer_runs": schema.RUN_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
