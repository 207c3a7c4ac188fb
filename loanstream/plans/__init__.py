"""Named queries over a data directory.

Each query takes a SparkSession and the directory containing the `TABLE_SCHEMAS` tables, and
returns a DataFrame. Queries that run a job write to a new scratch directory; to persist the
output, call the job directly or use the CLI.
"""
