"""Streaming upsert that maintains the latest version of each loan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanstream.operators.loan_versions import latest_versions, parse_loan_versions
from loanstream.runtime.scratch import cached
from loanstream.schema import LOAN_COLUMNS, LOAN_SCHEMA
from loanstream.streaming.job import StreamJob
from loanstream.streaming.tables import MERGED_TRIGGERS, MergedTable, TriggerLog

_VERSION_SCHEMA = (
    "version_at timestamp, arrived_at timestamp, partition_id bigint, msg_offset bigint, "
    f"{LOAN_SCHEMA}"
)


class LatestLoans(StreamJob):
    """Upsert updated, duplicate and late messages into the ``loans`` table, keyed by loan ID.

    The table stores the version ordering columns, so a late-arriving older version never overwrites
    a newer one. Records without a loan ID go to the ``without_id`` table. Each trigger merges at
    most the last `MERGED_TRIGGERS` triggers; the full merge runs outside triggers, at publish time.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.loans = MergedTable(
            self.output / "loans",
            f"loan_id string, {_VERSION_SCHEMA}, message_count bigint",
            latest_versions,
            span=MERGED_TRIGGERS,
        )
        self.without_id = TriggerLog(self.output / "without_id", _VERSION_SCHEMA)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return parse_loan_versions(messages_df)

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        has_id = col("loan_id") != ""
        with cached(batch_df):
            versions_df = batch_df.filter(has_id).withColumn("message_count", lit(1))
            self.loans.add(latest_versions(versions_df), trigger_id)
            self.without_id.write(batch_df.filter(~has_id), trigger_id)

    def result(self) -> DataFrame:
        """Return the latest version of each loan with its message count."""
        return self.loans.read().select(
            "loan_id", "version_at", "message_count", *LOAN_COLUMNS
        )
