"""Alert members when their loan becomes delinquent."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanstream.operators.loan_versions import (
    VERSION_ORDER,
    parse_loan_versions,
    status_changes,
)
from loanstream.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from loanstream.streaming.tables import TriggerLog

Batches = Iterator[pd.DataFrame]

ALERTED_STATUSES = ("In Grace", "Late", "Charged Off")

_TIMESTAMP_COLUMNS = ("version_at", "arrived_at")
_STATUS_COLUMNS = ["loan_id", *VERSION_ORDER, "status"]
_STATUS_SCHEMA = (
    "loan_id string, version_at bigint, arrived_at bigint, partition_id bigint, "
    "msg_offset bigint, status string"
)
_BUCKET_SUFFIX_LENGTH = 2


class CustomerAlerts(StreamJob):
    """Alert on each record that changes its loan's status to one of `ALERTED_STATUSES`.

    A record published before one that has already arrived is stale and is ignored. Triggers must
    be in arrival order. Each loan's latest status is kept in Spark's state store, so it survives
    restarts and a trigger looks up only its own loans, regardless of the size of the history.
    ``alerts`` has one row per message.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.alerts = TriggerLog(
            self.output / "alerts",
            "partition_id bigint, msg_offset bigint, loan_id string, member string, "
            "status string, previous_status string",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        versions = parse_loan_versions(messages, ("member", "loan_status"))
        statuses = versions.where(col("loan_id") != "").withColumnRenamed(
            "loan_status", "status"
        )
        return statuses.unionByName(
            _get_previous_statuses(statuses), allowMissingColumns=True
        )

    def process(self, rows: DataFrame, trigger_id: int) -> None:
        # Only rows emitted from the state store have a null member.
        should_alert = col("member").isNotNull() & col("status").isin(*ALERTED_STATUSES)
        self.alerts.write(status_changes(rows).where(should_alert), trigger_id)

    def result(self) -> DataFrame:
        """Return one row per alert."""
        return self.alerts.read()


def _get_previous_statuses(versions: DataFrame) -> DataFrame:
    """For each loan in a trigger, return its latest version from previous triggers.

    Ids that differ only in their last two characters share one state row, a bucket keyed by
    ``shelf``, which avoids most UDF calls when ids are sequential. Versions are deduplicated before
    the shuffle, so even a hot loan id contributes only one row per Arrow batch.
    """

    def deduplicate_versions(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.sort_values(list(VERSION_ORDER)).drop_duplicates(
                "loan_id", keep="last"
            )

    def update_state(_: tuple, batches: Batches, state: GroupState) -> Batches:
        stored = json.loads(state.get[0]) if state.exists else {}
        updated = {}
        for batch in batches:
            for loan_id, *version in zip(
                *(batch[name].tolist() for name in _STATUS_COLUMNS)
            ):
                updated[loan_id] = max(
                    version, updated.get(loan_id) or stored.get(loan_id, version)
                )
        state.update((json.dumps(stored | updated),))
        if prev_rows := [
            [loan_id, *stored[loan_id]] for loan_id in updated if loan_id in stored
        ]:
            yield pd.DataFrame(prev_rows, columns=_STATUS_COLUMNS)

    micros_df = versions.withColumns(
        {name: unix_micros(name) for name in _TIMESTAMP_COLUMNS}
    )
    bucket_key = left("loan_id", length("loan_id") - _BUCKET_SUFFIX_LENGTH)
    previous_df = (
        micros_df.select(*_STATUS_COLUMNS)
        .mapInPandas(deduplicate_versions, _STATUS_SCHEMA)
        .withColumn("shelf", bucket_key)
        .groupBy("shelf")
        .applyInPandasWithState(
            update_state,
            _STATUS_SCHEMA,
            "versions string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return previous_df.withColumns(
        {name: timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
    )
