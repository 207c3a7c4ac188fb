"""Streaming jobs that alert on out-of-order messages, income outliers and repeat borrowers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from loanstream.functions.text import normalize_category
from loanstream.functions.times import MICROS_PER_SECOND
from loanstream.operators.borrowers import (
    LOOK_BACK_SECONDS,
    SIGHTING_SCHEMA,
    find_repeat_borrowers,
    sightings,
)
from loanstream.operators.columns import with_numeric_columns
from loanstream.operators.offsets import (
    LATE_SECONDS,
    get_high_watermarks,
    find_late_messages,
)
from loanstream.operators.parsing import parse_loans
from loanstream.runtime.scratch import broadcast_if_small, cached, materialize
from loanstream.schema import AMOUNT, MESSAGE_KEY
from loanstream.streaming.job import StreamJob
from loanstream.streaming.tables import (
    MERGED_TRIGGERS,
    MergedTable,
    TriggerLog,
    merge_by_aggregation,
)


class LateMessages(StreamJob):
    """Flag messages created well before a message at a lower offset in the same partition.

    Each partition must be delivered in offset order across triggers, as Kafka guarantees. The high
    watermarks are persisted in a table, so they survive restarts.
    """

    def __init__(
        self, spark: SparkSession, output: str, late_seconds: int = LATE_SECONDS
    ) -> None:
        super().__init__(spark, output)
        self.late_seconds = late_seconds
        self.marks = MergedTable(
            self.output / "marks",
            "partition_id bigint, high_mark timestamp, last_offset bigint",
            merge_by_aggregation("partition_id", high_mark=F.max, last_offset=F.max),
        )
        self.late = TriggerLog(
            self.output / "late",
            "partition_id bigint, msg_offset bigint, msg_key string, created_at timestamp, "
            "high_mark timestamp, behind_micros bigint",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*MESSAGE_KEY, "msg_key", "created_at")

    def process(self, rows: DataFrame, trigger_id: int) -> None:
        with cached(rows):
            watermarks = self.marks.read(trigger_id - 1)
            self.late.write(
                find_late_messages(rows, watermarks, self.late_seconds), trigger_id
            )
            self.marks.add(get_high_watermarks(rows), trigger_id)

    def result(self) -> DataFrame:
        """Return one row per late message."""
        return self.late.read()


class IncomeAlerts(StreamJob):
    """Flag records whose declared income exceeds their state's limit.

    ``limits`` has ``state`` and ``income_limit`` columns and is read once per start. States without
    a limit produce no alerts.
    """

    def __init__(self, spark: SparkSession, output: str, limits: DataFrame) -> None:
        super().__init__(spark, output)
        self.limits = limits
        self.alerts = TriggerLog(
            self.output / "alerts",
            "partition_id bigint, msg_offset bigint, loan_id string, state string, "
            f"income {AMOUNT}, income_limit {AMOUNT}",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        records = parse_loans(
            messages, "msg_value", ("loan_id", "address_state", "annual_income")
        )
        return (
            with_numeric_columns(records, income="annual_income")
            .withColumn("state", normalize_category("address_state"))
            .join(broadcast_if_small(self.limits), "state")
            .filter(col("income") > col("income_limit"))
            .select(*MESSAGE_KEY, "loan_id", "state", "income", "income_limit")
        )

    def process(self, rows: DataFrame, trigger_id: int) -> None:
        self.alerts.write(rows, trigger_id)

    def result(self) -> DataFrame:
        """Return one row per alert."""
        return self.alerts.read()


class RepeatBorrowers(StreamJob):
    """Flag records whose member had a different loan within the lookback window.

    Borrower events are partitioned into time slots of the same length as the window. A new event
    can only affect its own slot and the two adjacent ones, so a trigger reads just those,
    regardless of delivery order. Merging alerts relies on the fact that a late event can add to an
    existing alert but never retract it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        look_back_seconds: int = LOOK_BACK_SECONDS,
    ) -> None:
        super().__init__(spark, output)
        self.look_back_seconds = look_back_seconds
        self.sightings = self.output / "sightings"
        self.alerts = MergedTable(
            self.output / "alerts",
            "partition_id bigint, msg_offset bigint, member string, loan_id string, "
            "other_loans bigint, first_other_at timestamp",
            merge_by_aggregation(
                *MESSAGE_KEY,
                "member",
                "loan_id",
                other_loans=F.max,
                first_other_at=F.min,
            ),
            span=MERGED_TRIGGERS,
        )

    def has_output(self) -> bool:
        return super().has_output() or self.sightings.has("slot=*")

    def prepare(self, messages: DataFrame) -> DataFrame:
        slot = floor(col("at") / (self.look_back_seconds * MICROS_PER_SECOND))
        return sightings(messages).withColumn("slot", slot)

    def process(self, rows: DataFrame, trigger_id: int) -> None:
        with cached(rows):
            slots = [row.slot for row in rows.select("slot").distinct().collect()]
            (
                rows.withColumn("trigger_id", lit(trigger_id))
                .write.partitionBy("slot", "trigger_id")
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.sightings.path)
            )
            events = self._sightings_around(slots)
            if trigger_id > 0:
                # Recompute only the members in this trigger; the others are unchanged.
                members = rows.select("member").distinct()
                events = materialize(events.join(members, "member", "left_semi"))
            self.alerts.add(
                find_repeat_borrowers(events, self.look_back_seconds), trigger_id
            )

    def result(self) -> DataFrame:
        """Return one row per record whose member had another loan in the lookback window."""
        return self.alerts.read()

    def _sightings_around(self, slots: list[int]) -> DataFrame:
        slots_to_read = {slot + delta for slot in slots for delta in (-1, 0, 1)}
        folders = [self.sightings / f"slot={slot}" for slot in sorted(slots_to_read)]
        existing_paths = [folder.path for folder in folders if folder.exists()]
        reader = self.spark.read.schema(SIGHTING_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*existing_paths)
