"""Time-based aggregations: batches, sliding windows and publisher sessions.

A watermark would bound Spark's state by dropping late data, but these results must not depend on
delivery order. The jobs therefore keep no in-memory state: each trigger's partial aggregates are
merged into a table, and a late message simply updates an existing row.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from loanstream.functions.numbers import total
from loanstream.functions.times import (
    MICROS_PER_SECOND,
    batch_start,
    event_time,
    to_interval_id,
    interval_start,
    micros_between,
)
from loanstream.operators.parsing import classify_lines, parse_loans
from loanstream.operators.totals import (
    BATCH_STATS_SCHEMA,
    FUNDING_FIELDS,
    with_batch_id,
    number_batches,
    aggregate_by_state,
    with_cumulative_totals,
)
from loanstream.runtime.scratch import cached
from loanstream.schema import (
    BATCH_SECONDS,
    FOOTER_MARKER,
    HEADER_MARKER,
    MESSAGE_KEY,
    TOTAL,
)
from loanstream.streaming.job import StreamJob
from loanstream.streaming.tables import MergedTable, TriggerLog, merge_by_aggregation

_REJECT_REASON_BY_COLUMN = {
    "record_count": None,
    "null_count": "null_payload",
    "empty_count": "empty",
    "header_count": "header",
    "footer_count": "footer",
    "short_count": "short",
}


class BatchLedger(StreamJob):
    """Count each batch's messages, broken down into valid records and rejects by reason."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = ", ".join(
            f"{name} bigint" for name in ("batch_id", *_REJECT_REASON_BY_COLUMN)
        )
        self.ledger = MergedTable(
            self.output / "ledger", schema, merge_by_aggregation("batch_id")
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return classify_lines(with_batch_id(messages), "msg_value", ()).select(
            "batch_id", "reason"
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        count_exprs = (
            count_if(col("reason").eqNullSafe(reason)).alias(name)
            for name, reason in _REJECT_REASON_BY_COLUMN.items()
        )
        self.ledger.add(df.groupBy("batch_id").agg(*count_exprs), trigger_id)

    def result(self) -> DataFrame:
        """Return one row per batch with messages. Only batches with valid records are numbered."""
        return number_batches(self.ledger.read()).select(
            batch_start().alias("batch_start"),
            "batch_number",
            sum(map(col, _REJECT_REASON_BY_COLUMN)).alias("message_count"),
            *_REJECT_REASON_BY_COLUMN,
        )


class BatchStateStats(StreamJob):
    """Aggregate counts and funding by batch and state, without archiving the loans."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.stats = MergedTable(
            self.output / "batch_stats",
            BATCH_STATS_SCHEMA,
            merge_by_aggregation("batch_id", "state"),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        loans = parse_loans(with_batch_id(messages), "msg_value", FUNDING_FIELDS)
        return loans.select("batch_id", *FUNDING_FIELDS)

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self.stats.add(aggregate_by_state(df, ["batch_id"]), trigger_id)

    def result(self) -> DataFrame:
        """Return one row per batch and state, with that state's cumulative totals."""
        cumulative_df = with_cumulative_totals(self.stats.read(), per=["state"])
        return cumulative_df.select(
            batch_start().alias("batch_start"), *cumulative_df.columns[1:]
        )


class SlidingFunding(StreamJob):
    """Aggregate funding by state over sliding windows of event (publish) time.

    Records that arrive more than ``lateness_seconds`` after their event time go to the
    ``too_late`` table. The rest are pre-aggregated per slide before being expanded into windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = 300,
        slide_seconds: int = 60,
        lateness_seconds: int = 600,
    ) -> None:
        if window_seconds % slide_seconds:
            raise ValueError("the window must be a whole number of slides")
        super().__init__(spark, output)
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds
        self.lateness_seconds = lateness_seconds
        self.slides = MergedTable(
            self.output / "slides",
            f"slide_start timestamp, state string, record_count bigint, funded_total {TOTAL}",
            merge_by_aggregation("slide_start", "state"),
        )
        self.too_late = TriggerLog(
            self.output / "too_late",
            "partition_id bigint, msg_offset bigint, created_at timestamp, arrived_at timestamp, "
            "msg_value string",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        delay_micros = micros_between(event_time(), "arrived_at")
        is_late = delay_micros > self.lateness_seconds * MICROS_PER_SECOND
        return parse_loans(messages, "msg_value", FUNDING_FIELDS).select(
            *MESSAGE_KEY,
            "created_at",
            "arrived_at",
            *FUNDING_FIELDS,
            is_late.alias("late"),
            when(is_late, col("msg_value")).alias("msg_value"),
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        slide_start = interval_start(
            to_interval_id(event_time(), self.slide_seconds), self.slide_seconds
        )
        with cached(df):
            on_time_df = df.filter(~col("late"))
            self.slides.add(
                aggregate_by_state(on_time_df, [slide_start.alias("slide_start")]),
                trigger_id,
            )
            self.too_late.write(df.filter("late"), trigger_id)

    def result(self) -> DataFrame:
        """Return one row per window and state with at least one record, including open windows."""
        window = F.window(
            "slide_start",
            f"{self.window_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        grouped = self.slides.read().groupBy(window, "state")
        return grouped.agg(
            F.sum("record_count").alias("record_count"),
            total("funded_total").alias("funded_total"),
        ).select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "state",
            "record_count",
            "funded_total",
        )


class PublisherSessions(StreamJob):
    """Sessionize messages by publisher. A gap longer than ``gap_seconds`` starts a new session.

    A batch is no longer than the session gap, so a publisher's messages within a batch always share
    a session. Sessions are built from per-batch aggregates, which avoids skew from busy publishers.
    """

    def __init__(self, spark: SparkSession, output: str, gap_seconds: int = 60) -> None:
        if gap_seconds < BATCH_SECONDS:
            raise ValueError(f"the pause must be at least {BATCH_SECONDS} seconds")
        super().__init__(spark, output)
        self.pause_seconds = gap_seconds
        self.activity = MergedTable(
            self.output / "activity",
            "msg_key string, batch_id bigint, first_at timestamp, last_at timestamp, "
            "message_count bigint, header_count bigint, footer_count bigint",
            merge_by_aggregation("msg_key", "batch_id", first_at=F.min, last_at=F.max),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        value = col("msg_value")
        is_header = value.contains(HEADER_MARKER)
        is_footer = value.contains(FOOTER_MARKER)
        kind = when(is_header, "header").when(is_footer, "footer")
        keyed_df = with_batch_id(messages).dropna(subset="msg_key")
        return keyed_df.select("msg_key", "batch_id", "arrived_at", kind.alias("kind"))

    def process(self, df: DataFrame, trigger_id: int) -> None:
        activity = df.groupBy("msg_key", "batch_id").agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            count("*").alias("message_count"),
            count_if(col("kind") == "header").alias("header_count"),
            count_if(col("kind") == "footer").alias("footer_count"),
        )
        self.activity.add(activity, trigger_id)

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        publisher_window = Window.partitionBy("msg_key").orderBy("batch_id")
        gap_micros = micros_between(lag("last_at").over(publisher_window), "first_at")
        count_cols = ("message_count", "header_count", "footer_count")
        return (
            self.activity.read()
            .withColumn(
                "after_pause", gap_micros > self.pause_seconds * MICROS_PER_SECOND
            )
            .withColumn("session", count_if("after_pause").over(publisher_window))
            .groupBy("msg_key", "session")
            .agg(
                F.min("first_at").alias("session_start"),
                F.max("last_at").alias("session_end"),
                *(F.sum(name).alias(name) for name in count_cols),
                count("*").alias("batch_count"),
            )
            .drop("session")
        )
