"""Running report for the ingest job, with cumulative totals covering the entire archive.

The report is backed by two append-only logs. ``batch_stats`` aggregates ingested loans by batch and
state. ``additions`` records external additions to and removals from the archive, attributed to the
batch in which they were detected. Restarts and compactions therefore never change a reported row.

A trigger is *blocked* if it cannot aggregate the archive, e.g. because of a corrupt file. Its
batches are reported with per-batch metrics and null cumulative totals; the next trigger retries.
"""

import logging
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from loanstream.functions.text import ascii_upper
from loanstream.functions.times import batch_start
from loanstream.operators.totals import (
    BATCH_STATS_SCHEMA,
    REPORT_COLUMNS,
    OpeningBalance,
    format_totals,
    number_batches,
    skip_empty_batches,
    aggregate_by_state,
    with_cumulative_totals,
)
from loanstream.runtime.folders import Folder
from loanstream.runtime.local_rows import create_local_table
from loanstream.schema import TOTAL
from loanstream.sources.archive import Archive, get_load_part
from loanstream.sources.inventory import TRIGGER_PREFIX
from loanstream.streaming.tables import TriggerLog
from loanstream.streaming.tally import IncrementalArchiveTotals, compute_total_deltas

logger = logging.getLogger(__name__)

RECENT_BATCHES = 180

_STATS_SCHEMA = f"{BATCH_STATS_SCHEMA}, reported_in bigint, blocked boolean"
_LOAD_STATS_SCHEMA = f"load string, {BATCH_STATS_SCHEMA}"
_MIN_BATCH_ID = -(2**62)
_CUMULATIVE_COLUMNS = ("cumulative_count", "cumulative_funded")
_METRICS_SCHEMA = (
    f"batch_id bigint, record_count bigint, funded_total {TOTAL}, bad_amount_count bigint, "
    f"added_count bigint, added_funded {TOTAL}, blocked boolean"
)


class _Figures(NamedTuple):
    """Metrics for a batch's ingested loans and for the external loads that preceded it."""

    record_count: int = 0
    funded_total: Decimal = Decimal(0)
    bad_amount_count: int = 0
    added_count: int = 0
    added_funded: Decimal = Decimal(0)

    def plus(self, other: "_Figures") -> "_Figures":
        return _Figures(
            *(left + right for left, right in zip(self, other, strict=True))
        )

    def balance(self) -> OpeningBalance:
        return OpeningBalance(
            self.record_count + self.added_count, self.funded_total + self.added_funded
        )


class _RecentMetrics:
    """A cache of per-batch metrics from ``first`` onward, plus one total for earlier batches."""

    def __init__(self, first: int, metrics_df: DataFrame | None = None) -> None:
        self.first, self.next_batch = first, _MIN_BATCH_ID
        self._batches: dict[int, tuple[_Figures, bool]] = {}
        self._earlier = _Figures()
        self._earlier_batches = 0
        if metrics_df is not None:
            reported_id = when(col("record_count") > 0, col("batch_id"))
            earlier_df = metrics_df.filter(col("batch_id") < first)
            count, last, *sums = earlier_df.agg(
                F.count(reported_id), F.max(reported_id), *_sum_metrics()
            ).first()
            self._earlier = _Figures(*sums)
            self._earlier_batches = count
            self.next_batch = last + 1 if count else _MIN_BATCH_ID
            self.add(metrics_df.filter(col("batch_id") >= first))

    def add(self, metrics_df: DataFrame) -> None:
        for batch_id, *sums, blocked in metrics_df.collect():
            existing, was_blocked = self._batches.get(batch_id, (_Figures(), False))
            if (delta := _Figures(*sums)).record_count:
                self.next_batch, was_blocked = (
                    max(self.next_batch, batch_id + 1),
                    blocked,
                )
            self._batches[batch_id] = existing.plus(delta), was_blocked

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (batch_id, *sums, blocked)
            for batch_id, (sums, blocked) in self._batches.items()
        ]
        metrics_df = create_local_table(spark, rows, _METRICS_SCHEMA)
        return _build_report(metrics_df, self._earlier.balance(), self._earlier_batches)

    def forget_old(self) -> None:
        self.first = max(self.first, self.next_batch - 1 - RECENT_BATCHES)
        for batch_id in [
            batch_id for batch_id in self._batches if batch_id < self.first
        ]:
            metrics, _ = self._batches.pop(batch_id)
            self._earlier_batches += metrics.record_count > 0
            self._earlier = self._earlier.plus(metrics)


class RunningReport:
    """Maintains the report logs under ``output`` and caches the last hour's metrics in memory.

    The full history is read once at startup. After that, each trigger reads only its own metrics
    and external additions to the archive. The logs are reread only when a batch is over an hour
    late or the archive totals are recomputed.
    """

    def __init__(self, output: Folder, archive: Archive, state: str) -> None:
        self.stats = TriggerLog(output / "batch_stats", _STATS_SCHEMA)
        self.additions = TriggerLog(output / "additions", _LOAD_STATS_SCHEMA)
        self._spark = output.spark
        self._archive = archive
        self._state = state
        self._recent: _RecentMetrics | None = None
        self._tally: IncrementalArchiveTotals | None = None

    def open(self, trigger_id: int) -> None:
        """Initialize the report before the first trigger after startup writes any output."""
        is_empty = trigger_id == 0 and not self._archive.has_loans()
        self._recent, self._tally = None, IncrementalArchiveTotals(
            self._archive, is_empty
        )

    def record(
        self, loans: DataFrame, batch_ids: list[int], trigger_id: int
    ) -> DataFrame | None:
        """Log metrics for a trigger's archived loans and return their batches' report rows, if any.

        Raises only if the trigger's own metrics cannot be logged. If the history is unreadable,
        ``batch_number`` is null along with the cumulative totals.
        """
        if not batch_ids:
            return None
        first = batch_ids[0]
        last = batch_ids[-1]
        batch_stats = aggregate_by_state(loans, ["batch_id"])
        self._tally.note_own(
            get_load_part(n, f"{TRIGGER_PREFIX}{trigger_id}") for n in batch_ids
        )
        # A replayed trigger keeps any metrics it has already reported.
        already_logged = self.stats.part(trigger_id).is_complete()
        blocked = False
        try:
            self._recall(first, trigger_id)
            if not already_logged:
                self._book_additions(
                    batch_stats, min(first, self._recent.next_batch), trigger_id
                )
        except Exception:
            logger.exception(
                "no cumulative figures for trigger %d; trying again next", trigger_id
            )
            blocked = True
        if not already_logged:
            if blocked:
                self.additions.clear(trigger_id)
            metadata_cols = {"reported_in": lit(trigger_id), "blocked": lit(blocked)}
            self.stats.write(batch_stats.withColumns(metadata_cols), trigger_id)
        report = self._running(first, trigger_id)
        return _format_report(report.filter(col("batch_id").between(first, last)))

    def history(self) -> DataFrame:
        """Return one row per non-empty batch, using its last reported blocked status."""
        return _format_report(
            _build_report(self._figures(self.stats.read(), self.additions.read()))
        )

    def expected_balance(self) -> OpeningBalance:
        """Return the expected archive totals: logged totals plus unlogged loads with a notice."""
        additions = self.additions.read()
        if loads := [notice.load for notice in self._archive.notices.read()]:
            archive_totals = self._archive.totals(self._archive.parts())
            pending = compute_total_deltas(archive_totals, additions).filter(
                col("load").isin(loads)
            )
            additions = additions.unionByName(pending.withColumn("batch_id", lit(0)))
        metrics_df = self._figures(self.stats.read(), additions)
        return _Figures(*metrics_df.agg(*_sum_metrics()).first()).balance()

    def _recall(self, first: int, trigger_id: int) -> None:
        """Ensure that earlier triggers' metrics are cached from batch ``first`` onward."""
        if trigger_id == 0:
            self._recent = _RecentMetrics(first)
        elif self._recent is None or first < self._recent.first:
            self._recent = None
            logs = self.stats.read(trigger_id - 1), self.additions.read(trigger_id - 1)
            self._recent = _RecentMetrics(first, self._figures(*logs))

    def _book_additions(
        self, batch_stats: DataFrame, batch_id: int, trigger_id: int
    ) -> None:
        def read_logged_totals() -> DataFrame:
            logs = (
                self.stats.read(trigger_id - 1),
                self.additions.read(trigger_id - 1),
                batch_stats,
            )
            return _union_by_name(*logs).fillna("", ["load"])

        def write_deltas(deltas: DataFrame) -> None:
            self.additions.write(
                deltas.withColumn("batch_id", lit(batch_id)), trigger_id
            )

        self._tally.settle(read_logged_totals, write_deltas)

    def _running(self, first: int, trigger_id: int) -> DataFrame:
        """Add the trigger's logged metrics to the cache and return the recent batches' report."""
        recent = self._recent or _RecentMetrics(first)
        trigger_logs = self.stats.read_part(trigger_id), self.additions.read_part(
            trigger_id
        )
        recent.add(self._figures(*trigger_logs))
        report = recent.report(self._spark)
        recent.forget_old()
        if self._recent is None:
            return _nullify_columns(
                report, lit(True), "batch_number", *_CUMULATIVE_COLUMNS
            )
        return report

    def _figures(self, stats: DataFrame, additions: DataFrame) -> DataFrame:
        """Aggregate both logs into one row per batch, with the columns of `_METRICS_SCHEMA`."""
        in_state = col("state") == ascii_upper(lit(self._state))
        state_cols = {
            n: when(in_state, col(n)) for n in ("funded_total", "bad_amount_count")
        }
        added_df = additions.select(
            "batch_id", "record_count", state_cols["funded_total"]
        )
        combined_df = _union_by_name(
            stats.withColumns(state_cols),
            added_df.toDF("batch_id", "added_count", "added_funded"),
        )
        blocked = coalesce(max_by("blocked", "reported_in"), lit(False)).alias(
            "blocked"
        )
        return combined_df.groupBy("batch_id").agg(*_sum_metrics(), blocked)


def _sum_metrics() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in _Figures._fields]


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _nullify_columns(report: DataFrame, condition: Column, *columns: str) -> DataFrame:
    return report.withColumns({name: when(~condition, col(name)) for name in columns})


def _build_report(
    metrics_df: DataFrame,
    opening: OpeningBalance = OpeningBalance(),
    batch_number_offset: int = 0,
) -> DataFrame:
    ingested_cols = {name: col(f"own_{name}") for name in OpeningBalance._fields}
    combined_df = metrics_df.withColumns(
        {
            "own_record_count": col("record_count"),
            "own_funded_total": col("funded_total").cast(TOTAL),
            "record_count": col("record_count") + col("added_count"),
            "funded_total": (col("funded_total") + col("added_funded")).cast(TOTAL),
        }
    )
    cumulative_df = with_cumulative_totals(combined_df, opening=opening).withColumns(
        ingested_cols
    )
    numbered_df = skip_empty_batches(
        number_batches(
            _nullify_columns(cumulative_df, col("blocked"), *_CUMULATIVE_COLUMNS)
        )
    )
    return numbered_df.withColumn(
        "batch_number", col("batch_number") + batch_number_offset
    )


def _format_report(report: DataFrame) -> DataFrame:
    formatted_df = format_totals(report, "cumulative_funded")
    return formatted_df.select(batch_start().alias("batch_start"), *REPORT_COLUMNS)
