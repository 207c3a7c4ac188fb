"""Join rows to consumer uptime and downtime periods.

Runs may overlap, so they are first converted to non-overlapping periods. Each row then matches at
most one period, using the day as the equi-join key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from loanstream.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from loanstream.operators.scans import max_before, window_scan
from loanstream.operators.totals import aggregate_funding
from loanstream.runtime.local_rows import create_local_table
from loanstream.runtime.scratch import broadcast_if_small, materialize
from loanstream.schema import DEFAULT_STATE, TOTAL, WRITE_KEY

_DAY_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND
_ALWAYS, _FOREVER = -(2**63), 2**63 - 1
_MAX_PUSHDOWN_PERIODS = 32


def get_uptime_periods(runs: DataFrame) -> DataFrame:
    """Return each run's uptime period, excluding any overlap with runs that started earlier."""
    start = greatest("start", "covered_until")
    return _select_periods(
        _with_previous_max_stop(_to_run_spans(runs)), start, col("stop"), "run_id"
    )


def get_downtime_periods(runs: DataFrame) -> DataFrame:
    """Return the periods with no active run. ``resumed_at`` is the next run's start, if any."""
    sentinel = create_local_table(runs.sparkSession, [(_FOREVER,)], "start bigint")
    spans = _with_previous_max_stop(
        _to_run_spans(runs).unionByName(sentinel, allowMissingColumns=True)
    )
    start = coalesce("covered_until", lit(_ALWAYS))
    return _select_periods(
        spans, start, col("start"), col("started_at").alias("resumed_at")
    )


def join_periods(
    df: DataFrame, timestamp_col: str, periods: DataFrame, how: str
) -> DataFrame:
    """Join each row to the period containing ``timestamp_col``, adding the period's attributes."""
    micros = unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    start = greatest("period_start", lit(min_micros or 0))
    end = least(col("period_end") - 1, lit(max_micros or 0))
    days = when(start <= end, sequence(_epoch_day(start), _epoch_day(end)))
    periods_by_day = broadcast_if_small(periods.withColumn("period_day", explode(days)))
    join_condition = (
        (_epoch_day(micros) == col("period_day"))
        & (micros >= col("period_start"))
        & (micros < col("period_end"))
    )
    return df.join(periods_by_day, join_condition, how).drop(
        "period_day", "period_start", "period_end"
    )


def find_missed_messages(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the messages that arrived during consumer downtime, with ``resumed_at``."""
    periods = materialize(get_downtime_periods(runs))
    return join_periods(
        messages.filter(_build_pruning_predicate(periods)),
        "arrived_at",
        periods,
        "inner",
    )


def summarise_archive_by_run(
    archive: DataFrame, runs: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Aggregate archive writes by folder and run. ``run_id`` is null for unmatched writes."""
    writes = materialize(aggregate_funding(archive, WRITE_KEY, state))
    run_totals = (
        join_periods(writes, "written_at", get_uptime_periods(runs), "left")
        .groupBy("run_id", "batch_no")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("funded_total").cast(TOTAL).alias("funded_total"),
            F.min("written_at").alias("first_written_at"),
        )
    )
    return run_totals.withColumn(
        "runs_in_folder", count("*").over(Window.partitionBy("batch_no"))
    )


def _build_pruning_predicate(periods: DataFrame) -> Column:
    """Build an ``arrived_at`` filter that prunes Parquet files by excluding the longest uptimes."""
    next_start = lead("period_start").over(Window.orderBy("period_start"))
    uptimes = periods.select(
        "period_end", coalesce(next_start, lit(_FOREVER)).alias("next_start")
    )
    longest_uptimes = uptimes.filter("period_end < next_start").orderBy(
        (col("period_end").cast("double") - col("next_start")).asc()
    )
    arrived_at = col("arrived_at")
    predicate = lit(True)
    for start, stop in longest_uptimes.limit(_MAX_PUSHDOWN_PERIODS).collect():
        before_start = arrived_at < timestamp_micros(lit(start))
        after_stop = (
            lit(False)
            if stop == _FOREVER
            else arrived_at >= timestamp_micros(lit(stop))
        )
        predicate &= before_start | after_stop
    return predicate


def _to_run_spans(runs: DataFrame) -> DataFrame:
    start = unix_micros("started_at")
    stop = greatest(start, coalesce(unix_micros("stopped_at"), lit(_FOREVER)))
    return runs.select("run_id", "started_at", start.alias("start"), stop.alias("stop"))


def _with_previous_max_stop(spans: DataFrame) -> DataFrame:
    """Add the latest stop time of all earlier runs. The input stays small: one row per restart."""
    return window_scan(
        spans, [], ["start", "run_id"], covered_until=max_before(col("stop"))
    )


def _select_periods(
    spans: DataFrame, start: Column, end: Column, label: Column | str
) -> DataFrame:
    return spans.filter(start < end).select(
        start.alias("period_start"), end.alias("period_end"), label
    )


def _epoch_day(micros: Column) -> Column:
    return call_function("div", micros, lit(_DAY_MICROS))
