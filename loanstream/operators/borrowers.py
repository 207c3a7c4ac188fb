"""Detect members who appear with multiple loans within a look-back window.

A self-join is quadratic for a member with many records. Instead, each member's events are sorted
into a timeline and evaluated with running sums and lag/lead lookups.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from loanstream.functions.times import MICROS_PER_SECOND
from loanstream.operators.columns import with_columns_evaluated_once
from loanstream.operators.parsing import parse_loans
from loanstream.operators.scans import (
    HOT_KEY_ROWS,
    Scan,
    first_after,
    last_before,
    scan_per_key,
    sum_before,
)
from loanstream.schema import MESSAGE_KEY

LOOK_BACK_SECONDS = 600
SIGHTING_SCHEMA = (
    "partition_id bigint, msg_offset bigint, member string, loan_id string, at bigint"
)

_EVENT_KEY = ["member", "loan_id", "at"]
_QUESTION, _FACT = 0, 1


def sightings(messages: DataFrame) -> DataFrame:
    """Return events with both a member and a loan ID, with arrival time ``at`` in microseconds."""
    records = parse_loans(messages, "msg_value", ("member", "loan_id"))
    events = with_columns_evaluated_once(
        records, member=col("member"), loan_id=col("loan_id")
    )
    return events.filter((col("member") != "") & (col("loan_id") != "")).select(
        *MESSAGE_KEY, "member", "loan_id", unix_micros("arrived_at").alias("at")
    )


def find_repeat_borrowers(
    events: DataFrame,
    look_back_seconds: int = LOOK_BACK_SECONDS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return `sightings` whose member had another loan strictly earlier in the look-back window.

    ``other_loans`` counts those other loans, and ``first_other_at`` is their earliest arrival time
    within the window. ``events`` should be materialized.
    """
    count_fn = partial(_count_other_loans, span=look_back_seconds * MICROS_PER_SECOND)
    alerts = scan_per_key(events.select(_EVENT_KEY), "member", count_fn, hot_key_rows)
    return events.join(alerts, _EVENT_KEY).select(
        *MESSAGE_KEY,
        "member",
        "loan_id",
        "other_loans",
        timestamp_micros("first_other_at").alias("first_other_at"),
    )


def _count_other_loans(moments: DataFrame, scan: Scan, span: int) -> DataFrame:
    """Count the other loans in each event's look-back window and find the earliest one.

    The earliest is the first event in the window or, if that has the current event's loan ID, the
    first subsequent event with a different loan ID.
    """
    at, loan_id = col("at"), col("loan_id")
    with_adjacent = scan(
        moments.distinct(),
        ["member", "loan_id"],
        ["at"],
        own_previous=last_before(at),
        own_next=first_after(at),
    )
    with_adjacent = scan(
        with_adjacent,
        ["member"],
        ["at", "loan_id"],
        following=first_after(struct(at, loan_id)),
    )
    timeline = scan(
        with_adjacent.select(
            "member", "loan_id", inline(_build_timeline_entries(span))
        ),
        ["member"],
        ["time", "kind", "loan_id"],
        loans_in_view=sum_before(col("change")),
        oldest=first_after(col("sighting")),
        switch_at=first_after(col("next_loan_at")),
    )
    other_loans = col("loans_in_view") - col("own_in_view").cast("long")
    oldest = col("oldest")
    first_other_at = when(oldest.loan_id != loan_id, oldest.at).otherwise(
        col("switch_at")
    )
    return timeline.filter((col("kind") == _QUESTION) & (other_loans > 0)).select(
        "member",
        "loan_id",
        (col("time") + span).alias("at"),
        other_loans.alias("other_loans"),
        first_other_at.alias("first_other_at"),
    )


def _build_timeline_entries(span: int) -> Column:
    """Build one event's entries for the member's timeline, which is indexed by window start.

    A query entry (``_QUESTION``) marks the start of the event's look-back window and sorts before
    delta entries (``_FACT``) with the same time. A +1 delta counts the loan in windows that start
    later, and a -1 delta removes it from windows that start after the event. A delta is zero if
    another event for the same loan lies within ``span`` on that side.
    """
    at, loan_id = col("at"), col("loan_id")
    overlaps_previous = coalesce(at - col("own_previous") <= span, lit(False))
    overlaps_next = coalesce(col("own_next") - at <= span, lit(False))
    next_loan_at = when(col("following.loan_id") != loan_id, col("following.at"))

    def build_entry(
        time: Column, kind: int, delta: Column, is_event: bool = False
    ) -> Column:
        return struct(
            time.alias("time"),
            lit(kind).alias("kind"),
            delta.alias("change"),
            overlaps_previous.alias("own_in_view"),
            when(lit(is_event), struct(at, loan_id)).alias("sighting"),
            when(lit(is_event), next_loan_at).alias("next_loan_at"),
        )

    return array(
        build_entry(at - span, _QUESTION, lit(0)),
        build_entry(at - span, _FACT, when(overlaps_previous, 0).otherwise(1)),
        build_entry(at, _FACT, when(overlaps_next, 0).otherwise(-1), is_event=True),
    )
