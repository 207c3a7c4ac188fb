"""Tests that scan results do not depend on how a group is partitioned into blocks."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from loanstream.operators import quantiles, scans
from loanstream.operators.archive_checks import find_duplicate_writes
from loanstream.operators.borrowers import find_repeat_borrowers, sightings
from loanstream.operators.file_repair import read_by_header, rejoin_broken_lines
from loanstream.operators.loan_versions import change_history
from loanstream.operators.offsets import (
    get_high_watermarks,
    find_late_messages,
    offset_gaps,
)
from loanstream.operators.parsing import drop_unparsed
from loanstream.plans.catalog import get_named_queries
from loanstream.plans.expected import load_sql_statements
from loanstream.runtime.scratch import materialize
from loanstream.runtime.settings import session_settings
from loanstream.sources.tables import read_table
from tests.builders import make_df, collect_sorted_tuples
from tests.comparing import assert_same_table, run_sql

SCANS = {
    "window": scans.window_scan,
    "range": scans.range_scan,
    "block": lambda *args, **measures: scans.block_scan(
        *args, scans.position_block("place", 4), **measures
    ),
}

# Use small blocks and low thresholds to force each operator's skew handling on the small tables.
FORCED_SCAN_QUERIES = {
    "offset_gaps": ("loan_messages", partial(offset_gaps, block_size=3)),
    "stream_late_messages": (
        "loan_messages",
        lambda df: find_late_messages(
            df, get_high_watermarks(df.limit(0)), block_size=3
        ),
    ),
    "rejoin_broken_lines": (
        "loan_file_lines",
        partial(rejoin_broken_lines, block_size=2),
    ),
    "load_by_header": (
        "loan_file_lines",
        lambda df: drop_unparsed(read_by_header(df, block_size=5)).drop("line"),
    ),
    "loan_change_history": ("loan_messages", partial(change_history, hot_key_rows=100)),
    "stream_repeat_borrowers": (
        "loan_messages",
        lambda df: find_repeat_borrowers(materialize(sightings(df)), hot_key_rows=100),
    ),
    "replayed_batches": (
        "loan_archive",
        lambda df: find_duplicate_writes(df, fingerprint=lit(0)),
    ),
}


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small tables keep multiple range partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("kind", SCANS)
def test_scan_matches_python_reference(spark, many_ranges, kind):
    rng = random.Random(0)
    groups = {
        key: [
            (position, rng.choice([None, None, rng.randint(-9, 9)]))
            for position in sorted(positions)
        ]
        for key, positions in enumerate(
            [rng.sample(range(-50, 200), 120), [3], [7, 8], range(30)]
        )
    }
    rows = [
        {"key": k, "place": p, "value": v}
        for k, group in groups.items()
        for p, v in group
    ]
    value_col = col("value")
    result_df = SCANS[kind](
        make_df(
            spark, rng.sample(rows, len(rows)), "key int, place bigint, value bigint"
        ),
        ["key"],
        ["place"],
        below=scans.sum_before(value_col),
        above=scans.sum_after(value_col),
        peak=scans.max_before(value_col),
        previous=scans.last_before(value_col),
        following=scans.first_after(value_col),
    )
    expected = []
    for key, group in groups.items():
        for index, (position, value) in enumerate(group):
            preceding = [v for _, v in group[:index] if v is not None]
            following = [v for _, v in group[index + 1 :] if v is not None]
            nearest_values = next(reversed(preceding), None), next(
                iter(following), None
            )
            preceding_max = max(preceding, default=None)
            expected.append(
                (
                    key,
                    position,
                    value,
                    sum(preceding),
                    sum(following),
                    preceding_max,
                    *nearest_values,
                )
            )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("name", FORCED_SCAN_QUERIES)
def test_operator_skew_handling_matches_reference_sql(
    spark, many_ranges, awkward_dir, name
):
    table, operator = FORCED_SCAN_QUERIES[name]
    result_df = operator(read_table(spark, awkward_dir, table))
    assert_same_table(result_df, run_sql(awkward_dir, load_sql_statements()[name]))


@pytest.mark.parametrize("name", ["grade_term_pricing", "income_deciles"])
def test_quantiles_are_exact_across_multiple_blocks(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", 7)
    result_df = get_named_queries()[name](spark, awkward_dir)
    assert_same_table(result_df, run_sql(awkward_dir, load_sql_statements()[name]))
