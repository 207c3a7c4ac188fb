"""Tests for named queries with no SQL equivalent, run against the stored tables."""

from collections import Counter

import numpy as np
import pytest

from loanstream.plans import archive, portfolio, topic
from loanstream.plans.expected import expand_sql
from loanstream.schema import LOAN_COLUMNS
from tests.builders import collect_dicts, collect_sorted_tuples
from tests.by_hand import reference_sigma_clip
from tests.comparing import assert_same_table, run_sql

LOAN_COLUMNS_SQL = ", ".join(LOAN_COLUMNS)


def run_select(folder, query):
    return [
        tuple(row.values()) for row in run_sql(folder, expand_sql(query)).to_pylist()
    ]


def test_decode_payloads(spark, data_dir):
    expected = {
        capture_id: None if payload is None else payload.decode(errors="replace")
        for capture_id, payload in run_select(
            data_dir, "SELECT capture_id, value_bytes FROM loan_payloads"
        )
    }
    assert (
        dict(
            collect_sorted_tuples(
                topic.decode_payloads(spark, data_dir), "capture_id", "line"
            )
        )
        == expected
    )


def test_preview_returns_subset_of_archive_rows(spark, data_dir):
    stored_rows = Counter(
        tuple(
            f"{value[:17]}..." if value and len(value) > 20 else value for value in row
        )
        for row in run_select(data_dir, f"SELECT {LOAN_COLUMNS_SQL} FROM loan_archive")
    )
    preview_rows = Counter(
        collect_sorted_tuples(archive.preview_archive(spark, data_dir))
    )
    assert preview_rows.total() == 20
    assert preview_rows <= stored_rows


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_small_daily_partitions_are_compacted_to_one_file_each(spark, request, tables):
    folder = request.getfixturevalue(tables)
    query = f"""
        SELECT written_at::DATE AS write_date,
               count(DISTINCT (batch_no, written_at)) AS write_count,
               count(*) AS record_count,
               count(DISTINCT [{LOAN_COLUMNS_SQL}]) AS distinct_count,
               coalesce(sum(funded) FILTER (state = 'IL'), 0)::DECIMAL(28, 2) AS funded_total,
               1::BIGINT AS file_count
        FROM archived
        GROUP BY write_date
    """
    expected = run_sql(folder, expand_sql(query))
    assert_same_table(archive.compact_archive(spark, folder), expected)


def test_clipped_state_income_matches_reference(spark, data_dir):
    query = "SELECT state, list(income) FROM archived WHERE income > 0 GROUP BY 1 ORDER BY 1"
    expected = [
        (state, *reference_sigma_clip(incomes))
        for state, incomes in run_select(data_dir, query)
    ]
    assert (
        collect_sorted_tuples(portfolio.clipped_state_income(spark, data_dir))
        == expected
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = (
        "SELECT state, list(funded) FROM archived WHERE funded IS NOT NULL GROUP BY 1"
    )
    amounts_by_state = dict(run_select(data_dir, query))
    estimates = collect_sorted_tuples(
        portfolio.approx_funding_quantiles(spark, data_dir)
    )
    assert len(estimates) == 5 * len(amounts_by_state)
    for state, percentile, row_count, amount in estimates:
        state_amounts = np.array(amounts_by_state[state])
        assert row_count == len(state_amounts)
        assert amount in state_amounts
        assert (
            (state_amounts < amount).mean() - 0.002
            <= percentile / 100
            <= (state_amounts <= amount).mean() + 0.002
        )


def test_weighted_sample_matches_archive_distribution(spark, data_dir):
    sample = collect_dicts(portfolio.stratified_archive_sample(spark, data_dir))
    stored_rows = run_select(
        data_dir, "SELECT written_at::DATE, grade FROM loan_archive"
    )
    weight_by_day = Counter()
    weight_by_grade = Counter()
    for row in sample:
        weight_by_day[row["written_at"].date()] += row["weight"]
        weight_by_grade[row["grade"]] += row["weight"]
    assert weight_by_day.total() == pytest.approx(len(stored_rows))
    for estimated_counts, values in zip(
        (weight_by_day, weight_by_grade), zip(*stored_rows)
    ):
        for value, count in Counter(values).items():
            assert estimated_counts[value] == pytest.approx(
                count, abs=0.02 * len(stored_rows)
            )
