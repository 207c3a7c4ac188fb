"""Reports with no SQL equivalent, checked against brute force and their stated error bounds."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from loanstream.analytics.clipping import clipped_incomes
from loanstream.analytics.funding import (
    PERCENTILES,
    funding_quantiles,
    portfolio_rollup,
)
from loanstream.analytics.sampling import stratified_sample
from loanstream.schema import ARCHIVE_COLUMNS
from tests.awkward_tables import generate_fuzz_archive
from tests.builders import (
    make_archive_df,
    make_archive_row,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.by_hand import reference_sigma_clip

MAX_AMOUNT = "9999999999999999.99"


def test_sigma_clipping_matches_brute_force(spark):
    rng = random.Random(0)
    incomes = {
        "CA": [f"{rng.lognormvariate(11, 0.6):.2f}" for _ in range(800)],
        "ON THE LIMIT": ["0.1"] * 9 + ["70000.3"],
        "LOW": ["5000"] * 40 + ["5001"] * 40 + ["0.01"],
        "HUGE": [MAX_AMOUNT, "1234567890123456.78", *["30000"] * 30, "30001"],
        "": ["42"],
    }
    rows = [
        make_archive_row(address_state=state.lower() or None, annual_income=income)
        for state in incomes
        for income in incomes[state]
    ]
    rows += [
        make_archive_row(address_state="XX", annual_income=text)
        for text in ("0", "-1", "n/a", None)
    ]
    actual = collect_sorted_tuples(clipped_incomes(make_archive_df(spark, rows)))
    assert actual == [
        (state, *reference_sigma_clip(incomes[state])) for state in sorted(incomes)
    ]


def test_approximate_quantiles_are_input_values_within_rank_error(spark):
    rng = random.Random(0)
    amounts = {
        "CA": sorted(
            Decimal(rng.randrange(-500, 4_000_000)) / 100 for _ in range(60_000)
        ),
        "NY": [Decimal(1), Decimal(2), Decimal(3), Decimal(MAX_AMOUNT)],
    }
    rows = [
        make_archive_row(address_state=s, funded_amt=str(a))
        for s in amounts
        for a in amounts[s]
    ]
    rows.append(make_archive_row(address_state="XX", funded_amt="NaN"))
    estimates = collect_sorted_tuples(funding_quantiles(make_archive_df(spark, rows)))
    assert [row[:3] for row in estimates] == [
        (state, percentile, len(amounts[state]))
        for state in amounts
        for percentile in PERCENTILES
    ]
    for state, percentile, size, amount in estimates:
        lower_rank = bisect_left(amounts[state], amount)
        upper_rank = bisect_right(amounts[state], amount)
        assert lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.002) * size
        assert upper_rank >= (percentile / 100 - 0.002) * size


def test_stratified_sample_is_subset_covering_every_state(spark):
    rows = generate_fuzz_archive() + [make_archive_row(address_state="CA")] * 300
    population = Counter(tuple(row[name] for name in ARCHIVE_COLUMNS) for row in rows)
    sample = collect_dicts(stratified_sample(make_archive_df(spark, rows), size=60))
    assert (
        Counter(tuple(row[name] for name in ARCHIVE_COLUMNS) for row in sample)
        <= population
    )

    stratum_sizes = Counter(
        (row["address_state"] or "").encode().upper().decode() for row in rows
    )
    assert Counter(row["state"] for row in sample) == {
        s: min(n, 60) for s, n in stratum_sizes.items()
    }
    for row in sample:
        size = stratum_sizes[row["state"]]
        assert (row["state_rows"], row["weight"]) == (size, size / min(size, 60))


def test_stratified_sample_depends_on_seed_not_row_order(spark):
    rows = generate_fuzz_archive()
    baseline = collect_sorted_tuples(
        stratified_sample(make_archive_df(spark, rows), size=20)
    )
    reordered_df = make_archive_df(spark, rows[::-1]).repartition(5)
    assert collect_sorted_tuples(stratified_sample(reordered_df, size=20)) == baseline
    assert (
        collect_sorted_tuples(
            stratified_sample(make_archive_df(spark, rows), size=20, seed=1)
        )
        != baseline
    )


def test_duplicate_and_distinct_rows_are_sampled_with_equal_probability(spark):
    rows = []
    for state in map(str, range(300)):
        rows += [make_archive_row(address_state=state, grade="copy")] * 20
        rows += [
            make_archive_row(n, address_state=state, grade="single") for n in range(40)
        ]
    sample_df = stratified_sample(make_archive_df(spark, rows), size=15)
    grade_counts = defaultdict(Counter)
    for state, grade in collect_sorted_tuples(sample_df, "state", "grade"):
        grade_counts[state][grade] += 1
    duplicate_counts = [counts["copy"] for counts in grade_counts.values()]
    # Hypergeometric: 15 draws from 60 rows with 20 duplicates have mean 5 and variance 2.54.
    assert statistics.mean(duplicate_counts) == pytest.approx(5, abs=0.3)
    assert statistics.pvariance(duplicate_counts) == pytest.approx(2.54, abs=0.7)


def test_rollup_of_empty_archive_returns_grand_total(spark):
    assert collect_sorted_tuples(portfolio_rollup(make_archive_df(spark, []))) == [
        (None, None, None, 0, 0, 0)
    ]
