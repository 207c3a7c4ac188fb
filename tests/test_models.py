"""Tests that evaluate the models against reference solutions and held-out loans."""

import itertools
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from loanstream.models.defaults import score_held_out
from loanstream.models.grades import score_latest_day
from loanstream.models.rates import fit_rate_model
from loanstream.models.segments import segment_borrowers
from loanstream.plans import models
from loanstream.plans.expected import expand_sql
from loanstream.schema import GRADES
from tests.builders import (
    make_archive_df,
    make_archive_row,
    collect_dicts,
    make_lines_df,
    make_loan_line,
    collect_sorted_tuples,
)
from tests.comparing import run_sql

FEATURE_COLUMNS = ("amount_z", "income_z", "rate_z")


def run_select(tables_dir, query):
    return run_sql(tables_dir, expand_sql(query)).to_pandas()


def standardise_points(points):
    points = np.array(points, dtype=float)
    points[:, :2] = np.log(points[:, :2])
    stddevs = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    return (points - points.mean(axis=0)) / stddevs


def assert_segments_consistent(segments_df, points):
    """Check each segment's size, error and centroid, and return the total squared error."""
    rows = sorted(collect_dicts(segments_df), key=lambda row: row["segment"])
    assert [row["segment"] for row in rows] == list(range(1, len(rows) + 1))
    centroids = np.array(
        [[row[feature] for feature in FEATURE_COLUMNS] for row in rows]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for index, row in enumerate(rows):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert row["loan_count"] == in_cluster.sum() > 0
        assert row["squared_error"] == pytest.approx(
            squared_distances[in_cluster, index].sum(), abs=1e-9
        )
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[index]) < 0.02
    return sum(row["squared_error"] for row in rows)


def make_loans_from_points(spark, points):
    rows = [
        make_archive_row(
            funded_amt=str(amount), annual_income=str(income), int_rate=str(rate)
        )
        for amount, income, rate in points
    ]
    return make_archive_df(
        spark,
        [*rows, make_archive_row(funded_amt="0"), make_archive_row(int_rate=None)],
    )


def squared_error(points, labels):
    clusters = (points[np.equal(labels, label)] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def area_under_curve(labels, scores):
    positive_scores = scores[labels]
    negative_scores = np.sort(scores[~labels])
    ranks = (
        np.searchsorted(negative_scores, positive_scores, "left")
        + np.searchsorted(negative_scores, positive_scores, "right")
    ) / 2
    return ranks.mean() / len(negative_scores)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_rate_model_matches_least_squares_fit(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    loans = run_select(
        tables_dir,
        "SELECT upper_grade, term, ln(requested) AS size, ln(income) AS income, "
        "rate::DOUBLE AS rate FROM archived "
        "WHERE standard AND rate > 0 AND requested > 0 AND income > 0",
    )
    features = {
        f"grade_{grade}": loans.upper_grade == grade for grade in set(loans.upper_grade)
    }
    features |= {
        "term_60": loans.term == "60 months",
        "ln_loan_amt": loans["size"],
        "ln_annual_income": loans.income,
    }
    design_matrix = np.column_stack(list(features.values())).astype(float)
    coefficients, (sse,), *_ = np.linalg.lstsq(design_matrix, loans.rate)
    rmse = pytest.approx(math.sqrt(sse / len(loans)))
    assert collect_sorted_tuples(models.interest_rate_model(spark, tables_dir)) == [
        (name, pytest.approx(value), len(loans), rmse)
        for name, value in sorted(zip(features, coefficients))
    ]


def test_rate_model_handles_collinear_features(spark):
    amounts = [str(1_000 * n) for n in range(1, 30)]
    rates = [5 + n % 7 for n in range(len(amounts))]
    rows = [
        make_archive_row(loan_amt=a, annual_income=a, int_rate=str(r))
        for a, r in zip(amounts, rates)
    ]
    fit = {
        row["feature"]: row
        for row in collect_dicts(fit_rate_model(make_archive_df(spark, rows)))
    }
    log_amounts = np.log(np.array(amounts, dtype=float))
    slope, intercept = np.polyfit(log_amounts, rates, 1)
    assert fit["grade_C"]["coefficient"] == pytest.approx(intercept)
    combined_slope = (
        fit["ln_loan_amt"]["coefficient"] + fit["ln_annual_income"]["coefficient"]
    )
    assert combined_slope == pytest.approx(slope)
    assert fit["term_60"]["rmse"] == pytest.approx(np.std(rates - slope * log_amounts))
    assert fit_rate_model(
        make_archive_df(spark, [make_archive_row(grade="H")])
    ).isEmpty()


def test_grade_model_beats_class_prior_baseline_on_latest_day(spark, data_dir):
    loans = run_select(
        data_dir,
        "SELECT upper_grade, written_at::DATE AS day FROM archived WHERE graded",
    )
    is_latest = loans.day == loans.day.max()
    prior_counts = Counter(loans.upper_grade[~is_latest]) + Counter(GRADES)
    predictions = collect_dicts(models.grade_classifier(spark, data_dir))
    assert Counter(row["grade"] for row in predictions) == Counter(
        loans.upper_grade[is_latest]
    )
    log_loss = -sum(
        math.log(row["probabilities"][GRADES.index(row["grade"])])
        for row in predictions
    )
    baseline_loss = -sum(
        math.log(prior_counts[row["grade"]] / prior_counts.total())
        for row in predictions
    )
    assert log_loss < 0.97 * baseline_loss


@pytest.mark.parametrize("training", [[], [make_archive_row(grade="a")] * 50])
def test_grade_model_scores_invalid_features_with_or_without_training_data(
    spark, training
):
    null_features = dict.fromkeys(
        ["address_state", "annual_income", "home_ownership", "loan_amt", "term"]
    )
    outlier_row = make_archive_row(written=61, loan_amt="1e15", annual_income="-1")
    later_ungraded_row = make_archive_row(written=1e6, grade="H")
    rows = [
        *training,
        *[make_archive_row(written=60, **null_features)] * 2,
        outlier_row,
        later_ungraded_row,
    ]
    predictions = collect_dicts(score_latest_day(make_archive_df(spark, rows)))
    assert len(predictions) == 3
    for row in predictions:
        assert min(row["probabilities"]) > 0
        assert sum(row["probabilities"]) == pytest.approx(1)
        assert row["predicted_grade"] == GRADES[np.argmax(row["probabilities"])]


def test_risk_model_auc_and_calibration_on_held_out_loans(spark, data_dir):
    tables_dir = str(Path(data_dir).with_name("sf0.1"))
    held_out = run_select(
        tables_dir,
        "SELECT file_id, line_no, cleaned(tokens[17]) = 'Charged Off' FROM file_records "
        "WHERE cleaned(tokens[17]) IN ('Charged Off', 'Fully Paid') "
        "AND right(loan_id, 1) IN ('0', '5')",
    )
    predictions = collect_sorted_tuples(models.default_risk_model(spark, tables_dir))
    assert [row[:3] for row in predictions] == sorted(
        held_out.itertuples(index=False, name=None)
    )
    labels, scores = (
        np.array([row[column] for row in predictions]) for column in (2, 3)
    )
    assert area_under_curve(labels, scores) > 0.65
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_risk_model_does_not_leak_held_out_labels(spark):
    def get_risk_scores(held_out_status):
        lines = [make_loan_line(loan_id="11", loan_status="Fully Paid")] * 20
        lines += [
            make_loan_line(
                loan_id="15", loan_status=held_out_status, int_rate="", grade="?"
            )
        ] * 20
        return collect_sorted_tuples(
            score_held_out(make_lines_df(spark, lines)), "risk"
        )

    charged_off_scores = get_risk_scores("Charged Off")
    assert charged_off_scores == get_risk_scores("Fully Paid")
    assert all(0 < score < 0.5 for (score,) in charged_off_scores)


def test_segment_error_is_close_to_best_of_kmeans_restarts(spark, data_dir):
    query = "SELECT funded, income, rate FROM archived WHERE funded > 0 AND income > 0 AND rate > 0"
    points = standardise_points(run_select(data_dir, query))
    rng, best_sse = np.random.default_rng(0), math.inf
    for _ in range(10):
        centroids = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in range(5)]
            )
        best_sse = min(best_sse, squared_error(points, labels))
    assert (
        assert_segments_consistent(models.borrower_segments(spark, data_dir), points)
        < 1.01 * best_sse
    )


def test_segments_are_near_optimal_on_small_dataset(spark):
    rng = random.Random(0)
    raw_points = [
        (rng.choice([1_000, 30_000]) + rng.randrange(90), 50_000 + rng.randrange(9), 12)
        for _ in range(7)
    ]
    raw_points[0] = (1_000, 10**12, 12)
    points = standardise_points(raw_points)
    assignments = itertools.product(
        *(range(min(index + 1, 5)) for index in range(len(raw_points)))
    )
    best_sse = min(squared_error(points, labels) for labels in assignments)
    assert (
        assert_segments_consistent(
            segment_borrowers(make_loans_from_points(spark, raw_points)), points
        )
        < 1.05 * best_sse
    )


def test_extreme_outliers_form_separate_segments(spark):
    rng = random.Random(0)
    inliers = [(9_000, 50_000, 12)] * 600 + [(30_000, 90_000, 20)] * 300
    outliers = (
        [(9_000, 10**15, 12)] * 2 + [(9_000, 50_000, 9_000)] + [(0.01, 50_000, 12)] * 3
    )
    noisy_inliers = [
        tuple(round(value * rng.uniform(1, 1.1), 2) for value in loan)
        for loan in inliers
    ]
    points = standardise_points(noisy_inliers + outliers)
    ground_truth_sse = squared_error(
        points, [hash(loan) for loan in inliers + outliers]
    )
    actual_sse = assert_segments_consistent(
        segment_borrowers(make_loans_from_points(spark, noisy_inliers + outliers)),
        points,
    )
    assert actual_sse <= 1.1 * ground_truth_sse


@pytest.mark.parametrize("distinct", [1, 3])
def test_segment_count_is_capped_by_distinct_loan_count(spark, distinct):
    raw_points = [(9_500.01 + n % distinct, 55_000.1, 12.62) for n in range(30)]
    segments_df = segment_borrowers(make_loans_from_points(spark, raw_points))
    assert segments_df.count() == distinct
    assert assert_segments_consistent(
        segments_df, standardise_points(raw_points)
    ) == pytest.approx(0, abs=1e-9)
