"""Tests for audit and portfolio queries on small synthetic inputs with hand-computed results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from loanstream.plans.catalog import get_named_queries
from loanstream.sources.tables import TABLE_SCHEMAS, table_path
from tests.builders import (
    make_archive_row,
    at,
    make_header_fields,
    make_header_line,
    make_loan_line,
    make_message,
    collect_sorted_tuples,
    write_parquet,
)

FOOTER = "Total amount funded in policy code"


def make_file_rows(*lines, file_id=1):
    return [
        {"file_id": file_id, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def make_topic_messages(*lines):
    return [make_message(offset, line) for offset, line in enumerate(lines)]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        for name, rows in tables.items():
            write_parquet(table_path(tmp_path, name), rows, TABLE_SCHEMAS[name])
        return collect_sorted_tuples(
            get_named_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def test_split_fields_ignores_trailing_empty_fields(answer):
    line_with_51_fields = '"1"' + ',"1"' * 50
    lines = [
        "",
        ',"',
        'A,"',
        'A,",",","',
        'A,","B',
        line_with_51_fields + ',"',
        line_with_51_fields + ',"1",","',
    ]
    columns = ("line_no", "piece_count", "complete")
    actual = answer("split_fields", *columns, loan_file_lines=make_file_rows(*lines))
    assert [field_count for _, field_count, _ in actual] == [1, 0, 1, 1, 3, 51, 52]
    assert all(
        is_complete == (field_count >= 52) for _, field_count, is_complete in actual
    )


def test_archive_rows_by_run(answer):
    runs = [
        {"run_id": 2, "started_at": at(0), "stopped_at": at(10)},
        {"run_id": 1, "started_at": at(5), "stopped_at": at(20)},
    ]
    rows = [
        make_archive_row(0, 0),
        make_archive_row(0, 7, address_state="CA"),
        make_archive_row(0, 10),
        make_archive_row(1, 20),
    ]
    assert answer("archive_rows_by_run", loan_archive=rows, consumer_runs=runs) == [
        (1, 0, 1, 9500, at(10), 2),
        (2, 0, 2, 9500, at(0), 2),
        (None, 1, 1, 9500, at(20), 1),
    ]


def test_footer_totals(answer):
    loans = [
        make_loan_line(),
        make_loan_line(funded_amt="n/a"),
        make_loan_line(policy_code="3"),
    ]
    footers = [f"{FOOTER} 1: 5", f"{FOOTER} 1: 10000", f"{FOOTER} 2: pending"]
    assert answer(
        "footer_control_totals", loan_file_lines=make_file_rows(*loans, *footers)
    ) == [
        (1, "1", 10000, 2, 9500, 500),
        (1, "2", None, 0, 0, None),
        (1, "3", None, 1, 9500, None),
    ]


def test_field_profile(answer):
    rows = [
        make_archive_row(grade=grade, term=None)
        for grade in ("b", "b", "A", "A", "", None, "1e3")
    ]
    profile = {
        row[0]: row[1:] for row in answer("archive_field_profile", loan_archive=rows)
    }
    assert profile["grade"] == (7, 1, 1, 4, 1, 3, "A", 2)
    assert profile["term"] == (7, 7, 0, 0, 0, None, None, 0)


def test_replayed_batches(answer):
    grades_by_write_time = {0: "AAB", 10: "ABB", 20: "ABA"}
    rows = [
        make_archive_row(n // 10, n, grade=grade)
        for n, grades in grades_by_write_time.items()
        for grade in grades
    ]
    assert answer("replayed_batches", loan_archive=rows) == [
        (at(20), 2, at(0), 0, 3, 28500)
    ]


def test_header_layouts(answer):
    shifted_header = ",".join(
        [*make_header_fields()[:20], '"new"', *make_header_fields()[20:]]
    )
    lines = [
        *make_file_rows("title", make_header_line(), shifted_header),
        *make_file_rows(shifted_header, file_id=2),
        *make_file_rows(make_loan_line(), file_id=3),
    ]
    assert answer("header_layout_check", loan_file_lines=lines) == [
        (1, 2, 2, 54, "", "ok"),
        (2, 1, 1, 55, "address_state,policy_code", "drifted"),
        (3, 0, None, None, None, "no_header"),
    ]


def test_publish_audit(answer):
    tables = {
        "loan_file_lines": make_file_rows("a", "a", "b", "c"),
        "loan_messages": make_topic_messages("a", "b", "c", "c", "C", None),
    }
    assert answer("publish_audit", **tables) == [
        ("C", 0, 1, "unknown", None),
        ("a", 2, 1, "lost", 1),
        ("c", 1, 2, "repeated", 1),
    ]


def test_reconcile_topic_with_files(answer):
    tables = {
        "loan_file_lines": make_file_rows(
            make_loan_line(), make_loan_line(address_state="ca", funded_amt="7")
        ),
        "loan_messages": make_topic_messages(make_loan_line(address_state="il")),
    }
    assert answer("reconcile_topic_with_files", **tables) == [
        ("CA", 1, 0, 7, 0, -7, False),
        ("IL", 1, 1, 9500, 9500, 0, True),
    ]


def test_comma_repairs(answer):
    lines = make_file_rows('"A","B"', 'x, y,"Z', "ab,,c")
    assert answer("comma_repair_audit", loan_file_lines=lines) == [
        (1, 2, 'x|"Z', 1, 1, 2, 1),
        (1, 3, "a,c", 0, 1, 1, 1),
    ]


def test_parser_mismatches(answer):
    lines = make_file_rows(make_loan_line(), make_loan_line(home_ownership="RENT, OWN"))
    actual = answer("parser_disagreements", loan_file_lines=lines)
    assert actual == [(1, 2, "home_ownership", "IL", "IL")]


def test_state_totals_and_rollup(answer):
    amounts = [("IL", "100"), ("il", "x"), ("CA", "100"), (None, "50")]
    rows = [
        make_archive_row(address_state=state, funded_amt=amount)
        for state, amount in amounts
    ]
    assert answer("state_funding_totals", loan_archive=rows) == [
        ("", 1, 50, 0, 0.2, 3),
        ("CA", 1, 100, 0, 0.4, 1),
        ("IL", 2, 100, 1, 0.4, 1),
    ]
    rollup = answer("portfolio_rollup")
    assert len(rollup) == 4 * 4
    assert {("IL", "C", None, 2, 20000, 100), (None, None, None, 4, 40000, 250)} <= set(
        rollup
    )


def test_pricing_and_outliers(answer):
    rates = ["3.99", "4", "10", "10", "12", "12", "14", "14", "14", "20.01"]
    rows = [
        make_archive_row(int_rate=rate, funded_amt="300" if rate == "4" else "100")
        for rate in rates
    ]
    (pricing,) = answer("grade_term_pricing", loan_archive=rows)
    assert list(map(float, pricing[2:])) == pytest.approx(
        [10, 1200, 122 / 12, 3.99, 12, 20.01]
    )
    outliers = answer("rate_outliers", "side", "rate", "q1", "q3")
    assert [(side, str(rate), q1, q3) for side, rate, q1, q3 in outliers] == [
        ("high", "20.01", 10, 14),
        ("low", "3.99", 10, 14),
    ]


def test_scheduled_cash_flow(answer):
    rows = [
        make_archive_row(grade="A", funded_amt="3600", int_rate="0"),
        make_archive_row(grade="b", funded_amt="1000", int_rate="12"),
    ]
    cash_flows = {
        row[:2]: row[2:] for row in answer("scheduled_cash_flow", loan_archive=rows)
    }
    assert len(cash_flows) == 72
    assert cash_flows["A", 36] == pytest.approx((1, 100, 0, 100))
    # Amortization tables give a monthly payment of 33.2143 for 1,000 over 36 months at 12%.
    assert cash_flows["B", 1] == pytest.approx((1, 1000, 10, 23.2143), abs=1e-4)
    assert cash_flows["B", 2] == pytest.approx((1, 976.7857, 9.7679, 23.4465), abs=1e-4)


def test_funding_shortfall(answer):
    rows = [
        make_archive_row(loan_amt="100", funded_amt=str(amount))
        for amount in (40, 100, 130, 0, -1)
    ]
    assert answer("funding_shortfall", loan_archive=rows) == [
        ("1", "C", 4, 2, 1, 160, 0.675)
    ]


def test_top_loans_and_deciles(answer):
    incomes = [100, 100, 100, 200, 300, 300, 300, 300, 300, 300, 400]
    rows = [
        make_archive_row(
            n,
            funded_amt=str(10 * min(n + 1, 10)),
            annual_income=str(income),
            int_rate=str(n),
        )
        for n, income in enumerate(incomes)
    ]
    top_loans = answer("top_loans_per_state", "place", "batch_no", loan_archive=rows)
    assert top_loans == [(rank, 11 - rank) for rank in range(1, 11)]
    assert answer("income_deciles") == [
        (1, 3, 100, 100, 60, 0.2),
        (3, 1, 200, 200, 40, 0.2),
        (4, 6, 300, 300, 450, 0.25),
        (10, 1, 400, 400, 100, 0.25),
    ]


def test_monthly_funding(answer):
    amount_by_month = {
        "Dec-2022": "1",
        "Jan-2023": "20",
        "Mar-2023": "300",
        "mar-2023": "4000",
    }
    lines = make_file_rows(
        *(
            make_loan_line(issue_month=month, funded_amt=amount)
            for month, amount in amount_by_month.items()
        )
    )
    assert answer("monthly_state_funding", loan_file_lines=lines) == [
        ("IL", date(2022, 12, 1), 1, 1, 0, 1),
        ("IL", date(2023, 1, 1), 1, 20, 1, 21),
        ("IL", date(2023, 3, 1), 1, 300, 0, 321),
    ]


def test_grade_drift(answer):
    archive_rows = [make_archive_row(grade="a")]
    messages = make_topic_messages(make_loan_line(grade="B"))
    grade_a, _, grade_c, *_ = answer(
        "grade_mix_drift", loan_archive=archive_rows, loan_messages=messages
    )
    assert grade_a[1:] == pytest.approx(
        (1, 0, 1 / 4, 1 / 8, math.log(2) / 8, math.log(2) / 4)
    )
    assert grade_c[1:6] == (0, 0, 1 / 8, 1 / 8, 0)


def test_charge_off_curves(answer):
    loan_versions = [
        ("1", "Feb-2023", "Current"),
        ("1", "Feb-2023", "Charged Off"),
        ("2", "Feb-2023", "Fully Paid"),
        ("3", "Apr-2023", "Charged Off"),
        ("4", "Jan-2024", "Current"),
        ("5", "Dec-2022", "Charged Off"),
    ]
    lines = [
        make_loan_line(
            loan_id=loan_id,
            issue_month="Jan-2023",
            last_paid_month=month,
            loan_status=status,
        )
        for loan_id, month, status in loan_versions
    ]
    assert answer("charge_off_curves", loan_file_lines=make_file_rows(*lines)) == [
        (2023, "C", 1, 4, 1, 0.25),
        (2023, "C", 3, 2, 1, 0.625),
        (2023, "C", 12, 1, 0, 0.625),
    ]


def make_repayment_rows():
    field_names = "loan_id address_state grade loan_status funded_amt principal_owed principal_paid"
    field_names = [
        *field_names.split(),
        "interest_paid",
        "late_fees",
        "recoveries",
        "recovery_fees",
    ]
    loans = [
        "1|IL|A|Current|1000|500|500|10|0|0|0",
        "1|IL|A|Fully Paid|1000|0|1000|100|5|0|0",
        "2|ca|a|Charged Off|1000|0|300|50|0|200|20",
        "3|IL|A|Late|800|600|200|x|0|0|0",
        "4|il|A|fully paid|500|200.005|300|0|0|0|0",
        "5|IL|B|Current|500|400|100|0|0|0|0",
        "6|NY|B|Fully Paid|0|0|0|1|0|0|0",
        "7|Illinois|A|Fully Paid|9000|0|0|0|0|0|0",
        "8|IL|A|Fully Paid|9000|0|9000|0|0|0|0",
        "8|IL|A|Fully Paid|$9000|0|9000|0|0|0|0",
        "|IL|A|Current|9000|9000|0|0|0|0|0",
    ]
    return make_file_rows(
        *(make_loan_line(**dict(zip(field_names, loan.split("|")))) for loan in loans)
    )


def test_closed_loan_returns(answer):
    assert answer("closed_loan_returns", loan_file_lines=make_repayment_rows()) == [
        ("A", 2, 2000, 1300, 150, 5, 200, 20, -365, -0.1825),
        ("B", 1, 0, 0, 1, 0, 0, 0, 1, None),
    ]


def test_open_loan_exposure(answer):
    assert answer("open_loan_exposure", loan_file_lines=make_repayment_rows()) == [
        ("IL", "A", 2, Decimal("800.01"), 200.0025),
        ("IL", "B", 1, 400, None),
    ]
