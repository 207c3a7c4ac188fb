"""Tests for parsing lines, numbers and payloads. The malformed inputs are synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from loanstream.functions.csv_fields import csv_fields
from loanstream.functions.numbers import format_dollars, to_number
from loanstream.functions.text import is_state
from loanstream.operators.decoding import decode_payloads
from loanstream.operators.parsing import (
    CSV,
    SPLIT,
    LineFormat,
    classify_lines,
    parse_loans,
)
from loanstream.schema import LOAN_COLUMNS
from tests.builders import (
    BASE_LOAN,
    FOOTER,
    collect_dicts,
    make_df,
    make_loan_fields,
    make_loan_line,
    collect_sorted_tuples,
)
from tests.by_hand import csv_by_hand, split_by_hand

FIELDS = make_loan_fields()
SHIFTED_LEFT = {
    "address_state": "F22",
    "annual_income": "RENT",
    "home_ownership": "F11",
    "policy_code": "F50",
}
SHIFTED_RIGHT = {
    "address_state": "F24",
    "annual_income": "F14",
    "home_ownership": "55000",
    "policy_code": "F52",
}

# (line, split parser result, CSV parser result); a result is a reject reason or field overrides.
LINE_CASES = {
    "plain": (make_loan_line(), {}, {}),
    "52 fields": (",".join(FIELDS[:52]), {}, {}),
    "51 fields": (",".join(FIELDS[:51]), "short", "short"),
    "empty tail": (",".join(FIELDS[:51]) + ',","', "short", {"policy_code": ","}),
    "null": (None, "null_payload", "null_payload"),
    "empty": ("", "empty", "empty"),
    "space": (" ", "short", "short"),
    "header": ('"id","member_id","loan_amt"', "header", "header"),
    "footer": (FOOTER, "footer", "footer"),
    "both markers": (f"{FOOTER} member_id", "header", "header"),
    "marker in a title": (
        make_loan_line(job_title="member_id clerk"),
        "header",
        "header",
    ),
    "comma and space": (make_loan_line(job_title="Director, Sales"), {}, {}),
    "letter and comma": (make_loan_line(job_title="manager,"), {}, {}),
    "capital and comma": (make_loan_line(job_title="CEO,"), SHIFTED_LEFT, {}),
    "inner quotes": (make_loan_line(job_title='A,"B"'), SHIFTED_LEFT, {}),
    "unquoted field": (",".join([*FIELDS[:10], "7", *FIELDS[11:]]), SHIFTED_RIGHT, {}),
    "spaced separators": (", ".join(FIELDS), "short", {}),
    "lost letter": (
        make_loan_line(home_ownership="rent,own"),
        {"home_ownership": "renown"},
        {"home_ownership": "rent,own"},
    ),
    "masked comma": (
        make_loan_line(home_ownership="RENT, OWN"),
        {"home_ownership": "RENT|OWN"},
        {"home_ownership": "RENT, OWN"},
    ),
    "padded state": (
        make_loan_line(address_state="\til "),
        *[{"address_state": "il"}] * 2,
    ),
    "no-break space": (
        make_loan_line(address_state="IL\xa0"),
        *[{"address_state": "IL\xa0"}] * 2,
    ),
    "blank amount": (make_loan_line(funded_amt=""), *[{"funded_amt": ""}] * 2),
    "unclosed quote": (make_loan_line()[:-1], {}, "short"),
    "huge field": (make_loan_line(job_title='say "A", ' * 30_000), {}, {}),
}

NUMBER_CASES = {
    "9500": "9500.00",
    "+3000": "3000.00",
    "-500": "-500.00",
    "\t12.5 ": "12.50",
    "7.": "7.00",
    ".5": "0.50",
    "1.25E4": "12500.00",
    "12000.005": "12000.01",
    "-0.005": "-0.01",
    "0.00499999999999999999999999999999999999999999": "0.00",
    "9999999999999999.994": "9999999999999999.99",
    "0e400": "0.00",
    "1e-999999999": "0.00",
    "9999999999999999.995": None,
    "1e16": None,
    "1e2147483647": None,
    **dict.fromkeys(
        ["", ".", "1e", "9,500", "$7200", "10d", "NaN", "Infinity", "١٢", "1 2"]
    ),
}


def make_texts_df(spark, texts):
    rows = [{"id": row_id, "text": text} for row_id, text in enumerate(texts)]
    return make_df(spark, rows, "id int, text string")


def collect_sorted_by_id(df):
    return sorted(collect_dicts(df), key=lambda row: row["id"])


def generate_random_texts(tokens, count, max_tokens, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def readings(spark):
    lines_df = make_texts_df(spark, [case[0] for case in LINE_CASES.values()])
    return [
        collect_sorted_by_id(classify_lines(lines_df, "text", line_format=line_format))
        for line_format in (SPLIT, CSV)
    ]


@pytest.mark.parametrize("case", LINE_CASES)
def test_classify_lines_returns_fields_or_reject_reason(readings, case):
    for rows, expected in zip(readings, LINE_CASES[case][1:]):
        row = rows[list(LINE_CASES).index(case)]
        loan = {name: row[name] for name in LOAN_COLUMNS}
        if isinstance(expected, str):
            assert (row["reason"], loan) == (expected, dict.fromkeys(LOAN_COLUMNS))
        else:
            assert (row["reason"], loan) == (None, BASE_LOAN | expected)


def test_split_parser_matches_reference_on_random_text(spark):
    texts = generate_random_texts(
        ['","'] * 4 + [',"', '"', ",", " ", "a", "Z", "%", "\t", "é"], 20_000, 9
    )
    line_format = LineFormat(
        min_fields=3, positions={"first": 0, "second": 1, "third": 2}
    )
    parsed_df = parse_loans(
        make_texts_df(spark, texts), "text", tuple(line_format.positions), line_format
    )
    reference_rows = enumerate(map(split_by_hand, texts))
    expected = [
        (row_id, *tokens[:3]) for row_id, tokens in reference_rows if len(tokens) >= 3
    ]
    assert collect_sorted_tuples(parsed_df, "id", *line_format.positions) == expected


def test_csv_parser_matches_reference_on_random_text(spark):
    texts = generate_random_texts(
        ['"', '"', '","', ",", "a", "\\", " ", "\n", "é"], 20_000, 8
    )
    rows = collect_sorted_by_id(
        make_texts_df(spark, texts).select(
            "id", csv_fields(col("text")).alias("fields")
        )
    )
    assert [row["fields"] for row in rows] == list(map(csv_by_hand, texts))


def test_header_marker_is_configurable(spark):
    lines_df = make_texts_df(
        spark, [make_loan_line(job_title=title) for title in ("member_id", "HEAD")]
    )
    loans_df = parse_loans(
        lines_df, "text", line_format=LineFormat(header_marker="HEAD")
    )
    assert collect_sorted_tuples(loans_df, "id") == [(0,)]


@pytest.mark.parametrize("options", [{"parser": "tsv"}, {"min_fields": 9}])
def test_line_format_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        LineFormat(**options)


def test_to_number_returns_decimal_or_null(spark):
    rows = collect_sorted_by_id(
        make_texts_df(spark, NUMBER_CASES).withColumn("number", to_number("text"))
    )
    assert {row["text"]: row["number"] for row in rows} == {
        text: number and Decimal(number) for text, number in NUMBER_CASES.items()
    }


def test_format_dollars_uses_two_decimals_and_no_exponent(spark):
    amounts_df = make_texts_df(spark, ["1.25E7", "0", "-5"]).select(
        format_dollars(to_number("text"))
    )
    assert collect_sorted_tuples(amounts_df) == [
        ("$-5.00",),
        ("$0.00",),
        ("$12500000.00",),
    ]


@pytest.mark.parametrize(
    ("state", "expected"),
    [("il", ["IL", "iL", "il"]), ("ILLINOIS", ["Illinois"]), ("SS", [])],
)
def test_is_state_is_case_insensitive_for_ascii_only(spark, state, expected):
    states_df = make_texts_df(
        spark, ["IL", "il", "iL", "ıl", "IL ", "Illinois", "ß", None]
    )
    assert [
        text
        for (text,) in collect_sorted_tuples(
            states_df.filter(is_state(state, "text")), "text"
        )
    ] == expected


def test_decode_payloads_matches_python_utf8_decoding(spark):
    rng = random.Random(0)
    edge_bytes = (
        b"A\x00\r\x80\x8f\x90\x9f\xa0\xbb\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff"
    )
    payloads = [
        bytes(rng.choices(edge_bytes, k=rng.randint(0, 6))) for _ in range(5_000)
    ]
    payloads += ["\ufeffé\U0001f600\ufffd".encode(), "line".encode("utf-16")]
    rows = [
        {"id": n, "value_bytes": payload} for n, payload in enumerate([*payloads, None])
    ]
    *decoded_rows, null_row = collect_sorted_by_id(
        decode_payloads(make_df(spark, rows, "id int, value_bytes binary"))
    )
    for row, payload in zip(decoded_rows, payloads, strict=True):
        text = payload.decode(errors="replace")
        actual = row["line"], row["well_formed"], row["byte_count"], row["char_count"]
        assert actual == (text, text.encode() == payload, len(payload), len(text))
    assert set(null_row.values()) == {len(payloads), None}
