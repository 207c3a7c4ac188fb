"""Generators for small fuzz tables with many malformed records, ties, duplicates and edge cases.

All data is synthetic, and most of the text is intentionally corrupted.
"""

import random

from loanstream.schema import LOAN_COLUMNS
from loanstream.sources.tables import TABLE_SCHEMAS, table_path
from tests.builders import (
    make_archive_row,
    at,
    make_header_fields,
    make_loan_fields,
    make_loan_line,
    make_message,
    write_parquet,
)

NUMERIC_STRINGS = [
    "9500",
    "9500",
    "12000",
    "250.5",
    "0",
    "-500",
    "+3000",
    "1.25E4",
    "12000.005",
    ".5",
    "7.",
    " 40 ",
    "",
    "9,500",
    "$7200",
    "10d",
    "NaN",
    "١٢",
    "1e400",
    "9999999999999999.99",
    "9999999999999999.995",
]
PAYMENT_COLUMNS = [
    "principal_paid",
    "interest_paid",
    "late_fees",
    "recoveries",
    "recovery_fees",
]
RATES = [
    "12.62",
    "12.62",
    "11",
    "13.5",
    "12.9",
    "0",
    "100",
    "100.01",
    "-3",
    "35",
    "12,5",
    "",
]
STATES = [
    "IL",
    "IL",
    "IL",
    "il",
    "iL",
    "CA",
    "ca",
    "NY",
    "",
    "IL\xa0",
    "ıl",
    "Illinois",
    "ß",
]
GRADES = ["A", "A", "a", "B", "C", "G", "H", "", "AB"]
TERMS = [
    "36 months",
    "36 months",
    "60 months",
    "60 Months",
    "36",
    "1000 months",
    "7 monthſ",
    "",
]
MONTHS = [
    "Mar-2023",
    "Apr-2023",
    "Jun-2023",
    "Dec-2022",
    "Jan-2023",
    "mar-2023",
    "Feb-1899",
    "",
]
TITLES = [
    "Cook",
    "COOK",
    "Director, Sales",
    "manager,",
    "CEO,",
    'A,"B"',
    "É",
    "",
    "member_id",
]
SPECIAL_FRAGMENTS = [
    '"',
    ",",
    ", ",
    ',"',
    "a,",
    "%",
    "\t",
    '""',
    '","',
    "\\",
    " ",
    "\U0001f600",
]
MALFORMED_LINES = [
    "",
    " ",
    '"',
    ',"',
    "Loan extract",
    'torn end","x"',
    '"torn","start',
    "a,b, c",
    'mem"ber%_id,x',
    ",member_id",
    "Total amount funded in policy code 1: 250000",
    "Total amount funded in policy code 1:pending",
    "Total amount funded in policy code 2:1e3",
    "Total amount funded in policy code 07: 5",
    '"Total amount funded in policy code 1: 9"',
]


def generate_fuzz_line(rng):
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LINES)
    fields = make_header_fields() if rng.random() < 0.05 else _generate_fuzz_fields(rng)
    mutation_draw = rng.random()
    if mutation_draw < 0.06:
        fields = fields[: rng.choice([20, 51, 52])]
    elif mutation_draw < 0.12:
        fields.insert(rng.choice([2, 20]), '"extra"')
    elif mutation_draw < 0.16:
        fields = [field.strip('"') for field in fields]
    elif mutation_draw < 0.19:
        fields = [*fields[:51], *['"'] * rng.randint(1, 3)]
    line = (", " if rng.random() < 0.03 else ",").join(fields)
    while rng.random() < 0.2:
        position = rng.randint(0, len(line))
        line = line[:position] + rng.choice(SPECIAL_FRAGMENTS) + line[position:]
    return line


def generate_fuzz_messages(seed=1, num_messages=900):
    """Generate messages in offset order per partition, with about a third in partition 0."""
    rng = random.Random(seed)
    offsets = {0: 0, 1: 2**40, 2: 2**18 - 40, 3: 17, 9: 5}
    rows, lines = [], []
    for _ in range(num_messages):
        partition = rng.choice([0, *offsets])
        offsets[partition] += rng.choice([1] * 9 + [2, 300])
        lines.append(
            rng.choice(lines)
            if lines and rng.random() < 0.15
            else generate_fuzz_line(rng)
        )
        arrival_seconds = rng.randrange(0, 1500, 60) + rng.choice(
            [0, 0, 0.000001, 19.999999, 20]
        )
        lag = rng.choice([0, 0, 1, 120, 120.000001, 600, 600.000001, 5000, -30, None])
        rows.append(
            make_message(
                offsets[partition],
                None if rng.random() < 0.02 else lines[-1],
                arrival_seconds,
                partition,
                None if lag is None else arrival_seconds - lag,
                rng.choice(["desk", "desk", "Desk", "", None, *map(str, range(12))]),
            )
        )
    return rows


def generate_fuzz_file_lines(seed=1):
    rng = random.Random(seed)
    rows = []
    for file_id, num_lines in enumerate([400, 150, 100, 40, 3, 1], -1):
        line_no = rng.choice([0, 2**18 - 50])
        lines = [generate_fuzz_line(rng) for _ in range(num_lines)]
        for _ in range(num_lines // 25):
            position = rng.randrange(num_lines)
            continuation_lines = rng.choices(["", "note"], k=rng.randint(0, 3))
            lines[position:position] = ['"9","torn', *continuation_lines, 'end"']
        for text in lines:
            line_no += rng.choice([1] * 20 + [3])
            rows.append({"file_id": file_id, "line_no": line_no, "line": text})
    for line_no in range(1, 120):
        history_fields = {
            "loan_id": str(rng.randrange(200, 280)),
            "grade": rng.choice(GRADES[:4]),
            "issue_month": rng.choice(MONTHS),
            "last_paid_month": rng.choice(MONTHS),
            "loan_status": rng.choice(["Current", "Charged Off", "charged off"]),
        }
        rows.append(
            {"file_id": 9, "line_no": line_no, "line": make_loan_line(**history_fields)}
        )
    for line_no in range(1, 400):
        amount_columns = ("funded_amt", "principal_owed", *PAYMENT_COLUMNS)
        payment_fields = {
            name: rng.choice(NUMERIC_STRINGS[:12] * 9 + NUMERIC_STRINGS)
            for name in amount_columns
        } | {
            "loan_id": rng.choice(["", *map(str, range(300, 600))]),
            "address_state": rng.choice(STATES),
            "grade": rng.choice(GRADES),
            "loan_status": rng.choice(
                ["Current", "", "Charged Off", "Fully Paid", "fully paid"]
            ),
        }
        line = make_loan_line(**payment_fields)
        rows.append({"file_id": 10 + line_no % 2, "line_no": line_no, "line": line})
    rng.shuffle(rows)
    return rows


def generate_fuzz_archive(seed=1):
    rng = random.Random(seed)
    batches = []
    for _ in range(40):
        if batches and rng.random() < 0.3:
            replayed = rng.choice(batches)
            batches.append(
                rng.choice(
                    [
                        replayed,
                        replayed,
                        replayed + replayed[:1],
                        replayed[1:] + replayed[-1:],
                    ]
                )
            )
        else:
            loans = [_generate_fuzz_loan(rng) for _ in range(rng.choice([1, 5, 60]))]
            batches.append(loans + loans[:2])
    rows = [
        make_archive_row(batch_index % 7, batch_index // 2 * 100 - 500, **loan)
        for batch_index, loans in enumerate(batches)
        for loan in loans
    ]
    # Give one state only low incomes so that incoming loans can exceed its income threshold.
    low_income_rows = [
        make_archive_row(1, 0, address_state="ny", annual_income=str(n * 100))
        for n in range(250)
    ]
    return [row for row in rows if row["address_state"] != "NY"] + low_income_rows


def write_fuzz_tables(output_dir, seed=1):
    rng = random.Random(seed)
    messages = generate_fuzz_messages(seed)
    commits = [
        {
            "partition_id": rng.choice([message["partition_id"]] * 5 + [77]),
            "group_name": rng.choice(["loan-ingest", "loan-ingest", "Loan-Ingest", ""]),
            "next_offset": rng.choice([message["msg_offset"]] * 3 + [None, 2**50]),
            "committed_at": at(rng.randrange(3)),
        }
        for message in rng.sample(
            [row for row in messages if row["partition_id"] != 9], 30
        )
    ]
    run_intervals = [
        (0, 120),
        (0, 300),
        (60, 180),
        (300, 360),
        (480, 480),
        (700, 650),
        (900, 1020),
    ]
    runs = [
        {"run_id": 50 - run_index, "started_at": at(start), "stopped_at": at(stop)}
        for run_index, (start, stop) in enumerate(run_intervals)
    ]
    if seed % 2 == 0:
        runs.append({"run_id": 99, "started_at": at(1200), "stopped_at": None})
    tables = {
        "loan_messages": rng.sample(messages, len(messages)),
        "loan_file_lines": generate_fuzz_file_lines(seed),
        "loan_archive": generate_fuzz_archive(seed),
        "loan_payloads": [],
        "offset_commits": commits + commits[:3],
        "consumer_runs": runs,
    }
    for name, rows in tables.items():
        write_parquet(table_path(output_dir, name), rows, TABLE_SCHEMAS[name])
    return str(output_dir)


def _generate_fuzz_loan(rng):
    loan = {
        "address_state": rng.choice(STATES),
        "annual_income": rng.choice(
            [*NUMERIC_STRINGS, *(str(rng.randrange(90_000)) for _ in range(20))]
        ),
        "funded_amt": rng.choice(NUMERIC_STRINGS),
        "grade": rng.choice(GRADES),
        "home_ownership": rng.choice(["RENT", "rent", "rent,own", "RENT, OWN", ""]),
        "int_rate": rng.choice(RATES),
        "loan_amt": rng.choice(NUMERIC_STRINGS),
        "policy_code": rng.choice(["1", "1", "2", "", "x"]),
        "term": rng.choice(TERMS),
    }
    return {name: None if rng.random() < 0.04 else loan[name] for name in LOAN_COLUMNS}


def _generate_fuzz_fields(rng):
    loan = {name: value or "" for name, value in _generate_fuzz_loan(rng).items()}
    if rng.random() < 0.3:
        loan |= {"address_state": "IL", "funded_amt": "9500", "int_rate": "12.62"}
    return make_loan_fields(
        **loan,
        loan_id=rng.choice(["7", "7", "7", "07", "", *map(str, range(100, 106))]),
        member=rng.choice(
            ["1", "1", "1", "", str(rng.randrange(40)), str(rng.randrange(40))]
        ),
        job_title=rng.choice(TITLES),
        issue_month=rng.choice(MONTHS),
        loan_status=rng.choice(["Current", "Fully Paid", "Charged Off"]),
    )
