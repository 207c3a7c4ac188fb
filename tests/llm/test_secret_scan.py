"""Tests for secret detection and redaction. All passwords, tokens and keys here are fake."""

import hashlib
import random
import re
import time

import pytest

from loanstream.llm import queries
from loanstream.llm.secret_scan import (
    find_literal_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    make_corpus_df,
    add_conflicting_columns,
)

HEX = "0123456789abcdef" * 2
SECRET = "Zq7!madeUp#41x"
DIRECT_SECRET_CASES = {
    "python": f'db_password: str = "{SECRET}"',
    "subscript": f"config['client-secret'] = '{SECRET}'",
    "keyword argument": f'connect(user="ann", pwd="{SECRET}")',
    "default value": f'value = os.getenv("DB_PASSWORD", "{SECRET}")',
    "fallback": f'const token = process.env.TOKEN || "{SECRET}";',
    "triple quotes": f'PRIVATE_KEY = """{SECRET}"""',
    "go": f"signingKey := `{SECRET}`",
    "go declaration": f'var apiKey string = "{SECRET}"',
    "rust": f'const AUTH_TOKEN: &str = "{SECRET}";',
    "c array": f'char passphrase[] = "{SECRET}";',
    "c macro": f'#define API_KEY "{SECRET}"',
    "setter": f'source.setPassword("{SECRET}");',
    "ruby": f"{{ :secret => '{SECRET}' }}",
    "json": f'{{"user": "ann", "accessToken": "{SECRET}"}}',
    "yaml": f"database:\n  password: {SECRET}  # rotate\n",
    "properties": f"spring.datasource.password={SECRET}",
    "shell": f"export MASTER_KEY={SECRET}",
    "diff": f"+pwd={SECRET}\n+user=ann\n",
    "flag": f"run --db-pass={SECRET} --verbose",
    "flag and argument": f"run --verbose --password {SECRET} --user ann",
    "assignment as argument": f"run --env DB_PASS={SECRET} image",
    "yaml block": f"tls:\n  private_key: |-\n    {SECRET}\n  port: 443\n",
    "settings in a yaml block": f"app.conf: |\n  user=ann\n  pwd={SECRET}\n",
    "url": f"DATABASE=postgres://ann:{SECRET}@db:5432/loans",
    "dockerfile": f"FROM base\nENV APP_SECRET {SECRET}\n",
    "xml": f"<server><password>{SECRET}</password></server>",
    "connection string": f'target = "Server=db;Pwd={SECRET};Timeout=5"',
    "comment in prose": f"It's odd. # old_password = '{SECRET}' isn't used.",
}
NAME_VALUE_CASES = {
    "yaml": f"env:\n  - name: DB_PWD\n    value: {SECRET}\n  - name: HOST\n    value: db-7.lan:81",
    "json": f'{{"Name": "DB_PWD", "Value": "{SECRET}"}}',
    "xml attributes": f'<add key="DB_PWD" value="{SECRET}"/>',
    "xml elements": f"<property>\n <name>DB_PWD</name>\n <value>{SECRET}</value>\n</property>",
}
NON_SECRET_TEXTS = [
    "Give the --password argument or the --token option.",
    "https://host:8443/inbox/ann@example.org",
    "postgres://ann:${DB_PASSWORD}@db/loans",
    f"- name: DB_PWD\n- value: {SECRET}",
    'password_file = "/run/keys/db_9f2.txt"',
    'password = os.environ["DB_PASSWORD"]',
    "password = read_password()",
    "self.password = password_from_user",
    "token = settings.github.token",
    "password: ${DB_PASSWORD}",
    "PASSWORD=$DB_PASSWORD",
    'api_key = "your-api-key-here"',
    'secret = "<insert it here>"',
    'password = ""',
    'password = "aaaaaaaaaaaaaaaa"',
    f'if password == "{SECRET}": pass',
    f'tokenizer = "{SECRET}"; monkey = "{SECRET}"',
    "The secret: patience, and a key = 7 in the compass.",
]


def literals(text):
    return [
        (s.kind, text[s.start : s.end], s.target)
        for s in sorted(find_literal_secrets(text))
    ]


def reference_base_scan(text):
    name_pattern = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({name_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    detectors = [
        (
            "assign",
            re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII),
            2,
            8,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 16),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 32),
    ]
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, matches, group, min_length) in enumerate(detectors)
        for match in matches
        if len(match[group]) >= min_length
    ]
    sorted_spans = [span for *_, span in sorted(spans)]
    counts = [sum(order == index for _, order, _ in spans) for index in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(sorted_spans).encode()).hexdigest(),
        sorted_spans,
    )


def assert_base_scan_matches_reference(spark, data_dir):
    texts = collect_sorted_tuples(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text"
    )
    actual = collect_sorted_tuples(queries.secret_spans(spark, data_dir))
    base_span_pattern = re.compile("(?:assign|access|hex):[0-9:]+")
    assert [(*row[:5], base_span_pattern.findall(row[5])) for row in actual] == [
        (doc_id, *reference_base_scan(text or "")) for doc_id, text in texts
    ]
    return actual


@pytest.mark.parametrize("syntax", DIRECT_SECRET_CASES)
def test_detects_literal_secret_in_each_syntax(syntax):
    assert [finding[:2] for finding in literals(DIRECT_SECRET_CASES[syntax])] == [
        ("literal", SECRET)
    ]


@pytest.mark.parametrize("syntax", NAME_VALUE_CASES)
def test_detects_secret_in_name_value_pair(syntax):
    assert literals(NAME_VALUE_CASES[syntax]) == [("propagated", SECRET, "DB_PWD")]


def test_block_scalar_is_single_literal_and_constant_propagates_to_url():
    body = "bWFkZSB1cCBmb3Ig\r\n  dGhlIHRlc3Q="
    assert literals(f"secret: >\r\n  {body}\r\nuser: ann") == [
        ("literal", body, "secret")
    ]
    text = f'p = "{SECRET}"\nconnect(f"amqp://ann:{{p}}@broker")\np = "later-{SECRET}"'
    assert literals(text) == [("propagated", SECRET, "url password")]


@pytest.mark.parametrize("text", NON_SECRET_TEXTS)
def test_ignores_descriptions_lookups_and_placeholders(text):
    assert literals(text) == []


def test_constants_propagate_through_variables_concatenation_and_interpolation():
    text = 'a = "Zq7!m"\nb = a + "adeUp"\nunused = "#41x-9981"\nc = f"{b}#41x"\nlogin(password=c)'
    parts = ("Zq7!m", "adeUp", "#41x")
    assert literals(text) == [("propagated", part, "password") for part in parts]
    assert literals(f"BASE={SECRET}\nAPI_TOKEN=${{BASE}}") == [
        ("propagated", SECRET, "API_TOKEN")
    ]
    multiline_text = 'secret = (\n    "Zq7!m"\n    "adeUp"\n)'
    assert literals(multiline_text) == [
        ("literal", part, "secret") for part in ("Zq7!m", "adeUp")
    ]


def test_value_continues_on_indented_line_but_not_on_diff_line():
    assert len(literals('pwd = "Zq7!m"\n    + "adeUp"')) == 2
    assert literals("+pwd=Zq7madeUp41\n+user=ann") == [
        ("literal", "Zq7madeUp41", "pwd")
    ]


def test_propagates_only_latest_preceding_assignment():
    assert literals(
        f'x = "old-{SECRET}"\nx = "{SECRET}"\ntoken = x\nx = "later-{SECRET}"'
    ) == [("propagated", SECRET, "token")]
    assert literals(f'x = "{SECRET}"\nx = fetch()\ntoken = x') == []


@pytest.mark.parametrize(
    "text",
    [
        "token=" * 100_000,
        'token = "' + '\\"' * 200_000,
        "token" + " " * 400_000,
        "token=(" * 50_000 + " " * 200_000,
        "<token>" * 50_000,
        'a = "Zq7!"\n' + "a = a + a\n" * 30_000 + "token = a",
        "token " + "a=" * 30_000 + "(",
        "".join(f"{' ' * depth}token: |\n" for depth in range(1500)),
    ],
    ids=[
        "chain",
        "escapes",
        "spaces",
        "brackets",
        "tags",
        "doublings",
        "call",
        "blocks",
    ],
)
def test_scans_adversarial_input_in_linear_time(text):
    start_time = time.process_time()
    list(find_literal_secrets(text))
    assert time.process_time() - start_time < 3


def test_stored_documents_match_reference_scan(spark, data_dir):
    scanned_rows = assert_base_scan_matches_reference(spark, data_dir)
    assert any(row[1] for row in scanned_rows)
    assert all(("literal" in row[5]) == (row[1] > 0) for row in scanned_rows)


def test_random_near_misses_match_reference_scan(spark, tmp_path):
    names = ["toKen", "to\N{KELVIN SIGN}en", "ſecret", "secret", "API_key", "passwd="]
    rng = random.Random(0)
    parts = [*names, *"\"'=: \n😀é", "AKIA", "AB12CD", HEX[:15], HEX[:16]]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(500)]
    documents(spark, [*texts, None, ""]).write.parquet(f"{tmp_path}/documents.parquet")
    scanned_rows = assert_base_scan_matches_reference(spark, tmp_path)
    assert all(any(row[column] for row in scanned_rows) for column in (1, 2, 3))


def test_handles_edge_case_rows_and_detects_secret_at_end_of_long_text(spark):
    long_text = f"😀 {prose(9, 70_000)} pwd = '{SECRET}'"
    docs_df = add_conflicting_columns(
        make_corpus_df(spark, [*make_edge_case_rows(), (10, long_text, None, None)])
    )
    scanned_rows = scan_secrets(docs_df.withColumn("secrets", docs_df.lang)).collect()
    spans = [(row.doc_id, s.start, s.end) for row in scanned_rows for s in row.secrets]
    assert len(scanned_rows) == 12
    assert spans == [(10, len(long_text) - len(SECRET) - 1, len(long_text) - 1)]
    assert scan_secrets(make_corpus_df(spark, [])).isEmpty()


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [
        f'é token = "{HEX}" and pwd={SECRET} stay',
        f"{HEX} first",
        "clean",
        "",
        None,
    ]
    docs_df = add_conflicting_columns(documents(spark, texts))
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    assert [
        text for _, text in collect_sorted_tuples(redacted_df, "doc_id", "text")
    ] == [
        'é #" and pwd=# stay',
        "# first",
        *texts[2:],
    ]


def test_redaction_handles_many_digests_and_standalone_url(spark):
    texts = [f"é {HEX}\n" * 100_000, f"see ftp://ann:{SECRET}@host"]
    redacted_rows = collect_sorted_tuples(
        redact_secrets(documents(spark, texts), "#"), "doc_id", "text"
    )
    assert redacted_rows == [(0, "é #\n" * 100_000), (1, "see ftp://ann:#@host")]
