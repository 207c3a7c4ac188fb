"""Tests for line-level cleaning against a reference implementation and hand-written cases."""

import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from loanstream.llm import queries
from loanstream.llm.line_rules import BOILERPLATE_PHRASES, assess_lines, clean_documents
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    make_corpus_df,
    add_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FAILED_LINES = {
    "Home | News | Contact us | About": "navigation_lines",
    "Start » Shop » Shoes.": "navigation_lines",
    "Read more": "punctuation_lines",
    "BUY!! NOW!! cheap### pills$$$ today.": "punctuation_lines",
    prose(1, 250).replace(".", ""): "punctuation_lines",
    "This site uses Cookies to improve your visit.": "boilerplate_lines",
    "go go go go go on on on on.": "boilerplate_lines",
}


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def reference_filter_result(text):
    lines, removed_chars = (text or "").split("\n"), 0

    def has_sentence_end(line):
        return any(
            re.search(r"""[.!?…]["')\]”’»]*$""", word) for word in split_words(line)
        )

    def is_wrapped_line(index):
        while not has_sentence_end(lines[index]):
            next_line = "".join(lines[index + 1 : index + 2])
            width_with_next_word = (
                len(lines[index]) + 1 + len("".join(split_words(next_line)[:1]))
            )
            if not split_words(next_line) or width_with_next_word <= max(
                len(next_line), 20
            ):
                return False
            index += 1
        return True

    for index, line in enumerate(lines):
        words, n_words = split_words(line), len(split_words(line))
        failures = [
            sum(set(word) <= set("|>»›•·") for word in words) > 0.2 * n_words,
            sum(bool(re.search("[#*$%&|<>!?=~^]{2}", word)) for word in words)
            > 0.3 * n_words,
            not has_sentence_end(line)
            and (n_words >= 200 or n_words <= 7 and not is_wrapped_line(index)),
            n_words <= 30
            and any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES),
            line in lines[:index],
            sum(word == next_word for word, next_word in pairwise(words))
            > 0.5 * n_words,
        ]
        removed_chars += any(failures) * sum(map(len, words))
    _, word_chars, *_, base_failed = reference_counts(text)
    return not base_failed and 2 * removed_chars <= word_chars, removed_chars / max(
        word_chars, 1
    )


def test_filter_results_match_reference(spark, data_dir):
    texts = collect_sorted_tuples(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text"
    )
    actual = collect_sorted_tuples(
        queries.line_quality(spark, data_dir), "doc_id", "kept", "lost_share"
    )
    assert actual == [
        (doc_id, *reference_filter_result(text)) for doc_id, text in texts
    ]


def test_keeps_short_wrapped_lines_and_removes_navigation_labels(spark):
    texts = [textwrap.fill(prose(0, 200), width) for width in (24, 40, 72)]
    result_df = assess_lines(
        documents(spark, [f"Home\nAbout us\n{text}" for text in texts])
    )
    assert collect_sorted_tuples(result_df, "doc_id", "clean_text") == list(
        enumerate(texts)
    )


def test_base_counts_match_reference(spark, data_dir):
    texts = collect_sorted_tuples(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text"
    )
    actual = collect_sorted_tuples(
        queries.line_quality(spark, data_dir), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [(doc_id, *reference_counts(text)) for doc_id, text in texts]


@pytest.mark.parametrize(
    "texts",
    [
        [text for _, text, *_ in make_edge_case_rows()],
        ["a " * 8, "a " * 9, "1 2 3 4\n5 6 7 8 1 2 3 4 5 6 7 8", "x\n \nx\n \nx \n\n"],
        [None],
        [prose(0)],
        [],
    ],
)
def test_edge_case_counts_match_reference(spark, texts):
    result_df = assess_lines(
        add_conflicting_columns(documents(spark, texts)).coalesce(1)
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert collect_sorted_tuples(result_df, "doc_id", *COUNT_COLUMNS) == expected


def test_each_rule_removes_only_the_matching_line(spark):
    opening, closing = prose(2, 300), prose(3)
    docs_df = documents(
        spark, [f"{opening}\n{line}\n\n{closing}" for line in FAILED_LINES]
    )
    for row, rule in zip(
        assess_lines(docs_df).orderBy("doc_id").collect(), FAILED_LINES.values()
    ):
        assert row[rule] == sum(row[name] for name in set(FAILED_LINES.values())) == 1
        assert (row.kept, row.clean_text) == (True, f"{opening}\n\n{closing}")


def test_drops_document_when_most_text_is_removed(spark):
    menu = " | ".join(split_words(prose(4)))
    docs_df = documents(
        spark, [f"{menu}\n{prose(5, 20)}", f"{menu}\n{prose(5, 200)}", "Too short."]
    )
    cleaned_df = clean_documents(add_conflicting_columns(docs_df))
    assert cleaned_df.columns == add_conflicting_columns(docs_df).columns
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "kept") == [
        (1, prose(5, 200), "1")
    ]


def test_handles_invalid_utf8_and_null_ids(spark):
    malformed_df = spark.sql(
        "SELECT CAST(NULL AS long) doc_id, CAST(X'61FF2062' AS string) text"
    )
    assert collect_sorted_tuples(
        assess_lines(malformed_df), "n_words", "word_chars"
    ) == [(2, 3)]
    assert clean_documents(make_corpus_df(spark, make_edge_case_rows())).count() == 7
