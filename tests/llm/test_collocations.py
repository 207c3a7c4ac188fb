"""Tests comparing collocation mining with a brute-force reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from loanstream.llm import collocations, phrase_counts, queries
from loanstream.llm.collocations import (
    SearchConfig,
    association_score,
    mine_collocations,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_corpus_df,
    add_conflicting_columns,
)


def reference_collocations(rows, config):
    """Compute the top collocations per language by brute force from ``(text, lang)`` rows."""
    counts_by_lang = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for ngram_size in range(1, config.max_words + 1):
                ngrams = zip(*(words[k:] for k in range(ngram_size)))
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    results = []
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            p for p, count in counts.items() if len(p) > 1 and count >= config.min_count
        }
        subsumed = {
            p[start:stop]
            for p in candidates
            for start in range(len(p))
            for stop in range(start + 2, len(p) + 1)
            if stop - start < len(p) and counts[p] >= counts[p[start:stop]]
        }
        scored = []
        for p in candidates - subsumed:
            split_scores = (
                (1000 * counts[p] * total_words // (counts[p[:k]] * counts[p[k:]]), k)
                for k in range(1, len(p))
            )
            score, k = min(split_scores)
            scored.append(
                (-score, -counts[p], b" ".join(p), counts[p[:k]], counts[p[k:]])
            )
        for rank, (score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left_count,
                    right_count,
                    total_words,
                    -score,
                )
            )
    return sorted(results)


def generate_phrase_corpus(seed, num_terms=300):
    """Generate synthetic text with skewed word frequencies, fixed phrases and punctuation."""
    rng = random.Random(seed)
    edge_case_words = ["É", "é", "Sixteen-letters!", "x" * 20, "x" * 21, "😀\x85"]
    words = [*(f"w{n}" for n in range(40)), *edge_case_words]
    phrases = [
        "New York",
        "new york city",
        "w0 of a kind",
        "do re mi fa so la",
        "ha ha ha",
    ]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\r\n"]
    terms = rng.choices(
        words + phrases, [1 / (n % 45 + 1) ** 0.8 for n in range(51)], k=num_terms
    )
    return "".join(term + rng.choice(separators) for term in terms)


def collect_collocations(spark, rows, config):
    docs_df = make_corpus_df(
        spark, [(n, text, lang, "web") for n, (text, lang) in enumerate(rows)]
    )
    return collect_sorted_tuples(mine_collocations(docs_df.repartition(3), config))


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(top=10_000, min_count=4),
        SearchConfig(top=6, min_count=3, widening=3),
        SearchConfig(top=30, min_count=5, max_words=3, filter_cells=1),
    ],
    ids=["every phrase", "narrow waves", "full filters"],
)
def test_collocations_match_reference(spark, monkeypatch, search):
    monkeypatch.setattr(phrase_counts, "KEYS_PER_TASK", 3000)
    rows = [
        (generate_phrase_corpus(seed), ["en", "en", "de", None, "und"][seed % 5])
        for seed in range(40)
    ]
    expected = reference_collocations(rows, search)
    assert len(expected) >= 18
    assert collect_collocations(spark, rows, search) == expected


def test_prunes_common_words_but_expands_ties_at_cutoff(spark, monkeypatch):
    # All ten pairs score total_words / 8. The most frequent starts with the word expanded last.
    pairs = [f"rare{n} mate{n}. " * 4 + f"mate{n}. " * 4 for n in range(9)] + [
        "last pair. " * 8
    ]
    common = [f"common{n} common{n + 1}. " * (9 + n) for n in range(150)]
    rows = [(text, "en") for text in pairs + common]
    config = SearchConfig(1, 4, widening=2)
    expanded_phrases = set()
    original_count_around = collocations._count_around

    def spy_count_around(texts, frontier_df, *args):
        expanded_phrases.update(
            phrase for (phrase,) in collect_sorted_tuples(frontier_df, "phrase")
        )
        return original_count_around(texts, frontier_df, *args)

    monkeypatch.setattr(collocations, "_count_around", spy_count_around)
    actual = collect_collocations(spark, rows, config)
    assert actual == reference_collocations(rows, config)
    assert actual[0][2] == "last pair"
    assert not any(phrase.startswith("common") for phrase in expanded_phrases)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [
        (10**12 + 1, 10**15 - 1, 3 * 10**12 + 7, 10**12 + 2),
        (10**14, 10**15, 10**15, 10**14 + 1),
    ]
    counts_df = make_corpus_df(spark, rows, "a long, n long, l long, r long")
    actual = collect_sorted_tuples(counts_df, "a", association_score(*map(col, "anlr")))
    assert actual == [(a, 1000 * a * n // (left * right)) for a, n, left, right in rows]


def test_stored_corpus_collocations_match_reference(spark, data_dir):
    rows = collect_sorted_tuples(
        queries.read_corpus_table(spark, data_dir), "text", "lang"
    )
    assert collect_sorted_tuples(
        queries.top_collocations(spark, data_dir)
    ) == reference_collocations(rows, SearchConfig())


def test_counts_include_all_edge_case_rows(spark):
    docs_df = add_conflicting_columns(make_corpus_df(spark, make_edge_case_rows()))
    config = SearchConfig(top=50, min_count=2, max_words=2)
    actual = collect_sorted_tuples(
        mine_collocations(docs_df.withColumn("phrase", docs_df.source), config)
    )
    assert actual == reference_collocations(
        [row[1:3] for row in make_edge_case_rows()], config
    )


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"], ["alone"]])
def test_returns_empty_result_without_phrases(spark, texts):
    result_df = mine_collocations(documents(spark, texts), SearchConfig(min_count=1))
    assert result_df.isEmpty() and result_df.columns[:3] == ["lang", "rank", "phrase"]
