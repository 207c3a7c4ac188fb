"""Line-level quality filtering: remove non-prose lines, then drop documents that lose too much text.

Each line with at least one word is counted under the first rule it fails:

- *navigation*: it is a menu or breadcrumb, with a separator such as a pipe or arrow every few words.
- *punctuation*: many of its words contain consecutive symbols, or it has no terminal punctuation
  and is either very short (a label) or very long (a keyword list). Lines of a hard-wrapped sentence
  are not treated as labels.
- *boilerplate*: it is a short boilerplate notice, duplicates an earlier line, or consists mostly of
  consecutively repeated words.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanstream.llm.words import (
    TokenizedTexts,
    prefix_sums,
    mix_bits,
    segment_sums,
    split_words,
    hash_windows,
)
from loanstream.llm.workers import transform_isolated_columns, map_text_column

# Phrases from notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, navigation_lines long, punctuation_lines long, "
    "boilerplate_lines long, lost_share double, clean_text string"
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SYMBOL_RUN_PATTERN = r"[#*$%&|<>!?=~^]{2}"
_SEPARATOR_PATTERN = r"^[|>»›•·]+$"
_SENTENCE_END_PATTERN = r"""[.!?…]["')\]”’»]*$|[。！？؟।]"""


@dataclass(frozen=True)
class LineRules:
    """Filter thresholds. Shares are fractions of a line's words unless stated otherwise."""

    max_separator_share: float = 0.2
    max_symbol_share: float = 0.3
    label_words: int = 7
    min_wrap_columns: int = 20
    keyword_list_words: int = 200
    notice_words: int = 30
    stock_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_stutter_share: float = 0.5
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def assess_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the `RESULT_SCHEMA` columns in a single pass, without a shuffle.

    ``base_failed`` flags an original text with too few words, or too many words in repeated
    n-grams. ``lost_share`` is the fraction of word characters in failed lines, and ``clean_text``
    is the text without those lines. A document is ``kept`` unless it fails the base checks or
    exceeds ``max_lost_share``.

    Null and empty texts have zero counts and fail the base checks. Texts are never truncated. Rows
    are evaluated independently, so duplicates, null ids and empty input need no special handling.
    """
    return map_text_column(docs, partial(_assess_batch, rules), RESULT_SCHEMA)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the documents that pass `assess_lines`, with failed lines removed from ``text``.

    Null and empty texts are dropped, duplicate rows are kept or dropped together, and other
    columns are unchanged.
    """

    def clean(texts: DataFrame) -> DataFrame:
        return (
            assess_lines(texts, rules)
            .filter("kept")
            .withColumn("text", col("clean_text"))
        )

    return transform_isolated_columns(docs, ["text"], clean)


def _assess_batch(rules: LineRules, texts: pa.Array) -> dict[str, pa.Array]:
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.values
    line_bounds = split_texts.offsets.to_numpy()
    line_words = split_words(lines)
    text_words = TokenizedTexts(
        line_words.vocabulary, line_words.codes, line_words.bounds[line_bounds]
    )
    sum_per_text = partial(segment_sums, bounds=line_bounds)

    is_duplicate = _flag_duplicate_lines(lines, line_bounds) & (line_words.counts > 0)
    fails_navigation, fails_punctuation, fails_boilerplate = _flag_failed_lines(
        rules, lines, line_bounds, line_words, is_duplicate
    )
    failed = fails_navigation | fails_punctuation | fails_boilerplate
    line_chars = line_words.total(pc.utf8_length(line_words.vocabulary))
    lost_share = sum_per_text(line_chars * failed) / np.maximum(
        sum_per_text(line_chars), 1
    )
    clean_lines = pa.ListArray.from_arrays(
        prefix_sums(~failed)[line_bounds], lines.filter(~failed)
    )

    n_words = text_words.counts
    n_repeat_words = _count_repeated_ngram_words(text_words, rules.repeat_window)
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    return {
        "n_words": n_words,
        "word_chars": sum_per_text(line_chars),
        "n_symbols": text_words.total(
            pc.count_substring_regex(text_words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "navigation_lines": sum_per_text(fails_navigation),
        "punctuation_lines": sum_per_text(fails_punctuation),
        "boilerplate_lines": sum_per_text(fails_boilerplate),
        "lost_share": lost_share,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def _flag_failed_lines(
    rules: LineRules,
    lines: pa.Array,
    bounds: np.ndarray,
    words: TokenizedTexts,
    is_duplicate: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def count_matching_words(pattern: str) -> np.ndarray:
        return words.total(pc.match_substring_regex(words.vocabulary, pattern))

    n_words = words.counts
    fails_navigation = (
        count_matching_words(_SEPARATOR_PATTERN) > rules.max_separator_share * n_words
    )

    has_sentence_end = count_matching_words(_SENTENCE_END_PATTERN) > 0
    is_label = (n_words <= rules.label_words) & ~_flag_wrapped_lines(
        rules, lines, bounds, words, has_sentence_end
    )
    is_unpunctuated = (
        ~has_sentence_end
        & (is_label | (n_words >= rules.keyword_list_words))
        & (n_words > 0)
    )
    is_symbol_heavy = (
        count_matching_words(_SYMBOL_RUN_PATTERN) > rules.max_symbol_share * n_words
    )
    fails_punctuation = (is_unpunctuated | is_symbol_heavy) & ~fails_navigation

    is_notice = np.zeros(len(lines), bool)
    if rules.stock_phrases:
        is_short = n_words <= rules.notice_words
        phrase_pattern = "|".join(map(re.escape, rules.stock_phrases))
        has_phrase = pc.match_substring_regex(
            lines.filter(is_short), phrase_pattern, ignore_case=True
        )
        is_notice[is_short] = has_phrase.to_numpy(zero_copy_only=False)
    repeats_previous_word = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    is_repetitive = (
        segment_sums(repeats_previous_word, words.bounds)
        > rules.max_stutter_share * n_words
    )
    fails_boilerplate = (
        (is_notice | is_duplicate | is_repetitive)
        & ~fails_navigation
        & ~fails_punctuation
    )
    return fails_navigation, fails_punctuation, fails_boilerplate


def _flag_wrapped_lines(
    rules: LineRules,
    lines: pa.Array,
    bounds: np.ndarray,
    words: TokenizedTexts,
    has_sentence_end: np.ndarray,
) -> np.ndarray:
    """Flag lines that contain a sentence end or reach one through consecutive hard wraps.

    A line counts as wrapped if appending the next line's first word would make it longer than both
    the next line and ``min_wrap_columns``.
    """
    line_lengths = pc.utf8_length(lines).to_numpy()
    has_words = words.counts > 0
    first_word_lengths = np.zeros(len(lines), np.int64)
    first_word_codes = words.codes[words.bounds[:-1][has_words]]
    first_word_lengths[has_words] = pc.utf8_length(words.vocabulary).to_numpy()[
        first_word_codes
    ]
    width = np.maximum(np.roll(line_lengths, -1), rules.min_wrap_columns)
    is_wrapped = (
        has_words
        & np.roll(has_words, -1)
        & (line_lengths + 1 + np.roll(first_word_lengths, -1) > width)
    )
    is_wrapped[bounds[1:] - 1] = False
    stop_indices = np.flatnonzero(has_sentence_end | ~is_wrapped)
    return has_sentence_end[
        stop_indices[np.searchsorted(stop_indices, np.arange(len(lines)))]
    ]


def _flag_duplicate_lines(lines: pa.Array, bounds: np.ndarray) -> np.ndarray:
    text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_ngram_words(words: TokenizedTexts, width: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    if len(words.codes) < width:
        return np.zeros(len(words.counts), np.int64)
    text_indices = words.owners
    word_keys = (text_indices << 32) + words.codes
    starts = np.flatnonzero(
        text_indices[: len(text_indices) - width + 1] == text_indices[width - 1 :]
    )
    hashes = hash_windows(mix_bits(word_keys.view(np.uint64) + np.uint64(1)), width)
    candidate_starts = starts[_is_duplicated(hashes[starts])]
    ngrams = sliding_window_view(word_keys, width)[candidate_starts]
    duplicate_starts = candidate_starts[
        _is_duplicated(ngrams.view(f"V{ngrams.itemsize * width}").ravel())
    ]
    is_covered = np.zeros(len(text_indices), bool)
    for offset in range(width):
        is_covered[duplicate_starts + offset] = True
    return segment_sums(is_covered, words.bounds)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
