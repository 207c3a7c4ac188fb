"""Tests for license detection on a synthetic source tree."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from loanstream.llm.license_templates import (
    NO_GRANT,
    load_templates,
    standard_templates,
)
from loanstream.llm.licenses import UNKNOWN, match_templates, scan_licenses
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import replace_random_words, prose, make_corpus_df

SCHEMA = "path string, text string"
MIT = standard_templates()[1][1]
APACHE_HEADER = textwrap.indent(textwrap.fill(standard_templates()[3][1], 60), " * ")
GPL = "This work is licensed under the GNU General Public License, version 3."
# Synthetic terms that include a sentence from a known license.
CUSTOM_LICENSE = f"Released under the house license. {prose(7, 200)} {MIT[-130:]}"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
SPDX_NAMES = {"Artistic": UNKNOWN, "BSD": "BSD-3-Clause"}
# Each case is (path, text, expected license, path of the file that declares the license).
SOURCE_TREE_CASES = [
    ("app/LICENSE", f"Copyright (c) 2020 A. Person\n\n{MIT}", "MIT", "app/LICENSE"),
    ("app/main.py", prose(0), "MIT", "app/LICENSE"),
    ("app/main.py", prose(0), "MIT", "app/LICENSE"),
    ("/app//deep/er/empty.txt", "", "MIT", "app/LICENSE"),
    ("app/vendor/COPYING.md", GPL, "GPL-3.0", "app/vendor/COPYING.md"),
    ("app/vendor/lib/null.c", None, "GPL-3.0", "app/vendor/COPYING.md"),
    (
        "app/vendor/own.c",
        f"/*\n{APACHE_HEADER}\n */\nint x;",
        "Apache-2.0",
        "app/vendor/own.c",
    ),
    ("app/vendored/x.c", prose(1), "MIT", "app/LICENSE"),
    ("app/blank/LICENSE", "To be decided.", "MIT", "app/LICENSE"),
    ("app/own/LICENSE.txt", CUSTOM_LICENSE, UNKNOWN, "app/own/LICENSE.txt"),
    ("app/own/src/main.c", prose(5), UNKNOWN, "app/own/LICENSE.txt"),
    ("app/tools/license_check.py", prose(6), "MIT", "app/LICENSE"),
    (
        "app/vague.c",
        "Licensed under the GNU General Public License.",
        UNKNOWN,
        "app/vague.c",
    ),
    (
        "book/long.txt",
        f"{prose(2, 70_000)} All rights reserved.",
        NO_GRANT,
        "book/long.txt",
    ),
    ("book/talk.txt", "She lost her driving license under the bridge.", None, None),
    (
        "book/two.txt",
        f"All rights reserved.\n{prose(3)}\n{GPL}",
        "GPL-3.0",
        "book/two.txt",
    ),
    ("dual/LICENSE-MIT", "Released under the MIT License.", "MIT", "dual/LICENSE-MIT"),
    (
        "dual/LICENSE-CC",
        "Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "dual/LICENSE-CC",
    ),
    ("dual/tied.txt", prose(4), "CC-BY-NC-4.0", "dual/LICENSE-CC"),
    (None, "// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", None),
    (None, None, None, None),
]


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark, capsys):
    files_df = make_corpus_df(spark, [row[:2] for row in SOURCE_TREE_CASES], SCHEMA)
    scanned_df = scan_licenses(
        files_df.withColumns({"license": files_df.path, "digest": files_df.path})
    )
    expected = Counter(
        (path, name, license_path) for path, _, name, license_path in SOURCE_TREE_CASES
    )
    assert (
        Counter(collect_sorted_tuples(scanned_df, "digest", "license", "license_path"))
        == expected
    )
    scanned_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_every_template_is_its_own_best_match(spark):
    templates = standard_templates()
    scanned_df = scan_licenses(
        make_corpus_df(spark, [(f"{name}/x", text) for name, text in templates], SCHEMA)
    )
    expected = sorted((f"{name}/x", name) for name, _ in templates)
    assert collect_sorted_tuples(scanned_df, "path", "license") == expected


def test_root_license_applies_to_all_files(spark):
    files_df = make_corpus_df(
        spark, [("LICENSE", "Use under the house licence."), ("a/b", "")], SCHEMA
    )
    scanned_df = scan_licenses(
        files_df, [("House", "Use under the house licence."), ("MIT", MIT)]
    )
    assert collect_sorted_tuples(scanned_df, "license", "similarity", "inherited") == [
        ("House", 1.0, False),
        ("House", 1.0, True),
    ]
    assert scan_licenses(make_corpus_df(spark, [], SCHEMA)).isEmpty()


def reference_best_match(text, templates):
    def compute_sublinear_tf(text):
        words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower())
        return {
            term: 1 + math.log(n)
            for term, n in Counter([*words, *pairwise(words)]).items()
        }

    doc_freq = Counter(
        term
        for _, template_text in templates
        for term in compute_sublinear_tf(template_text)
    )

    def compute_unit_tfidf(text):
        total = len(templates)
        term_freqs = compute_sublinear_tf(text).items()
        vector = {
            term: tf * math.log(1 + total / doc_freq.get(term, total))
            for term, tf in term_freqs
        }
        return {
            term: value / math.hypot(*vector.values()) for term, value in vector.items()
        }

    query_vector = compute_unit_tfidf(text)
    cosines = Counter()
    for name, template_text in templates:
        cosine = sum(
            value * query_vector.get(term, 0)
            for term, value in compute_unit_tfidf(template_text).items()
        )
        cosines[name] = max(cosines[name], round(cosine, 9))
    (best, name), (second, _) = sorted(
        (-cosine, name) for name, cosine in cosines.items()
    )[:2]
    return name, pytest.approx(-best), pytest.approx(second - best, abs=1e-8)


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = standard_templates()
    texts = [
        replace_random_words(text, 1, seed)
        for seed, (_, text) in enumerate(templates[::3])
    ]
    texts_df = make_corpus_df(
        spark, list(enumerate([*texts, CUSTOM_LICENSE])), "unit long, text string"
    )
    expected = [
        (unit_id, *reference_best_match(text, templates))
        for unit_id, text in collect_sorted_tuples(texts_df)
    ]
    assert collect_sorted_tuples(match_templates(texts_df, templates)) == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no licence texts"
)
def test_system_licenses_are_identified_or_unknown_without_shuffling_text(
    spark, no_broadcasts, capsys
):
    license_texts = dict(load_templates(SYSTEM_LICENSES))
    rows = [(f"{name}/COPYING", text) for name, text in license_texts.items()]
    truncated_rows = [
        (f"cut/{name}/COPYING", text[400:]) for name, text in license_texts.items()
    ]
    source_rows = [
        (path.replace("COPYING", "src/a.c"), "") for path, _ in rows + truncated_rows
    ]
    scanned_df = scan_licenses(
        make_corpus_df(
            spark, [("LICENSE", MIT), *rows, *truncated_rows, *source_rows], SCHEMA
        )
    )
    license_by_path = dict(collect_sorted_tuples(scanned_df, "path", "license"))
    for name in license_texts:
        expected = SPDX_NAMES.get(name, name if "." in name else f"{name}.0")
        assert (
            license_by_path[f"{name}/COPYING"]
            == license_by_path[f"{name}/src/a.c"]
            == expected
        )
        assert license_by_path[f"cut/{name}/src/a.c"] in (expected, UNKNOWN)

    scanned_df.drop("text").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
