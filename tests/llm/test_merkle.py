"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loanstream.llm import merkle
from loanstream.llm.merkle import build_manifest, path_digest, verify_documents
from loanstream.runtime.scratch import scratch_scope
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    make_corpus_df,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(nodes, arity):
    """Return the root hash and each leaf's proof path as (left siblings, right siblings) pairs."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for path, position in zip(paths, positions):
            group, offset = groups[position // arity], position % arity
            path.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], paths


def reference_manifest(rows, arity=3):
    """Return the root hash and a (doc_id, source, position, leaf, subroot, path) tuple per row."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
        )

    sorted_rows = sorted(rows, key=lambda row: (sort_key(row), leaf_by_hand(row)))
    source_groups = [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_by_hand, group)), arity)
        for group in source_groups
    ]
    root, top_paths = reference_merkle_tree([subroot for subroot, _ in trees], arity)
    return root, [
        (*row[:2], position, leaf_by_hand(row), subroot, (*paths[position], *top_path))
        for group, (subroot, paths), top_path in zip(source_groups, trees, top_paths)
        for position, row in enumerate(group)
    ]


def assert_matches_reference(manifest, rows, arity=3):
    root, expected = reference_manifest(rows, arity)
    actual = manifest.proofs.withColumn("digest", path_digest(col("path"))).collect()
    assert manifest.root == root
    assert Counter(
        (*row[:5], tuple((s.before.hex(), s.after.hex()) for s in row.path), row.digest)
        for row in actual
    ) == Counter((*row, digest(*map("".join, row[-1]))) for row in expected)


def make_source_rows(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (7919 * n % 1009, source, "en", n, f"line\n{n}")
        for n, source in enumerate(sources)
    ]


def make_edge_case_documents():
    return [
        (doc_id, source, lang, None if text is None else len(text), text)
        for doc_id, text, lang, source in make_edge_case_rows()
    ]


@pytest.mark.parametrize(
    ("sizes", "arity"),
    [
        ({"only": 1}, 3),
        ({None: 4}, 3),
        ({"hot": 244, None: 1, "": 2, "top": 3, "Z": 9, "～": 10, "😀": 1}, 3),
        ({f"site{n}": 1 + n % 3 for n in range(9)}, 2),
    ],
    ids=["one leaf", "one source", "uneven sources", "binary"],
)
def test_proofs_match_reference_tree(spark, sizes, arity):
    rows = make_source_rows(sizes)
    docs_df = make_corpus_df(spark, rows, SCHEMA).repartition(3)
    assert_matches_reference(
        build_manifest(docs_df, arity=arity, pointers_per_key=5), rows, arity
    )


def test_join_count_is_logarithmic_in_tree_depth(spark, monkeypatch):
    distances, original_jump = [], merkle._jump

    def jump_spy(nodes, distance, *args):
        distances.append(distance)
        return original_jump(nodes, distance, *args)

    monkeypatch.setattr(merkle, "_jump", jump_spy)
    manifest = build_manifest(
        make_corpus_df(spark, make_source_rows({"a": 64, "b": 1}), SCHEMA), arity=2
    )
    assert distances == [1, 2, 4]
    assert Counter(collect_sorted_tuples(manifest.proofs, F.size("path"))) == {
        (7,): 64,
        (1,): 1,
    }


def test_modified_missing_and_extra_rows_fail_verification(spark):
    rows = [(n, "web", "en", 2, f"a{n}") for n in range(7)]
    manifest = build_manifest(make_corpus_df(spark, rows, SCHEMA))
    current_rows = [
        *rows[:3],
        (3, "web", "en", 2, "b3"),
        (4, "news", "en", 2, "a4"),
        (5, *[None] * 4),
    ]
    result_df = verify_documents(
        make_corpus_df(spark, [*current_rows, (9, "web", "en", 2, "a9")], SCHEMA),
        manifest,
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "verified", col("folded_root").isNull()
    ) == [
        *((n, n < 3, False) for n in range(6)),
        (6, False, True),
        (9, False, True),
    ]


def test_builds_and_verifies_proofs_for_edge_case_rows(spark):
    rows = make_edge_case_documents()
    docs_df = add_conflicting_columns(make_corpus_df(spark, rows, SCHEMA)).withColumns(
        {"leaf": lit(1), "key": lit(2)}
    )
    manifest = build_manifest(docs_df)
    assert_matches_reference(manifest, rows)
    actual = collect_sorted_tuples(
        verify_documents(docs_df, manifest), "copies", "verified"
    )
    assert Counter(actual) == {(1, True): 9, (2, True): 1}

    tampered_text = when(
        (docs_df.doc_id == 7) & (docs_df.source == "web"), "x"
    ).otherwise(docs_df.text)
    result_df = verify_documents(docs_df.withColumn("text", tampered_text), manifest)
    assert collect_sorted_tuples(
        result_df.filter("NOT verified"), "doc_id", "source"
    ) == [(7, "web"), (7, None)]


def test_empty_manifest_has_no_root(spark):
    manifest = build_manifest(make_corpus_df(spark, [], SCHEMA))
    assert manifest.root is None and manifest.proofs.isEmpty()
    result_df = verify_documents(
        make_corpus_df(spark, make_source_rows({"web": 1}), SCHEMA), manifest
    )
    assert collect_sorted_tuples(result_df, "verified") == [(False,)]
    with pytest.raises(ValueError):
        build_manifest(make_corpus_df(spark, [], SCHEMA), arity=1)


def test_manifest_round_trips_and_trusted_root_rejects_forgery(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        merkle.load_manifest(spark, str(tmp_path))
    docs_df, forged_df = (
        make_corpus_df(spark, [(1, "web", "en", 1, text)], SCHEMA) for text in "ab"
    )
    with scratch_scope():
        merkle.save_manifest(build_manifest(docs_df), str(tmp_path))
    (tmp_path / "version=2" / "proofs").mkdir(parents=True)
    original = merkle.load_manifest(spark, str(tmp_path))
    assert collect_sorted_tuples(verify_documents(docs_df, original), "verified") == [
        (True,)
    ]

    merkle.save_manifest(build_manifest(forged_df), str(tmp_path))
    assert merkle.load_manifest(spark, str(tmp_path)).root != original.root
    pinned = merkle.load_manifest(spark, str(tmp_path), original.root)
    assert collect_sorted_tuples(verify_documents(forged_df, pinned), "verified") == [
        (False,)
    ]
