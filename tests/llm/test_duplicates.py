"""Tests for text and embedding near-duplicate detection against brute-force references."""

import math
import random
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pytest

from loanstream.llm import minhash, queries
from loanstream.llm.components import connected_components
from loanstream.llm.embedding_dedup import Quantised, cluster_similar_vectors
from loanstream.llm.prefix_filter import build_cross_component_tiles
from loanstream.llm.shingles import SimilarityConfig, link_tiles
from loanstream.llm.workers import map_text_column
from loanstream.runtime.scratch import materialize
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
    reference_connected_components,
    make_corpus_df,
    add_conflicting_columns,
    split_words,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def reference_duplicates(texts, width):
    shingles = {}
    for doc_id, text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width, 0) + 1 if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left
        and 100 * (overlap := len(left & right))
        >= 80 * (len(left) + len(right) - overlap)
    ]
    components = reference_connected_components(shingles, edges)
    return [
        (i, len(shingles[i]), components[i], components[i] == i)
        for i in sorted(shingles)
    ]


@pytest.mark.parametrize(
    "shape", ["sorted path", "shuffled path", "star on the largest id"]
)
def test_connected_components_converge_with_edges_split_across_tasks(spark, shape):
    nodes = list(range(1, 40))
    if shape == "shuffled path":
        random.Random(0).shuffle(nodes)
    edges = (
        [(node, 39) for node in nodes]
        if shape.startswith("star")
        else list(pairwise(nodes))
    )
    result_df = connected_components(
        make_corpus_df(spark, [*edges, (51, 50), (60, 60)], "a long, b long"), 15
    )
    assert collect_sorted_tuples(result_df) == [
        *((node, 1) for node in range(2, 40)),
        (51, 50),
    ]


@pytest.mark.parametrize("lookups", ["spark", "no_broadcasts"])
def test_large_duplicate_clusters_match_brute_force(spark, request, lookups):
    request.getfixturevalue(lookups)
    base, passage = prose(0, 200), prose(1, 60)
    texts = [replace_random_words(base, seed % 9, seed) for seed in range(400)]
    texts += [
        replace_random_words(text, 2, 1000 + seed)
        for seed, text in enumerate(texts[7:120:9])
    ]
    texts += [f"{passage} {prose(seed, 3 + seed % 25)}" for seed in range(2, 150)]
    texts += [
        base.upper(),
        "one two",
        "ONE\ttwo",
        "one two three",
        "É",
        "é",
        None,
        "",
        "",
    ]
    random.Random(0).shuffle(texts)
    result_df = minhash.find_near_duplicates(
        documents(spark, texts), SimilarityConfig(4), block_bytes=60_000
    )
    assert collect_sorted_tuples(result_df) == reference_duplicates(enumerate(texts), 4)


def test_merges_dense_clusters_near_similarity_threshold(spark):
    texts, expected = [], []
    for seed in range(120):
        # Two synthetic variants with similarity 0.80 to 0.85, each with four different suffixes.
        base = prose(seed, 2000)
        variants = [base, replace_random_words(base, 44 + seed % 12, seed)]
        copies = [f"{variant} end{copy}" for variant in variants for copy in range(4)]
        expected += reference_duplicates(enumerate(copies, len(texts)), 4)
        texts += copies
    assert sum(kept for *_, kept in expected) == 120
    assert (
        collect_sorted_tuples(
            minhash.find_near_duplicates(documents(spark, texts), SimilarityConfig(4))
        )
        == expected
    )


@pytest.mark.parametrize("sparse_leaves", [8, 100])
def test_non_adjacent_similar_signatures_become_candidates(spark, sparse_leaves):
    # All synthetic signatures share one band. Similar pairs match on 3 of 4 values in the others.
    values = np.random.default_rng(0).integers(0, 2**16, (100, 32, 4), np.uint16)
    values[:, 0] = 0
    values[50:, :, :3] = values[:50, :, :3]
    rows = list(enumerate(values.view(np.int64).reshape(100, 32).tolist()))
    signatures_df = make_corpus_df(spark, rows, "doc_id long, signature array<long>")
    forest = minhash.LSHForestConfig(sparse_leaves=sparse_leaves)
    candidates = minhash.find_candidates(signatures_df, SimilarityConfig(), forest)
    if sparse_leaves < 100:
        assert collect_sorted_tuples(candidates.crowds) == [(0, i) for i in range(100)]
    else:
        assert collect_sorted_tuples(candidates.pairs, "one", "other") == [
            (i, i + 50) for i in range(50)
        ]


def test_prefix_filter_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 11))) for _ in range(300)
    ]
    members_df = documents(spark, texts).selectExpr(
        "doc_id", "doc_id AS component", "text"
    )
    tiles_df = build_cross_component_tiles(
        members_df, SimilarityConfig(width=1), block_bytes=8000
    )
    components = reference_connected_components(
        range(300),
        collect_sorted_tuples(link_tiles(tiles_df, SimilarityConfig(width=1))),
    )
    expected = {row[0]: row[2] for row in reference_duplicates(enumerate(texts), 1)}
    assert 30 < 300 - len(set(expected.values())) < 270
    assert components == expected


def test_jaccard_threshold_is_inclusive(spark):
    texts = [
        "a b c d e",
        "a b c d",
        "a b c x",
        "p q r s t u v w x",
        "p q r s t u v w y",
    ]
    result_df = minhash.find_near_duplicates(
        documents(spark, texts), SimilarityConfig(width=1)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
    ]


def test_stored_documents_match_brute_force(spark, data_dir):
    texts = collect_sorted_tuples(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        queries.text_duplicates(spark, data_dir)
    ) == reference_duplicates(texts, 4)


def near_copy(seed):
    return replace_random_words(prose(0, 200), 1, seed)


def templated(seed):
    """Append a random suffix to a shared passage; every 100th seed gives a near-duplicate."""
    return f"{prose(0, 100)} {prose(seed + 1, 14 + seed % 12 if seed % 100 else 1)}"


@pytest.mark.parametrize("size", [1000, 4000])
def test_candidate_count_is_linear_in_cluster_size(spark, size):
    forest = minhash.LSHForestConfig()
    similarity = SimilarityConfig()
    docs_df = documents(spark, map(near_copy, range(size)))
    sketch = partial(minhash.sketch, similarity, forest)
    signatures_df = map_text_column(docs_df, sketch, minhash.SKETCH_SCHEMA).select(
        "doc_id", "signature"
    )
    candidates = minhash.find_candidates(materialize(signatures_df), similarity, forest)
    assert size / 2 <= candidates.pairs.count() <= 3 * size
    assert size <= candidates.crowds.count() <= 5 * size


@pytest.mark.parametrize("text", [near_copy, templated])
def test_tile_replication_is_bounded_for_multi_block_buckets(spark, monkeypatch, text):
    tile_row_counts = []
    texts = list(map(text, range(1500)))

    def link_tiles_spy(tiles_df, similarity):
        tile_row_counts.append(tiles_df.count())
        return link_tiles(tiles_df, similarity)

    monkeypatch.setattr(minhash, "link_tiles", link_tiles_spy)
    result_df = minhash.find_near_duplicates(
        documents(spark, texts), SimilarityConfig(4), block_bytes=50_000
    )
    if text is near_copy:
        assert collect_sorted_tuples(result_df.filter("kept"), "doc_id") == [(0,)]
    else:
        assert collect_sorted_tuples(result_df) == reference_duplicates(
            enumerate(texts), 4
        )
    assert sum(tile_row_counts) <= 6 * len(texts)


def test_deduplicates_edge_case_documents(spark):
    rows = [
        *make_edge_case_rows(),
        (8, prose(8), "en", "web"),
        (9, prose(4), "en", "web"),
    ]
    docs_df = add_conflicting_columns(make_corpus_df(spark, rows))
    actual = collect_sorted_tuples(
        minhash.find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    )
    representatives = [
        (doc_id, doc_id, True) for doc_id in (-9, 1, 2, 3, 5, 6, 6, 7, 7)
    ]
    assert actual == [
        *representatives,
        (8, 7, False),
        (9, 9, True),
        (2**62, 2**62, True),
        (None, None, True),
    ]
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        -9,
        1,
        2,
        3,
        5,
        6,
        7,
        9,
        2**62,
        None,
    ]


def test_quantisation_error_bound_holds_for_all_pairs():
    vectors = Quantised.of(np.random.default_rng(0).standard_t(2, (300, 24)))
    dequantised = vectors.codes * vectors.steps[:, None]
    cosine_errors = np.abs(
        vectors.units @ vectors.units.T - dequantised @ dequantised.T
    )
    errors = vectors.errors
    assert (cosine_errors <= errors[:, None] + errors + np.outer(errors, errors)).all()


@pytest.mark.parametrize("block_values", [1 << 19, 16 * 70])
def test_vector_clusters_match_brute_force(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(8, 16)), 40, axis=0) + rng.normal(
        0, 0.36, (320, 16)
    )
    vectors = np.vstack([vectors, vectors[:5], vectors[:5] * 1e-20]).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = make_corpus_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    assert collect_sorted_tuples(
        cluster_similar_vectors(vectors_df, block_values=block_values)
    ) == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_cosine_threshold_is_inclusive(spark):
    vectors = [[1.0, 1.0, 1.0, 1.0], [1.0, 0.0, 0.0, 0.0], [-1e-7, 1.0, 0.0, 0.0]]
    result_df = cluster_similar_vectors(
        make_corpus_df(spark, list(enumerate(vectors)), VECTOR_SCHEMA), 0.5
    )
    assert collect_sorted_tuples(result_df, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [3e38, 3e38]),
        (22, [1.0, 1.0, 0.0]),
    ]
    vectors_df = make_corpus_df(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])],
        VECTOR_SCHEMA,
    )
    assert collect_sorted_tuples(
        cluster_similar_vectors(vectors_df.withColumn("kept", vectors_df.vec_id))
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (None, 0, None, True),
    ]


def test_empty_tables_have_no_duplicates(spark):
    assert minhash.find_near_duplicates(make_corpus_df(spark, [])).isEmpty()
    assert cluster_similar_vectors(make_corpus_df(spark, [], VECTOR_SCHEMA)).isEmpty()
