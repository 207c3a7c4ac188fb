"""Tests for the five pipeline stages on synthetic documents, edge cases and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from loanstream.runtime.scratch import materialize
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    LABEL_SCHEMA,
    abusive,
    replace_random_words,
    make_edge_case_rows,
    prose,
    make_corpus_df,
    token_ids,
    add_conflicting_columns,
)

CLEAN_IDS = range(100, 160)
TOXIC_IDS = range(200, 230)
EDGE_CASE_IDS = [-9, 1, 2, 3, 5, 6, 6, 7, 7, 2**62, None]
RETAINED_EDGE_CASE_IDS = {
    "quality_rules": [5, 6, 6, 7, 7, 2**62, None],
    "toxicity": EDGE_CASE_IDS,
    "near_dedup": [-9, 1, 2, 3, 5, 6, 7, 2**62, None],
    # Small sources get two epochs. The large source's second stops under halfway into its long text.
    "mixing": [-9, -9, 5, 5, 6, 6, 6, 6, 7, 7, 7, 2**62, None],
    "packing": EDGE_CASE_IDS,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {doc_id: prose(doc_id, 120) for doc_id in CLEAN_IDS}
    texts |= {doc_id: abusive(doc_id) for doc_id in TOXIC_IDS}
    texts |= {
        300: "Home | Shop | Help " * 9,
        301: texts[100],
        302: replace_random_words(texts[101], 1, 0),
    }
    texts[102] += "\nSkip to content"
    rows = [
        (doc_id, text, "en", f"source{doc_id % 2}") for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in TOXIC_IDS), 1)
        for doc_id in [*CLEAN_IDS[:50], *TOXIC_IDS[:25]]
    ]
    path = tmp_path_factory.mktemp("corpus")
    make_corpus_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    make_corpus_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        outputs.append(docs_df)
    id_counts = [
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(output, "doc_id"))
        for output in outputs
    ]
    assert set(id_counts[0]) == {*CLEAN_IDS, *TOXIC_IDS, 301, 302}
    assert collect_sorted_tuples(outputs[0].filter("doc_id = 102"), "text") == [
        (prose(102, 120),)
    ]
    assert set(id_counts[1]) == {*CLEAN_IDS, 301, 302}
    assert id_counts[2] == Counter(CLEAN_IDS)
    assert [
        sum(n for i, n in id_counts[3].items() if i % 2 == parity) for parity in (0, 1)
    ] == [60, 30]
    assert id_counts[4] == id_counts[3]
    token_count = sum(
        len(token_ids(text, 0)) for (text,) in collect_sorted_tuples(outputs[3], "text")
    )
    assert (
        sum(length for (length,) in collect_sorted_tuples(outputs[4], "length"))
        == token_count
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, folder, name, rows):
    docs_df = add_conflicting_columns(make_corpus_df(spark, rows))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    expected = RETAINED_EDGE_CASE_IDS[name] if rows else []
    if name == "packing":
        first_chunks = collect_sorted_tuples(
            result_df.filter("piece = 0"), "doc_id", "row_no"
        )
        assert [doc_id for doc_id, _ in first_chunks] == expected
        assert len({row_no for _, row_no in first_chunks}) == len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert collect_sorted_tuples(result_df, "doc_id", "score") == [
            (n, n and str(n)) for n in expected
        ]


def test_pipeline_packs_clean_documents_end_to_end(spark, folder):
    assignments = collect_sorted_tuples(
        corpus_pipeline.run(spark, folder), "doc_id", "sequence_id"
    )
    assert {doc_id for doc_id, _ in assignments} == set(CLEAN_IDS)
    assert len(set(assignments)) == len(assignments) == 90
