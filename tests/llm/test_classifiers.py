"""Tests for toxicity, quality and language classifier accuracy on held-out texts."""

import os
import re
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import when

from loanstream.llm import language, quality, queries, toxicity
from loanstream.llm.learning import (
    SampleLimits,
    fit_on_executor,
    in_fold,
    aggregate_labels,
    labelled_sample,
)
from loanstream.llm.words import hash_strings, mix_bits
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    LABEL_SCHEMA,
    abusive,
    documents,
    make_edge_case_rows,
    prose,
    make_corpus_df,
    add_conflicting_columns,
)

ALPHABETS = {"aa": "aeiklmnt", "bb": "ourspdgh", "cc": "абвгдежз"}
FAST_TRAINING = toxicity.TrainingConfig(steps=120)


@pytest.fixture(scope="module")
def marked(spark):
    """Return documents and labels where every fourth text is toxic and the next is low quality."""
    generators = [
        abusive,
        lambda seed: prose(seed).upper().replace(" ", "!! "),
        prose,
        prose,
    ]
    docs_df = documents(spark, [generators[seed % 4](seed) for seed in range(240)])
    labels = [
        (doc_id, int(doc_id % 4 == 0), int(doc_id % 4 != 1)) for doc_id in range(240)
    ]
    edge_case_labels = [(None, 1, 1), (2, None, None), (999, 1, 0), labels[0]]
    return docs_df, make_corpus_df(spark, labels + edge_case_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (seed, prose(seed, letters=letters), lang, "web")
        for lang, letters in ALPHABETS.items()
        for seed in range(40)
    ]
    return language.fit_languages(
        make_corpus_df(spark, [*rows, (0, "12", "dd", ""), (1, "x", None, "")])
    )


@pytest.fixture(scope="module")
def falsified_dir(spark, data_dir, tmp_path_factory):
    """Copy the stored tables, corrupting the labels and languages of the held-out rows."""
    output_dir = tmp_path_factory.mktemp("falsified")
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    flip = in_fold(5, 0).cast("int")
    flipped_df = labels_df.withColumns(
        {name: (labels_df[name] + flip) % 2 for name in ("toxic", "quality")}
    )
    flipped_df.write.parquet(f"{output_dir}/labels.parquet")
    relabelled_df = docs_df.withColumn(
        "lang", when(in_fold(4, 2), "xx").otherwise(docs_df.lang)
    )
    relabelled_df.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


def test_training_sample_respects_row_and_byte_limits(marked):
    docs_df, labels_df = marked
    toxicity_labels_df = aggregate_labels(labels_df, "toxic")
    assert (
        labelled_sample(
            docs_df.union(docs_df), toxicity_labels_df, SampleLimits(rows=50)
        ).count()
        == 50
    )
    sample_df = labelled_sample(
        docs_df, toxicity_labels_df, SampleLimits(text_bytes=4000)
    )
    assert (
        3000
        < sum(len(text) for (text,) in collect_sorted_tuples(sample_df, "text"))
        <= 4000
    )


def test_fit_on_executor_uses_full_sample_in_deterministic_order(marked):
    docs_df, labels_df = marked
    sample_df = labelled_sample(
        docs_df, aggregate_labels(labels_df, "toxic"), SampleLimits()
    )

    def capture_inputs(texts, labels):
        return os.getpid(), list(zip(texts.to_pylist(), labels.tolist(), strict=True))

    worker_pid, rows = fit_on_executor(sample_df.repartition(5), capture_inputs)
    assert worker_pid != os.getpid()
    assert rows == [
        (row.text, row.label) for row in sample_df.orderBy("draw").collect()
    ]


def test_detects_toxicity_at_any_position_and_text_length(spark, marked):
    model = toxicity.fit_toxicity(*marked, FAST_TRAINING)
    long_text = prose(0, 70_000)
    clean = [*map(prose, range(1000, 1020)), long_text]
    toxic = [
        *map(abusive, range(1020, 1040)),
        f"{long_text} Wazzock! SNARFLE, grumbolts",
    ]
    thresholds_df = toxicity.calibrate_thresholds(model, *marked)
    scored_df = toxicity.score_toxicity(
        documents(spark, clean + toxic), model, thresholds_df
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "flagged") == [
        (n, n >= len(clean)) for n in range(42)
    ]

    edge_case_df = toxicity.score_toxicity(
        add_conflicting_columns(make_corpus_df(spark, make_edge_case_rows())),
        model,
        thresholds_df,
    )
    assert [
        0 <= score < threshold
        for score, threshold in collect_sorted_tuples(
            edge_case_df, "score", "threshold"
        )
    ] == [True] * 11
    assert toxicity.score_toxicity(
        make_corpus_df(spark, []), model, thresholds_df
    ).isEmpty()


def reference_toxicity_score(model, text):
    embedding_by_key = dict(zip(model.keys.tolist(), model.embeddings.astype(float)))
    vectors, kernel_size = [], len(model.filters)
    for word in text.lower().split():
        token = word.strip(string.punctuation)
        word_hash, prefix_hash = hash_strings(pa.array([token, token[:4]]))[:, None]
        keys = (int(key[0]) % 2**32 for key in (word_hash, mix_bits(prefix_hash)))
        vectors.append(
            sum(embedding_by_key.get(key, model.embeddings[-1]) for key in keys)
        )
    padded = vectors + [model.embeddings[-1]] * (kernel_size + 1)
    conv_outputs = [
        sum(
            padded[start + offset] @ model.filters[offset]
            for offset in range(kernel_size)
        )
        for start in range(max(len(vectors), 2))
    ]
    top_two = np.sort(conv_outputs, axis=0)[:-3:-1]
    logit = (
        np.maximum(top_two + model.filter_biases, 0) * model.weights
    ).sum() + model.bias
    return 1 / (1 + np.exp(-logit[0]))


def test_learns_rare_toxic_word_in_large_vocabulary(monkeypatch):
    filler = [" ".join(f"w{n}x{k}" for k in range(100)) for n in range(1400)]
    clean = [f"{text} edition{variant}" for text in filler for variant in range(7)]
    rare_toxic = [f"{prose(n)} zorkle {prose(n + 1, 9)} zorkle" for n in range(6)]
    toxic = [*map(abusive, range(900)), *rare_toxic]
    texts = [*clean, *map(prose, range(1000, 2000)), *toxic]
    labels = np.arange(len(texts)) >= len(texts) - len(toxic)
    model = toxicity.train(
        pa.array(texts), labels.astype(float), toxicity.TrainingConfig()
    )
    assert len(model.keys) > 140_000

    monkeypatch.setattr(toxicity, "_WINDOWS_AT_ONCE", 16)
    eval_texts = [
        f"Zorkle! {prose(5000)} zorkle",
        prose(5000),
        abusive(5001),
        "snarfle",
        "",
    ]
    scores = model.scores(pa.array(eval_texts))
    assert scores[0] > 0.5 > scores[1]
    assert scores == pytest.approx(
        [reference_toxicity_score(model, text) for text in eval_texts], abs=1e-5
    )


def test_calibrates_threshold_per_language(spark):
    class StubModel:
        seen = hash_strings(pa.array(["0.45", "0.455"]))

        def scores(self, texts):
            return np.array(texts.to_pylist(), float)

    scores_by_lang = {
        "strict": (0.105, 0.205),
        "loose": (0.705, 0.905),
        None: (0.1, 0.9),
        "rare": (0.8, 1),
    }
    rows = [
        (f"{score}", lang, toxic)
        for lang, scores in scores_by_lang.items()
        for toxic, score in enumerate(scores)
        for _ in range(1 if lang == "rare" else 3)
    ]
    # These training texts would bias the threshold if calibration included them.
    rows += [("0.45", "strict", 0), ("0.455", "strict", 1)] * 9
    docs_df = make_corpus_df(
        spark, [(n, text, lang, "") for n, (text, lang, _) in enumerate(rows)]
    )
    labels_df = make_corpus_df(
        spark, [(n, toxic, 1) for n, (*_, toxic) in enumerate(rows)], LABEL_SCHEMA
    )
    thresholds_df = toxicity.calibrate_thresholds(
        StubModel(), docs_df, labels_df, min_rows=2
    )
    assert collect_sorted_tuples(thresholds_df) == [
        ("loose", 0.71),
        ("strict", 0.2),
        (None, 0.5),
    ]


def reference_quality_score(model, text):
    def embed_word(word):
        shape = re.sub(
            "[0-9]+", "0", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", word))
        )
        word_hash, shape_hash = hash_strings(pa.array([word, shape])).tolist()
        shape_vector = np.zeros(quality.DIMENSIONS)
        for bits in (shape_hash >> shift for shift in (32, 40, 48, 56)):
            shape_vector[bits // 2 % quality.DIMENSIONS] += bits % 2 - 0.5
        return model.contexts[word_hash % quality.BUCKETS], shape_vector

    channels = list(zip(*map(embed_word, text.split())))
    means = [np.mean(channel, axis=0) for channel in channels]
    adjacent_similarities = [
        np.mean([left @ right for left, right in pairwise(channel)])
        for channel in channels
    ]
    log_length = np.log1p(len(text.split()))
    features = np.hstack(
        [*means, *(mean @ mean for mean in means), *adjacent_similarities, log_length]
    )
    hidden_weights, hidden_bias, output_weights, output_bias = model.network.layers
    inputs = np.clip((features - model.network.centre) / model.network.spread, -6, 6)
    logit = (
        np.maximum(inputs @ hidden_weights + hidden_bias, 0) @ output_weights
        + output_bias
    )
    return 1 / (1 + np.exp(-logit.item() / model.temperature))


def test_quality_model_separates_classes_and_scores_edge_cases(spark, marked):
    model = quality.fit_quality(*marked)
    texts = [prose(1000), prose(1001).upper().replace(" ", "!! ")]
    scored_df = quality.score_quality(documents(spark, texts), model)
    (_, good_score), (_, bad_score) = collect_sorted_tuples(
        scored_df, "doc_id", "score"
    )
    assert good_score > 0.8 and bad_score < 0.2
    assert [good_score, bad_score] == pytest.approx(
        [reference_quality_score(model, text) for text in texts], rel=1e-4
    )
    edge_case_df = quality.score_quality(
        add_conflicting_columns(make_corpus_df(spark, make_edge_case_rows())), model
    )
    assert [
        0 <= score <= 1 for (score,) in collect_sorted_tuples(edge_case_df, "score")
    ] == [True] * 11


def test_words_with_same_neighbours_have_same_context_vector(spark):
    texts = ["the cat sat", "the dog sat", "one fish swam"]
    contexts = quality.context_vectors(documents(spark, texts).repartition(3))
    cat, dog, fish = quality.pooled_vectors(pa.array(["cat", "dog", "fish"]), contexts)
    assert np.allclose(cat, dog) and not np.allclose(cat, fish)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert quality.fit_temperature(3 * logits, labels.astype(float)) == pytest.approx(
        3, rel=0.1
    )


@pytest.mark.parametrize(
    ("labels", "lean"), [([], 0), ([(5, 1, 1)], 1), ([(5, 0, 0)], -1)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, lean):
    docs_df = make_corpus_df(spark, make_edge_case_rows()[:-1])
    labels_df = make_corpus_df(spark, labels, LABEL_SCHEMA)
    texts = pa.array(["", prose(0)])
    for model in (
        toxicity.fit_toxicity(docs_df, labels_df),
        quality.fit_quality(docs_df, labels_df),
    ):
        assert np.sign(model.scores(texts).round(6) - 0.5).tolist() == [lean, lean]


def test_models_can_be_fitted_on_an_empty_table(spark):
    docs_df = make_corpus_df(spark, [])
    labels_df = make_corpus_df(spark, [], LABEL_SCHEMA)
    assert quality.score_quality(
        docs_df, quality.fit_quality(docs_df, labels_df)
    ).isEmpty()
    result_df = language.identify_languages(
        documents(spark, ["text"]), language.fit_languages(docs_df)
    )
    assert collect_sorted_tuples(result_df, "best_lang", "score") == [("und", 0.0)]


def test_predicts_language_with_smallest_compressed_size(spark, languages):
    texts = [prose(99, 8, letters).upper() for letters in ALPHABETS.values()]
    texts += [
        f"{prose(1, 300, ALPHABETS['aa'])} {prose(2, 9000, ALPHABETS['bb'])}",
        "123 !",
        None,
    ]
    result_df = language.identify_languages(documents(spark, texts), languages)
    assert collect_sorted_tuples(result_df, "doc_id", "lang_id") == list(
        enumerate([*ALPHABETS, "bb", "und", "und"])
    )


def test_compressed_sizes_match_reference(spark, languages):
    def get_compressed_size(text, dict_bytes):
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=2048, dict_size=len(dict_bytes), min_match=4
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        text_bytes = text.replace(". ", " ").replace(".", " ").encode()
        chunks = (
            text_bytes[start : start + 2048]
            for start in range(0, len(text_bytes), 2048)
        )
        return sum(
            len(compressor.compress(b" " + chunk + b" " + bytes(64)))
            for chunk in chunks
        )

    texts = [
        prose(n, 3 + 90 * n, letters)
        for n, letters in enumerate([*ALPHABETS.values()] * 3)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        sizes = sorted(
            (get_compressed_size(text, dict_bytes), lang)
            for lang, dict_bytes in languages.dictionaries.items()
        )
        expected.append((doc_id, sizes[0][1], sizes[1][0] / sizes[0][0] - 1))
    result_df = language.identify_languages(documents(spark, texts), languages)
    assert collect_sorted_tuples(result_df, "doc_id", "best_lang", "margin") == expected
    assert language.identify_languages(make_corpus_df(spark, []), languages).isEmpty()


def test_sample_limit_is_shared_across_languages(spark):
    words = sorted(set(prose(0, 5000).replace(".", "").split()))
    docs_df = make_corpus_df(
        spark, [(n, words[n], f"lang{n % 501}", "") for n in range(1503)]
    )
    model = language.fit_languages(docs_df, sample_texts=600)
    assert len(model.dictionaries) == 501
    assert (
        sum(len(dict_bytes.split()) for dict_bytes in model.dictionaries.values())
        == 600
    )


def test_language_tie_is_rejected_but_reports_best_candidate(spark, languages):
    (row,) = language.identify_languages(documents(spark, ["語"]), languages).collect()
    assert (row.best_lang, row.rejected, row.lang_id, row.margin) == (
        "aa",
        True,
        "und",
        0,
    )
    edge_case_df = language.identify_languages(
        add_conflicting_columns(make_corpus_df(spark, make_edge_case_rows())), languages
    )
    assert [
        0 <= score <= 1 for (score,) in collect_sorted_tuples(edge_case_df, "score")
    ] == [True] * 11


@pytest.mark.parametrize(
    ("query", "truth", "correct", "least"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels", "predicted = quality", 0.95),
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, data_dir, falsified_dir, query, truth, correct, least
):
    ground_truth_df = queries.read_corpus_table(spark, data_dir, truth)
    result_df = query(spark, data_dir)
    held_out_df = result_df.filter("held_out").join(ground_truth_df, "doc_id")
    assert held_out_df.selectExpr(f"avg(int({correct}))").first()[0] >= least
    assert collect_sorted_tuples(query(spark, falsified_dir)) == collect_sorted_tuples(
        result_df
    )
