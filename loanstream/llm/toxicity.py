"""Toxicity classification with a convolutional network over hashed word embeddings.

Each word vector is the sum of two hashed embeddings, one for the word and one for its prefix, so
inflected forms share parameters. Filters of several widths slide over the whole text, and each
keeps its two largest activations (k-max pooling). Abuse therefore counts equally in long and short
texts, and can be distinguished from a single isolated word. The score depends only on the text,
and the flagging threshold is calibrated per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from loanstream.llm.learning import (
    Adam,
    SampleLimits,
    fit_on_executor,
    aggregate_labels,
    labelled_sample,
    prior_logit,
    sigmoid,
)
from loanstream.llm.words import hash_strings, mix_bits, split_words
from loanstream.llm.workers import (
    release_memory,
    slice_by_bytes,
    transform_isolated_columns,
    unique_column_name,
    map_text_column,
)
from loanstream.runtime.scratch import broadcast_if_small

DEFAULT_THRESHOLD = 0.5

_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”‘’…"
_STEM_LETTERS = 4
_POOL_TOP_K = 2
_PRIOR_TEXTS = 3
_WINDOWS_AT_ONCE = 1 << 15
_SCORE_BINS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. Only ``sample`` limits the model size."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    steps: int = 300
    batch_rows: int = 32
    rate: float = 0.01
    embedding_rate: float = 0.5
    word_dropout: float = 0.1
    sample: SampleLimits = SampleLimits()
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters and forward pass of the toxicity classifier.

    ``embeddings[i]`` is the embedding of hash ``keys[i]``; the last row is zero, for unknown words.
    ``filters`` has shape (window position, embedding dimension, filter). ``seen`` holds the
    `hash_strings` hashes of the training texts.
    """

    keys: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    seen: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def scores(self, texts: pa.Array) -> np.ndarray:
        hashes, encoded_texts = _hash_words(texts)
        vectors = self.embeddings[self.rows(hashes)].sum(axis=1)
        pooled = np.zeros((len(texts), *self.weights.shape))
        for activations, codes in zip(pooled, encoded_texts, strict=True):
            activations[:] = self.strongest(vectors, codes)[0]
        return self.probabilities(pooled)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the embedding row index for each hash."""
        rows = np.searchsorted(self.keys, hashes)
        is_known = np.append(self.keys, np.uint32(0))[rows] == hashes
        return np.where(is_known, rows, len(self.keys)).astype(np.int32)

    def strongest(
        self, vectors: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations on ``vectors[codes]`` and their window offsets."""
        width, dimensions, num_filters = self.filters.shape
        filter_ids = np.arange(num_filters)
        maxima = []
        offsets = []
        for start in range(0, max(len(codes), 1), _WINDOWS_AT_ONCE):
            chunk = codes[start : start + _WINDOWS_AT_ONCE + width - 1]
            num_windows = min(max(len(chunk), _POOL_TOP_K), _WINDOWS_AT_ONCE)
            padded = np.zeros((num_windows + width - 1, dimensions), np.float32)
            padded[: len(chunk)] = vectors.take(chunk, axis=0)
            windows = np.hstack(
                [padded[shift : shift + num_windows] for shift in range(width)]
            )
            activations = self.filters.reshape(-1, num_filters).T @ windows.T
            for _ in range(_POOL_TOP_K):
                max_indices = activations.argmax(axis=1)
                maxima.append(activations[filter_ids, max_indices])
                offsets.append(start + max_indices)
                activations[filter_ids, max_indices] = -np.inf
        top_k = np.argsort(-np.array(maxima), axis=0, kind="stable")[:_POOL_TOP_K]
        return np.array(maxima)[top_k, filter_ids], np.array(offsets)[top_k, filter_ids]

    def hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_biases, 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(
            np.einsum("bkf,kf->b", self.hidden(pooled), self.weights) + self.bias
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the network to ``labels.toxic`` on a sample limited by ``training.sample``.

    Null labels and labels with no matching document are ignored. With no labels, every score is
    0.5. With labels from only one class, every score is biased towards that class.
    """
    sample = labelled_sample(docs, aggregate_labels(labels, "toxic"), training.sample)
    return fit_on_executor(sample, partial(train, training=training))


def calibrate_thresholds(
    model: ToxicityModel, docs: DataFrame, labels: DataFrame, min_rows: int = 50
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that misclassifies the fewest labelled rows.

    Training texts are excluded because their scores are optimistically biased. Ties go to the
    threshold closest to `DEFAULT_THRESHOLD`. Languages with fewer than ``min_rows`` held-out rows
    in either class are omitted.
    """

    def score_unseen_texts(texts: pa.Array) -> dict[str, pa.Array]:
        is_seen = np.isin(hash_strings(texts), model.seen)
        scores = np.zeros(len(texts))
        scores[~is_seen] = model.scores(texts.filter(~is_seen))
        return {"score": pa.array(scores, mask=is_seen)}

    doc_labels = broadcast_if_small(aggregate_labels(labels, "toxic"))
    labelled = docs.select("doc_id", "lang", "text").join(doc_labels, "doc_id")
    scored = map_text_column(labelled, score_unseen_texts, "score double").dropna(
        subset="score"
    )
    counts = scored.groupBy("lang", floor(col("score") * _SCORE_BINS).alias("bin")).agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    cutoff = col("cut")
    by_lang = Window.partitionBy("lang")
    has_min_rows = (
        least(F.sum("toxic").over(by_lang), F.sum("clean").over(by_lang)) >= min_rows
    )
    errors = (
        counts.withColumn("enough", has_min_rows)
        .filter("enough")
        .withColumn("cut", explode(sequence(lit(1), lit(_SCORE_BINS - 1))))
        .groupBy("lang", (cutoff / _SCORE_BINS).alias("threshold"))
        .agg(
            F.sum(
                when(col("bin") < cutoff, col("toxic")).otherwise(col("clean"))
            ).alias("n")
        )
    )
    sort_key = struct("n", F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    return errors.groupBy("lang").agg(min_by("threshold", sort_key).alias("threshold"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, thresholds: DataFrame
) -> DataFrame:
    """Add ``score``, the ``threshold`` for the row's ``lang``, and ``flagged`` (score >= threshold).

    Null and empty texts score the same as a text with no known words. Languages without a
    threshold fall back to `DEFAULT_THRESHOLD`. Texts are never truncated. Rows are scored
    independently, so duplicate rows, null ids and empty input need no special handling.
    """
    lang_col = unique_column_name()
    threshold_col = unique_column_name()
    lookup = broadcast_if_small(
        thresholds.select("lang", "threshold").toDF(lang_col, threshold_col)
    )
    joined = _with_scores(docs, model).join(
        lookup, col("lang").eqNullSafe(col(lang_col)), "left"
    )
    threshold = coalesce(threshold_col, lit(DEFAULT_THRESHOLD))
    columns = {"threshold": threshold, "flagged": col("score") >= threshold}
    return joined.withColumns(columns).drop(lang_col, threshold_col)


def drop_toxic(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit and calibrate a model, then drop flagged documents. Keep all if none is labelled.

    A score equal to the threshold is flagged. Null and empty texts are scored like any other,
    duplicate rows are kept or dropped together, and the output has the same columns as the input.
    """
    sample = labelled_sample(docs, aggregate_labels(labels, "toxic"), training.sample)
    if sample.isEmpty():
        return docs
    model = fit_on_executor(sample, partial(train, training=training))
    thresholds = calibrate_thresholds(model, docs, labels)

    def drop_flagged(rows: DataFrame) -> DataFrame:
        return score_toxicity(rows, model, thresholds).filter("NOT flagged")

    return transform_isolated_columns(docs, ["text", "lang"], drop_flagged)


def train(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> ToxicityModel:
    """Minimise log loss by gradient descent, backpropagating through each filter's top-k windows."""
    rng = np.random.default_rng(training.seed)
    hashed_texts = [
        hashes[codes]
        for hashes, encoded_texts in (
            _hash_words(texts[chunk]) for chunk in slice_by_bytes(texts)
        )
        for codes in encoded_texts
    ]
    release_memory()
    model, filter_mask = _initialise_model(hashed_texts, labels, training, rng)
    # Overwrite the hashes in place with embedding row indices to avoid a second copy of the sample.
    examples = [hashes.view(np.int32) for hashes in hashed_texts]
    for example, hashes in zip(examples, hashed_texts, strict=True):
        example[:] = model.rows(hashes)
    release_memory()
    optimiser = Adam(
        [model.filters, model.filter_biases, model.weights, model.bias], training.rate
    )
    for _ in range(training.steps if 0 < labels.sum() < len(labels) else 0):
        batch = rng.integers(len(labels), size=training.batch_rows)
        rows = np.stack(
            [
                _select_top_activation_rows(model, examples[i], training, rng)
                for i in batch
            ]
        )
        windows = model.embeddings[rows].sum(axis=-2)
        pooled = np.einsum("bkfwd,wdf->bkf", windows, model.filters)
        grad_logits = (model.probabilities(pooled) - labels[batch]) / len(batch)
        grad_pooled = (
            grad_logits[:, None, None] * model.weights * (model.hidden(pooled) > 0)
        )
        grad_windows = np.einsum("bkf,wdf->bkfwd", grad_pooled, model.filters)[
            ..., None, :
        ]
        np.subtract.at(model.embeddings, rows, training.embedding_rate * grad_windows)
        model.embeddings[-1] = 0
        grad_filters = np.einsum("bkf,bkfwd->wdf", grad_pooled, windows) * filter_mask
        grad_weights = np.einsum("b,bkf->kf", grad_logits, model.hidden(pooled))
        optimiser.step(
            [
                grad_filters,
                grad_pooled.sum(axis=(0, 1)),
                grad_weights,
                grad_logits.sum(keepdims=True),
            ]
        )
    training_hashes = [hash_strings(texts[chunk]) for chunk in slice_by_bytes(texts)]
    return replace(model, seen=np.concatenate(training_hashes))


def _with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    return map_text_column(
        docs, lambda texts: {"score": model.scores(texts)}, "score double"
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return 32-bit word and stem hashes for the vocabulary, and each text as indices into them."""
    words = split_words(texts)
    normalised = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _EDGE_PUNCTUATION)
    stems = pc.utf8_slice_codeunits(normalised, 0, _STEM_LETTERS).dictionary_encode()
    stem_hashes = mix_bits(hash_strings(stems.dictionary))[stems.indices.to_numpy()]
    return (
        np.stack([hash_strings(normalised), stem_hashes], axis=1).astype(np.uint32),
        words.per_text(),
    )


def _initialise_model(
    hashed_texts: list[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[ToxicityModel, np.ndarray]:
    """Initialise the filters to detect words whose counts associate them with the toxic class.

    With purely random initialisation, max pooling selects rare words and overfits the sample.
    """
    keys, evidence = _compute_word_evidence(hashed_texts, labels)
    embeddings = rng.normal(0, 0.01, (len(keys) + 1, training.dimensions)).astype(
        np.float32
    )
    embeddings[:-1, 0] += evidence
    embeddings[-1] = 0
    widths = np.repeat(training.widths, training.filters_per_width)
    filter_mask = (np.arange(widths.max())[:, None] < widths)[:, None, :]
    filters = rng.normal(0, 0.1, (widths.max(), training.dimensions, len(widths)))
    filters[:, 0] += 1 / widths
    model = ToxicityModel(
        keys,
        embeddings,
        (filters * filter_mask).astype(np.float32),
        filter_biases=np.zeros(len(widths)),
        weights=np.full((_POOL_TOP_K, len(widths)), 1 / len(widths)),
        bias=np.array([prior_logit(labels)]),
    )
    return model, filter_mask


def _compute_word_evidence(
    hashed_texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes found in at least two texts and their toxicity evidence, from 0 to 1.

    A toxic text contributes less to a word if it also contains a much more predictive word, since
    that word explains the label and the weaker one may co-occur by chance.
    """
    keys, doc_frequencies = _count_shared_hashes(hashed_texts)
    base_rate = sigmoid(prior_logit(labels))
    toxic_texts = [
        _find_key_indices(keys, np.unique(hashes))
        for hashes, label in zip(hashed_texts, labels, strict=True)
        if label > 0.5
    ]

    def compute_evidence(counts: np.ndarray) -> np.ndarray:
        smoothed_rate = (counts + _PRIOR_TEXTS * base_rate) / (
            doc_frequencies + _PRIOR_TEXTS
        )
        return np.maximum((smoothed_rate - base_rate) / (1 - base_rate), 0) ** 2

    counts, weighted_counts = np.zeros((2, len(keys)))
    for word_ids in toxic_texts:
        counts[word_ids] += 1
    evidence = compute_evidence(counts)
    for word_ids in toxic_texts:
        weighted_counts[word_ids] += np.minimum(
            1.2 * evidence[word_ids] / evidence[word_ids].max(initial=1e-9), 1
        )
    return keys, compute_evidence(weighted_counts)


def _count_shared_hashes(
    hashed_texts: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes found in at least two texts, ascending, and their document frequencies."""
    hashes = np.concatenate([np.empty(0, np.uint32), *map(np.unique, hashed_texts)])
    hashes.sort()
    keys = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
    return keys, np.searchsorted(hashes, keys, side="right") - np.searchsorted(
        hashes, keys
    )


def _find_key_indices(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted ``keys``, skipping hashes that are absent."""
    indices = np.searchsorted(keys, hashes)
    return indices[indices < np.searchsorted(keys, hashes, side="right")]


def _select_top_activation_rows(
    model: ToxicityModel,
    rows: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Apply word dropout and return the embedding row indices in each filter's top-k windows."""
    width = len(model.filters)
    unknown_row = len(model.keys)
    rows = np.where(rng.random(rows.shape) < training.word_dropout, unknown_row, rows)
    vectors = np.add(*model.embeddings.take(rows.T, axis=0))
    _, offsets = model.strongest(vectors, np.arange(len(rows)))
    padded = np.vstack([rows, np.full((width + _POOL_TOP_K, 2), unknown_row)])
    return padded[offsets[..., None] + np.arange(width)]
