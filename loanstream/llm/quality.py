"""Document quality classifier: a small neural network over random-indexing word vectors.

Each word has a fixed sparse *index vector* with a few +1/-1 entries derived from its hash. Its
*context vector* is the sum of its neighbours' index vectors over the whole corpus, so words used in
similar contexts get similar vectors. The index vector of the word shape, such as ``Aa.`` or ``A!``,
is appended. Word vectors are pooled per document and passed through one hidden layer, and the
logits are calibrated by temperature scaling on held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstream.llm.learning import (
    Adam,
    SampleLimits,
    fit_on_executor,
    aggregate_labels,
    labelled_sample,
    prior_logit,
    sigmoid,
)
from loanstream.llm.words import hash_strings, split_words
from loanstream.llm.workers import (
    map_batches,
    slice_by_bytes,
    sanitise_text,
    map_text_column,
)

BUCKETS = 1 << 15
DIMENSIONS = 32

_NONZEROS = 4
_WORD_BATCH_SIZE = 1 << 14
_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0"))
_TEMPERATURES = np.geomspace(0.25, 8, 51)
_NUM_FEATURES = 2 * DIMENSIONS + 5


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. 20% of the sample is held out for calibration."""

    hidden: int = 32
    steps: int = 1500
    batch_rows: int = 128
    rate: float = 0.005
    weight_decay: float = 0.002
    sample: SampleLimits = SampleLimits()
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A two-layer feed-forward network over standardised features."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def hidden(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.clip((features - self.centre) / self.spread, -6, 6)
        return inputs, np.maximum(inputs @ self.layers[0] + self.layers[1], 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features)[1] @ self.layers[2] + self.layers[3]


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier: context vectors, network and calibration temperature."""

    contexts: np.ndarray
    network: Network
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = self.network.logits(pooled_vectors(texts, self.contexts))
        return sigmoid(logits / self.temperature)


def fit_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Build context vectors from all documents, then fit ``labels.quality`` on a bounded sample.

    Null labels and labels with no matching document are ignored. With no labels every score is 0.5;
    with only one class, every score is biased towards that class.
    """
    contexts = context_vectors(docs)
    sample = labelled_sample(docs, aggregate_labels(labels, "quality"), training.sample)
    return QualityModel(
        contexts, *fit_on_executor(sample, partial(_fit_network, contexts, training))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is high quality, in a single pass.

    Null or empty text is scored from a zero vector. Texts are never truncated. Rows are scored
    independently, so duplicate rows, null ids and empty input need no special handling.
    """
    return map_text_column(
        docs, lambda texts: {"score": model.scores(texts)}, "score double"
    )


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Compute an L2-normalised (or zero) context vector for each of `BUCKETS` word hash buckets."""
    columns = [f"d{dimension}" for dimension in range(DIMENSIONS)]
    schema = ", ".join(f"{name} long" for name in ["bucket", *columns])
    partial_sums_df = map_batches(
        docs.select(sanitise_text().alias("text")), _count_contexts, schema
    )
    sums = partial_sums_df.groupBy("bucket").agg(*map(F.sum, columns)).toArrow()
    contexts = np.zeros((BUCKETS, DIMENSIONS))
    buckets, *values = (column.to_numpy() for column in sums.columns)
    contexts[buckets] = np.stack(values, axis=1)
    norms = np.linalg.norm(contexts, axis=1, keepdims=True)
    return (contexts / np.maximum(norms, 1)).astype(np.float32)


def pooled_vectors(texts: pa.Array, contexts: np.ndarray) -> np.ndarray:
    """Return features per text: mean word vector, overall and adjacent similarity, log length."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_vectors = _index_vectors(hash_strings(shapes.dictionary))[
        shapes.indices.to_numpy()
    ]
    vectors = np.hstack(
        [contexts[_to_buckets(hash_strings(words.vocabulary))], shape_vectors]
    )
    sums, products = np.zeros((2, len(texts), 2 * DIMENSIONS))
    for row, codes in enumerate(words.per_text()):
        for start in range(0, len(codes), _WORD_BATCH_SIZE):
            chunk = vectors[codes[start : start + _WORD_BATCH_SIZE + 1]]
            sums[row] += chunk[:_WORD_BATCH_SIZE].sum(axis=0)
            products[row] += np.einsum("ij,ij->j", chunk[1:], chunk[:-1])
    counts = words.counts[:, None]
    means = sums / np.maximum(counts, 1)
    similarity_terms = np.hstack([means**2, products / np.maximum(counts - 1, 1)])
    similarities = similarity_terms.reshape(len(texts), 4, DIMENSIONS).sum(axis=2)
    return np.hstack([means, similarities, np.log1p(counts)])


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no labels.

    Uses Platt's label smoothing so that a few easy examples cannot make the model overconfident.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _iter_nonzero_entries(
    hashes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimension and sign of each non-zero entry in the hashes' index vectors."""
    for entry in range(_NONZEROS):
        bits = (hashes >> np.uint64(32 + 8 * entry)).astype(np.int64)
        yield (bits >> 1) % DIMENSIONS, (bits & 1) * 2.0 - 1


def _index_vectors(hashes: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(hashes), DIMENSIONS), np.float32)
    for dimensions, signs in _iter_nonzero_entries(hashes):
        vectors[np.arange(len(hashes)), dimensions] += signs / _NONZEROS**0.5
    return vectors


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flat_sums = np.zeros(BUCKETS * DIMENSIONS)
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"])
    ):
        words = split_words(texts)
        hashes = hash_strings(words.vocabulary)
        same_doc = np.diff(words.owners) == 0
        left = words.codes[:-1][same_doc]
        right = words.codes[1:][same_doc]
        buckets = _to_buckets(hashes)[np.append(left, right)]
        neighbours = np.append(right, left)
        for dimensions, signs in _iter_nonzero_entries(hashes):
            np.add.at(
                flat_sums,
                buckets * DIMENSIONS + dimensions[neighbours],
                signs[neighbours],
            )
    sums = flat_sums.reshape(BUCKETS, DIMENSIONS).astype(np.int64)
    used_buckets = np.flatnonzero(sums.any(axis=1))
    columns = {
        f"d{dimension}": sums[used_buckets, dimension]
        for dimension in range(DIMENSIONS)
    }
    yield pa.record_batch({"bucket": used_buckets, **columns})


def _fit_network(
    contexts: np.ndarray, training: TrainingConfig, texts: pa.Array, labels: np.ndarray
) -> tuple[Network, float]:
    features = np.vstack(
        [pooled_vectors(texts[chunk], contexts) for chunk in slice_by_bytes(texts)]
    )
    held_out = np.arange(len(labels)) % 5 == 4
    network = _train(features[~held_out], labels[~held_out], training)
    return network, fit_temperature(
        network.logits(features[held_out]), labels[held_out]
    )


def _train(
    features: np.ndarray, labels: np.ndarray, training: TrainingConfig
) -> Network:
    rng = np.random.default_rng(training.seed)
    w1 = rng.normal(0, _NUM_FEATURES**-0.5, (_NUM_FEATURES, training.hidden))
    layers = [w1, *np.zeros((2, training.hidden)), np.array([prior_logit(labels)])]
    if not 0 < labels.sum() < len(labels):
        return Network(np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), layers)
    network = Network(features.mean(axis=0), features.std(axis=0) + 0.01, layers)
    optimiser = Adam(layers, training.rate)
    decay = training.weight_decay
    for _ in range(training.steps):
        batch = rng.integers(len(labels), size=training.batch_rows)
        inputs, hidden = network.hidden(features[batch])
        grad_logits = (sigmoid(hidden @ layers[2] + layers[3]) - labels[batch]) / len(
            batch
        )
        grad_hidden = grad_logits[:, None] * layers[2] * (hidden > 0)
        grad_w1 = inputs.T @ grad_hidden + decay * layers[0]
        grad_w2 = grad_logits @ hidden + decay * layers[2]
        optimiser.step(
            [grad_w1, grad_hidden.sum(axis=0), grad_w2, grad_logits.sum(keepdims=True)]
        )
    return network
