"""Shared classifier utilities: size-limited training samples and gradient descent."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, octet_length, xxhash64

from loanstream.llm.workers import map_batches, sanitise_text
from loanstream.runtime.local_rows import create_local_table
from loanstream.runtime.scratch import materialize

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes for a training sample."""

    rows: int = 20_000
    text_bytes: int = 24 << 20


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    The result is false for a null id.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def aggregate_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one row per labelled ``doc_id``, with the mean of its labels as ``label``."""
    valid_labels = labels.select(
        "doc_id", col(label_column).cast("double").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a materialized training sample with columns ``draw``, ``text`` and ``label``.

    ``labels`` is the output of `aggregate_labels`. Texts are sampled in order of their hash
    (``draw``), deduplicated, and never truncated.
    """
    texts = docs.select("doc_id", sanitise_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size"))
    labelled = sizes.join(labels, "doc_id").groupBy("draw", "size").agg(avg("label"))
    selected, remaining_bytes = [], limits.text_bytes
    for text_hash, size, label in labelled.orderBy("draw").limit(limits.rows).collect():
        if size <= remaining_bytes:
            selected.append((text_hash, label))
            remaining_bytes -= size
    sample_labels = broadcast(
        create_local_table(docs.sparkSession, selected, "draw long, label double")
    )
    return materialize(
        texts.join(sample_labels, "draw").select("draw", "text", "label").distinct()
    )


def fit_on_executor(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], Model]
) -> Model:
    """Call ``fit(texts, labels)`` on a `labelled_sample` sorted by ``draw``.

    Training runs on an executor, where Spark can retry it. Only the model is sent to the driver.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches)).sort_by("draw")
        model = fit(rows["text"], rows["label"].to_numpy())
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    if sample.isEmpty():
        return fit(pa.array([], pa.string()), np.empty(0))
    (model_row,) = map_batches(
        sample.coalesce(1), fit_partition, "model binary"
    ).collect()
    return pickle.loads(model_row.model)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to be finite for any sample."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        rate = self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        updates = zip(self._parameters, self._moments, gradients, strict=True)
        for param, (first_moment, second_moment), gradient in updates:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
