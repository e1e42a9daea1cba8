"""Shared classifier training utilities: folds, bounded sampling, an optimiser and temperature calibration."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from runledger.llm.texts import sanitize_text
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize, scratch_scope
from runledger.plans.sizes import broadcast_if_small

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 61)


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, balanced: bool = False
) -> DataFrame:
    """Sample up to `max_documents` rows, returning `text`, `label` and a deterministic pseudorandom `rank`.

    `labels` has `doc_id` and `label`. Rows with a null in either column or no matching document are dropped, and
    ids are deduplicated. `balanced` samples evenly across labels, taking all rows of any label that has too few.
    """
    labels = labels.select("doc_id", "label").dropna()
    rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    if balanced:
        counts = broadcast_if_small(labels.groupBy("label").count())
        labels = null_safe_join(labels, counts, ["label"])
        rank = rank * col("count")
    sampled = (
        labels.select("doc_id", "label", rank.alias("rank"))
        .orderBy("rank", "label")
        .limit(max_documents)
    )
    joined = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .withColumn("text", sanitize_text())
    )
    return (
        joined.groupBy("doc_id")
        .agg(*[F.max(name).alias(name) for name in ("text", "label", "rank")])
        .drop("doc_id")
    )


def collect_ranked(sample: DataFrame) -> dict[str, pa.Array]:
    """Collect a bounded sample to the driver as one Arrow array per column, sorted by `rank`."""
    table = sample.toArrow().sort_by("rank")
    return {name: table[name].combine_chunks() for name in table.column_names}


def collect_texts(sample: DataFrame, max_bytes: int) -> dict[str, pa.Array]:
    """Collect whole texts in `rank` order up to `max_bytes` in total, skipping any over a quarter of that limit."""
    text_bytes = octet_length("text")
    with scratch_scope():
        sample = materialize(sample.filter(text_bytes <= max_bytes / 4))
        sizes = collect_ranked(sample.select("rank", text_bytes.alias("bytes")))
        ranks_in_budget = sizes["rank"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy(), dtype=np.int64) <= max_bytes
        ]
        return collect_ranked(
            sample.filter(col("rank") <= float(ranks_in_budget.max(initial=-1.0)))
        )


def calibration_mask(classes: np.ndarray) -> np.ndarray:
    """Return a mask that holds out every fifth example of each class for calibration."""
    holdout = np.zeros(len(classes), bool)
    for label in np.unique(classes):
        holdout[
            np.flatnonzero(classes == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    return holdout


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none."""
    if not len(classes):
        return 1.0
    rows = np.arange(len(classes))
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: log_softmax(logits / temperature)[
                rows, classes
            ].sum(),
        )
    )


class _Moments(NamedTuple):
    mean: np.ndarray
    square: np.ndarray


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._moments = [
            _Moments(np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
