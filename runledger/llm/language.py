"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013),
whose elastic-net penalty drives most weights to exactly zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from runledger.llm import texts
from runledger.llm.training import (
    collect_texts,
    fit_temperature,
    sample_labelled_documents,
    log_softmax,
    calibration_mask,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# N-gram hash width. The hash and the text's index within its slice must fit together in a 32-bit sort key.
FEATURE_BITS = 18
_NUM_FEATURES = 1 << FEATURE_BITS
_NO_NGRAM = np.uint32(2**32 - 1)
_MINIBATCH_SIZE = 16
_MIN_STEPS = 600


class FtrlParams(NamedTuple):
    l1: float = 0.02
    l2: float = 0.001
    learning_rate: float = 2.0


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: row i spans `bounds[i]:bounds[i + 1]` of `features` and `values`."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` has shape (languages, active features); `columns` maps inactive features to -1."""

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, batch: pa.Array) -> np.ndarray:
        vectors = _tf_idf(batch, self.idf)
        columns = self.columns[vectors.features]
        active = np.flatnonzero(columns >= 0)
        columns, values, bounds = (
            columns[active],
            vectors.values[active],
            np.searchsorted(active, vectors.bounds),
        )
        scores = [
            texts.reduce_segments(weights.take(columns) * values, bounds)
            for weights in self.weights
        ]
        return np.stack(scores, axis=1).astype(np.float64) / self.temperature


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 12 << 20,
    penalties: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a classifier to predict `lang` from `text`, ignoring rows with a null label or null or empty text.

    Document frequencies use all remaining rows. Weights are fitted on a class-balanced sample capped at `max_documents`
    rows and `max_bytes` of text. With no training examples, the model always predicts `und`.
    """
    docs = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    ).dropna(subset="label")
    idf = compute_idf(docs.filter("text != ''"))
    sample = collect_texts(
        sample_labelled_documents(docs, docs, max_documents, balanced=True).filter(
            "text != ''"
        ),
        max_bytes,
    )
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )

    is_holdout = calibration_mask(labels)
    train_data = _augment_with_excerpts(
        sample["text"].filter(~is_holdout), labels[~is_holdout]
    )
    weights = _train_ftrl(*train_data, idf, len(languages), penalties)
    is_active = weights.any(axis=1)
    columns = np.where(is_active, np.cumsum(is_active) - 1, -1).astype(np.int32)
    model = LanguageModel(
        tuple(languages), idf, columns, np.ascontiguousarray(weights[is_active].T)
    )
    if not is_holdout.any():
        return model
    holdout_texts, holdout_labels = _augment_with_excerpts(
        sample["text"].filter(is_holdout), labels[is_holdout]
    )
    logits = np.concatenate(
        [model.logits(chunk) for chunk in texts.iter_slices(holdout_texts)]
    )
    return replace(model, temperature=fit_temperature(logits, holdout_labels))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `language` and its calibrated probability, `language_score`.

    Each row is classified independently on its full text. Null texts and texts without letters get `und` with score 0.
    Ties go to the language that sorts first. Duplicate rows and other columns are preserved. Empty input returns an
    empty DataFrame.
    """
    if not model.languages:
        return docs.withColumns(
            {"language": lit(UNDETERMINED), "language_score": lit(0.0)}
        )

    def predict(batch: pa.Array) -> pa.Array:
        log_probs = log_softmax(model.logits(batch))
        has_letter = pc.match_substring_regex(batch, r"\pL")
        return texts.struct_array(
            language=pc.if_else(
                has_letter,
                pa.array(model.languages).take(log_probs.argmax(axis=1)),
                UNDETERMINED,
            ),
            language_score=pc.if_else(has_letter, np.exp(log_probs.max(axis=1)), 0.0),
        )

    predictions = docs.withColumn(
        "language", texts.map_texts(predict, "language string, language_score double")
    )
    return predictions.withColumns(
        {name: col("language")[name] for name in ("language", "language_score")}
    )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF over all texts, pre-aggregating counts per partition before the shuffle."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last slot holds the total document count.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for chunk in texts.iter_slices(batch.column(0)):
                doc_freqs += np.bincount(
                    _count_ngrams(chunk).features, minlength=len(doc_freqs)
                )
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "texts": doc_freqs[features]})

    partial_counts = docs.select(texts.sanitize_text()).mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _count_ngrams(batch: pa.Array) -> _SparseVectors:
    """Count hashed n-grams per text after lowercasing and padding both ends with a space."""
    padded = "".join(f" {text} " for text in pc.utf8_lower(batch).to_pylist())
    code_points = np.maximum(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32), ord(" ")
    )
    lengths = pc.utf8_length(batch).to_numpy() + 2
    row_prefixes = np.arange(len(batch) + 1, dtype=np.uint32) << FEATURE_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], lengths)
    ends = np.cumsum(lengths)

    keys = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    hashes = np.zeros_like(code_points)
    for offset, ngram_keys in enumerate(keys):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(code_points, -offset)) * np.uint32(
            0x9E3779B1
        )
        np.bitwise_or(key_prefixes, hashes >> (32 - FEATURE_BITS), out=ngram_keys)
        ngram_keys[ends[:, None] - np.arange(1, offset + 1)] = _NO_NGRAM
    unique_keys, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(unique_keys, row_prefixes)
    return _SparseVectors(
        bounds,
        (unique_keys[: bounds[-1]] & (_NUM_FEATURES - 1)).astype(np.int64),
        counts[: bounds[-1]],
    )


def _tf_idf(batch: pa.Array, idf: np.ndarray) -> _SparseVectors:
    bounds, features, counts = _count_ngrams(batch)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(texts.reduce_segments(values * values, bounds))
    return _SparseVectors(bounds, features, values / np.repeat(norms, np.diff(bounds)))


def _augment_with_excerpts(
    examples: pa.Array, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Append two short random excerpts of each example so that the model also learns to classify short texts."""
    rng, excerpts = np.random.default_rng(0), []
    for text in examples.to_pylist():
        words = text.split()
        for length in (rng.integers(1, 4), rng.integers(4, 16)):
            start = rng.integers(max(len(words) - length, 0) + 1)
            excerpts.append(" ".join(words[start : start + length]))
    return pa.concat_arrays([examples, pa.array(excerpts, examples.type)]), np.append(
        labels, np.repeat(labels, 2)
    )


def _train_ftrl(
    examples: pa.Array,
    labels: np.ndarray,
    idf: np.ndarray,
    num_languages: int,
    penalties: FtrlParams,
) -> np.ndarray:
    """Fit a (features, languages) weight matrix, training for one epoch or `_MIN_STEPS` steps, whichever is longer."""
    z, sq_grad_sums = np.zeros((2, _NUM_FEATURES, num_languages), np.float32)

    def compute_weights(z_values: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z_values) * np.maximum(
            np.abs(z_values) - penalties.l1, 0
        )
        return -soft_thresholded / (
            (0.1 + np.sqrt(sq_sums)) / penalties.learning_rate + penalties.l2
        )

    if len(labels):
        steps = max(_MIN_STEPS, -(-len(labels) // _MINIBATCH_SIZE))
        for batch_indices in np.resize(
            np.random.default_rng(0).permutation(len(labels)), (steps, _MINIBATCH_SIZE)
        ):
            bounds, features, values = _tf_idf(examples.take(batch_indices), idf)
            active, columns = np.unique(features, return_inverse=True)
            inputs = np.zeros((len(batch_indices), len(active)), np.float32)
            inputs[texts.group_ids(np.diff(bounds)), columns] = values

            old_sq_sums = sq_grad_sums[active]
            weights = compute_weights(z[active], old_sq_sums)
            errors = np.exp(log_softmax(inputs @ weights))
            errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
            gradient = inputs.T @ errors
            sq_grad_sums[active] = new_sq_sums = old_sq_sums + gradient * gradient
            z[active] += (
                gradient
                - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                / penalties.learning_rate
                * weights
            )
    return compute_weights(z, sq_grad_sums)
