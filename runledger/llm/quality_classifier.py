"""Score text quality using random-indexing word vectors and a two-layer neural network.

Each word has a sparse random index vector derived from its hash. Its word vector is the sum of its neighbours' index
vectors over the whole corpus (Sahlgren, "An Introduction to Random Indexing", 2005). Each frequent word has its own
embedding row. Out-of-vocabulary (OOV) words are hashed into separate buckets, so they never collide with frequent ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from runledger.llm import texts
from runledger.llm.training import (
    Adam,
    collect_ranked,
    fit_temperature,
    sample_labelled_documents,
    calibration_mask,
    sigmoid,
)

MAX_WORDS = 1 << 17
OOV_BUCKET_BITS = 15
DIMENSIONS = 32
_INDEX_ENTRIES = 2
_POOLING_BATCH_TOKENS = 1 << 14
_OUTPUT_BATCH_ROWS = 1 << 14
_NUM_FEATURES = DIMENSIONS + 2
# Smooth each text's means with this many extra zero-vector words, since very short texts give noisy estimates.
_PRIOR_WORDS = 4


@dataclass(frozen=True)
class Network:
    """A network with one ReLU hidden layer and one output logit. Features are clipped to the training range."""

    lowest: np.ndarray
    highest: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (
            np.clip(features, self.lowest, self.highest) - self.centre
        ) / self.scale
        hidden = np.maximum(inputs @ self.inner + self.inner_bias, 0)
        return inputs, hidden, hidden @ self.outer + self.outer_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.layers(features)[-1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Uses about 4 MB plus 136 bytes per word in `vocabulary`."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    hidden_units: int = 32,
    max_words: int = MAX_WORDS,
) -> QualityModel:
    """Build word vectors from all of `docs`, and fit the network on at most `max_documents` labelled documents.

    `label` is 1 for good and 0 for bad; null labels are ignored. If there are no labels, every text scores 0.5.
    The vocabulary is limited to `max_words` words.
    """
    vocabulary = build_vocabulary(docs, max_words)
    vectors = build_word_vectors(docs, vocabulary)
    pooled = texts.map_texts(
        lambda batch: texts.matrix_to_list_array(
            _pool_embeddings(vocabulary, vectors, batch)
        ),
        "array<double>",
    )
    sample_df = sample_labelled_documents(docs, labels, max_documents)
    examples = collect_ranked(
        sample_df.select("rank", col("label").cast("int"), pooled.alias("features"))
    )
    features = examples["features"].flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    targets = examples["label"].to_numpy()

    holdout_mask = calibration_mask(targets)
    logits = _fit_network(
        features[~holdout_mask], targets[~holdout_mask], hidden_units
    ).layers(features[holdout_mask])[-1]
    temperature = fit_temperature(
        np.stack([np.zeros_like(logits), logits], axis=1), targets[holdout_mask]
    )
    network = replace(
        _fit_network(features, targets, hidden_units), temperature=temperature
    )
    return QualityModel(vocabulary, vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `quality`, the probability that a text is good.

    Each row is scored independently on its full text. A null or empty text gets the score of the zero vector.
    Duplicate rows and other columns are preserved; empty input yields empty output.
    """

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            model.network.probabilities(
                _pool_embeddings(model.vocabulary, model.vectors, batch)
            )
        )

    return docs.withColumn("quality", texts.map_texts(score_batch, "double"))


def build_vocabulary(docs: DataFrame, max_words: int = MAX_WORDS) -> np.ndarray:
    """Return the sorted hashes of the most frequent words.

    Words that occur only once are excluded so that they populate the OOV buckets used for unseen words.
    """
    partial_counts_df = docs.select(texts.sanitize_text()).mapInArrow(
        _count_words, "word long, count long"
    )
    counts_df = (
        partial_counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > 1)
    )
    top_words_df = (
        counts_df.orderBy(desc("count"), "word").limit(max_words).select("word")
    )
    return np.sort(top_words_df.toArrow()["word"].to_numpy().view(np.uint64))


def build_word_vectors(
    docs: DataFrame, vocabulary: np.ndarray | None = None
) -> np.ndarray:
    """Return an embedding matrix with a unit or zero vector for each vocabulary word and OOV bucket.

    `vocabulary` defaults to the most frequent words. Each task pre-aggregates its context sums before the shuffle.
    """
    vocabulary = build_vocabulary(docs) if vocabulary is None else vocabulary
    sum_contexts = partial(_sum_contexts, vocabulary)
    partial_sums_df = docs.select(texts.sanitize_text()).mapInArrow(
        sum_contexts, "row long, context array<long>"
    )
    sum_exprs = [
        F.sum(col("context")[dim]).alias(str(dim)) for dim in range(DIMENSIONS)
    ]
    rows, *columns = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("row").agg(*sum_exprs).toArrow().columns
    )
    vectors = np.zeros((_embedding_row_count(vocabulary), DIMENSIONS), np.float32)
    if len(rows):
        order = np.argsort(rows)
        vectors[rows[order]] = _whiten(np.stack(columns, axis=1)[order])
    return vectors


def _whiten(sums: np.ndarray) -> np.ndarray:
    """Apply ZCA whitening to context sums, which are correlated because all words co-occur with the frequent ones."""
    weights = np.linalg.norm(sums, axis=1) + 1
    contexts = _l2_normalise(np.sign(sums) * np.sqrt(np.abs(sums)))
    contexts -= np.average(contexts, axis=0, weights=weights)
    eigenvalues, eigenvectors = np.linalg.eigh(
        contexts.T * weights @ contexts / weights.sum()
    )
    return _l2_normalise(
        contexts @ (eigenvectors / np.sqrt(eigenvalues + 1e-6)) @ eigenvectors.T
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _embedding_row_count(vocabulary: np.ndarray) -> int:
    return len(vocabulary) + (1 << OOV_BUCKET_BITS)


def _rows(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its embedding row: its vocabulary index, or an OOV bucket after the vocabulary rows."""
    encoded = pa.array(hashes).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    vocab_indices = np.searchsorted(vocabulary, unique_hashes)
    is_known = vocab_indices < len(vocabulary)
    is_known[is_known] = vocabulary[vocab_indices[is_known]] == unique_hashes[is_known]
    oov_indices = len(vocabulary) + (
        unique_hashes >> np.uint64(64 - OOV_BUCKET_BITS)
    ).view(np.int64)
    return np.where(is_known, vocab_indices, oov_indices)[encoded.indices.to_numpy()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in texts.iter_slices(batch.column(0)):
            counts = pa.array(
                texts.terms(text_slice, with_marks=True).hashes().view(np.int64)
            ).value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "count"])


def _sum_contexts(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((_embedding_row_count(vocabulary), DIMENSIONS), np.int64)
    for batch in batches:
        for text_slice in texts.iter_slices(batch.column(0)):
            tokens = texts.terms(text_slice, with_marks=True)
            hashes = tokens.hashes()
            left = np.flatnonzero(np.diff(tokens.owners) == 0)
            row_offsets = _rows(vocabulary, hashes) * DIMENSIONS
            # One hash byte determines the dimension and sign of an index vector entry. Left and right neighbours
            # use different bytes, which encodes word order.
            hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
            for side, (word, neighbour) in enumerate(
                [(left, left + 1), (left + 1, left)]
            ):
                for byte_index in range(
                    side * _INDEX_ENTRIES, (side + 1) * _INDEX_ENTRIES
                ):
                    codes = hash_bytes[neighbour, byte_index]
                    np.add.at(
                        sums.ravel(),
                        row_offsets[word] + codes % DIMENSIONS,
                        np.where(codes < 128, 1, -1),
                    )
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    for rows in np.split(
        nonzero_rows, range(_OUTPUT_BATCH_ROWS, len(nonzero_rows), _OUTPUT_BATCH_ROWS)
    ):
        yield pa.record_batch(
            {"row": rows, "context": texts.matrix_to_list_array(sums[rows])}
        )


def _pool_embeddings(
    vocabulary: np.ndarray, vectors: np.ndarray, batch: pa.Array
) -> np.ndarray:
    """Return each text's mean word vector and its mean cosine similarities over all word pairs and adjacent pairs."""
    tokens = texts.terms(batch, with_marks=True)
    rows = _rows(vocabulary, tokens.hashes())
    smoothed_counts = tokens.counts + _PRIOR_WORDS
    sums = np.zeros((len(batch), DIMENSIONS))
    adjacent_cosines = np.zeros(len(rows))
    for start in range(0, len(rows), _POOLING_BATCH_TOKENS):
        block = vectors.take(rows[start : start + _POOLING_BATCH_TOKENS + 1], axis=0)
        adjacent_cosines[start + 1 : start + len(block)] = np.einsum(
            "ij,ij->i", block[:-1], block[1:]
        )
        block = block[:_POOLING_BATCH_TOKENS].astype(np.float64)
        sums += texts.reduce_segments(
            block, np.clip(tokens.bounds - start, 0, len(block))
        )
    adjacent_cosines[tokens.bounds[:-1][tokens.counts > 0]] = 0
    pairwise_similarity = ((sums * sums).sum(axis=1) - tokens.counts) / smoothed_counts
    return (
        np.column_stack(
            [
                sums,
                pairwise_similarity,
                texts.reduce_segments(adjacent_cosines, tokens.bounds),
            ]
        )
        / smoothed_counts[:, None]
    )


def _fit_network(
    features: np.ndarray, targets: np.ndarray, hidden_units: int, steps: int = 2000
) -> Network:
    """Train the network on random mini-batches, minimising log loss with weight decay."""
    rng = np.random.default_rng(0)
    hidden_weights = rng.normal(0, _NUM_FEATURES**-0.5, (_NUM_FEATURES, hidden_units))
    weights = [
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not len(targets):
        return Network(*np.zeros((3, _NUM_FEATURES)), np.ones(_NUM_FEATURES), *weights)
    # Scale the mean vector's total variance to that of one feature so its dimensions do not dominate the others.
    scale = (features.std(axis=0) + 1e-3) * np.where(
        np.arange(_NUM_FEATURES) < DIMENSIONS, DIMENSIONS**0.5, 1
    )
    network = Network(
        features.min(axis=0),
        features.max(axis=0),
        features.mean(axis=0),
        scale,
        *weights,
    )
    optimiser = Adam(weights, rate=0.005)
    weight_decay = 0.5 / len(targets)
    for batch_indices in rng.integers(len(targets), size=(steps, 128)):
        inputs, hidden, logits = network.layers(features[batch_indices])
        logit_grads = (sigmoid(logits) - targets[batch_indices]) / len(batch_indices)
        hidden_grads = np.outer(logit_grads, network.outer) * (hidden > 0)
        optimiser.step(
            [
                inputs.T @ hidden_grads + weight_decay * network.inner,
                hidden_grads.sum(axis=0),
                hidden.T @ logit_grads + weight_decay * network.outer,
                logit_grads.sum(keepdims=True),
            ]
        )
    return network
