"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or not, using the word, its prefixes and its neighbours as features. Word-level training
labels come from annotated spans or, when only document-level labels are available, from cues: the words and stems that
best predict which documents are toxic.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runledger.llm import crf, texts
from runledger.llm.training import (
    Adam,
    collect_texts,
    sample_labelled_documents,
    sigmoid,
)

STEM_BYTES = (4, 5, 6, 7, 8)
MIN_CUE_PRECISION = 0.8
MIN_CUE_DOCUMENTS = 3

_PREFILTER_BITS = 20
_TRAINING_SLICE_BYTES = 1 << 17
_TRAINING_STEPS = 400
# Each selected cue multiplies the weight of the documents it occurs in by this factor when later cues are scored.
_MIN_UNEXPLAINED_RATIO = 0.9


class _FeatureIndex:
    """Maps 64-bit feature hashes to ids. A prefilter on the top bits rejects most misses before the binary search."""

    def __init__(self, features: np.ndarray):
        self.features = np.unique(features)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._slots(self.features)] = True

    @staticmethod
    def _slots(features: np.ndarray) -> np.ndarray:
        return (features >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and feature id of each indexed feature in a matrix with one column per word."""
        flat_features = features.ravel()
        candidates = np.flatnonzero(self._sieve.take(self._slots(flat_features)))
        feature_ids = np.searchsorted(self.features[:-1], flat_features[candidates])
        is_match = self.features[feature_ids] == flat_features[candidates]
        return candidates[is_match] % max(features.shape[1], 1), feature_ids[is_match]


class _FeatureSequences(NamedTuple):
    """Sparse features for a batch of texts: sequence offsets, plus parallel arrays of word indices and feature ids."""

    bounds: np.ndarray
    words: np.ndarray
    features: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        return texts.positions_in_group(np.diff(self.bounds)) == 0


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters and logistic weights that map marginals to a score. The training sample bounds the model size."""

    index: _FeatureIndex
    weights: np.ndarray
    bias: np.ndarray
    coupling: np.ndarray
    calibration: np.ndarray

    def marginals(self, sequences: _FeatureSequences) -> crf.Marginals:
        scores = self.bias + np.bincount(
            sequences.words, self.weights[sequences.features], sequences.bounds[-1]
        )
        return crf.marginals(scores, self.coupling.item(), sequences.is_first)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train a toxicity model on at most `max_documents` labelled documents and `max_bytes` of text.

    `label` is either a document-level 1 or 0, or an array of toxic spans as (`start`, `end`) code point offsets.
    Null labels are ignored. Without toxic examples, the model tags nothing and all scores are low.
    """
    sample = collect_texts(
        sample_labelled_documents(docs, labels, max_documents), max_bytes
    )
    batches = list(
        texts.iter_slices(sample["text"].cast(pa.string()), _TRAINING_SLICE_BYTES)
    )
    offsets = texts.group_offsets([len(batch) for batch in batches])
    label_batches = [
        sample["label"].slice(offset, len(batch))
        for offset, batch in zip(offsets, batches)
    ]
    if pa.types.is_list(sample["label"].type):
        is_toxic = sample["label"].value_lengths().to_numpy() > 0
        tags = list(map(_tags_from_spans, batches, label_batches))
    else:
        is_toxic = np.asarray(sample["label"]) > 0
        tags = _tags_from_cues(batches, [np.asarray(x) > 0 for x in label_batches])

    index = _build_feature_index(batches, tags)
    sequence_batches = [_build_sequences(_tokenize(batch), index) for batch in batches]
    model = _fit_crf(index, sequence_batches, tags)
    doc_features = [
        _document_features(model.marginals(sequences).single, sequences.bounds)
        for sequences in sequence_batches
    ]
    return replace(
        model, calibration=_calibrate(model.calibration, doc_features, is_toxic)
    )


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `toxicity`, a score from 0 to 1, and `toxic_spans`.

    A span is a run of words with toxicity probability above 0.5. It has zero-based code point offsets `start` and
    `end` (exclusive), and the maximum `probability` of its words. Each row is tagged independently on its full text.
    Null or empty text gets no spans and the baseline score. Duplicate rows and other columns are preserved; empty
    input returns an empty DataFrame.
    """

    def tag_batch(batch: pa.Array) -> pa.Array:
        words = _tokenize(batch)
        word_probs = model.marginals(_build_sequences(words, model.index)).single
        scores = sigmoid(
            (_document_features(word_probs, words.bounds) * model.calibration).sum(
                axis=1
            )
        )
        return texts.struct_array(
            toxicity=scores, toxic_spans=_extract_spans(words, word_probs)
        )

    result_type = "toxicity double, toxic_spans array<struct<start: long, end: long, probability: double>>"
    tagged_df = docs.withColumn("toxicity", texts.map_texts(tag_batch, result_type))
    return tagged_df.withColumns(
        {name: col("toxicity")[name] for name in ("toxicity", "toxic_spans")}
    )


def _tokenize(batch: pa.Array) -> texts.Tokens:
    return texts.terms(pc.utf8_lower(batch), with_marks=False)


def _unigram_features(words: texts.Tokens) -> np.ndarray:
    """Return one column per word: its hash, then its prefix stem hashes. Words shorter than a stem are used whole."""
    lengths = words.ends - words.starts
    stems = [
        texts.hash_spans(words.data, words.starts, np.minimum(lengths, size))
        for size in STEM_BYTES
    ]
    return (
        np.stack([words.hashes(), *stems])
        + np.arange(1 + len(stems), dtype=np.uint64)[:, None]
    )


def _extract_features(words: texts.Tokens) -> np.ndarray:
    """Return each word's unigram features, plus its bigrams with the previous and next word."""
    unigrams = _unigram_features(words)
    is_first = texts.positions_in_group(words.counts) == 0
    prev_hashes = np.where(is_first, np.uint64(1), np.roll(unigrams[0], 1))
    next_hashes = np.roll(np.where(is_first, np.uint64(2), ~unigrams[0]), -1)
    return np.vstack(
        [
            unigrams,
            texts.extend_hashes(unigrams[0], prev_hashes),
            texts.extend_hashes(unigrams[0], next_hashes),
        ]
    )


def _build_sequences(words: texts.Tokens, index: _FeatureIndex) -> _FeatureSequences:
    return _FeatureSequences(
        words.bounds,
        *(indices.astype(np.int32) for indices in index.find(_extract_features(words)))
    )


def _concat_arrays(arrays: Sequence[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *arrays])


def _extract_spans(words: texts.Tokens, word_probs: np.ndarray) -> pa.Array:
    spans = texts.runs(word_probs, words.bounds, word_probs > 0.5)
    byte_offsets = np.stack([words.starts[spans.starts], words.ends[spans.ends - 1]])
    starts, ends = texts.count_code_points(
        words.data, words.origins[spans.owners], byte_offsets
    )
    max_probs = np.maximum.reduceat(word_probs, spans.starts)
    return texts.list_array(
        spans.bounds, texts.struct_array(start=starts, end=ends, probability=max_probs)
    )


def _tags_from_spans(batch: pa.Array, spans: pa.Array) -> np.ndarray:
    words = _tokenize(batch)
    text_ids = words.owners
    starts, ends = texts.count_code_points(
        words.data, words.origins[text_ids], np.stack([words.starts, words.ends])
    )
    tags = np.zeros(len(text_ids), bool)
    for text_id, span in zip(
        spans.value_parent_indices().to_pylist(), spans.flatten().to_pylist()
    ):
        if span and None not in (span["start"], span["end"]):
            tags |= (
                (text_ids == text_id) & (starts < span["end"]) & (ends > span["start"])
            )
    return tags


def _feature_occurrences(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's unigram features and text index, deduplicated per text so repeats don't inflate counts."""
    words = _tokenize(batch)
    features = _unigram_features(words)
    text_ids = words.owners
    _, first_indices = np.unique(
        texts.extend_hashes(features[0], text_ids), return_index=True
    )
    return features[:, first_indices], text_ids[first_indices]


def _tags_from_cues(
    batches: list[pa.Array], toxic_masks: list[np.ndarray]
) -> list[np.ndarray]:
    """Derive word-level labels by tagging the words in toxic documents that match a cue."""
    cues = _FeatureIndex(_find_cues(batches, toxic_masks))
    tags = []
    for batch, is_toxic in zip(batches, toxic_masks):
        words = _tokenize(batch)
        has_cue = (
            np.bincount(
                cues.find(_unigram_features(words))[0], minlength=len(words.starts)
            )
            > 0
        )
        tags.append(has_cue & is_toxic[words.owners])
    return tags


def _find_cues(batches: list[pa.Array], toxic_masks: list[np.ndarray]) -> np.ndarray:
    """Greedily select the highest-scoring features among the words not yet covered by an earlier cue."""
    toxic_texts = pa.concat_arrays(
        [pa.array([], pa.string()), *map(pa.Array.filter, batches, toxic_masks)]
    )
    unigrams, text_ids = _feature_occurrences(toxic_texts)
    features, feature_ids = np.unique(unigrams, return_inverse=True)
    doc_freqs = np.bincount(
        np.unique(feature_ids * len(toxic_texts) + text_ids) // max(len(toxic_texts), 1)
    )
    index = _FeatureIndex(features[doc_freqs >= MIN_CUE_DOCUMENTS])
    word_indices, feature_ids = index.find(unigrams)

    clean_counts = np.zeros(len(index.features))
    n_clean_words = 0
    for batch, is_toxic in zip(batches, toxic_masks):
        clean_unigrams, _ = _feature_occurrences(batch.filter(~is_toxic))
        clean_counts += np.bincount(
            index.find(clean_unigrams)[1], minlength=len(clean_counts)
        )
        n_clean_words += clean_unigrams.shape[1]
    scores = _score_cues(
        np.bincount(feature_ids),
        clean_counts,
        (len(text_ids) + 1) / (len(text_ids) + n_clean_words + 2),
    )

    doc_weights = np.ones(len(toxic_texts))
    cues = []
    is_candidate = scores[feature_ids] > 0
    while is_candidate.any():
        word_indices = word_indices[is_candidate]
        feature_ids = feature_ids[is_candidate]
        total_scores = np.bincount(
            feature_ids, scores[feature_ids] * doc_weights[text_ids[word_indices]]
        )
        # Stop at the noise floor: the best of n features scores about log(n) nats by chance alone.
        if total_scores.max() < np.log(len(scores)):
            break
        cues.append(total_scores.argmax())
        covered_words = word_indices[feature_ids == cues[-1]]
        doc_weights[text_ids[covered_words]] *= _MIN_UNEXPLAINED_RATIO
        is_candidate = ~np.isin(word_indices, covered_words)
    return index.features[cues]


def _score_cues(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each feature's log-likelihood ratio against `base_rate` per toxic occurrence, or 0 if precision is low."""
    precision = toxic_counts / (toxic_counts + clean_counts + 0.01)
    gain = np.log(precision / base_rate) + (1 / precision - 1) * np.log(
        (1 - precision) / (1 - base_rate)
    )
    return np.where(
        precision >= base_rate + MIN_CUE_PRECISION * (1 - base_rate), gain, 0
    )


def _build_feature_index(
    batches: list[pa.Array], tags: list[np.ndarray]
) -> _FeatureIndex:
    """Index the features of words tagged as toxic. Only these features get a model weight."""
    return _FeatureIndex(
        _concat_arrays(
            [
                _extract_features(_tokenize(batch))[:, batch_tags].ravel()
                for batch, batch_tags in zip(batches, tags)
            ],
            np.uint64,
        )
    )


def _fit_crf(
    index: _FeatureIndex,
    sequence_batches: list[_FeatureSequences],
    tags: list[np.ndarray],
    l2_penalty: float = 0.05,
) -> ToxicityModel:
    """Maximise the L2-regularised log-likelihood of the tags; its gradient is observed minus expected feature counts."""
    base_rate = (sum(map(np.sum, tags)) + 1e-3) / (sum(map(len, tags)) + 1)
    parameters = [
        np.zeros(len(index.features)),
        np.log([base_rate / (1 - base_rate)]),
        np.zeros(1),
    ]
    model = ToxicityModel(index, *parameters, np.array([-3.0, 4.0, 2.0, 0.0]))
    optimiser = Adam(parameters, rate=0.1)
    for step in range(
        max(_TRAINING_STEPS, 2 * len(sequence_batches)) if len(index.features) else 0
    ):
        sequences = sequence_batches[step % len(sequence_batches)]
        batch_tags = tags[step % len(sequence_batches)]
        marginals = model.marginals(sequences)
        errors = marginals.single - batch_tags
        pair_errors = marginals.with_previous - (
            batch_tags & np.roll(batch_tags, 1) & ~sequences.is_first
        )
        weight_grad = np.bincount(
            sequences.features, errors[sequences.words], len(model.weights)
        )
        decay = l2_penalty / len(sequence_batches)
        optimiser.step(
            [
                weight_grad + decay * model.weights,
                errors.sum(),
                pair_errors.sum() + decay * model.coupling,
            ]
        )
    return model


def _document_features(word_probs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-document features: intercept, maximum marginal, and log-scaled soft count and density of toxic words.

    Marginals are squared before summing so that small probabilities don't accumulate over a long clean document.
    """
    soft_counts = texts.reduce_segments(word_probs * word_probs, offsets)
    per_thousand_words = 1000 * soft_counts / np.maximum(np.diff(offsets), 1)
    max_probs = texts.reduce_segments(word_probs, offsets, np.maximum)
    return np.column_stack(
        [
            np.ones(len(soft_counts)),
            max_probs,
            np.log1p(soft_counts),
            np.log1p(per_thousand_words),
        ]
    )


def _calibrate(
    prior: np.ndarray, doc_features: list[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression of document labels on document features, regularised towards `prior`."""
    weights = prior.copy()
    if is_toxic.any():
        inputs = np.concatenate(doc_features)
        optimiser = Adam([weights], rate=0.05)
        for _ in range(_TRAINING_STEPS):
            optimiser.step(
                [inputs.T @ (sigmoid(inputs @ weights) - is_toxic) + weights - prior]
            )
    return weights
