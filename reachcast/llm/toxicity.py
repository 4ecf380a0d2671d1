"""Score toxicity with logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-proximal (McMahan et al. 2013, "Ad Click Prediction: a View from the
Trenches"). Per-coordinate learning rates let the model learn rare toxic terms quickly, and L1
regularization keeps the weights sparse, so the model is cheap to broadcast. Scoring is a single
scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reachcast.llm.corpus import (
    Columns,
    add_kernel_columns,
    flat_map_chunks,
    labelled_sample,
)
from reachcast.llm.words import (
    Words,
    deduplicate_within_runs,
    from_list_array,
    hash_ngrams,
    hash_spans,
    bounds_to_run_ids,
    run_sums,
    to_list_array,
)
from reachcast.llm.workspace import workspace

_BIAS = 0
_PRIOR_DOCUMENTS = 10

Example = tuple[np.ndarray, int]


@dataclass(frozen=True)
class HashedGrams:
    """Feature hasher that maps text to binary features in ``2 ** bits`` buckets.

    A pattern lists word offsets: ``(0, 1)`` is a bigram and ``(0, 2)`` skips one word. The first
    ``stem_bytes`` bytes of each word are also a feature, so inflected forms share a weight.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    stem_bytes: int = 5
    bits: int = 22

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature indices, excluding the bias, and their bounds."""
        words = Words.terms(texts)
        hashes = words.hashes()
        words_left = words.bounds[1:][bounds_to_run_ids(words.bounds)] - np.arange(
            len(hashes)
        )
        stem_ends = np.minimum(words.ends, words.starts + self.stem_bytes)
        stems = hash_spans(words.data, words.starts, stem_ends)
        # Patterns that run past the end of the text fall back to the stem and get deduplicated.
        grams = [
            np.where(words_left > p[-1], hash_ngrams(hashes, p), stems)
            for p in self.patterns
        ]
        shift = np.uint64(64 - self.bits)
        indices = np.stack(
            [(gram >> shift).astype(np.int32) for gram in (stems, *grams)], 1
        )
        indices = np.maximum(indices.ravel(), _BIAS + 1)
        return deduplicate_within_runs(indices, words.bounds * (len(grams) + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model storing nonzero weights sorted by feature index."""

    features: HashedGrams
    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

        Each row is scored independently on its full text, including duplicates and rows without
        an id. Null or empty text is scored using only the bias term.
        Empty input returns an empty DataFrame.
        """
        features = self.features
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.coordinates, self.weights)
        )

        def score_batch(texts: pa.Array) -> Columns:
            coordinates, weights = broadcast_model.value
            has_weight = np.zeros(1 << features.bits, bool)
            has_weight[coordinates] = True
            indices, bounds = features.of(texts)
            matches = np.flatnonzero(has_weight[indices])
            matched_weights = weights[np.searchsorted(coordinates, indices[matches])]
            margins = run_sums(
                matched_weights, np.searchsorted(matches, bounds), np.float64
            )
            return {"score": _sigmoid(margins + weights[coordinates == _BIAS].sum())}

        scored = add_kernel_columns(docs, score_batch, "score double")
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal trainer for the toxicity model.

    Updates are sequential, so training runs in a single task on a random sample of at most
    ``max_fit_rows`` labelled documents with at most ``max_fit_features`` features in total.
    ``alpha`` and ``beta`` set the learning rates; ``l1`` and ``l2`` the regularization. A feature
    must occur in at least ``min_documents`` sampled documents. Each step drops features at the
    ``dropout`` rate, so all toxic terms in a document get a weight, not just the most frequent.
    """

    features: HashedGrams = HashedGrams()
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.01
    epochs: int = 8
    dropout: float = 0.4
    min_documents: int = 3
    max_fit_rows: int = 12_000
    max_fit_features: int = 24_000_000
    seed: int = 42

    def fit(
        self, docs: DataFrame, labels: DataFrame, label: str = "toxic"
    ) -> ToxicityModel:
        """Fit on documents labelled 0 or 1. If there are none, the model always scores 0.5."""

        def featurize(texts: pa.Array, draws: pa.Array, targets: pa.Array) -> Columns:
            return {
                "draw": draws,
                "label": targets,
                "present": to_list_array(*self.features.of(texts)),
            }

        sample = labelled_sample(docs, labels, label, self.max_fit_rows, self.seed)
        schema = "draw bigint, label int, present array<int>"
        examples = flat_map_chunks(sample, featurize, schema, "draw", "label")
        sorted_df = examples.repartition(1).sortWithinPartitions("draw")
        with workspace(docs.sparkSession) as save:
            fitted = save(
                sorted_df.mapInArrow(self._fit_task, "coordinate bigint, weight double")
            )
            columns = fitted.toArrow().sort_by("coordinate").columns
        return ToxicityModel(self.features, *(column.to_numpy() for column in columns))

    def learn(self, examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
        """Train on the examples and return the indices and values of the nonzero weights."""
        scales = self._feature_values(examples)
        z, sqrt_n = np.zeros((2, len(scales)), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices, label = examples[i]
                indices = indices[scales[indices] > 0]
                active = np.append(
                    indices[rng.random(len(indices)) >= self.dropout], _BIAS
                )
                x = scales[active]
                old_z = z[active]
                old_sqrt_n = sqrt_n[active]
                weights = self._weights(old_z, old_sqrt_n)
                gradient = (float(_sigmoid(weights @ x)) - label) * x
                sqrt_n[active] = new_sqrt_n = np.sqrt(
                    old_sqrt_n * old_sqrt_n + gradient * gradient
                )
                z[active] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        nonzero = np.flatnonzero(np.abs(z) > self.l1)
        return nonzero, self._weights(z[nonzero], sqrt_n[nonzero]) * scales[
            nonzero
        ].astype(np.float64)

    def _feature_values(self, examples: Sequence[Example]) -> np.ndarray:
        """Compute each feature's scale as its absolute naive Bayes log-count ratio.

        This (Wang and Manning 2012) lets a few discriminative words outweigh thousands of others.
        """
        counts = np.zeros((2, 1 << self.features.bits), np.float32)
        for indices, label in examples:
            counts[label, indices] += 1
        frequent = np.flatnonzero(counts.sum(axis=0) >= self.min_documents)
        totals = counts.sum(axis=1, keepdims=True, dtype=np.float64) + 1
        clean, toxic = counts[:, frequent] * (totals.sum() / totals) + _PRIOR_DOCUMENTS
        scales = np.zeros(counts.shape[1], np.float32)
        scales[frequent] = np.abs(np.log(toxic / clean))
        scales[_BIAS] = 1
        return scales

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def _fit_task(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        feature_budget = self.max_fit_features
        for batch in batches:
            values, bounds = from_list_array(batch["present"])
            for i, label in enumerate(batch["label"].to_pylist()):
                if len(indices := values[bounds[i] : bounds[i + 1]]) <= feature_budget:
                    examples.append((indices.copy(), label))
                    feature_budget -= len(indices)
        yield pa.record_batch(list(self.learn(examples)), ["coordinate", "weight"])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
