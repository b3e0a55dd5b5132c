"""An additive logistic model that classifies documents using text statistics or cue words."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    get_values_and_offsets,
    slice_batches,
    to_list_array,
    mix64,
    lengths_to_row_indices,
)
from tablewright.llm.cue_words import CueScores
from tablewright.llm.words import SLICE_BYTES, Words

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~[]",
    "line_breaks": b"\n",
}
STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "distinct_word_pairs",
    "stutter",
)

_SHORT_WORD_LENGTH = 3
_KNOT_QUANTILES = (0, 0.01, 0.03, 0.1, 0.15, 0.3, 0.7, 0.85, 0.9, 0.97, 0.99, 1)
_DOCUMENT_BITS = 20
_L2_PENALTY = 0.3
_CONVERGENCE_TOLERANCE = 1e-8


class TextClassifier(NamedTuple):
    """Models log-odds as ``intercept`` plus a piecewise linear function per feature, with ``heights`` at its ``knots``.

    ``base_log_odds`` is the prior log-odds of the training labels.
    """

    knots: list[np.ndarray]
    heights: list[np.ndarray]
    intercept: float
    base_log_odds: float

    def log_odds(self, features_col: str) -> Column:
        """Predict the log-odds of label 1 from a feature column added by :func:`with_features`."""

        @F.arrow_udf("double")
        def predict(column: pa.Array) -> pa.Array:
            values = _to_feature_matrix(column, len(self.knots))
            return pa.array(
                self.intercept + sum(map(np.interp, values.T, self.knots, self.heights))
            )

        return predict(features_col)


def with_features(docs: DataFrame, cues: CueScores) -> DataFrame:
    """Replace the non-null ``text`` column with its ``statistics`` and the ``cues`` features for the row's ``fold``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            words = Words(batch["text"], lower=True)
            hashes = words.hashes()
            statistics = _to_feature_column(
                _compute_text_statistics(batch["text"], words, hashes)
            )
            cue_features = _to_feature_column(
                cues.describe(words, hashes, batch["fold"].to_numpy())
            )
            yield batch.drop_columns("text").append_column(
                "statistics", statistics
            ).append_column("cues", cue_features)

    schema = f"{docs.drop('text').schema.toDDL()}, statistics array<float>, cues array<float>"
    return docs.mapInArrow(extract_features, schema)


def fit_classifier(
    examples: pa.Table, features_col: str, n_features: int, label_col: str
) -> TextClassifier:
    """Fit a classifier for the boolean ``label_col``, skipping nulls. With no examples, it predicts even odds."""
    labeled = examples.select([features_col, label_col]).drop_null()
    features = _to_feature_matrix(labeled[features_col].combine_chunks(), n_features)
    labels = labeled[label_col].to_numpy().astype(float)
    knots = [
        np.unique(np.quantile(values, _KNOT_QUANTILES)) if len(values) else np.zeros(1)
        for values in features.T
    ]
    # One 0-to-1 ramp basis function per pair of adjacent knots, centred so the penalty does not affect the base rate.
    scaled = [
        (values[:, None] - points[:-1]) / np.diff(points)
        for values, points in zip(features.T, knots, strict=True)
    ]
    ramps = np.clip(np.hstack(scaled), 0, 1)
    means = ramps.sum(axis=0) / max(len(labels), 1)
    weights = _fit_logistic_regression(
        np.column_stack([np.ones(len(labels)), ramps - means]), labels
    )
    weights_by_feature = np.split(
        weights[1:], np.cumsum([len(points) - 1 for points in knots])[:-1]
    )
    return TextClassifier(
        knots,
        [
            np.concatenate([[0], np.cumsum(ramp_weights)])
            for ramp_weights in weights_by_feature
        ],
        float(weights[0] - means @ weights[1:]),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )


def _fit_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize the L2-regularized log loss with Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - labels) + _L2_PENALTY * weights
        step = np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design
            + _L2_PENALTY * np.eye(len(weights)),
            gradient,
        )
        current_loss = loss(weights)
        if gradient @ step <= _CONVERGENCE_TOLERANCE * (1 + current_loss):
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _to_feature_matrix(features: pa.Array, n_features: int) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, n_features).astype(float)


def _to_feature_column(features: np.ndarray) -> pa.Array:
    return to_list_array(
        features.astype(np.float32).ravel(),
        np.arange(len(features) + 1) * features.shape[1],
    )


def _compute_text_statistics(
    column: pa.Array, words: Words, hashes: np.ndarray
) -> np.ndarray:
    data, offsets = get_values_and_offsets(column)
    texts = np.split(data, offsets[1:-1])
    byte_freqs = np.array(
        [np.bincount(text, minlength=256) / max(len(text), 1) for text in texts]
    )
    doc_indices = lengths_to_row_indices(words.counts)
    lengths = words.ends - words.starts
    previous_hashes = np.where(
        np.diff(doc_indices, prepend=-1) == 0, np.roll(hashes, 1), 0
    )

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, minlength=len(texts)) / np.maximum(
            words.counts, 1
        )

    def distinct_ratio(values: np.ndarray) -> np.ndarray:
        keys = np.sort(
            doc_indices << (63 - _DOCUMENT_BITS)
            | (values >> np.uint64(_DOCUMENT_BITS + 1)).view(np.int64)
        )
        return mean_per_word(doc_indices[np.diff(keys, prepend=-1) != 0])

    return np.column_stack(
        [
            *[
                byte_freqs[:, list(byte_class)].sum(axis=1)
                for byte_class in BYTE_CLASSES.values()
            ],
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
                axis=1
            ),
            np.log1p(words.counts),
            mean_per_word(doc_indices, lengths),
            mean_per_word(doc_indices[lengths <= _SHORT_WORD_LENGTH]),
            distinct_ratio(hashes),
            distinct_ratio(mix64(previous_hashes) + hashes),
            mean_per_word(doc_indices[hashes == previous_hashes]),
        ]
    )
