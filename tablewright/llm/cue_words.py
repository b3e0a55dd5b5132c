"""Learn cue words that predict a label, such as the few insults that make a long, otherwise benign text toxic.

Each word is counted in several *forms*: the full word and its fixed-length prefix stems. An unseen
inflection, or a word with punctuation attached, can therefore match words that share its prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import safe_divide
from tablewright.llm.arrays import slice_batches, to_list_array, lengths_to_row_indices
from tablewright.llm.words import SLICE_BYTES, Words

STEM_BYTES = (5, 7)
NUM_FOLDS = 10

# A text's features are the strengths of its top-k cues and the density of all its cues.
_TOP_K_CUES = 3
NUM_CUE_FEATURES = _TOP_K_CUES + 1
# Density is a power mean over all words, so one strong cue outweighs many weak ones.
_DENSITY_POWER = 4

# A form's label rate is estimated at this many standard errors below its observed rate.
_WILSON_Z = 3


class CueScores(NamedTuple):
    """Sorted word form hashes and, per fold, a conservative estimate of P(label | text contains the form)."""

    forms: np.ndarray
    strengths: np.ndarray

    def describe(
        self, words: Words, hashes: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        """Return each text's features, given its fold: the strengths of its top-k distinct words and its cue density."""
        text_indices = lengths_to_row_indices(words.counts)
        strengths = self._of_words(_hash_word_forms(words, hashes), folds[text_indices])
        cue_indices = np.flatnonzero(strengths)
        cue_indices = cue_indices[
            np.lexsort(
                (
                    hashes[cue_indices],
                    -strengths[cue_indices],
                    text_indices[cue_indices],
                )
            )
        ]
        text_indices = text_indices[cue_indices]
        hashes = hashes[cue_indices]
        strengths = strengths[cue_indices]
        power_sums = np.bincount(
            text_indices, strengths**_DENSITY_POWER, minlength=len(folds)
        )
        density = (power_sums / np.maximum(words.counts, 1)) ** (1 / _DENSITY_POWER)

        is_first = (np.diff(text_indices, prepend=-1) != 0) | (
            hashes != np.roll(hashes, 1)
        )
        text_indices = text_indices[is_first]
        strengths = strengths[is_first]
        ranks = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        is_top_k = ranks < _TOP_K_CUES
        top_strengths = np.zeros((len(folds), _TOP_K_CUES))
        top_strengths[text_indices[is_top_k], ranks[is_top_k]] = strengths[is_top_k]
        return np.column_stack([top_strengths, density])

    def _of_words(self, forms: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return each word's strength: the maximum over its forms, or 0 if none is a cue."""
        strengths = np.zeros(len(forms))
        if len(self.forms):
            positions = np.searchsorted(self.forms[:-1], forms)
            word_indices, form_indices = np.nonzero(self.forms[positions] == forms)
            np.maximum.at(
                strengths,
                word_indices,
                self.strengths[
                    folds[word_indices], positions[word_indices, form_indices]
                ],
            )
        return strengths


def learn_cues(examples: DataFrame, label_col: str) -> CueScores:
    """Learn out-of-fold cues: for each ``fold``, all cues in the ``text`` of the *other* folds' examples.

    This prevents target leakage. No document is scored with cues learned from it, so a classifier sees
    the same kind of features in training as at inference.

    A form's strength is the Wilson lower bound on the label rate among the examples that contain it. The form
    is a cue if that exceeds the base rate. Examples in one language therefore do not weaken another's cues.
    """
    labelled = examples.select("fold", F.col(label_col).alias("label"), "text").dropna()
    hashed = labelled.mapInArrow(
        _add_word_forms, f"{labelled.drop('text').schema.toDDL()}, forms array<long>"
    )
    forms = hashed.select(
        "fold", "label", F.explode(F.array_distinct("forms")).alias("form")
    )

    out_of_fold_filters = [F.col("fold") != fold for fold in range(NUM_FOLDS)]
    counts = [
        (F.count_if(out_of_fold & F.col("label")), F.count_if(out_of_fold))
        for out_of_fold in out_of_fold_filters
    ]
    base_rates = labelled.agg(
        *[safe_divide(positives, n) for positives, n in counts]
    ).first()
    strengths = forms.groupBy("form").agg(
        F.array(*[_wilson_lower_bound(positives, n) for positives, n in counts]).alias(
            "strengths"
        )
    )
    candidates = strengths.select(
        "form", F.posexplode("strengths").alias("fold", "strength")
    )
    base_rate = F.array(*map(F.lit, base_rates)).cast("array<double>")[F.col("fold")]
    cue_table = candidates.filter(F.col("strength") > base_rate).toArrow()

    unique_forms, form_indices = np.unique(
        cue_table["form"].to_numpy(), return_inverse=True
    )
    cues = CueScores(unique_forms, np.zeros((NUM_FOLDS, len(unique_forms))))
    cues.strengths[cue_table["fold"].to_numpy(), form_indices] = cue_table[
        "strength"
    ].to_numpy()
    return cues


def _wilson_lower_bound(positives: Column, n: Column) -> Column:
    """Return the lower bound of the Wilson score interval for ``positives`` out of ``n``; null if ``n`` is 0."""
    z_squared = _WILSON_Z**2
    return (
        positives
        + z_squared / 2
        - _WILSON_Z * F.sqrt(positives * safe_divide(n - positives, n) + z_squared / 4)
    ) / (n + z_squared)


def _hash_word_forms(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return one row per word, with the word's hash followed by the hashes of its stems."""
    return np.column_stack([hashes, *map(words.stem_hashes, STEM_BYTES)]).view(np.int64)


def _add_word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        words = Words(batch["text"], lower=True)
        forms = _hash_word_forms(words, words.hashes())
        forms_per_text = to_list_array(forms.ravel(), words.offsets * forms.shape[1])
        yield batch.drop_columns("text").append_column("forms", forms_per_text)
