"""Choose the prefix length, number of passes and signature length for a sort-based LSH search over vectors.

A random projection gives two vectors the same sign with probability ``1 - angle / pi``. Unrelated vectors
biased toward a common direction agree on most signs, so separating them takes a longer prefix, and then
more passes for every matching pair to collide. The false-negative rate depends only on the prefix length
and number of passes, so an unrepresentative sample increases cost but does not weaken the recall guarantee.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

KEY_BITS = 64

# Minimum and maximum signature length, in 64-bit words.
_SIGNATURE_WORD_BOUNDS = (4, 32)
# A matching pair's Hamming distance exceeds its mean by this many standard deviations with probability below 1e-8.
_LINK_SIGMAS = 7
# A typical unrelated pair should lie this many standard deviations beyond that cutoff.
_UNRELATED_SIGMAS = 4
# A window holds at least this many prefix buckets when the vectors are uniformly distributed.
_DENSITY_SAFETY_FACTOR = 4
# Assumed cost per vector of one more sort pass, measured in comparisons.
_PASS_COST = 128


class PassPlan(NamedTuple):
    """Search parameters. Vectors whose keys share ``prefix_bits`` leading bits in any of the ``passes`` are always compared."""

    prefix_bits: int
    passes: int
    signature_bits: int


def plan_passes(
    sample: np.ndarray, n_vectors: int, angle: float, window: int, miss_rate: float
) -> PassPlan:
    """Return the cheapest plan that misses a pair at ``angle`` with probability at most ``miss_rate``.

    ``sample`` holds a subset of the ``n_vectors`` as unit-length rows. Pairs within twice the angle are excluded
    from the cost estimate, since no prefix separates the members of a dense cluster.
    """
    cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    angles = np.arccos(np.clip(cosines, -1, 1))
    unrelated_flip_rates = angles[angles > 2 * angle] / math.pi
    match_flip_rate = angle / math.pi

    min_prefix_bits = math.ceil(
        math.log2(max(_DENSITY_SAFETY_FACTOR * n_vectors / window, 2))
    )
    prefix_lengths = np.arange(min_prefix_bits, KEY_BITS + 1)
    passes = math.log(miss_rate) / np.log1p(-((1 - match_flip_rate) ** prefix_lengths))
    bucket_sizes = (
        n_vectors
        * ((1 - unrelated_flip_rates) ** prefix_lengths[:, None]).sum(axis=1)
        / max(len(angles), 1)
    )
    best = np.argmin(passes * (_PASS_COST + bucket_sizes))
    return PassPlan(
        int(prefix_lengths[best]),
        math.ceil(passes[best]),
        _choose_signature_bits(match_flip_rate, unrelated_flip_rates),
    )


def max_hamming_distance(signature_bits: np.ndarray, angle: float) -> np.ndarray:
    """Return the Hamming distance cutoff for the signatures of two vectors within ``angle``."""
    expected = signature_bits * angle / math.pi
    return expected + _LINK_SIGMAS * np.sqrt(expected + 1)


def _choose_signature_bits(
    match_flip_rate: float, unrelated_flip_rates: np.ndarray
) -> int:
    """Return a signature length that separates a match from a typical unrelated pair, given their fractions of differing bits."""
    n_words = 0
    if len(unrelated_flip_rates):
        median_flip_rate = np.median(unrelated_flip_rates)
        margin = _LINK_SIGMAS * math.sqrt(
            match_flip_rate
        ) + _UNRELATED_SIGMAS * math.sqrt(median_flip_rate)
        n_words = math.ceil((margin / (median_flip_rate - match_flip_rate)) ** 2 / 64)
    return 64 * int(np.clip(n_words, *_SIGNATURE_WORD_BOUNDS))
