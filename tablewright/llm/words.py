"""Vectorized word splitting and hashing of words and word windows, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    get_values_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Text is processed in slices of this many bytes so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_LIMB_BYTES = 8
_LIMB_MASKS = np.array([256**size - 1 for size in range(_LIMB_BYTES + 1)], np.uint64)


class Words:
    """The words in a batch of texts, delimited by ASCII whitespace.

    ``starts`` and ``ends`` are the byte offsets of all words in ``data``. Text ``i`` begins at byte
    ``text_starts[i]`` and has ``counts[i]`` words, starting at word index ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        """Split non-null texts into words, first lowercasing ASCII letters if ``lower`` is set."""
        texts = (pc.ascii_lower(texts) if lower else texts).cast(pa.string())
        self.data, self.text_starts = get_values_and_offsets(
            pc.binary_join_element_wise(texts, "", " ")
        )
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed eight bytes at a time."""
        limbs = self._limbs()

        def hash_limbs(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(limbs[starts] & _LIMB_MASKS.take(remaining, mode="clip"))
                + remaining.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_limbs(self.starts, lengths)
        long_words = np.flatnonzero(lengths > _LIMB_BYTES)
        n_extra_limbs = (lengths[long_words] - 1) // _LIMB_BYTES
        word_indices = np.repeat(long_words, n_extra_limbs)
        limb_offsets = _LIMB_BYTES * concat_ranges(1, n_extra_limbs)
        tail_hashes = hash_limbs(
            self.starts[word_indices] + limb_offsets,
            lengths[word_indices] - limb_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_extra_limbs)[:-1]
        )
        return hashes

    def stem_hashes(self, prefix_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``prefix_bytes`` bytes (at most eight) of each word."""
        stems = (
            self._limbs()[self.starts]
            & _LIMB_MASKS[np.minimum(self.ends - self.starts, prefix_bytes)]
        )
        return mix64(stems) + np.uint64(prefix_bytes)

    def _limbs(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian 64-bit integer."""
        padded = np.concatenate([self.data, np.zeros(_LIMB_BYTES, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, base: int
) -> np.ndarray:
    """Compute the polynomial hash of each window of ``values``, modulo 2**64 with an odd ``base``.

    Each hash is the difference of two prefix sums, so its cost is independent of window width. This modulus is
    fast but only suitable for short windows: some patterns of about a thousand values collide for every base.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts])
        * _powers(pow(base, -1, 2**64), len(values))[starts]
    )


def rabin_karp_modulo(
    values: np.ndarray, starts: np.ndarray, width: int, base: int, prime: int
) -> np.ndarray:
    """Like :func:`rabin_karp`, but modulo a ``prime`` below 2**32, so no pattern is especially prone to collisions."""

    def mod_prime(numbers: np.ndarray) -> np.ndarray:
        return numbers - numbers // np.uint64(prime) * np.uint64(prime)

    def mod_powers(factor: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while len(powers) < len(values):
            next_powers = powers[: len(values) - len(powers)] * np.uint64(
                pow(factor, len(powers), prime)
            )
            powers = np.concatenate([powers, mod_prime(next_powers)])
        return powers[: len(values)]

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mod_prime(mod_prime(values) * mod_powers(base)), out=prefix_sums[1:])
    return mod_prime(
        mod_prime(prefix_sums[starts + width] - prefix_sums[starts])
        * mod_powers(pow(base, -1, prime))[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
