"""Vectorized feature hashing of word n-grams over a batch of texts."""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    get_values_and_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

# Words consist of digits, letters and non-ASCII bytes. The table lowercases A-Z and maps non-word bytes to a space.
_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(byte if byte in _WORD_BYTES else 0x20 for byte in range(256)).lower(),
    np.uint8,
)

_UINT32_MASK = 0xFFFFFFFF
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)],
    np.uint32,
)
# For longer spans, a single zlib call is faster than one vectorized step per byte.
_MAX_VECTORIZED_SPAN_BYTES = 48


class HashedFeatures(NamedTuple):
    """Word count per text (``n_words``), plus the hash ``bucket`` and source ``text`` index of each feature."""

    n_words: np.ndarray
    bucket: np.ndarray
    text: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes every space-joined n-gram of 1 to ``longest`` words to a bucket, using CRC-32 modulo ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("Features need at least one word and one bucket.")

    def of(self, texts: pa.Array) -> HashedFeatures:
        """Return the hashed n-gram features of ``texts``, which must not contain nulls."""
        data, starts, ends, word_offsets = _normalize_words(texts)
        n_words = np.diff(word_offsets)
        buckets, text_indices = [], []
        for extra_words in range(self.longest):
            ngram_counts = np.maximum(n_words - extra_words, 0)
            first_words = concat_ranges(word_offsets[:-1], ngram_counts)
            buckets.append(
                crc32_of_spans(
                    data, starts[first_words], ends[first_words + extra_words]
                )
                % self.buckets
            )
            text_indices.append(lengths_to_row_indices(ngram_counts))
        return HashedFeatures(
            n_words, np.concatenate(buckets), np.concatenate(text_indices)
        )


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each byte span. Short spans are vectorized, advancing one byte position per step."""
    lengths = np.minimum(ends - starts, _MAX_VECTORIZED_SPAN_BYTES + 1).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    done_counts = np.cumsum(
        np.bincount(lengths, minlength=_MAX_VECTORIZED_SPAN_BYTES + 1)
    )
    short_spans, long_spans = np.split(order, [done_counts[_MAX_VECTORIZED_SPAN_BYTES]])

    short_starts = starts[short_spans]
    state = np.full(len(short_spans), _UINT32_MASK, np.uint32)
    for offset, n_done in enumerate(done_counts[done_counts < len(short_spans)]):
        active = state[n_done:]
        active[:] = _CRC_TABLE.take(
            active.astype(np.uint8) ^ data[offset:].take(short_starts[n_done:])
        ) ^ (active >> 8)

    checksums = np.empty(len(starts), np.uint32)
    checksums[short_spans] = ~state
    checksums[long_spans] = [
        zlib.crc32(data[start:end])
        for start, end in zip(starts[long_spans], ends[long_spans], strict=True)
    ]
    return checksums


def _normalize_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, their start and end offsets, and each text's first word index."""
    data, text_starts = get_values_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    normalized = _NORMALIZATION_TABLE.take(data)
    in_word = normalized != 0x20
    is_boundary = np.diff(in_word, prepend=False)
    boundaries = np.flatnonzero(is_boundary)
    lengths = boundaries[1::2] - boundaries[0::2]
    ends = np.cumsum(lengths + 1) - 1
    return (
        normalized[in_word | is_boundary],
        ends - lengths,
        ends,
        np.searchsorted(boundaries[0::2], text_starts),
    )
