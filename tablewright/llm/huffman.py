"""Length-limited canonical Huffman coding for arrays of token ids."""

from __future__ import annotations

import numpy as np

from tablewright.llm.arrays import lengths_to_offsets

# A code starting at any bit of a byte must fit in the decoder's 32-bit read window.
MAX_CODE_BITS = 24
# Number of ids between checkpoints, the recorded bit offsets from which decoding can start.
CHECKPOINT_INTERVAL = 256


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``; ids that never occur get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). Ties are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids in {max_bits} bits; up to {MAX_CODE_BITS} bits are possible."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical prefix code, fully determined by its code lengths: codes are assigned by length, then by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self.lengths = lengths.astype(np.uint8)
        self.width = int(lengths.max(initial=1))
        # The lookup table maps each ``width``-bit pattern to the id whose code is its prefix.
        entry_counts = 1 << (self.width - lengths[used_ids].astype(np.int64))
        self.table = np.repeat(used_ids.astype("<u4"), entry_counts)
        self.table_lengths = self.lengths[self.table]
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        self.left_aligned[used_ids] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self.width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, most significant bit first, and return the payload and its checkpoints."""
        bit_offsets = lengths_to_offsets(self.lengths[ids])[:-1]
        # Pack the codes that start in the same 32-bit word together; the last may overflow into the next word.
        shifted_codes = self.left_aligned[ids] >> (bit_offsets & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(np.diff(bit_offsets >> 5, prepend=-1))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), bit_offsets[::CHECKPOINT_INTERVAL]

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode the first ``count`` ids starting at consecutive ``checkpoints``, vectorized across checkpoints."""
        words = np.ndarray(
            len(payload), ">u4", payload + bytes(3), strides=(1,)
        ).astype(np.int64)
        bit_offsets = np.array(checkpoints, np.int64)
        ids = np.empty((CHECKPOINT_INTERVAL, len(bit_offsets)), "<u4")
        for step_ids in ids:
            lookahead = words.take(bit_offsets >> 3, mode="clip") >> (
                32 - self.width - (bit_offsets & 7)
            )
            lookahead &= (1 << self.width) - 1
            step_ids[:] = self.table.take(lookahead, mode="clip")
            bit_offsets += self.table_lengths.take(lookahead, mode="clip")
        return ids.T.ravel()[:count]
