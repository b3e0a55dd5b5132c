"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2**bits``; keys are limited to 63 bits.

    Cells with consecutive indices are adjacent in space.
    """
    axes = cells.T.astype(np.int64)
    # From the coarsest level down, rotate and reflect each sub-cube to match the orientation of the full cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the key's Gray code.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
