"""Vectorised decision tree traversal for a block of rows.

The shallow levels have few nodes, so tracking each node's rows as a bitmask is faster than a per-row lookup. The trees
in a forest mostly use the same splits at those levels, so each block caches its split masks.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

Tree = SimpleNamespace

_MAX_SHALLOW_LEVELS = 7
# Each of a block's two caches uses at most 64 bytes per row.
_MAX_CACHED_SPLIT_MASKS = 512
_MAX_CACHED_BUNDLES = 32


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, which must be in range. Skipping NumPy's bounds check is twice as fast."""
    return values.take(indices, mode="wrap")


class SplitMaskCache:
    """Holds a block's bin ``codes`` and caches the arrays derived from them for reuse across trees.

    ``above(feature, cut)`` returns a bitmask with one bit per row. ``joint(bundle)`` takes ``(feature, n_bins)`` pairs
    and returns one mixed-radix code per row, with the first feature as the most significant digit.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.size = codes, codes.shape[1]
        self.above = lru_cache(_MAX_CACHED_SPLIT_MASKS)(
            lambda feature, threshold: np.packbits(
                codes[feature] > threshold, bitorder="little"
            )
        )
        self.joint = lru_cache(_MAX_CACHED_BUNDLES)(partial(_joint_codes, codes))

    def unpacked(self, bitmask: np.ndarray) -> np.ndarray:
        """Unpack a bitmask into one byte per row."""
        return np.unpackbits(bitmask, count=self.size, bitorder="little")


class TreeTraversal:
    """Routes rows through a tree in its current state, to all leaves or only to ``target_nodes``."""

    def __init__(self, tree: Tree, target_nodes: np.ndarray | None = None) -> None:
        self._feature = tree.feature
        self._cut = tree.cut
        self._left = tree.left
        self._narrow = []
        self._ends = np.zeros(1, np.intp)
        levels = list(pairwise(tree.levels))
        for start, end in levels[:_MAX_SHALLOW_LEVELS]:
            nodes = start + np.flatnonzero(tree.left[start:end] >= end)
            self._narrow.append(
                np.array(
                    [nodes, tree.feature[nodes], tree.cut[nodes], tree.left[nodes]]
                ).T.tolist()
            )
            left = tree.left[self._ends].astype(np.intp)
            self._ends = np.array([left, left + (left >= end)]).T.ravel()
        self._n_wide = len(levels[_MAX_SHALLOW_LEVELS:])
        if target_nodes is not None:
            self._slot_of = np.full(len(tree.left), -1)
            self._slot_of[target_nodes] = np.arange(len(target_nodes))
            reaches_target = self._slot_of >= 0
            for start, end in reversed(levels[_MAX_SHALLOW_LEVELS:]):
                left = tree.left[start:end]
                reaches_target[start:end] |= (left >= end) & (
                    reaches_target[left] | reaches_target[left + 1]
                )
            self._passed = set(self._ends[reaches_target[self._ends]].tolist())

    def leaves(self, cache: SplitMaskCache) -> np.ndarray:
        """Return the leaf node index for each row."""
        nodes = take_unchecked(self._ends, self._turns(cache)[0])
        return (
            self._descend(cache, np.arange(cache.size), nodes)
            if self._n_wide
            else nodes
        )

    def members(
        self, cache: SplitMaskCache, is_active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active rows that end in a target node, and the index of each row's node in ``target_nodes``."""
        paths, node_masks = self._turns(cache)
        candidate_mask = np.zeros((cache.size + 7) // 8, np.uint8)
        for node in self._passed:
            candidate_mask |= node_masks[node]
        rows = np.flatnonzero(is_active & cache.unpacked(candidate_mask).view(bool))
        if not self._n_wide:
            return rows, take_unchecked(
                self._slot_of[self._ends], take_unchecked(paths, rows)
            )
        slots = take_unchecked(
            self._slot_of,
            self._descend(
                cache, rows, take_unchecked(self._ends, take_unchecked(paths, rows))
            ),
        )
        matched = np.flatnonzero(slots >= 0)
        return take_unchecked(rows, matched), take_unchecked(slots, matched)

    def _turns(self, cache: SplitMaskCache) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return each row's path through the shallow levels, packed into a byte, and each resulting node's row bitmask."""
        root_mask = np.full((cache.size + 7) // 8, 255, np.uint8)
        get_split_mask = cache.above
        paths = np.zeros(cache.size, np.uint8)
        node_masks = {0: root_mask}
        for splits in self._narrow:
            level_right_mask = np.zeros(len(root_mask), np.uint8)
            for node, feature, threshold, left in splits:
                parent_mask = node_masks.pop(node)
                node_masks[left + 1] = right_mask = parent_mask & get_split_mask(
                    feature, threshold
                )
                node_masks[left] = parent_mask ^ right_mask
                level_right_mask |= right_mask
            paths += paths
            paths += cache.unpacked(level_right_mask)
        return paths, node_masks

    def _descend(
        self, cache: SplitMaskCache, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        feature_offsets = self._feature.astype(np.intp) * cache.size
        left = self._left.astype(np.intp)
        for _ in range(self._n_wide):
            nodes = take_unchecked(left, nodes) + (
                take_unchecked(
                    cache.codes, take_unchecked(feature_offsets, nodes) + rows
                )
                > take_unchecked(self._cut, nodes)
            )
        return nodes


def _joint_codes(codes: np.ndarray, bundle: tuple[tuple[int, int], ...]) -> np.ndarray:
    *leading, (last_feature, stride) = bundle
    joint = codes[last_feature]
    for feature, n_bins in reversed(leading):
        if n_bins > 1:
            joint = joint + codes[feature] * np.min_scalar_type(
                stride * n_bins - 1
            ).type(stride)
            stride *= n_bins
    return joint
