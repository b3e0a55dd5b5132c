"""Histogram-based training of many trees at once, with one Spark aggregation over the binned rows per level.

Each task sums the weight and the weighted target per node, feature and bin, stored as the real and imaginary parts of
a complex number. Spark merges these histograms by tree, and each node picks its best split. When all nodes consider the
same features, only the smaller sibling is aggregated and the other is derived from the parent (histogram subtraction).
Trees that so far differ only in their held-out ``fold`` form a family, whose rows are aggregated once, per fold.

A tree is a set of arrays indexed by node in level order. A row goes to node ``left``, or to ``left + 1`` if its bin
code for ``feature`` exceeds ``cut``. A leaf points to itself. ``levels`` holds the first node index of each level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel

from tablewright.operators.learning.binned import BinnedDataset
from tablewright.operators.learning.routes import (
    SplitMaskCache,
    TreeTraversal,
    Tree,
    take_unchecked,
)

Block = SimpleNamespace
# Given a tree and a block, returns a mask of sampled rows and a function from row indices to weights and targets.
RowSampler = Callable[[Tree, Block], tuple[np.ndarray, Callable[[np.ndarray], tuple]]]

NO_FOLD = -1

_NO_SPLIT = 255
_CELLS_PER_TASK = 4_000_000
_MAX_CELLS_TO_COLLECT = 1_000_000
_CELLS_PER_BUNDLE = 65_536
_ROWS_PER_CELL = 16
_COUNT_BASE = 2.0**26
_ROUNDING_TOLERANCE = 1e-11


def init_tree(
    features: Sequence[int],
    per_node: int,
    seed: Sequence[int],
    fold: int = NO_FOLD,
    place: int = 0,
    **extra_attrs: object,
) -> Tree:
    """Create a root-only tree whose nodes will each consider ``per_node`` randomly sampled ``features``.

    Rows in ``fold`` are held out. Trees with the same ``seed`` and ``place`` must get the same samples and targets.
    """
    return Tree(
        **_make_leaf_nodes(0, 1),
        levels=[0],
        open=np.zeros(1, np.int32),
        shown=np.array(features),
        per_node=per_node,
        seed=tuple(seed),
        fold=fold,
        place=place,
        **extra_attrs,
    )


def grow_trees(
    blocks: RDD,
    dataset: BinnedDataset,
    trees: Sequence[Tree],
    sampler: RowSampler,
    max_depth: int,
    min_leaf: int,
    impurity: str,
    read_once: bool = False,
) -> list[Tree]:
    """Grow root-only trees using ``variance``, ``gini`` or ``entropy``, adding node ``value``s and feature ``gains``.

    With ``read_once``, each partition of the blocks is read by one task per level, regardless of the core count.
    """
    sc = blocks.context
    n_partitions = blocks.getNumPartitions()
    bins = dataset.bins
    active_trees, parent_hists, broadcasts = dict(enumerate(trees)), [], []
    values = [np.zeros(1) for _ in trees]
    gains = [np.zeros(1) for _ in trees]
    for depth in range(max_depth):
        n_cells = (
            sum(
                len(_get_nodes_to_aggregate(tree)) * tree.per_node
                for tree in active_trees.values()
            )
            * bins.mean()
        )
        split_params = (bins, min_leaf, impurity, depth + 1 < max_depth)
        # With fewer partitions than cores, several tasks read each partition and divide the trees among them.
        n_groups = max(
            sc.defaultParallelism // math.gcd(sc.defaultParallelism, n_partitions), 1
        )
        n_groups = (
            1
            if read_once
            else min(
                len(active_trees), max(n_groups, math.ceil(n_cells / _CELLS_PER_TASK))
            )
        )
        if n_cells * n_partitions <= _MAX_CELLS_TO_COLLECT and not broadcasts:
            histograms = _compute_histograms(
                blocks, n_groups, SimpleNamespace(value=active_trees), dataset, sampler
            ).collect()
            results = list(
                _find_level_splits(
                    [*histograms, *parent_hists], active_trees, *split_params
                )
            )
            parent_hists, splits = [
                parent_hist for _, parent_hist in results if parent_hist
            ], [split for split, _ in results]
        else:
            broadcasts.append(sc.broadcast(active_trees))
            histograms = _compute_histograms(
                blocks, n_groups, broadcasts[-1], dataset, sampler
            )
            if parent_hists:
                histograms = histograms.union(
                    parent_hists
                    if isinstance(parent_hists, RDD)
                    else sc.parallelize(parent_hists, 1)
                )
            n_reducers = min(
                len(active_trees), math.ceil(n_cells / _MAX_CELLS_TO_COLLECT)
            )
            splits, parent_hists = _find_splits_on_executors(
                histograms.partitionBy(n_reducers, int),
                broadcasts[-1],
                split_params,
                parent_hists,
            )
        for tree_id, split in splits:
            values[tree_id], gains[tree_id] = _add_tree_level(
                trees[tree_id], split, values[tree_id], gains[tree_id]
            )
        if not (
            active_trees := {
                tree_id: trees[tree_id]
                for tree_id, _ in sorted(splits)
                if len(trees[tree_id].open)
            }
        ):
            break
        if not any(map(_uses_histogram_subtraction, active_trees.values())):
            parent_hists = _release_parent_histograms(parent_hists)
    _release_parent_histograms(parent_hists)
    for broadcast in broadcasts:
        broadcast.destroy()
    return [
        _finalize_tree(*tree_state, len(bins), impurity != "variance")
        for tree_state in zip(trees, values, gains, strict=True)
    ]


def _compute_histograms(
    blocks: RDD,
    n_groups: int,
    broadcast_trees: object,
    dataset: BinnedDataset,
    sampler: RowSampler,
) -> RDD:
    """Compute histograms of the nodes to aggregate, for each partition and each tree in ``broadcast_trees.value``."""
    n_partitions = blocks.getNumPartitions()
    bins = dataset.bins
    n_rows = dataset.n // n_partitions

    def aggregate_partition(
        task_index: int, partition: Iterator[Block]
    ) -> Iterator[tuple]:
        families = _group_trees_by_family(broadcast_trees.value)[
            task_index // n_partitions :: n_groups
        ]
        partition = ((block, SplitMaskCache(block.codes)) for block in partition)
        # A single family needs only one pass, so stream the blocks and hold just one in memory at a time.
        partition = partition if len(families) == 1 else list(partition)
        for family in families:
            for tree_id, hist in zip(
                family,
                _build_family_histograms(
                    list(family.values()), partition, n_rows, bins, sampler
                ),
                strict=True,
            ):
                yield tree_id, (task_index % n_partitions, _compress_histogram(hist))

    return (
        blocks.context.union([blocks] * n_groups) if n_groups > 1 else blocks
    ).mapPartitionsWithIndex(aggregate_partition)


def _find_splits_on_executors(
    histograms: RDD,
    broadcast_trees: object,
    split_params: tuple,
    previous_hists: RDD | list,
) -> tuple[list, RDD]:
    """Return a level's splits and the parent histograms for the next level, which stay cached on the executors."""
    results = histograms.mapPartitions(
        lambda partition: _find_level_splits(
            partition, broadcast_trees.value, *split_params
        )
    )
    splits = results.persist(StorageLevel.MEMORY_AND_DISK).keys().collect()
    _release_parent_histograms(previous_hists)
    parent_hists = results.values().filter(bool)
    parent_hists.source = results
    return splits, parent_hists


def _release_parent_histograms(parent_hists: RDD | list) -> list:
    if isinstance(parent_hists, RDD):
        parent_hists.source.unpersist()
    return []


def _make_leaf_nodes(start: int, count: int) -> dict[str, np.ndarray]:
    left = np.arange(start, start + count, dtype=np.int32)
    return {
        "feature": np.zeros(count, np.uint8),
        "cut": np.full(count, _NO_SPLIT, np.uint8),
        "left": left,
    }


def _uses_histogram_subtraction(tree: Tree) -> bool:
    return tree.per_node == len(tree.shown)


def _get_nodes_to_aggregate(tree: Tree) -> np.ndarray:
    """Return the open nodes whose rows must be aggregated. With subtraction, the smaller sibling is listed first."""
    return tree.open[::2] if _uses_histogram_subtraction(tree) else tree.open


def _histogram_layout(
    tree: Tree, n_nodes: int, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each node's candidate features, their start offsets in the level's histogram, and the total cell count."""
    if _uses_histogram_subtraction(tree):
        features = np.tile(tree.shown, (n_nodes, 1))
    else:
        random_keys = np.random.default_rng([*tree.seed, len(tree.levels)]).random(
            (n_nodes, len(tree.shown))
        )
        is_sampled = (
            random_keys <= np.sort(random_keys, axis=1)[:, tree.per_node - 1, None]
        )
        features = np.broadcast_to(tree.shown, random_keys.shape)[is_sampled].reshape(
            n_nodes, -1
        )
    end_offsets = bins[features].cumsum().reshape(features.shape)
    return features, end_offsets - bins[features], end_offsets[-1, -1]


def _group_trees_by_family(trees: dict[int, Tree]) -> list[dict[int, Tree]]:
    """Group trees by family, largest first, so that round-robin assignment balances the load across tasks."""
    families = {}
    for tree_id, tree in trees.items():
        structure = [
            array.tobytes()
            for array in (tree.feature, tree.cut, tree.left, tree.open, tree.shown)
        ]
        families.setdefault((tree.seed, tree.place, tree.per_node, *structure), {})[
            tree_id
        ] = tree
    return sorted(families.values(), key=len, reverse=True)


def _build_family_histograms(
    family: Sequence[Tree],
    blocks: Iterable,
    n_rows: int,
    bins: np.ndarray,
    sampler: RowSampler,
) -> list[np.ndarray]:
    """Build each tree's histogram by summing its training folds, so the held-out fold cannot even affect rounding."""
    tree = family[0]
    folds = sorted({member.fold for member in family})
    batches = _members(tree, folds, blocks, sampler)
    n_fold_groups = len(folds) + (len(folds) > 1)
    if _uses_histogram_subtraction(tree):
        hist = _build_shared_feature_histogram(
            tree, batches, n_fold_groups, bins, n_rows
        )
    else:
        hist = _build_sampled_feature_histogram(tree, batches, n_fold_groups, bins)
    if n_fold_groups == 1:
        return [hist] * len(family)
    return [
        np.delete(
            hist.reshape(n_fold_groups, -1), folds.index(member.fold) + 1, axis=0
        ).sum(axis=0)
        for member in family
    ]


def _members(
    tree: Tree,
    folds: Sequence[int],
    blocks: Iterable[tuple[Block, SplitMaskCache]],
    sampler: RowSampler,
) -> Iterator[tuple]:
    """Yield each block's mask cache and the indices, node slots, weights and targets of its rows in aggregated nodes.

    A single fold is filtered out. With several, each gets its own slot range, after the range for rows in none of them.
    """
    traversal = TreeTraversal(tree, _get_nodes_to_aggregate(tree))
    n_nodes = len(_get_nodes_to_aggregate(tree))
    for block, mask_cache in blocks:
        is_sampled, get_weights_and_targets = sampler(tree, block)
        row_indices, slots = traversal.members(
            mask_cache,
            is_sampled & (block.fold != folds[0]) if len(folds) == 1 else is_sampled,
        )
        if len(folds) > 1:
            row_folds, slot_type = (
                take_unchecked(block.fold, row_indices),
                np.min_scalar_type(len(folds) * n_nodes).type,
            )
            slots += sum(
                (row_folds == fold) * slot_type(fold_group * n_nodes)
                for fold_group, fold in enumerate(folds, start=1)
            )
        if len(row_indices):
            yield mask_cache, row_indices, slots, *get_weights_and_targets(row_indices)


def _terms(weights: np.ndarray | float, targets: np.ndarray) -> np.ndarray:
    terms = np.empty(len(targets), complex)
    terms.real = weights
    np.multiply(weights, targets, out=terms.imag)
    return terms


def _build_sampled_feature_histogram(
    tree: Tree, batches: Iterable[tuple], n_fold_groups: int, bins: np.ndarray
) -> np.ndarray:
    """Build the histogram with nodes padded to the largest bin count, so a row has the same offset for all features."""
    features = np.tile(
        _histogram_layout(tree, len(tree.open), bins)[0], (n_fold_groups, 1)
    )
    max_bins = int(bins.max())
    hist = np.zeros((tree.per_node, len(features) * max_bins), complex)
    index_dtype = np.min_scalar_type(hist.shape[1])
    for mask_cache, row_indices, slots, weights, targets in batches:
        node_offsets = slots.astype(index_dtype) * max_bins
        # For binary targets, a block's total and positive counts fit in one double, so one addition updates both.
        pack_counts = (
            targets.dtype == np.uint8
            and targets.max() <= 1
            and hist.size < len(row_indices)
        )
        terms = (
            weights * (1 + _COUNT_BASE * targets)
            if pack_counts
            else _terms(weights, targets)
        )
        accumulator = np.zeros(hist.shape) if pack_counts else hist
        for feature_hist, feature_offsets in zip(
            accumulator, features.T * mask_cache.size, strict=True
        ):
            code_indices = (
                take_unchecked(feature_offsets, slots) + row_indices
                if len(feature_offsets) > 1
                else feature_offsets[0] + row_indices
            )
            np.add.at(
                feature_hist,
                (node_offsets + take_unchecked(mask_cache.codes, code_indices)).astype(
                    np.intp
                ),
                terms,
            )
        if pack_counts:
            positives = np.floor(accumulator / _COUNT_BASE)
            hist.real += accumulator - positives * _COUNT_BASE
            hist.imag += positives
    return hist.reshape(tree.per_node, -1, max_bins).swapaxes(0, 1)[
        np.arange(max_bins) < bins[features][:, :, None]
    ]


def _build_shared_feature_histogram(
    tree: Tree, batches: Iterable, n_fold_groups: int, bins: np.ndarray, n_rows: int
) -> np.ndarray:
    """Build per-feature histograms as marginals of joint histograms, bundling features while there are few nodes."""
    n_nodes = len(_get_nodes_to_aggregate(tree)) * n_fold_groups
    max_cells = min(_CELLS_PER_BUNDLE, n_rows // _ROWS_PER_CELL)
    feature_bins = list(
        zip(tree.shown.tolist(), bins[tree.shown].tolist(), strict=True)
    )
    # Trees with similar node counts get the same bundles, so they can reuse the joint codes.
    bundles = _bundle_features(feature_bins, max_cells >> (n_nodes - 1).bit_length())
    joint_hists = [
        np.zeros(math.prod(n_bins for _, n_bins in bundle) * n_nodes, complex)
        for bundle in bundles
    ]
    index_dtype = np.min_scalar_type(max(n_nodes, max(map(len, joint_hists)) - 1))
    for mask_cache, row_indices, slots, weights, targets in batches:
        terms = _terms(weights, targets)
        slots = slots.astype(index_dtype)
        for bundle, joint_hist in zip(bundles, joint_hists, strict=True):
            codes = (
                mask_cache.joint(bundle)
                if len(row_indices) == mask_cache.size
                else take_unchecked(mask_cache.joint(bundle), row_indices)
            )
            np.add.at(
                joint_hist,
                (
                    codes * index_dtype.type(n_nodes) + slots if n_nodes > 1 else codes
                ).astype(np.intp),
                terms,
            )
    marginals = {}
    for (*leading_features, (last_feature, _)), joint_hist in zip(
        bundles, joint_hists, strict=True
    ):
        for feature, n_bins in leading_features:
            by_code = joint_hist.reshape(n_bins, -1, n_nodes)
            marginals[feature], joint_hist = by_code.sum(axis=1), by_code.sum(axis=0)
        marginals[last_feature] = joint_hist.reshape(-1, n_nodes)
    return np.vstack([marginals[feature] for feature, _ in feature_bins]).T.ravel()


def _bundle_features(
    features: Sequence[tuple[int, int]], max_codes: int
) -> list[tuple]:
    """Pack ``(feature, n_bins)`` pairs into bundles of up to ``max_codes`` joint codes. A lone feature may exceed it."""
    bundles = []
    for feature, n_bins in sorted(features, key=lambda pair: -pair[1]):
        target_bundle = next(
            (
                candidate
                for candidate in bundles
                if math.prod(candidate.values()) * n_bins <= max_codes
            ),
            None,
        )
        if target_bundle is None:
            bundles.append(target_bundle := {})
        target_bundle[feature] = n_bins
    return [tuple(bundle.items()) for bundle in bundles]


def _compress_histogram(hist: np.ndarray) -> tuple:
    """Compress a histogram by dropping empty cells (the majority at deep levels) and downcasting integer values."""
    is_nonempty = hist.real > 0
    nonempty = hist[is_nonempty]
    weights = nonempty.real.astype(
        np.min_scalar_type(int(nonempty.real.max(initial=0)))
    )
    int_totals = nonempty.imag.clip(0, nonempty.real).astype(weights.dtype)
    return (
        len(hist),
        np.packbits(is_nonempty),
        weights,
        int_totals if (int_totals == nonempty.imag).all() else nonempty.imag.copy(),
    )


def _merge_histograms(compressed_hists: Sequence[tuple]) -> np.ndarray:
    hist = np.zeros(compressed_hists[0][0], complex)
    for _, nonempty_bitmap, weights, totals in compressed_hists:
        np.add.at(
            hist,
            np.flatnonzero(np.unpackbits(nonempty_bitmap).view(bool)),
            weights + 1j * totals,
        )
    return hist


def _find_level_splits(
    histograms: Iterable[tuple],
    trees: dict[int, Tree],
    bins: np.ndarray,
    min_leaf: int,
    impurity: str,
    has_next_level: bool,
) -> Iterator[tuple]:
    """Yield each tree's splits and, if its next level uses histogram subtraction, the histograms of the split nodes."""
    hists_by_tree = {}
    for tree_id, (partition_id, partial_hist) in histograms:
        hists_by_tree.setdefault(tree_id, {})[partition_id] = partial_hist
    for tree_id, partial_hists in hists_by_tree.items():
        tree = trees[tree_id]
        parent_hist = partial_hists.pop("parents", None)
        # Merge in partition order to keep floating-point rounding deterministic.
        hist = _merge_histograms(
            [partial_hists[partition_id] for partition_id in sorted(partial_hists)]
        )
        if parent_hist:
            smaller_hist = hist.reshape(len(tree.open) // 2, -1)
            hist = np.hstack(
                [
                    smaller_hist,
                    _merge_histograms([parent_hist]).reshape(smaller_hist.shape)
                    - smaller_hist,
                ]
            ).ravel()
        split = _find_best_splits(
            hist, *_histogram_layout(tree, len(tree.open), bins)[:2], min_leaf, impurity
        )
        retain_hist = (
            has_next_level and _uses_histogram_subtraction(tree) and len(split.slots)
        )
        next_parent_hist = retain_hist and (
            tree_id,
            (
                "parents",
                _compress_histogram(
                    hist.reshape(len(tree.open), -1)[split.slots].ravel()
                ),
            ),
        )
        yield (tree_id, split), next_parent_hist


def _find_best_splits(
    hist: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
    min_leaf: int,
    impurity: str,
) -> SimpleNamespace:
    """Find the highest-gain split for each open node that has a positive gain. Ties go to the first candidate."""
    cells = np.flatnonzero(hist.real > 0)
    if not len(cells):
        return SimpleNamespace(slots=cells, mean=0.0)
    per_node = features.shape[1]
    offsets = offsets.ravel()
    left_sums = hist[cells]
    segment_starts = np.searchsorted(cells, offsets)
    lengths = np.diff(segment_starts, append=len(cells))
    totals = np.add.reduceat(left_sums, segment_starts)
    # Subtract each feature's total from its last bin so that the cumulative sum resets for the next feature.
    left_sums[segment_starts + lengths - 1] -= totals
    left_sums = left_sums.cumsum()
    segment_ids = np.repeat(np.arange(len(offsets)), lengths)
    left_sums -= np.append(0, left_sums)[segment_starts][segment_ids]
    right_sums = totals[segment_ids] - left_sums
    valid = np.flatnonzero(np.minimum(left_sums.real, right_sums.real) >= min_leaf)
    cells = cells[valid]
    segment_ids = segment_ids[valid]
    left_sums = left_sums[valid]
    right_sums = right_sums[valid]

    left_mean = left_sums.imag / left_sums.real
    right_mean = right_sums.imag / right_sums.real
    if impurity == "entropy":
        gain = _weighted_entropy(totals)[segment_ids] - (
            _weighted_entropy(left_sums) + _weighted_entropy(right_sums)
        )
    else:
        gain = (
            left_sums.real
            * right_sums.real
            / (left_sums.real + right_sums.real)
            * (left_mean - right_mean) ** 2
        )
    gain[np.abs(left_mean - right_mean) <= _ROUNDING_TOLERANCE * np.abs(left_mean)] = 0
    slots = segment_ids // per_node
    max_gain = np.zeros(len(features))
    np.maximum.at(max_gain, slots, gain)
    best = np.flatnonzero(
        (gain > 0) & (gain >= max_gain[slots] * (1 - _ROUNDING_TOLERANCE))
    )
    best = best[np.diff(slots[best], prepend=-1) > 0]
    means = np.column_stack([left_mean[best], right_mean[best]])
    sizes = np.column_stack([left_sums.real[best], right_sums.real[best]])
    return SimpleNamespace(
        slots=slots[best].astype(np.int32),
        feature=features.ravel()[segment_ids[best]].astype(np.uint8),
        cut=(cells[best] - offsets[segment_ids[best]]).astype(np.uint8),
        gain=gain[best],
        means=means,
        mean=totals[0].imag / totals[0].real,
        right_is_smaller=sizes[:, 1] < sizes[:, 0],
        may_split=(sizes >= 2 * min_leaf)
        & ((impurity == "variance") | ((means > 0) & (means < 1))),
    )


def _weighted_entropy(sums: np.ndarray) -> np.ndarray:
    """Return the binary entropy multiplied by the total weight."""
    return -sum(
        class_weight * np.log2(np.maximum(class_weight, 1) / sums.real)
        for class_weight in (sums.imag, sums.real - sums.imag)
    )


def _add_tree_level(
    tree: Tree, split: SimpleNamespace, values: np.ndarray, gains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a level to the tree in place and return the values and gains of all its nodes."""
    if len(tree.levels) == 1:
        values[0] = split.mean
    nodes = tree.open[split.slots]
    level_start = len(tree.left)
    if not len(nodes):
        tree.open = nodes
        return values, gains
    children = _make_leaf_nodes(level_start, 2 * len(nodes))
    tree.feature[nodes], tree.cut[nodes], tree.left[nodes] = (
        split.feature,
        split.cut,
        children["left"][::2],
    )
    gains[nodes], sibling_pairs = split.gain, children["left"].reshape(-1, 2)
    for name, entries in children.items():
        setattr(tree, name, np.append(getattr(tree, name), entries))
    tree.levels.append(level_start)
    smaller_first = np.where(
        split.right_is_smaller[:, None], sibling_pairs[:, ::-1], sibling_pairs
    )
    tree.open = (
        smaller_first.ravel()
        if _uses_histogram_subtraction(tree)
        else sibling_pairs[split.may_split]
    )
    return np.append(values, split.means), np.append(
        gains, np.zeros(sibling_pairs.size)
    )


def _finalize_tree(
    tree: Tree,
    values: np.ndarray,
    gains: np.ndarray,
    n_features: int,
    is_classifier: bool,
) -> Tree:
    """Reduce a tree to the fields needed for scoring. As in MLlib, merge sibling leaves that predict the same class."""
    feature = tree.feature
    cut = tree.cut
    left = tree.left
    for start, end in reversed(list(pairwise(tree.levels))) if is_classifier else ():
        nodes = start + np.flatnonzero(cut[start:end] != _NO_SPLIT)
        left_child = left[nodes]
        right_child = left[nodes] + 1
        nodes = nodes[
            (cut[left_child] == _NO_SPLIT)
            & (cut[right_child] == _NO_SPLIT)
            & ((values[left_child] > 0.5) == (values[right_child] > 0.5))
        ]
        cut[nodes], left[nodes], gains[nodes] = _NO_SPLIT, nodes, 0
    reachable = np.concatenate(
        [[0], (left[cut != _NO_SPLIT][:, None] + [0, 1]).ravel()]
    )
    reachable.sort()
    return Tree(
        feature=feature[reachable],
        cut=cut[reachable],
        left=np.searchsorted(reachable, left[reachable]).astype(np.int32),
        levels=[
            start
            for start in np.searchsorted(reachable, tree.levels).tolist()
            if start < len(reachable)
        ],
        value=values[reachable],
        gains=np.bincount(feature, gains, n_features),
    )
