"""MLlib tree estimators that bin a large dataset once and share each pass across many trees and folds.

MLlib keeps one object per row, holding a sample weight and a node for every tree, and visits each row once per tree
and level. On large datasets these estimators apply the same binning, splitting and pruning rules to a
:class:`BinnedDataset`. Sampling is seeded, but does not reproduce MLlib's random draws. Small datasets, wide feature
vectors and less common params fall back to MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.learning.binned import BLOCK_ROWS, MAX_BINS, BinnedDataset
from tablewright.operators.learning.examples import FEATURES_COL, LABEL_COL
from tablewright.operators.learning.histograms import (
    NO_FOLD,
    Block,
    RowSampler,
    grow_trees,
    init_tree,
)
from tablewright.operators.learning.routes import (
    SplitMaskCache,
    TreeTraversal,
    Tree,
    take_unchecked,
)
from tablewright.operators.learning.tree_model import TreeEnsembleModel

# Below this row count, the Python task startup for one pass costs about as much as a full MLlib pass.
MIN_ROWS_TO_BIN = BLOCK_ROWS

_MAX_FEATURES = 256
_SUPPORTED_PARAMS = {
    "cacheNodeIds",
    "featureSubsetStrategy",
    "impurity",
    "maxBins",
    "maxDepth",
    "maxIter",
    "minInstancesPerNode",
    "numTrees",
    "seed",
    "stepSize",
}
_FEATURES_PER_NODE = {
    "all": lambda n_features: n_features,
    "sqrt": lambda n_features: math.ceil(math.sqrt(n_features)),
}
# Each task emits one histogram per node, so forests favour large tasks. Boosting is bound by per-pass latency.
_FOREST_ROWS_PER_TASK = 1_500_000
_BOOSTING_ROWS_PER_TASK = 100_000
# Persisting the scores rewrites every block, which costs more than re-evaluating one or two trees in each pass.
_ROUNDS_PER_PERSIST = 3
# A checkpoint copies all rows, while a long lineage only delays the start of a pass, so larger datasets checkpoint less.
_ROUNDS_PER_CHECKPOINT = (20, 50)
_ROWS_PER_LINEAGE_ROUND = 200_000
# Poisson(1) CDF scaled to 16 bits, used to map a random 16-bit value to a row's bootstrap count.
_POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**16 / math.e / math.factorial(k) for k in range(10)]
).round()


class BinnedTreeEstimator:
    """Base mixin for tree estimators that can train on a :class:`BinnedDataset`."""

    def fit_without(
        self, rows: BinnedDataset, folds: Sequence[int]
    ) -> list[TreeEnsembleModel]:
        """Fit one model per fold, holding that fold out of the training data."""
        raise NotImplementedError

    def can_use_bins(self) -> bool:
        """Return whether binned training supports all params that differ from the MLlib defaults."""
        non_default_params = {
            param.name
            for param, value in self.extractParamMap().items()
            if not self.hasDefault(param) or value != self._defaultParamMap[param]
        }
        in_range = (
            self.getMaxBins() <= MAX_BINS
            and self.getMaxDepth() > 0
            and self.getSeed() >= 0
        )
        return (
            non_default_params <= _SUPPORTED_PARAMS
            and in_range
            and self._subset() in _FEATURES_PER_NODE
        )

    def limits(self) -> tuple[int, int, str]:
        """Return the maximum depth, minimum instances per node and impurity criterion."""
        return (
            self.getMaxDepth(),
            self.getMinInstancesPerNode(),
            self.getImpurity().lower(),
        )

    def _subset(self) -> str:
        return (
            self.getFeatureSubsetStrategy()
            if self.hasParam("featureSubsetStrategy")
            else "all"
        )

    def _seedling(
        self, rows: BinnedDataset, tree_index: int, **tree_attrs: object
    ) -> Tree:
        n_features = len(rows.edges)
        return init_tree(
            range(n_features),
            _FEATURES_PER_NODE[self._subset()](n_features),
            (self.getSeed(), tree_index),
            **tree_attrs,
        )

    def _fit(self, dataset: DataFrame) -> Transformer:
        binned = bin_rows_if_supported([self], dataset)
        return (
            self.fit_without(binned, [NO_FOLD])[0] if binned else super()._fit(dataset)
        )


class _BaggedTreeEstimator(BinnedTreeEstimator):
    def fit_without(
        self, rows: BinnedDataset, folds: Sequence[int]
    ) -> list[TreeEnsembleModel]:
        n_trees = self.getNumTrees() if self.hasParam("numTrees") else 1
        bootstrap_counts = np.searchsorted(
            _POISSON_CDF_THRESHOLDS, np.arange(2**16), side="right"
        ).astype(np.uint8)

        def sample_rows(tree: Tree, block: Block) -> tuple[np.ndarray, Callable]:
            if n_trees == 1:
                return np.ones(len(block.label), bool), lambda indices: (
                    1.0,
                    take_unchecked(block.label, indices),
                )
            draws = random_bits(tree, block)
            in_bag = draws >= int(_POISSON_CDF_THRESHOLDS[0])
            return in_bag, lambda indices: (
                take_unchecked(bootstrap_counts, take_unchecked(draws, indices)) * 1.0,
                take_unchecked(block.label, indices),
            )

        initial_trees = [
            self._seedling(rows, tree_index, fold=fold)
            for fold in folds
            for tree_index in range(n_trees)
        ]
        min_tasks = max(
            2, math.ceil(rows.blocks.context.defaultParallelism / len(initial_trees))
        )
        trees = grow_trees(
            rows.in_tasks_of(_FOREST_ROWS_PER_TASK, min_tasks),
            rows,
            initial_trees,
            sample_rows,
            *self.limits(),
        )
        output_type = "chance" if self.hasParam("probabilityCol") else "number"
        return [
            TreeEnsembleModel(
                trees[start : start + n_trees],
                [1 / n_trees] * n_trees,
                rows.edges,
                output_type,
                equal_say=True,
            )
            for start in range(0, len(trees), n_trees)
        ]


class _BoostedTreeEstimator(BinnedTreeEstimator):
    def fit_without(
        self, rows: BinnedDataset, folds: Sequence[int]
    ) -> list[TreeEnsembleModel]:
        is_classifier = self.hasParam("probabilityCol")

        def sample_rows(tree: Tree, block: Block) -> tuple[np.ndarray, Callable]:
            def get_weights_and_targets(indices: np.ndarray) -> tuple:
                label = take_unchecked(block.label, indices) * 1.0
                score = block.scores[tree.place].take(indices)
                if is_classifier:
                    sign = 2 * label - 1
                    return 1.0, (
                        sign
                        if tree.is_first
                        else 4 * sign / (1 + np.exp(2 * sign * score))
                    )
                return 1.0, label if tree.is_first else 2 * (label - score)

            return np.ones(len(block.label), bool), get_weights_and_targets

        weights = [1.0] + [self.getStepSize()] * (self.getMaxIter() - 1)
        trees_by_round = []
        with BoostingState(rows, len(folds)) as boosting:
            for round_index, weight in enumerate(weights):
                initial_trees = [
                    self._seedling(
                        rows,
                        round_index,
                        fold=fold,
                        place=model_index,
                        is_first=round_index == 0,
                    )
                    for model_index, fold in enumerate(folds)
                ]
                trees_by_round.append(
                    boosting.add(initial_trees, sample_rows, self.limits(), weight)
                )
        output_type = "half_log_odds" if is_classifier else "number"
        return [
            TreeEnsembleModel(trees, weights, rows.edges, output_type, equal_say=False)
            for trees in zip(*trees_by_round, strict=True)
        ]


class TreeRegressor(_BaggedTreeEstimator, DecisionTreeRegressor):
    """Decision tree regressor."""


class TreeClassifier(_BaggedTreeEstimator, DecisionTreeClassifier):
    """Decision tree classifier."""


class ForestRegressor(_BaggedTreeEstimator, RandomForestRegressor):
    """Random forest regressor."""


class ForestClassifier(_BaggedTreeEstimator, RandomForestClassifier):
    """Random forest classifier."""


class BoostedRegressor(_BoostedTreeEstimator, GBTRegressor):
    """Gradient-boosted tree regressor with squared-error loss."""


class BoostedClassifier(_BoostedTreeEstimator, GBTClassifier):
    """Gradient-boosted tree binary classifier with log loss."""


class BoostingState:
    """Cached ``blocks`` holding the running ``scores`` of several boosted models, one matrix row per model.

    After each round, ``eval_fn(block)`` is appended to the block's ``measured`` list. Without an ``eval_fn``,
    the cached scores are only updated every few rounds.
    """

    def __init__(
        self,
        rows: BinnedDataset,
        n_models: int,
        start: float = 0.0,
        eval_fn: Callable | None = None,
    ) -> None:
        def init_scores(block: Block) -> Block:
            return Block(
                **vars(block),
                scores=np.full((n_models, len(block.label)), float(start)),
                measured=[],
            )

        self._rows = rows
        self._measure = eval_fn
        self._rounds = 0
        self._earlier = None
        self._stretch = int(
            np.clip(rows.n // _ROWS_PER_LINEAGE_ROUND, *_ROUNDS_PER_CHECKPOINT)
        )
        self._pending = []
        partitioned_blocks = rows.in_tasks_of(
            math.ceil(_BOOSTING_ROWS_PER_TASK / n_models)
        )
        self.blocks = partitioned_blocks.map(init_scores).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def __enter__(self) -> BoostingState:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for blocks in filter(None, (self._earlier, self.blocks)):
            blocks.unpersist()

    def add(
        self,
        initial_trees: Sequence[Tree],
        sampler: RowSampler,
        tree_params: tuple,
        weight: float,
    ) -> list[Tree]:
        """Grow one tree per model. The scores are updated lazily, on the next pass over the blocks."""
        trees = grow_trees(
            self._advanced(),
            self._rows,
            initial_trees,
            sampler,
            *tree_params,
            read_once=True,
        )
        self._pending.append(
            [(TreeTraversal(tree), weight * tree.value) for tree in trees]
        )
        self._rounds += 1
        if self._measure or len(self._pending) == _ROUNDS_PER_PERSIST:
            if self._earlier:
                self._earlier.unpersist()
            self._earlier, self.blocks = self.blocks, self._advanced().persist(
                StorageLevel.MEMORY_AND_DISK
            )
            if self._rounds % self._stretch < len(self._pending):
                self.blocks.checkpoint()
            self._pending = []
        return trees

    def _advanced(self) -> RDD:
        """Return the blocks with all pending rounds applied to their scores."""
        pending_rounds = list(self._pending)
        eval_fn = self._measure

        def update_scores(_: int, blocks: Iterator[Block]) -> Iterator[Block]:
            for block in blocks:
                split_masks, block.scores = SplitMaskCache(block.codes), np.require(
                    block.scores, requirements="W"
                )
                for traversals in pending_rounds:
                    for scores, (traversal, values) in zip(
                        block.scores, traversals, strict=True
                    ):
                        scores += take_unchecked(values, traversal.leaves(split_masks))
                block.measured = [*block.measured, eval_fn(block)] if eval_fn else []
                yield block

        return (
            self.blocks.mapPartitionsWithIndex(update_scores)
            if pending_rounds
            else self.blocks
        )


def can_use_bins(estimator: Estimator) -> bool:
    """Return whether the estimator can be fitted on a :class:`BinnedDataset`."""
    return isinstance(estimator, BinnedTreeEstimator) and estimator.can_use_bins()


def bin_rows_if_supported(
    estimators: Sequence[Estimator],
    rows: DataFrame,
    fold: Column | None = None,
    edges_from: Column | None = None,
    lean: float = 0.0,
) -> BinnedDataset | None:
    """Bin the rows for estimators that share ``maxBins`` and ``seed``, or return None to fall back to MLlib."""
    # MLlib splits features marked as categorical on sets of values rather than on ordered thresholds.
    feature_attrs = (
        rows.schema[FEATURES_COL].metadata.get("ml_attr", {}).get("attrs", {})
    )
    if "nominal" in feature_attrs or not all(map(can_use_bins, estimators)):
        return None
    n_rows, n_binary = rows.agg(
        F.count("*"), F.count_if(F.col(LABEL_COL).isin(0, 1))
    ).collect()[0]
    if (
        n_rows < MIN_ROWS_TO_BIN
        or len(rows.select(FEATURES_COL).first()[0]) > _MAX_FEATURES
    ):
        return None
    if n_binary < n_rows and any(
        estimator.hasParam("probabilityCol") for estimator in estimators
    ):
        return None
    return BinnedDataset.of(
        rows,
        n_rows,
        estimators[0].getMaxBins(),
        estimators[0].getSeed(),
        fold,
        edges_from,
        lean,
    )


def random_bits(tree: Tree, block: Block) -> np.ndarray:
    """Return 16 random bits per row, identical across all passes for a given tree."""
    n_rows = len(block.label)
    return (
        np.random.SFC64([*tree.seed, *block.name, n_rows])
        .random_raw(n_rows // 4 + 1)
        .view(np.uint16)[:n_rows]
    )
