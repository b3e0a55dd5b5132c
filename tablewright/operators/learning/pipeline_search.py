"""Joint hyperparameter tuning of a preprocessor and a random forest regressor, without redundant fits.

Candidates with the same preprocessing options share one fitted preprocessor per fold. Candidates that differ only in
``n_trees`` also share a forest: trees are independent, so the forest is trained in batches and each candidate uses
the batches that make up its first ``n_trees`` trees.

Large tables are binned once per forest and fold. Two preprocessors that assign every row to the same bins would
produce identical trees, so those trees are trained once and reused with each preprocessor's own bin edges.
"""

from __future__ import annotations

import inspect
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import DEFAULT_SEED
from tablewright.operators.learning.binned import BinnedDataset
from tablewright.operators.learning.ensembles import TreeEnsemble
from tablewright.operators.learning.estimators import forest_regressor
from tablewright.operators.learning.examples import get_holdout_split, get_train_split
from tablewright.operators.learning.histograms import NO_FOLD
from tablewright.operators.learning.preparation import (
    PreprocessingEstimator,
    fit_preparation,
)
from tablewright.operators.learning.search import Candidate, Parameters, SearchResult
from tablewright.operators.learning.trees import bin_rows_if_supported
from tablewright.operators.learning.validation import (
    EvaluationResult,
    Metrics,
    fit_and_evaluate,
    for_each_fold,
    evaluate_model,
)
from tablewright.operators.splits import DEFAULT_NUM_FOLDS

# Without this bias, rounding during scaling could put the midpoint of two values on either side of their bin edge.
_BIN_EDGE_BIAS = 1e-6


def tune_forest_pipeline(
    candidates: Sequence[Parameters],
    df: DataFrame,
    metrics: Metrics,
    scoring: str,
    n_folds: int = DEFAULT_NUM_FOLDS,
) -> SearchResult:
    """Cross-validate each candidate on the training folds, and refit the one with the highest mean score.

    Each candidate holds options for :func:`fit_preparation` and :func:`forest_regressor`. Preprocessors are fitted
    only on the training rows of each fold. Ties go to the earlier candidate.
    """
    train = get_train_split(df)
    param_pairs = list(map(_split_params, candidates))
    # Options may contain unhashable lists, so each fit is keyed by the index of the first candidate that needs it.
    preprocessor_ids = [
        [prep_params for prep_params, _ in param_pairs].index(prep_params)
        for prep_params, _ in param_pairs
    ]
    forest_ids = list(map(param_pairs.index, param_pairs))
    tree_counts = defaultdict(set)
    for forest_id, parameters in zip(forest_ids, candidates, strict=True):
        tree_counts[forest_id] |= {0, parameters["n_trees"]}
    batches = [
        (forest_id, range(*bounds))
        for forest_id in tree_counts
        for bounds in pairwise(sorted(tree_counts[forest_id]))
    ]
    # Schedule the largest batches first so that the small ones fill idle capacity at the end.
    batches.sort(key=lambda batch: -len(batch[1]))

    def fit_preprocessor(preprocessor_id: int, fold: int) -> Transformer:
        return fit_preparation(
            train.filter(F.col("fold") != fold), **param_pairs[preprocessor_id][0]
        )

    def preprocess_fold(forest_id: int, fold: int) -> DataFrame:
        return preprocessors[preprocessor_ids[forest_id]][fold].transform(
            train.filter(F.col("fold") != fold)
        )

    def build_estimator(batch: tuple[int, range], _: int) -> Estimator:
        forest_id, trees = batch
        options = param_pairs[forest_id][1] | {
            "seed": param_pairs[forest_id][1].get("seed", DEFAULT_SEED) + trees.start
        }
        return forest_regressor(len(trees), **options)

    def bin_rows(forest_id: int, fold: int) -> BinnedDataset | None:
        batch_estimators = [
            estimators[forest_id, range(*bounds)][fold]
            for bounds in pairwise(sorted(tree_counts[forest_id]))
        ]
        return bin_rows_if_supported(
            batch_estimators, preprocess_fold(forest_id, fold), lean=_BIN_EDGE_BIAS
        )

    def compute_fingerprint(forest_id: int, fold: int) -> tuple:
        return (
            param_pairs[forest_id][1],
            tree_counts[forest_id],
            binned[forest_id][fold].digest() if binned[forest_id][fold] else forest_id,
        )

    def find_canonical_forest(forest_id: int, fold: int) -> int:
        return next(
            other_id
            for other_id in tree_counts
            if fingerprints[other_id][fold] == fingerprints[forest_id][fold]
        )

    def fit_batch(batch: tuple[int, range], fold: int) -> Transformer | None:
        forest_id, trees = batch
        if find_canonical_forest(forest_id, fold) != forest_id:
            return None
        estimator = estimators[forest_id, trees][fold]
        binned_data = binned[forest_id][fold]
        return (
            estimator.fit_without(binned_data, [NO_FOLD])[0]
            if binned_data
            else estimator.fit(preprocess_fold(forest_id, fold))
        )

    def get_batch_model(forest_id: int, trees: range, fold: int) -> Transformer:
        if (canonical_id := find_canonical_forest(forest_id, fold)) == forest_id:
            return batch_models[forest_id, trees][fold]
        return batch_models[canonical_id, trees][fold].with_edges(
            binned[forest_id][fold].edges
        )

    def evaluate_candidate(index: int, fold: int) -> EvaluationResult:
        n_trees = candidates[index]["n_trees"]
        used_batches = [
            (forest_id, trees)
            for forest_id, trees in batches
            if forest_id == forest_ids[index] and trees.stop <= n_trees
        ]
        forest = TreeEnsemble(
            [get_batch_model(*batch, fold) for batch in used_batches],
            [len(trees) / n_trees for _, trees in used_batches],
            "sum",
        )
        model = PipelineModel([preprocessors[preprocessor_ids[index]][fold], forest])
        return EvaluationResult(
            model,
            evaluate_model(model, train.filter(F.col("fold") == fold), metrics),
            None,
        )

    preprocessors = for_each_fold(
        train, fit_preprocessor, sorted(set(preprocessor_ids)), range(n_folds)
    )
    estimators = for_each_fold(train, build_estimator, batches, range(n_folds))
    binned = for_each_fold(train, bin_rows, list(tree_counts), range(n_folds))
    fingerprints = for_each_fold(
        train, compute_fingerprint, list(tree_counts), range(n_folds)
    )
    batch_models = for_each_fold(train, fit_batch, batches, range(n_folds))
    evaluations = for_each_fold(
        train, evaluate_candidate, range(len(candidates)), range(n_folds)
    )
    scored = [
        Candidate.of(parameters, evaluations[index], scoring)
        for index, parameters in enumerate(candidates)
    ]
    best = max(scored, key=lambda candidate: candidate.mean)
    prep_params, forest_params = _split_params(best.parameters)
    best_estimator = PreprocessingEstimator(
        forest_regressor(best.parameters["n_trees"], **forest_params), **prep_params
    )
    return SearchResult(
        scored,
        best,
        fit_and_evaluate(best_estimator, train, get_holdout_split(df), metrics),
    )


def _split_params(parameters: Mapping[str, object]) -> tuple[Parameters, Parameters]:
    """Split the parameters into preprocessing options and forest options, excluding ``n_trees``."""
    prep_params = {
        name: parameters[name]
        for name in inspect.signature(fit_preparation).parameters
        if name in parameters
    }
    return prep_params, {
        name: value
        for name, value in parameters.items()
        if name not in [*prep_params, "n_trees"]
    }
