"""Tree ensemble model trained on binned data, with MLlib-compatible scoring and persistence."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.learning.binned import compute_bin_codes
from tablewright.operators.learning.examples import FEATURES_COL
from tablewright.operators.learning.routes import (
    SplitMaskCache,
    TreeTraversal,
    Tree,
    take_unchecked,
)
from tablewright.operators.matrices import arrow_to_matrix, replace_zero_divisors

_TREE_ARRAY_DTYPES = {
    "feature": np.uint8,
    "cut": np.uint8,
    "left": np.int32,
    "levels": np.int32,
    "value": float,
    "gains": float,
}


class TreeEnsembleModel(Transformer, HasPredictionCol, MLReadable, MLWritable):
    """A model that predicts from a weighted sum of tree outputs.

    ``meaning`` sets how the sum is interpreted: as a regression value (``number``), the probability of class 1
    (``chance``) or half its log-odds (``half_log_odds``).

    The model adds ``prediction``, plus ``rawPrediction`` and ``probability`` for binary classification. Feature
    importance is each feature's share of the total gain or, with ``equal_say``, the mean of its per-tree shares.
    """

    def __init__(
        self,
        trees: Sequence[Tree],
        weights: Sequence[float],
        edges: Sequence,
        meaning: str,
        equal_say: bool,
        offset: float = 0.0,
    ) -> None:
        super().__init__()
        self.trees = list(trees)
        self.weights = list(weights)
        self.edges = [list(map(float, feature_edges)) for feature_edges in edges]
        self.meaning = meaning
        self.equal_say = equal_say
        self.offset = offset
        # Copies of the model share this list, so the trees are broadcast only once.
        self._sent = []

    @property
    def featureImportances(self) -> DenseVector:
        """Normalised feature importances, named to match the MLlib API."""
        gains = np.array([tree.gains for tree in self.trees])
        importances = (
            gains / replace_zero_divisors(gains.sum(axis=1, keepdims=True))
            if self.equal_say
            else gains
        ).sum(axis=0)
        return Vectors.dense(importances / (importances.sum() or 1.0))

    def with_edges(self, edges: Sequence) -> TreeEnsembleModel:
        """Return a model with the same trees and new bin edges, for scoring features on a different scale."""
        return TreeEnsembleModel(
            self.trees, self.weights, edges, self.meaning, self.equal_say, self.offset
        )

    def write(self) -> MLWriter:
        return _TreeEnsembleModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreeEnsembleModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self._sent:
            model_data = (self.trees, self.weights, self.edges, self.offset)
            self._sent.append(dataset.sparkSession.sparkContext.broadcast(model_data))
        broadcast_model, traversals = self._sent[0], []

        @F.arrow_udf("double")
        def score_batch(vectors: pa.Array) -> pa.Array:
            trees, weights, edges, offset = broadcast_model.value
            # Each task builds the traversals on its first batch and reuses them for later batches.
            if not traversals:
                traversals.extend(
                    (TreeTraversal(tree), weight * tree.value)
                    for tree, weight in zip(trees, weights, strict=True)
                )
            split_masks = SplitMaskCache(
                compute_bin_codes(arrow_to_matrix(vectors), edges)
            )
            scores = np.full(len(vectors), float(offset))
            for traversal, values in traversals:
                scores += take_unchecked(values, traversal.leaves(split_masks))
            return pa.array(scores)

        # Mark the UDF nondeterministic, or Spark inlines it at every use and the plan blows up for chained models.
        score_expr = score_batch.asNondeterministic()(
            vector_to_array(F.col(FEATURES_COL))
        )
        if self.meaning == "number":
            return dataset.withColumn(self.getPredictionCol(), score_expr)
        score = F.col("_total")
        if self.meaning == "chance":
            probability = F.least(score, F.lit(1.0))
            raw_prediction = F.array(
                (1 - probability) * len(self.trees), probability * len(self.trees)
            )
        else:
            probability = 1 / (1 + F.exp(-2 * score))
            raw_prediction = F.array(-score, score)
        outputs = {
            "rawPrediction": array_to_vector(raw_prediction),
            "probability": array_to_vector(F.array(1 - probability, probability)),
            self.getPredictionCol(): (probability > 0.5).cast("double"),
        }
        return (
            dataset.withColumn("_total", score_expr).withColumns(outputs).drop("_total")
        )


class _TreeEnsembleModelWriter(MLWriter):
    def __init__(self, model: TreeEnsembleModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model, spark = self.model, self.sparkSession
        columns = {
            name: [
                np.asarray(getattr(tree, name), float if dtype is float else np.int32)
                for tree in model.trees
            ]
            for name, dtype in _TREE_ARRAY_DTYPES.items()
        }
        spark.createDataFrame(
            pa.table({"place": range(len(model.trees)), **columns})
        ).write.parquet(f"{path}/trees")
        model_params = {
            name: getattr(model, name)
            for name in ("weights", "edges", "meaning", "equal_say", "offset")
        }
        DefaultParamsWriter.saveMetadata(
            model, path, spark, extraMetadata={"recipe": model_params}
        )


class _TreeEnsembleModelReader(MLReader):
    def load(self, path: str) -> TreeEnsembleModel:
        table = (
            self.sparkSession.read.parquet(f"{path}/trees").toArrow().sort_by("place")
        )

        def load_tree(index: int) -> Tree:
            arrays = {
                name: table[name][index].values.to_numpy().astype(dtype)
                for name, dtype in _TREE_ARRAY_DTYPES.items()
            }
            return Tree(**arrays | {"levels": arrays["levels"].tolist()})

        model_params = DefaultParamsReader.loadMetadata(path, self.sparkSession)[
            "recipe"
        ]
        return TreeEnsembleModel(
            list(map(load_tree, range(len(table)))), **model_params
        )
