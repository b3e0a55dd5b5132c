"""Handle class imbalance with class weights or synthetic oversampling (SMOTE)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import map_values
from tablewright.functions.numbers import DEFAULT_SEED, deterministic_uniform
from tablewright.operators.joins import join_lookup
from tablewright.operators.learning.estimators import WEIGHT_COL
from tablewright.operators.learning.examples import LABEL_COL
from tablewright.operators.neighbours import nearest_neighbours
from tablewright.operators.splits import shuffle_rows
from tablewright.runtime import collect_bounded
from tablewright.shortage import TooFewRows

MAX_CLASSES = 1000


def class_counts(df: DataFrame, label_col: str = LABEL_COL) -> dict[object, int]:
    """Return the number of rows in each class."""
    return dict(collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes"))


def with_balanced_weights(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Add a ``weight`` column of ``n_rows / (n_classes * class_count)``, giving every class the same total weight."""
    counts = class_counts(df, label_col)
    weights = {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }
    return df.withColumn(WEIGHT_COL, map_values(label_col, weights))


class ClassWeightedEstimator(Estimator):
    """Fits the wrapped estimator with balanced class weights computed from the dataset passed to ``fit``."""

    def __init__(self, estimator: Estimator) -> None:
        super().__init__()
        self.estimator = estimator

    def _fit(self, dataset: DataFrame) -> Transformer:
        return (
            self.estimator.copy()
            .setWeightCol(WEIGHT_COL)
            .fit(with_balanced_weights(dataset))
        )


def smote(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic rows that oversample the minority class to the majority class size (Chawla et al. 2002).

    Each row is interpolated at a random ``fraction`` between a base row and one of its ``k`` nearest neighbours
    in the same class. Base rows are chosen round-robin in shuffled order, so they are used evenly.
    """
    counts = class_counts(df, label_col)
    minority_class = min(counts, key=counts.get, default=None)
    if len(counts) < 2 or counts[minority_class] < 2:
        raise TooFewRows("oversampling needs two classes with at least two rows each")

    minority_df = df.filter(F.col(label_col) == minority_class).select(
        key_col, label_col, *feature_cols
    )
    base_df = shuffle_rows(
        nearest_neighbours(minority_df, key_col, feature_cols, k, carry=feature_cols),
        key_col,
        "_turn",
        seed,
    )
    synthetic_id = F.col("synthetic_number")
    synthetic_ids_df = df.sparkSession.range(
        1, max(counts.values()) - counts[minority_class] + 1
    ).toDF("synthetic_number")
    sampled_df = join_lookup(
        synthetic_ids_df.withColumn(
            "_turn", (synthetic_id - 1) % counts[minority_class] + 1
        ),
        base_df,
        ["_turn"],
        "inner",
    )

    neighbour = F.get(
        "neighbours",
        (
            deterministic_uniform(synthetic_id, "neighbour", seed)
            * F.size("neighbours")
        ).cast("int"),
    )
    fraction = deterministic_uniform(synthetic_id, "fraction", seed)
    interpolated_cols = [
        (F.col(name) + fraction * (neighbour[name].cast("double") - F.col(name))).alias(
            name
        )
        for name in feature_cols
    ]
    id_cols = [
        F.col(key_col).alias("base_id"),
        neighbour[key_col].alias("neighbour_id"),
    ]
    return sampled_df.select(
        synthetic_id,
        label_col,
        *id_cols,
        fraction.alias("fraction"),
        *interpolated_cols,
    )
