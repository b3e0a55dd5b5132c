"""Helpers for training datasets: labels, train/holdout splits and partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.runtime import checkpoint

FEATURES_COL = "features"
LABEL_COL = "label"

# Training makes many short passes. Below the minimum, task startup overhead dominates;
# above the maximum, a partition no longer fits comfortably in memory.
_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 1_000_000
# MLlib trees store four bytes per vector entry, even for sparse vectors.
_MAX_ENTRIES_PER_TASK = 64_000_000


def binary_label(is_positive: Column) -> Column:
    """Build a 0/1 label with two-class metadata, so that a fold containing only one class can still be fitted."""
    return is_positive.cast("double").alias(
        LABEL_COL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is ``train``."""
    return df.filter(F.col("split") == "train")


def get_holdout_split(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is not ``train``."""
    return df.filter(F.col("split") != "train")


def repartition_for_training(
    df: DataFrame, order: Sequence[str], concurrent_fits: int = 1
) -> DataFrame:
    """Repartition evenly, sort within partitions and checkpoint in preparation for iterative training.

    MLlib samples by partition and row position, so a deterministic layout makes a seeded fit reproducible.
    Concurrent fits already saturate the cores, so each performs better with larger partitions.
    Wider ``features`` vectors, according to the column metadata, result in fewer rows per partition.
    """
    n_rows = df.count()
    metadata = df.schema[FEATURES_COL].metadata if FEATURES_COL in df.columns else {}
    n_features = metadata.get("ml_attr", {}).get("num_attrs", 1)
    max_useful_partitions = math.ceil(n_rows / (_MIN_ROWS_PER_TASK * concurrent_fits))
    min_partitions = math.ceil(
        max(n_rows / _MAX_ROWS_PER_TASK, n_rows * n_features / _MAX_ENTRIES_PER_TASK)
    )
    n_partitions = max(
        min(max_useful_partitions, df.sparkSession.sparkContext.defaultParallelism),
        min_partitions,
        1,
    )
    return checkpoint(df.repartition(n_partitions, *order).sortWithinPartitions(*order))
