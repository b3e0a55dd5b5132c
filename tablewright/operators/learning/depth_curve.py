"""Evaluate a regression tree's error at multiple depths from a single fit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import join_lookup
from tablewright.operators.learning.estimators import tree_regressor
from tablewright.operators.learning.examples import LABEL_COL, get_train_split
from tablewright.operators.ranking import with_row_number
from tablewright.runtime import checkpoint, new_scratch_dir
from tablewright.shortage import require_rows


def tree_depth_curve(df: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Return the ``rmse`` per ``max_depth`` and ``split`` for a tree fitted on the training split.

    Trees grow greedily, so a shallow tree is a truncation of a deeper one. Only the deepest tree is fitted,
    and the rows in each leaf are scored against the predictions of that leaf's ancestors.
    """
    spark = df.sparkSession
    train_df = get_train_split(df)
    require_rows(train_df)
    model = tree_regressor(max(depths), leafCol="leaf", cacheNodeIds=True).fit(train_df)
    # Saving the model is the only public way to read the predictions of internal nodes.
    model_dir = new_scratch_dir(spark, "deepest-tree")
    model.save(model_dir)

    leaf_stats_df = (
        model.transform(df)
        .groupBy("split", F.col("leaf").cast("long").alias("leaf"))
        .agg(
            F.count("*").alias("n"),
            F.avg(LABEL_COL).alias("mean"),
            F.var_pop(LABEL_COL).alias("variance"),
        )
    )
    prediction = F.get("path", F.least("max_depth", F.size("path") - 1))
    squared_error = F.col("n") * (F.col("variance") + (F.col("mean") - prediction) ** 2)
    return (
        join_lookup(
            leaf_stats_df,
            _build_leaf_paths(spark.read.parquet(f"{model_dir}/data"), model.depth),
            ["leaf"],
        )
        .withColumn("max_depth", F.explode(F.lit(list(depths))))
        .groupBy("max_depth", "split")
        .agg(F.sqrt(F.sum(squared_error) / F.sum("n")).alias("rmse"))
    )


def _build_leaf_paths(nodes_df: DataFrame, depth: int) -> DataFrame:
    """Return each ``leaf``, indexed left to right as in MLlib, with its root-to-leaf ``path`` of predictions.

    Uses pointer jumping: a path starts as one node and doubles each iteration by prepending the path of the
    ancestor in ``above``.
    """
    edges_df = nodes_df.filter("leftChild >= 0").select(
        "id", F.explode(F.array("leftChild", "rightChild"))
    )
    initial_paths_df = nodes_df.select(
        "id",
        (F.col("leftChild") < 0).alias("is_leaf"),
        F.array("prediction").alias("path"),
    )
    paths_df = initial_paths_df.join(edges_df.toDF("above", "id"), "id", "left")
    for _ in range(depth.bit_length()):
        paths_df = checkpoint(paths_df)
        joined_df = paths_df.join(
            paths_df.select("id", "above", "path").toDF("above", "higher", "start"),
            "above",
            "left",
        )
        extended_path = F.coalesce(F.concat("start", "path"), "path")
        paths_df = joined_df.select(
            "id", "is_leaf", extended_path.alias("path"), F.col("higher").alias("above")
        )
    return with_row_number(paths_df.filter("is_leaf"), ["id"]).select(
        (F.col("position") - 1).alias("leaf"), "path"
    )
