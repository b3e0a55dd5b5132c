"""Row numbers, running totals and top-k without sorting an entire group in one task.

A window function processes each group in a single task. This module instead range-partitions rows by
group and sort key, so a large group spans many partitions. Each partition is numbered independently,
then offset by the totals of the preceding partitions.

Sort keys should be unique, because tied rows end up in the same partition. They must also be
deterministic across task retries, so checkpoint floating-point sums before ranking by them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column
from tablewright.functions.numbers import or_zero
from tablewright.runtime import checkpoint

_PARTITION_GROUP_KEYS = ["_slice", "_group"]
_BLOCK_ROWS = 100_000


def top_rows(
    df: DataFrame, order: Sequence[ColumnLike], k: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task keeps only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )


def top_rows_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, so a skewed group costs no more
    than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, rank).filter(F.col(name) <= k)


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group in the given order; ``size`` names an optional group size column."""
    partitioned = _range_partition_and_sort(df, order, by)
    partition_stats = partitioned.groupBy(*_PARTITION_GROUP_KEYS).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    partition_window = Window.partitionBy("_slice")
    offsets = partition_stats.select(
        *_PARTITION_GROUP_KEYS,
        (_sum_over_preceding_partitions("_rows") - F.col("_first") + 1).alias("_shift"),
        _sum_over_all_partitions("_rows").alias("_in_group"),
        F.col("_first")
        .isin(
            F.min("_first").over(partition_window),
            F.max("_first").over(partition_window),
        )
        .alias("_outermost"),
    )
    boundary_offsets = F.broadcast(
        checkpoint(offsets.filter("_outermost").drop("_outermost"))
    )
    numbered = (
        partitioned.join(boundary_offsets, _PARTITION_GROUP_KEYS)
        .withColumn(name, F.col("_place") + F.col("_shift"))
        .drop("_shift")
    )
    if by:
        # Interior groups are fully contained in one partition. Only their rows are shuffled again.
        local_window = Window.partitionBy(*_PARTITION_GROUP_KEYS)
        local_columns = {
            name: F.col("_place") - F.min("_place").over(local_window) + 1,
            "_in_group": F.count("*").over(local_window),
        }
        numbered = numbered.unionByName(
            partitioned.join(
                boundary_offsets, _PARTITION_GROUP_KEYS, "left_anti"
            ).withColumns(local_columns)
        )
    return (numbered.withColumnRenamed("_in_group", size) if size else numbered).drop(
        *_PARTITION_GROUP_KEYS, "_place", "_in_group"
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnLike],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<column>``, the inclusive cumulative sum per group, and ``total_<column>``, the group total."""
    partitioned = _range_partition_and_sort(df, order, by)
    partition_sums = partitioned.groupBy(*_PARTITION_GROUP_KEYS).agg(
        *[F.sum(column).alias(column) for column in columns]
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    spanning_groups = partition_sums.select(
        *_PARTITION_GROUP_KEYS,
        _sum_over_all_partitions(F.lit(1)).alias("_slices"),
        F.struct(
            *[
                _sum_over_preceding_partitions(column).alias(column)
                for column in columns
            ]
        ).alias("_earlier"),
        F.struct(
            *[_sum_over_all_partitions(column).alias(column) for column in columns]
        ).alias("_whole"),
    ).filter(F.col("_slices") > 1)

    local_window = Window.partitionBy(*_PARTITION_GROUP_KEYS).orderBy("_place")
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for column in columns:
        totals[f"running_{column}"] = or_zero(
            F.sum(column).over(running_window)
        ) + or_zero(F.col("_earlier")[column])
        totals[f"total_{column}"] = F.coalesce(
            F.col("_whole")[column], F.sum(column).over(total_window), F.lit(0)
        )
    joined = partitioned.join(
        F.broadcast(spanning_groups), _PARTITION_GROUP_KEYS, "left"
    )
    return joined.withColumns(totals).drop(
        *_PARTITION_GROUP_KEYS, "_place", "_slices", "_earlier", "_whole"
    )


def ranked_values(
    df: DataFrame,
    value: ColumnLike,
    by: Sequence[str] = (),
    weight: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its rank within the group.

    ``n`` is the value's count, ``running_n`` the inclusive cumulative count and ``total_n`` the group size.
    ``midrank`` is the average rank of the tied values. ``weight`` names a column of row
    counts, and ``extra_aggs`` are additional aggregates to compute per value.
    """
    count = F.sum(weight) if weight else F.count("*")
    counts = (
        df.filter(as_column(value).isNotNull())
        .groupBy(*by, as_column(value).alias("value"))
        .agg(count.alias("n"), *[agg.alias(name) for name, agg in extra_aggs.items()])
    )
    ranked = with_running_totals(counts, ["value"], ["n"], by)
    return ranked.withColumn("midrank", F.col("running_n") - (F.col("n") - 1) / 2)


def explode_ranked_values(ranked: DataFrame, name: str = "position") -> DataFrame:
    """Explode :func:`ranked_values` output to one row per occurrence, with its position in the group.

    Very frequent values are split into blocks that are spread across tasks to avoid skew.
    """
    last_position = F.col("running_n")
    num_partitions = ranked.sparkSession.sparkContext.defaultParallelism
    blocks = ranked.withColumn(
        "_from",
        F.explode(
            F.sequence(
                last_position - F.col("n") + 1, last_position, F.lit(_BLOCK_ROWS)
            )
        ),
    )
    positions = F.explode(
        F.sequence("_from", F.least(F.col("_from") + _BLOCK_ROWS - 1, last_position))
    )
    return (
        blocks.repartition(num_partitions, *blocks.columns)
        .withColumn(name, positions)
        .drop("_from")
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    """Range-partition, sort and checkpoint. Partition bounds are sampled, so they must be computed only once."""
    helper_columns = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(*by) if by else F.lit(0),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(helper_columns)
    )


def _sum_over_preceding_partitions(amount: ColumnLike) -> Column:
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return or_zero(F.sum(amount).over(preceding_window))


def _sum_over_all_partitions(amount: ColumnLike) -> Column:
    group_window = Window.partitionBy("_group").orderBy("_slice")
    return F.sum(amount).over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
