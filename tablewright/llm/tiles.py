"""Compare selected members of each group (probes) against the whole group, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import join_lookup

TILE_KEY_COLUMNS = ["group", "tile"]


def assign_tiles(
    members: DataFrame, id_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Replicate the members of each ``group`` into tiles so each ``probe`` is paired with every member exactly once.

    A tile holds one bucket of the group's probes (``as_probe``) and one bucket of all its members
    (``as_target``), each with a total ``weight`` of about ``capacity``. If the probes fit in one bucket, the
    other members are not replicated, regardless of their number. Groups without probes are dropped.
    """
    grid_sizes = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("probe"), weight)) / capacity).alias("rows"),
        F.ceil(F.sum(weight) / capacity).alias("columns"),
    )
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    row, column = (F.pmod(F.xxhash64(id_col), count) for count in (n_rows, n_columns))
    target_tiles = F.sequence(column, (n_rows - 1) * n_columns + column, n_columns)
    probe_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = F.when(F.col("probe"), F.array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    role_flags = {
        "as_probe": F.col("probe") & (F.floor(F.col("tile") / n_columns) == row),
        "as_target": F.col("tile") % n_columns == column,
    }
    with_grid_size = join_lookup(
        members, grid_sizes.filter(n_rows > 0), ["group"], "inner"
    )
    return (
        with_grid_size.withColumn("tile", F.explode(tiles))
        .withColumns(role_flags)
        .drop("rows", "columns")
    )


def map_tiles(
    tiles: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile."""
    return in_tile_order(tiles).mapInArrow(
        lambda batches: map(compare, iter_tiles(batches)), schema
    )


def in_tile_order(tiles: DataFrame) -> DataFrame:
    """Repartition and sort by tile key so each tile's rows are contiguous, as :func:`iter_tiles` requires."""
    return tiles.repartition(*TILE_KEY_COLUMNS).sortWithinPartitions(*TILE_KEY_COLUMNS)


def iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile. Most tiles are tiny, so the overhead of one UDF call per tile would dominate."""
    for _, slices in groupby(_iter_tile_slices(batches), itemgetter(0)):
        yield pa.concat_batches([tile_slice for _, tile_slice in slices])


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in TILE_KEY_COLUMNS])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield keys[start].tolist(), batch[start:end]
