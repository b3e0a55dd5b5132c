"""A pivot index for exact all-pairs search over high-dimensional vectors.

Each vector stores its distances to a few *pivots*. By the triangle inequality, the distance between two vectors is at
least the difference of their distances to a pivot, and at most the sum. Vectors are sorted by nearest pivot, so these
bounds can prune contiguous ranges: large *blocks* before the shuffle, and small *sub-blocks* within a task.

Each task processes a pair of blocks (a *tile*). The index uses only as many blocks as it needs to keep the tasks busy
and fit in their memory, so each vector is replicated about ``sqrt(2 * num_tasks)`` times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.blocks import block_pairs, points_in
from tablewright.operators.matrices import matrix_to_arrow, arrow_to_matrix
from tablewright.operators.ranking import with_row_number
from tablewright.operators.splits import bounded_sample
from tablewright.runtime import (
    group_round_robin,
    get_shuffle_partitions,
    run_concurrently,
)

BLOCK_ROWS = 65_536
SUB_BLOCK_ROWS = 512
NUM_PIVOTS = 32

_MIN_BLOCK_ROWS = 4096
_PIVOT_CANDIDATES = 1024
_ROUNDING_TOLERANCE = 1e-12


class PairBounds(NamedTuple):
    """Bounds on all vector pairs between two blocks or sub-blocks, as columns or arrays.

    ``least`` and ``most`` bound the distance; ``least_squares`` and ``most_squares`` bound the sum of squared norms.
    """

    least: Column | np.ndarray
    most: Column | np.ndarray
    least_squares: Column | np.ndarray
    most_squares: Column | np.ndarray


class SubBlock(NamedTuple):
    """A small contiguous range of vectors within a block."""

    keys: np.ndarray
    points: np.ndarray


class BlockPair:
    """Two blocks in one task, or a block paired with itself. ``bounds`` has one entry per pair of sub-blocks."""

    def __init__(self, rows: pa.Table, sub_block_rows: int) -> None:
        block_ids = rows["block"].to_numpy()
        sides = [
            _split_into_sub_blocks(rows.filter(block_ids == block_id), sub_block_rows)
            for block_id in np.unique(block_ids)
        ]
        (self._left, low_a, high_a), (self._right, low_b, high_b) = sides[0], sides[-1]
        shape = len(self._left), len(self._right)
        a, b = self._pairs = (
            np.triu_indices(shape[0])
            if len(sides) == 1
            else np.indices(shape).reshape(2, -1)
        )
        self.bounds = PairBounds(
            np.maximum(low_a[a] - high_b[b], low_b[b] - high_a[a]).max(
                axis=1, initial=0
            ),
            (high_a[a] + high_b[b]).min(axis=1),
            low_a[a, 0] ** 2 + low_b[b, 0] ** 2,
            high_a[a, 0] ** 2 + high_b[b, 0] ** 2,
        )

    def strips(self, pair_index: int) -> tuple[SubBlock, SubBlock, np.ndarray]:
        """Return the two sub-blocks of a ``bounds`` entry, and a mask that excludes duplicate pairs and self-pairs."""
        left = self._left[self._pairs[0][pair_index]]
        right = self._right[self._pairs[1][pair_index]]
        mask = np.ones((len(left.keys), len(right.keys)), bool)
        return left, right, np.triu(mask, 1) if left is right else mask


@dataclass(frozen=True)
class PivotIndex:
    """``vectors`` with ``key``, ``point``, ``block`` and pivot distances (``reaches``). The first pivot is the origin."""

    vectors: DataFrame
    pivots: np.ndarray
    n_vectors: int
    n_blocks: int
    strip_rows: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        block_rows: int = BLOCK_ROWS,
        sub_block_rows: int = SUB_BLOCK_ROWS,
    ) -> PivotIndex:
        """Build an index from rows with a unique ``key`` and a ``point``, a fixed-length array of finite doubles."""
        spark = vectors.sparkSession
        n_vectors, pivots = run_concurrently(
            spark, vectors.count, lambda: _choose_pivots(vectors)
        )
        blocks_for_parallelism = min(
            math.isqrt(2 * get_shuffle_partitions(spark)), n_vectors // _MIN_BLOCK_ROWS
        )
        n_blocks = max(blocks_for_parallelism, math.ceil(n_vectors / block_rows), 1)

        @F.arrow_udf("array<double>")
        def compute_pivot_distances(points: pa.Array) -> pa.Array:
            matrix = arrow_to_matrix(points)
            return matrix_to_arrow(
                np.column_stack(
                    [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivots]
                )
            )

        indexed = vectors.select(
            "key",
            "point",
            compute_pivot_distances("point").alias("reaches"),
            F.lit(0).cast("long").alias("block"),
        )
        non_origin_distances = F.slice("reaches", 2, NUM_PIVOTS)
        min_distance = F.array_min(non_origin_distances)
        indexed = indexed.withColumns(
            {
                "cell": F.array_position(non_origin_distances, min_distance),
                "depth": min_distance,
            }
        )
        if n_blocks > 1:
            block_id = F.floor((F.col("position") - 0.5) / n_vectors * n_blocks)
            indexed = (
                with_row_number(indexed, ["cell", "depth", "key"])
                .withColumn("block", block_id)
                .drop("position")
            )
        return cls(indexed, pivots, n_vectors, n_blocks, sub_block_rows)

    def within_blocks(self) -> DataFrame:
        """Return each block paired with itself, as columns ``a`` and ``b``."""
        return (
            self.vectors.sparkSession.range(self.n_blocks, numPartitions=1)
            .select("id", "id")
            .toDF("a", "b")
        )

    def between_blocks(self, predicate: Callable[[PairBounds], Column]) -> DataFrame:
        """Return block pairs ``a`` < ``b`` whose bounds satisfy ``predicate``, which must also hold for any looser bounds."""
        if self.n_blocks == 1:
            return self.within_blocks().limit(0)
        low_a, high_a, low_b, high_b = (
            F.col(f"box_{side}.{bound}") for side in "ab" for bound in ("low", "high")
        )
        tolerance_factor = 1 + _ROUNDING_TOLERANCE

        def max_gap(low: Column, high: Column) -> Column:
            return F.array_max(
                F.zip_with(
                    low,
                    high,
                    lambda lo, hi: lo / tolerance_factor - hi * tolerance_factor,
                )
            )

        bounds = PairBounds(
            F.greatest(max_gap(low_a, high_b), max_gap(low_b, high_a), F.lit(0.0)),
            F.array_min(F.zip_with(high_a, high_b, lambda a, b: a + b))
            * tolerance_factor,
            (low_a[0] ** 2 + low_b[0] ** 2) / tolerance_factor,
            (high_a[0] ** 2 + high_b[0] ** 2) * tolerance_factor,
        )
        pivot_distances = self.vectors.select("block", F.col("reaches").alias("point"))
        pairs = block_pairs(pivot_distances, len(self.pivots), predicate(bounds))
        return pairs.select("a", "b").filter(F.col("a") < F.col("b"))

    def map_tiles(
        self,
        pairs: DataFrame,
        search: Callable[[BlockPair], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Run ``search`` on the tile of each block pair, streaming the results batch by batch."""
        sub_block_rows = self.strip_rows

        def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from search(BlockPair(pa.Table.from_batches(batches), sub_block_rows))

        tile_id = F.shiftright(F.col("b") * (F.col("b") + 1), 1) + F.col("a")
        tile_blocks = pairs.select(
            tile_id.alias("tile"),
            F.explode(F.array_distinct(F.array("a", "b"))).alias("block"),
        )
        replicated = (
            self.vectors.join(tile_blocks, "block")
            if self.n_blocks > 1
            else self.vectors.withColumn("tile", F.lit(0))
        )
        return group_round_robin(
            replicated, "tile", math.comb(self.n_blocks + 1, 2)
        ).applyInArrow(search_tile, schema)


def _choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Return the origin, followed by pivots chosen by farthest-first traversal of a bounded sample."""
    sample = bounded_sample(vectors, "key", _PIVOT_CANDIDATES).toArrow()
    if not sample:
        return np.zeros((1, 1))
    points, pivots = points_in(sample), []
    min_distances = np.full(len(points), np.inf)
    while len(pivots) < NUM_PIVOTS and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array([np.zeros(points.shape[1]), *pivots])


def _split_into_sub_blocks(
    block: pa.Table, sub_block_rows: int
) -> tuple[list[SubBlock], np.ndarray, np.ndarray]:
    """Split a block into sub-blocks, returned with their minimum and maximum distances to each pivot."""
    block = block.sort_by([(name, "ascending") for name in ("cell", "depth", "key")])
    cells = block["cell"].to_numpy()
    pivot_distances = arrow_to_matrix(block["reaches"].combine_chunks())
    starts = np.flatnonzero(
        (np.arange(len(cells)) - np.searchsorted(cells, cells)) % sub_block_rows == 0
    )
    sub_blocks = map(
        SubBlock,
        np.split(block["key"].to_numpy(), starts[1:]),
        np.split(points_in(block), starts[1:]),
    )
    lows = np.minimum.reduceat(pivot_distances, starts)
    highs = np.maximum.reduceat(pivot_distances, starts)
    return (
        list(sub_blocks),
        lows * (1 - _ROUNDING_TOLERANCE),
        highs * (1 + _ROUNDING_TOLERANCE),
    )
