"""Exact closest-pair, farthest-pair and orthogonal-pair searches over high-dimensional vectors.

A pivot index prunes block pairs that cannot contain a result, which leaves few candidates on clustered data. Uniformly
distributed high-dimensional vectors cannot be pruned, so the cost is then quadratic, as for any exact method.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of
from tablewright.operators.pivots import (
    BLOCK_ROWS,
    PairBounds,
    PivotIndex,
    SubBlock,
    BlockPair,
)
from tablewright.operators.ranking import top_rows_per_group
from tablewright.runtime import checkpoint, create_local_df

log = logging.getLogger(__name__)

# Both searches minimize sign * distance and break ties by the smallest keys.
CLOSEST, FARTHEST = 1, -1

DistancePair = tuple[float, int, int]

_ROUNDING_TOLERANCE = 1e-12
_BEST_PAIRS_SCHEMA = "sign long, value double, key_a long, key_b long, compared long"


def orthogonal_pairs(
    df: DataFrame, key: str, vector: str, tolerance: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return all pairs, with ``key_a`` < ``key_b``, whose absolute ``dot_product`` is at most ``tolerance``.

    Duplicate vectors are split into blocks like any others, so their pairs are distributed across tasks.
    """

    def is_candidate(bounds: PairBounds) -> Column | np.ndarray:
        """Check whether the bounds allow an orthogonal pair, using ``2 * dot(a, b) = |a|^2 + |b|^2 - |a - b|^2``."""
        lower = bounds.least_squares - bounds.most**2
        upper = bounds.most_squares - bounds.least**2
        return (lower <= 2 * tolerance) & (upper >= -2 * tolerance)

    def search_tile(tile: BlockPair) -> Iterator[pa.RecordBatch]:
        for left, right, pair_mask in map(
            tile.strips, np.flatnonzero(is_candidate(tile.bounds))
        ):
            dot_products = left.points @ right.points.T
            rows, columns = np.nonzero(pair_mask & (np.abs(dot_products) <= tolerance))
            if len(rows):
                keys = np.sort([left.keys[rows], right.keys[columns]], axis=0)
                yield pa.record_batch(
                    [*keys, dot_products[rows, columns]],
                    ["key_a", "key_b", "dot_product"],
                )

    index = PivotIndex.of(select_keyed_points(df, key, vector), block_rows)
    block_pairs = index.within_blocks().union(index.between_blocks(is_candidate))
    return index.map_tiles(
        block_pairs, search_tile, "key_a long, key_b long, dot_product double"
    )


def distance_extremes(
    df: DataFrame, key: str, vector: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the pairs with the ``min`` and ``max`` Euclidean ``distance``, breaking ties by the smallest keys.

    Vectors are deduplicated before the search. The two smallest keys of a duplicated vector form a pair at distance 0,
    so the closest-pair search is skipped if there are duplicates.
    """
    smallest_keys = top_rows_per_group(
        select_keyed_points(df, key, vector), ["point"], ["key"], 2
    )
    deduplicated = checkpoint(
        smallest_keys.groupBy("point").agg(
            F.min("key").alias("key"), F.max("key").alias("twin")
        )
    )
    duplicate_pair = (
        deduplicated.filter("key < twin")
        .select(F.lit(0.0), "key", "twin")
        .orderBy("key")
        .first()
    )
    index = PivotIndex.of(deduplicated, block_rows)
    best_pairs, n_comparisons = find_extreme_pairs(
        index, [FARTHEST] if duplicate_pair else [CLOSEST, FARTHEST]
    )
    log.info(
        "Measured %d distances among %d distinct vectors",
        n_comparisons,
        index.n_vectors,
    )
    pairs = {
        "min": best_pairs.get(CLOSEST, duplicate_pair),
        "max": best_pairs.get(FARTHEST, duplicate_pair),
    }
    extremes = [(name, *pair[1:], abs(pair[0])) for name, pair in pairs.items() if pair]
    return create_local_df(
        df.sparkSession,
        extremes,
        "extreme string, key_a bigint, key_b bigint, distance double",
    )


def find_extreme_pairs(
    index: PivotIndex, signs: list[int]
) -> tuple[dict[int, DistancePair], int]:
    """Return the best pair for each sign (given at least two vectors) and the total number of distances computed.

    Pivots are input vectors, so their maximum distance is the initial pruning threshold for the farthest pair. The
    best pairs within blocks then tighten the thresholds used to prune the search between blocks.
    """
    max_pivot_distance = np.linalg.norm(
        index.pivots[1:, None] - index.pivots[1:], axis=2
    ).max(initial=0)
    thresholds = {
        sign: math.inf if sign == CLOSEST else -float(max_pivot_distance)
        for sign in signs
    }
    best_pairs, n_comparisons = {}, 0

    def update_best_pairs(block_pairs: DataFrame) -> None:
        nonlocal n_comparisons
        by_sign = index.map_tiles(
            block_pairs,
            partial(_search_block_pair, dict(thresholds)),
            _BEST_PAIRS_SCHEMA,
        ).groupBy("sign")
        for sign, pair, count in by_sign.agg(
            F.min(F.struct("value", "key_a", "key_b")), F.sum("compared")
        ).collect():
            best_pairs[sign] = min(tuple(pair), best_pairs.get(sign, (math.inf,)))
            thresholds[sign], n_comparisons = (
                min(thresholds[sign], pair.value),
                n_comparisons + count,
            )

    update_best_pairs(index.within_blocks())
    if index.n_blocks > 1:
        update_best_pairs(
            index.between_blocks(
                lambda bounds: any_of(
                    _best_case_bound(bounds, sign) <= thresholds[sign] for sign in signs
                )
            )
        )
    return best_pairs, n_comparisons


def select_keyed_points(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Select the ``key`` and ``point`` columns that :class:`PivotIndex` expects."""
    return df.select(
        F.col(key).cast("long").alias("key"),
        F.col(vector).cast("array<double>").alias("point"),
    )


def _best_case_bound(bounds: PairBounds, sign: int) -> Column | np.ndarray:
    return bounds.least if sign == CLOSEST else -bounds.most


def _search_block_pair(
    marks: Mapping[int, float], tile: BlockPair
) -> Iterator[pa.RecordBatch]:
    """Search sub-block pairs by ascending lower bound, stopping once it exceeds the pruning threshold.

    ``marks`` maps each sign to its initial threshold.
    """
    for sign, threshold in marks.items():
        lower_bounds = _best_case_bound(tile.bounds, sign)
        candidates = []
        n_comparisons = 0
        for pair_index in np.argsort(lower_bounds, kind="stable"):
            if lower_bounds[pair_index] > threshold:
                break
            left, right, pair_mask = tile.strips(pair_index)
            if pair_mask.any():
                candidates.append(_find_best_pair(sign, left, right, pair_mask))
                threshold = min(threshold, candidates[-1][0])
                n_comparisons = n_comparisons + np.count_nonzero(pair_mask)
        if candidates:
            row = sign, *min(candidates), n_comparisons
            yield pa.record_batch(
                [[value] for value in row],
                ["sign", "value", "key_a", "key_b", "compared"],
            )


def _find_best_pair(
    sign: int, left: SubBlock, right: SubBlock, pair_mask: np.ndarray
) -> DistancePair:
    """Find the best pair between two sub-blocks: select candidates by matrix product, then compute exact distances."""
    shifted_left = left.points - left.points[0]
    shifted_right = right.points - left.points[0]
    squared_norm_sums = np.add.outer(
        (shifted_left**2).sum(axis=1), (shifted_right**2).sum(axis=1)
    )
    estimates = np.where(
        pair_mask,
        sign * (squared_norm_sums - 2 * shifted_left @ shifted_right.T),
        np.inf,
    )
    error_bounds = squared_norm_sums * _ROUNDING_TOLERANCE
    rows, columns = np.nonzero(
        estimates - error_bounds <= (estimates + error_bounds).min()
    )
    squared_distances = sum(
        (a[rows] - b[columns]) ** 2
        for a, b in zip(left.points.T, right.points.T, strict=True)
    )
    signed_distances, (keys_a, keys_b) = sign * np.sqrt(squared_distances), np.sort(
        [left.keys[rows], right.keys[columns]], axis=0
    )
    best_index = np.lexsort((keys_b, keys_a, signed_distances))[0]
    return (
        float(signed_distances[best_index]),
        int(keys_a[best_index]),
        int(keys_b[best_index]),
    )
