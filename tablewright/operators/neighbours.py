"""Exact k-nearest-neighbour search in low dimensions, using equi-joins on grid cells instead of a cross join.

1. Rows with identical coordinates are grouped into one site, so duplicates add no search cost.
2. Sites are sorted along a Z-order curve. For each query site, the nearby sites on the curve that hold
   candidate rows give a search radius guaranteed to contain enough neighbours.
3. Each query site probes the cells that its radius overlaps, on a grid whose cell width matches the radius.
   Dense regions use fine grids and outliers use coarse ones, so each site is compared with few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of, as_column, flag
from tablewright.functions.geometry import squared_distance
from tablewright.functions.numbers import grid_index, safe_divide
from tablewright.operators.blocks import z_order
from tablewright.operators.joins import join_lookup
from tablewright.operators.matrices import arrow_to_matrix, compute_column_stats
from tablewright.operators.ranking import top_rows_per_group
from tablewright.operators.splits import bounded_sample
from tablewright.runtime import checkpoint

_LOCAL_CANDIDATES = 48
_LANDMARKS = 4096
_ROUNDING_MARGIN = 1 + 1e-9
_TIE_TOLERANCE = 1e-9
# Grids with fewer query sites than this are joined separately, so their small probe side can be broadcast.
_DENSE_GRID_SITES = 10_000


def nearest_neighbours(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    carry: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add a ``neighbours`` column with the ``k`` nearest other rows by Euclidean distance, ties broken by smaller key.

    Each neighbour is a struct of ``distance``, the key and the ``carry`` columns, ordered nearest first. The features
    must be finite. Neighbours are taken from ``among`` if given, and otherwise from ``df`` itself.
    """
    coord_cols = [f"_x{i}" for i in range(len(features))]
    coord_exprs = {
        coord_col: as_column(name).cast("double")
        for coord_col, name in zip(coord_cols, features, strict=True)
    }
    query_df = df.withColumns(coord_exprs)

    # In a self-join each row also matches itself, so fetch one extra neighbour.
    n_required = k + (among is None)
    members_df = top_rows_per_group(
        query_df if among is None else among.withColumns(coord_exprs),
        coord_cols,
        [key],
        n_required,
        "_rank",
    )
    entries_df = members_df.select(
        *coord_cols,
        F.struct(key, *carry).alias("_member"),
        F.lit(among is None).alias("_asks"),
    )
    if among is not None:
        entries_df = entries_df.unionByName(
            query_df.select(*coord_cols, F.lit(True).alias("_asks")),
            allowMissingColumns=True,
        )
    agg_exprs = [
        F.collect_list("_member").alias("_members"),
        F.bool_or("_asks").alias("_asks"),
    ]
    sites_df = checkpoint(entries_df.groupBy(*coord_cols).agg(*agg_exprs))
    matches_df = _find_sites_within_radius(
        sites_df, _compute_search_radii(sites_df, coord_cols, n_required), coord_cols
    )
    candidates_df = matches_df.select(*coord_cols, "_squared", F.inline("_members"))
    nearest_df = top_rows_per_group(
        candidates_df, coord_cols, ["_squared", key], n_required, "_rank"
    )
    neighbour_struct = F.struct(
        F.sqrt("_squared").alias("distance"), key, *carry
    ).alias("neighbour")
    sorted_neighbours = F.array_sort(
        F.collect_list(F.struct("_rank", neighbour_struct))
    )["neighbour"]

    result_df = join_lookup(
        query_df,
        nearest_df.groupBy(*coord_cols).agg(sorted_neighbours.alias("neighbours")),
        coord_cols,
    )
    if among is None:
        other_neighbours = F.filter(
            "neighbours", lambda neighbour: neighbour[key] != F.col(key)
        )
        result_df = result_df.withColumn("neighbours", F.slice(other_neighbours, 1, k))
    return result_df.drop(*coord_cols)


def neighbour_vote(label_col: str, value: object, by_distance: bool = False) -> Column:
    """Return the fraction of a row's ``neighbours`` whose label equals ``value``.

    ``by_distance`` weights votes by inverse distance; if any neighbours are at distance 0, only those count.
    """
    has_exact_match = F.get("neighbours", 0)["distance"] == 0

    def get_weight(neighbour: Column) -> Column:
        distance_weight = F.when(
            has_exact_match, flag(neighbour["distance"] == 0)
        ).otherwise(safe_divide(F.lit(1), neighbour["distance"]))
        return distance_weight if by_distance else F.lit(1.0)

    def sum_weights(neighbours: Column) -> Column:
        return F.aggregate(
            neighbours, F.lit(0.0), lambda acc, neighbour: acc + get_weight(neighbour)
        )

    return safe_divide(
        sum_weights(
            F.filter("neighbours", lambda neighbour: neighbour[label_col] == value)
        ),
        sum_weights(F.col("neighbours")),
    )


def majority_class(label_col: str, by_distance: bool = False) -> Column:
    """Return the ``class`` with the highest :func:`neighbour_vote` and its ``probability``; ties go to the smallest class."""

    def build_vote(neighbour: Column) -> Column:
        probability = neighbour_vote(label_col, neighbour[label_col], by_distance)
        return F.struct(
            neighbour[label_col].alias("class"), probability.alias("probability")
        )

    votes = F.transform("neighbours", build_vote)
    return F.array_min(
        F.filter(
            votes,
            lambda vote: vote["probability"]
            >= F.array_max(votes["probability"]) - _TIE_TOLERANCE,
        )
    )


def _compute_search_radii(
    sites_df: DataFrame, coord_cols: Sequence[str], n_required: int
) -> DataFrame:
    """Return the query sites with too few members of their own, each with a ``_radius`` covering ``n_required`` members."""
    stats = compute_column_stats(sites_df, coord_cols)
    diameter = float(np.linalg.norm(stats.highest - stats.lowest)) or 1.0
    point = F.array(*coord_cols)
    z_order_df = sites_df.select(
        point.alias("point"),
        z_order(point, stats).alias("curve"),
        F.size("_members").alias("size"),
        "_asks",
    )
    # Every task also gets a global sample of sites, in case its own range of the curve has no members.
    landmarks = bounded_sample(
        z_order_df.filter("size > 0"), "point", max(_LANDMARKS, n_required)
    ).toArrow()

    def add_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent_sites = landmarks[:0]
        for batch in batches:
            batch_table = pa.table(batch).cast(landmarks.schema)
            recent_sites = pa.concat_tables(
                [
                    recent_sites[-_LOCAL_CANDIDATES:],
                    batch_table.filter(batch["size"].to_numpy() > 0),
                ]
            )
            if query_sites := batch.filter(batch["_asks"]):
                radii = np.minimum(
                    _local_search_radii(
                        query_sites,
                        pa.concat_tables([recent_sites, landmarks]),
                        n_required,
                    ),
                    diameter,
                )
                yield pa.record_batch(
                    {"point": query_sites["point"], "_radius": radii * _ROUNDING_MARGIN}
                )

    sorted_df = z_order_df.repartitionByRange("curve", "point").sortWithinPartitions(
        "curve", "point"
    )
    radii_df = sorted_df.mapInArrow(
        add_radius, "point array<double>, _radius double"
    ).filter(F.col("_radius") > 0)
    return checkpoint(
        radii_df.select(
            *[
                F.col("point")[i].alias(coord_col)
                for i, coord_col in enumerate(coord_cols)
            ],
            "_radius",
        )
    )


def _local_search_radii(
    query_sites: pa.RecordBatch, candidate_sites: pa.Table, n_required: int
) -> np.ndarray:
    """Return each query site's radius covering ``n_required`` members nearby on the curve, or infinity if too few."""
    if not candidate_sites:
        return np.full(len(query_sites), np.inf)
    z_values, unique_indices = np.unique(
        candidate_sites["curve"].to_numpy().astype(bytes), return_index=True
    )
    points = arrow_to_matrix(candidate_sites["point"].combine_chunks())[unique_indices]
    sizes = candidate_sites["size"].to_numpy()[unique_indices]
    window_size = min(2 * max(_LOCAL_CANDIDATES, n_required), len(z_values))
    window_centres = np.searchsorted(
        z_values, query_sites["curve"].to_numpy(zero_copy_only=False).astype(bytes)
    )
    window_indices = np.clip(
        window_centres - window_size // 2, 0, len(z_values) - window_size
    )[:, None] + np.arange(window_size)
    distances = np.linalg.norm(
        points[window_indices] - arrow_to_matrix(query_sites["point"])[:, None], axis=2
    )
    nearest_indices = np.argsort(distances, axis=1)[:, :n_required]
    has_enough_members = (
        sizes[np.take_along_axis(window_indices, nearest_indices, axis=1)].cumsum(
            axis=1
        )
        >= n_required
    )
    return np.where(
        has_enough_members,
        np.take_along_axis(distances, nearest_indices, axis=1),
        np.inf,
    ).min(axis=1)


def _find_sites_within_radius(
    sites_df: DataFrame, radii_df: DataFrame, coord_cols: Sequence[str]
) -> DataFrame:
    """Pair each query site with itself and every site within its radius, returning ``_squared`` and ``_members``."""
    cell_width = F.col("_width")
    cell_cols = [f"{coord_col}_cell" for coord_col in coord_cols]
    target_cols = [f"{coord_col}_other" for coord_col in coord_cols]
    probes_df = radii_df.withColumn(
        "_width", F.pow(2.0, F.floor(F.log2(F.col("_radius") * _ROUNDING_MARGIN)) + 2)
    )
    sites_per_width = dict(probes_df.groupBy("_width").count().collect())
    for coord_col, cell_col in zip(coord_cols, cell_cols, strict=True):
        cell_indices = [
            grid_index(F.col(coord_col) + direction * F.col("_radius"), cell_width)
            for direction in (-1, 0, 1)
        ]
        probes_df = probes_df.withColumn(
            cell_col, F.explode(F.array_distinct(F.array(*cell_indices)))
        )

    matches_df = sites_df.filter("_asks").select(
        *coord_cols, F.lit(0.0).alias("_squared"), "_members"
    )
    targets_df = sites_df.filter(F.size("_members") > 0).withColumnsRenamed(
        dict(zip(coord_cols, target_cols, strict=True))
    )
    squared_dist = squared_distance(coord_cols, target_cols)
    is_other_site = any_of(
        F.col(coord_col) != F.col(target_col)
        for coord_col, target_col in zip(coord_cols, target_cols, strict=True)
    )
    for is_dense in (False, True):
        widths = [
            width
            for width, count in sites_per_width.items()
            if (count >= _DENSE_GRID_SITES) == is_dense
        ]
        if widths:
            gridded_df = targets_df.withColumn("_width", F.explode(F.lit(widths)))
            gridded_df = gridded_df.withColumns(
                {
                    cell_col: grid_index(target_col, cell_width)
                    for cell_col, target_col in zip(cell_cols, target_cols, strict=True)
                }
            )
            joined_df = join_lookup(
                gridded_df,
                probes_df.filter(cell_width.isin(widths)),
                ["_width", *cell_cols],
                "inner",
            )
            within_radius_df = joined_df.filter(
                is_other_site & (squared_dist <= F.col("_radius") * F.col("_radius"))
            )
            matches_df = matches_df.unionByName(
                within_radius_df.select(
                    *coord_cols, squared_dist.alias("_squared"), "_members"
                )
            )
    return matches_df
