"""Convex hulls of groups of points.

The hull of a union is the hull of its parts' hulls. Each group is therefore reduced to the minimum and
maximum y for each x on an integer grid, then to the hulls of vertical strips. Only the vertices of
those partial hulls are merged in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRIP_COLUMNS = 65_536

Point = tuple[int, int]


def convex_hulls(
    df: DataFrame, x: str, y: str, by: Sequence[str], decimals: int = 5
) -> DataFrame:
    """Return each group's hull vertices, numbered counter-clockwise from the one with the smallest x, then y.

    Coordinates are rounded to ``decimals`` places and scaled to integers, so all geometry on that grid is exact.
    """
    scale = 10**decimals
    scaled_coords = [
        F.rint(F.round(name, decimals) * scale).cast("long") for name in (x, y)
    ]
    y_extremes = df.groupBy(*by, scaled_coords[0].alias(x)).agg(
        F.array(F.min(scaled_coords[1]), F.max(scaled_coords[1])).alias(y)
    )
    points = y_extremes.withColumn(y, F.explode(y)).withColumn(
        "vertex_number", F.lit(None).cast("int")
    )

    def compute_hull(group: pa.Table) -> pa.Table:
        index_by_point = {
            point: index
            for index, point in enumerate(
                zip(group[x].to_pylist(), group[y].to_pylist(), strict=True)
            )
        }
        vertices = group.select([*by, x, y]).take(
            [
                index_by_point[vertex]
                for vertex in _monotone_chain_hull(sorted(index_by_point))
            ]
        )
        return vertices.append_column(
            "vertex_number", pa.array(range(1, len(vertices) + 1), pa.int32())
        )

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in points.dtypes)
    strips = points.withColumn("_strip", F.floor(F.col(x) / _STRIP_COLUMNS)).groupBy(
        *by, "_strip"
    )
    hulls = (
        strips.applyInArrow(compute_hull, schema)
        .groupBy(*by)
        .applyInArrow(compute_hull, schema)
    )
    return hulls.select(
        *by, "vertex_number", *[(F.col(name) / scale).alias(name) for name in (x, y)]
    )


def _monotone_chain_hull(points: list[Point]) -> list[Point]:
    """Compute the convex hull of sorted, distinct points with Andrew's monotone chain algorithm (1979)."""
    return (
        _build_half_hull(points)[:-1] + _build_half_hull(reversed(points))[:-1]
        or points
    )


def _build_half_hull(points: Iterable[Point]) -> list[Point]:
    chain: list[Point] = []
    for x, y in points:
        while len(chain) > 1:
            (x0, y0), (x1, y1) = chain[-2:]
            if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                break
            chain.pop()
        chain.append((x, y))
    return chain
