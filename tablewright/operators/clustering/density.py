"""Exact 2D DBSCAN (Ester et al. 1996) that avoids enumerating neighbours in dense regions.

The plane is divided into grid cells small enough that all points in a cell are neighbours (Gan and Tao 2015).

* A dense cell contains only core points. Neighbours are counted only for the few points in sparse
  cells, so each point is compared a bounded number of times.
* The core points of a cell share a cluster, so clusters are connected components of a graph of cells.
  Two cells are linked if any two of their core points are neighbours. Comparing one witness point per
  cell finds most links. Nearby cells still in different components are subdivided and compared again.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import sum_columns
from tablewright.functions.numbers import grid_index
from tablewright.operators.clustering.components import connected_components
from tablewright.operators.joins import join_lookup
from tablewright.runtime import checkpoint

_AXES = ("x", "y")
_EDGE_COLUMNS = ("from_node", "to_node")
_BOXES_PER_SIDE = 8


def cluster_dbscan(
    df: DataFrame, key: str, x: str, y: str, eps: float, min_samples: int
) -> DataFrame:
    """Run DBSCAN and return each row's key, ``is_core`` flag and ``cluster_label``, which is null for noise.

    A core row has at least ``min_samples`` rows within ``eps``, itself included. A cluster is labelled by the
    smallest key among its core rows, and any other row takes the smallest label among its core neighbours.
    """
    # Dividing by a power of two is exact, so smaller boxes always nest inside larger ones.
    cell_size = 2.0 ** math.floor(math.log2(eps / math.sqrt(2)))
    point = F.struct(
        *[
            F.col(name).cast("double").alias(axis)
            for name, axis in zip((x, y), _AXES, strict=True)
        ]
    )
    points = df.select(key, point.alias("point")).withColumn(
        "cell", _grid_box(F.col("point"), cell_size)
    )
    point_counts = checkpoint(
        points.groupBy("cell", "point").agg(
            F.count("*").alias("n"), F.min(key).alias("first_key")
        )
    )

    non_core_pairs = _find_non_core_neighbours(
        point_counts, cell_size, eps, min_samples
    )
    core_points = checkpoint(
        join_lookup(
            point_counts,
            non_core_pairs.select("point").distinct(),
            ["point"],
            "left_anti",
        )
    )
    cell_labels = _label_cells(core_points, cell_size, eps)

    core_neighbours = core_points.select(F.col("point").alias("neighbour"), "cell")
    neighbour_labels = (
        non_core_pairs.join(core_neighbours, "neighbour")
        .join(cell_labels, "cell")
        .select("point", "label")
    )
    border_labels = (
        non_core_pairs.select("point")
        .unionByName(neighbour_labels, allowMissingColumns=True)
        .groupBy("point")
    )
    border_labels = border_labels.agg(
        F.min("label").alias("border_label"), F.lit(True).alias("is_outside")
    )

    labelled_df = join_lookup(
        join_lookup(points, border_labels, ["point"]), cell_labels, ["cell"]
    )
    is_core = F.col("is_outside").isNull()
    label = F.when(is_core, F.col("label")).otherwise(F.col("border_label"))
    return labelled_df.select(
        key, is_core.alias("is_core"), label.alias("cluster_label")
    )


def _grid_box(point: Column, box_size: float) -> Column:
    return F.struct(*[grid_index(point[axis], box_size).alias(axis) for axis in _AXES])


def _explode_neighbour_cells(cell: Column, cell_size: float, eps: float) -> Column:
    steps = range(-math.ceil(eps / cell_size), math.ceil(eps / cell_size) + 1)
    offsets = F.lit([[dx, dy] for dx in steps for dy in steps])

    def shift_cell(offset: Column) -> Column:
        return F.struct(
            *[
                (cell[axis] + offset[index]).alias(axis)
                for index, axis in enumerate(_AXES)
            ]
        )

    return F.explode(F.array_distinct(F.transform(offsets, shift_cell)))


def _euclidean_norm(deltas: list[Column]) -> Column:
    return F.sqrt(sum_columns(delta * delta for delta in deltas))


def _distance(point_a: Column, point_b: Column) -> Column:
    return _euclidean_norm([point_a[axis] - point_b[axis] for axis in _AXES])


def _find_non_core_neighbours(
    point_counts: DataFrame, cell_size: float, eps: float, min_samples: int
) -> DataFrame:
    """Pair each non-core ``point`` with each of its few ``neighbour`` points, itself included."""
    sparse_cells = (
        point_counts.groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") < min_samples)
        .select("cell")
    )
    sparse_points = join_lookup(point_counts, sparse_cells, ["cell"], "left_semi")
    probes = sparse_points.select(
        "point", _explode_neighbour_cells(F.col("cell"), cell_size, eps).alias("cell")
    )
    candidate_pairs = join_lookup(
        point_counts.select("cell", F.col("point").alias("neighbour"), "n"),
        probes,
        ["cell"],
        "inner",
    )
    neighbour_pairs = candidate_pairs.filter(
        _distance(F.col("point"), F.col("neighbour")) <= eps
    )
    non_core_points = (
        neighbour_pairs.groupBy("point")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") < min_samples)
        .select("point")
    )
    return checkpoint(
        join_lookup(
            neighbour_pairs.select("point", "neighbour"),
            non_core_points,
            ["point"],
            "left_semi",
        )
    )


def _label_cells(core_points: DataFrame, cell_size: float, eps: float) -> DataFrame:
    """Return the cluster ``label`` of each ``cell`` with core points. A cell's node id is its smallest core key."""
    cells = checkpoint(
        _aggregate_boxes(core_points, cell_size, F.min("first_key").alias("node"))
    )
    neighbour_cells = cells.toDF("a", "from_node").withColumn(
        "id", _explode_neighbour_cells(F.col("a.id"), cell_size, eps)
    )
    pairs = neighbour_cells.join(
        cells.toDF("b", "to_node").withColumn("id", F.col("b.id")), "id"
    )
    pairs = checkpoint(
        pairs.filter(
            (F.col("from_node") <= F.col("to_node")) & _extents_within_eps(eps)
        ).drop("id")
    )
    components = connected_components(
        pairs.filter(_witnesses_within_eps(eps)).select(*_EDGE_COLUMNS)
    )

    for endpoint in _EDGE_COLUMNS:
        pairs = (
            pairs.join(components.toDF(endpoint, "component"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    extra_edges = _find_links_by_subdivision(
        core_points,
        pairs.filter(F.col("from_node") != F.col("to_node")),
        cell_size,
        eps,
    )
    if extra_edges:
        components = connected_components(
            reduce(DataFrame.union, extra_edges, components)
        )
    return checkpoint(
        cells.join(components, "node")
        .select("box.id", "component")
        .toDF("cell", "label")
    )


def _aggregate_boxes(
    core_points: DataFrame, box_size: float, *aggregates: Column
) -> DataFrame:
    """Return one ``box`` per non-empty grid square: its id, the extent of its points, and one of them as a witness."""
    x, y = (F.col("point")[axis] for axis in _AXES)
    coordinates = {
        "low": (F.min(x), F.min(y)),
        "high": (F.max(x), F.max(y)),
        "witness": (F.min(x), F.min_by(y, x)),
    }
    point_structs = [
        F.struct(x_expr.alias("x"), y_expr.alias("y")).alias(name)
        for name, (x_expr, y_expr) in coordinates.items()
    ]
    grouped = core_points.withColumn("id", _grid_box(F.col("point"), box_size)).groupBy(
        "id"
    )
    return grouped.agg(F.struct("id", *point_structs).alias("box"), *aggregates).drop(
        "id"
    )


def _extents_within_eps(eps: float) -> Column:
    """Return true if the extents of boxes ``a`` and ``b`` are within ``eps`` of each other."""
    a, b = F.col("a"), F.col("b")
    gaps = [
        F.greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], F.lit(0)
        )
        for axis in _AXES
    ]
    return _euclidean_norm(gaps) <= eps


def _witnesses_within_eps(eps: float) -> Column:
    return _distance(F.col("a.witness"), F.col("b.witness")) <= eps


def _find_links_by_subdivision(
    core_points: DataFrame, pairs: DataFrame, box_size: float, eps: float
) -> list[DataFrame]:
    """Find edges by subdividing candidate box pairs. This terminates because single-point boxes always resolve."""
    edge_dfs = []
    while not (pairs := checkpoint(pairs)).isEmpty():
        unresolved_boxes = pairs.select(
            F.explode(F.array("a.id", "b.id")).alias("parent")
        ).distinct()
        core_points = join_lookup(
            core_points.withColumn("parent", _grid_box(F.col("point"), box_size)),
            unresolved_boxes,
            ["parent"],
            "left_semi",
        )
        boxes_by_parent = _aggregate_boxes(
            core_points, box_size / _BOXES_PER_SIDE
        ).groupBy(_grid_box(F.col("box.witness"), box_size).alias("parent"))
        children = checkpoint(
            boxes_by_parent.agg(F.collect_list("box").alias("children"))
        )
        for box_column in ("a", "b"):
            with_children = pairs.withColumn("parent", F.col(box_column)["id"]).join(
                children, "parent"
            )
            pairs = (
                with_children.withColumn(box_column, F.explode("children"))
                .drop("parent", "children")
                .filter(_extents_within_eps(eps))
            )
        edge_dfs.append(
            checkpoint(
                pairs.filter(_witnesses_within_eps(eps))
                .select(*_EDGE_COLUMNS)
                .distinct()
            )
        )
        pairs = pairs.join(edge_dfs[-1], list(_EDGE_COLUMNS), "left_anti")
        box_size /= _BOXES_PER_SIDE
    return edge_dfs
