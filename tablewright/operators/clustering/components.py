"""Connected components of a graph of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import join_lookup
from tablewright.runtime import checkpoint, checkpoint_to_parquet

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component``, the smallest node it can reach.

    A graph too large for one task is contracted in rounds, each processing only the previous round's contracted graph.
    """
    edges = checkpoint(edges.toDF("node", "component").distinct())
    if edges.count() <= edges_per_task:
        return checkpoint(_stars(edges.coalesce(1), shuffled=False))
    components = _contract_graph(edges, edges_per_task)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return checkpoint_to_parquet(
        join_lookup(components, min_nodes, ["component"]).select(
            "node", F.col("smallest").alias("component")
        )
    )


def label_local_components(
    first: np.ndarray, second: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return each node's smallest reachable node, given edges between zero-based indices ``first`` and ``second``."""
    labels = np.arange(n_nodes)
    while (labels[first] != labels[second]).any():
        endpoint_labels = labels[first], labels[second]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _contract_graph(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Label each ``node`` with a ``component``, an arbitrary representative node of its connected component.

    Each task replaces its partition's edges with star graphs. A node is assigned to one of its stars, whose centre is
    linked to the centres of its other stars, leaving a smaller graph of centres. Centres are chosen by hash, so that
    paths of sequential ids also shrink.
    """
    n_partitions = math.ceil(edges.count() / edges_per_task)
    if n_partitions <= 1:
        return _stars(edges.coalesce(1), shuffled=False)
    stars = checkpoint_to_parquet(
        _stars(
            edges.repartitionByRange(n_partitions, "node", "component"), shuffled=True
        )
    )
    node_centres = checkpoint_to_parquet(
        stars.groupBy("node").agg(
            F.min_by("component", F.xxhash64("component")).alias("centre")
        )
    )
    # A node is in at most one star per task, so this join has no hot key.
    centre_edges = stars.join(node_centres, "node").where(
        F.col("component") != F.col("centre")
    )
    centre_components = _contract_graph(
        checkpoint_to_parquet(
            centre_edges.select("centre", "component").toDF(*edges.columns).distinct()
        ),
        edges_per_task,
    )
    labelled_df = join_lookup(
        node_centres, centre_components.toDF("centre", "component"), ["centre"]
    )
    return checkpoint_to_parquet(
        labelled_df.select("node", F.coalesce("component", "centre").alias("component"))
    )


def _stars(edges: DataFrame, shuffled: bool) -> DataFrame:
    """Map each node to the first node it can reach in its partition, in ascending order or hash order if ``shuffled``."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if partition_batches := list(batches):
            edges_pdf = pd.concat(partition_batches)
            node_indices, nodes = pd.factorize(
                pd.concat([edges_pdf["node"], edges_pdf["component"]]), sort=True
            )
            if shuffled:
                order = np.argsort(pd.util.hash_array(nodes.to_numpy()), kind="stable")
                node_indices = np.argsort(order)[node_indices]
                nodes = nodes[order]
            root_indices = label_local_components(
                *node_indices.reshape(2, -1), len(nodes)
            )
            yield pd.DataFrame({"node": nodes, "component": nodes[root_indices]})

    return edges.mapInPandas(
        label_partition, ", ".join(f"{name} {dtype}" for name, dtype in edges.dtypes)
    )
