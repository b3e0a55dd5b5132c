"""Quantize training rows into blocks of one-byte bin codes per feature, the only input tree training needs."""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.learning.examples import FEATURES_COL, LABEL_COL
from tablewright.operators.matrices import arrow_to_matrix
from tablewright.runtime import get_shared_dir

BLOCK_ROWS = 65_536
MAX_BINS = 256

_MIN_EDGE_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class BinnedDataset:
    """A dataset of ``n`` rows stored as checkpointed ``blocks``, with the bin ``edges`` of each feature.

    Each block holds ``codes`` (features x rows), per-row ``label`` and ``fold``, and a ``name`` used to seed sampling.
    """

    blocks: RDD
    edges: list[np.ndarray]
    n: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n: int,
        max_bins: int,
        seed: int,
        fold: Column | None = None,
        sample_filter: Column | None = None,
        lean: float = 0.0,
    ) -> BinnedDataset:
        """Bin every row. As in MLlib, edges are quantiles of a sample of about ``max(max_bins**2, 10_000)`` rows.

        The sample is taken from rows matching ``sample_filter``, or from all rows if it is None. Each edge is the
        midpoint of two adjacent values, shifted up by ``lean`` times the gap between them.
        """
        features = vector_to_array(F.col(FEATURES_COL)).alias(FEATURES_COL)
        eligible_df = rows if sample_filter is None else rows.filter(sample_filter)
        fraction = max(max_bins**2, _MIN_EDGE_SAMPLE_ROWS) / (
            n if eligible_df is rows else eligible_df.count()
        )
        sample = eligible_df.sample(min(1.0, fraction), seed).select(features).toArrow()
        edges = [
            _compute_bin_edges(column, max_bins, lean)
            for column in arrow_to_matrix(sample[FEATURES_COL].combine_chunks()).T
        ]

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, chunks in enumerate(_iter_binned_batches(batches, edges)):
                codes, labels, folds = (
                    np.concatenate(arrays, axis=-1)
                    for arrays in zip(*chunks, strict=True)
                )
                block_id = (TaskContext.get().partitionId(), block_index)
                block = SimpleNamespace(
                    codes=codes,
                    label=_downcast_if_lossless(labels),
                    fold=_downcast_if_lossless(folds),
                    name=block_id,
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        examples_df = rows.select(
            features,
            F.col(LABEL_COL).cast("double"),
            (F.lit(0) if fold is None else fold).alias("fold"),
        )
        blocks = examples_df.mapInArrow(serialize_blocks, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )
        get_shared_dir(rows.sparkSession)
        blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        blocks.count()
        return cls(blocks.unpersist(), edges, n)

    @property
    def bins(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(edges) + 1 for edges in self.edges])

    def digest(self) -> bytes:
        """Hash all blocks. Datasets with the same digest produce the same trees, regardless of their bin edges."""

        def hash_block(block: SimpleNamespace) -> bytes:
            arrays = (np.array(block.name), block.codes, block.label, block.fold)
            return hashlib.sha256(
                b"".join(array.tobytes() for array in arrays)
            ).digest()

        return hashlib.sha256(
            b"".join([self.bins.tobytes(), *self.blocks.map(hash_block).collect()])
        ).digest()

    def in_tasks_of(self, rows: int, min_partitions: int = 2) -> RDD:
        """Coalesce the blocks into partitions of up to roughly ``rows`` rows each."""
        return self.blocks.coalesce(max(min_partitions, math.ceil(self.n / rows)))


def compute_bin_codes(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return each value's bin index (the number of edges below it), transposed to shape (features, rows)."""
    codes = np.zeros((len(edges), len(values)), np.uint8)
    for feature_codes, column, feature_edges in zip(
        codes, np.ascontiguousarray(values.T), edges, strict=True
    ):
        for edge in feature_edges:
            feature_codes += (column > edge).view(np.uint8)
    return codes


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to uint8 if the cast is lossless; otherwise return the values unchanged."""
    downcast = values.clip(0, 255).astype(np.uint8)
    return downcast if np.array_equal(downcast, values) else values


def _iter_binned_batches(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[list[tuple]]:
    """Bin each batch and yield lists of ``(codes, labels, folds)`` tuples, one list per block."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        values = arrow_to_matrix(batch[FEATURES_COL])
        labels = batch[LABEL_COL].to_numpy(zero_copy_only=False)
        if not (np.isfinite(values).all() and np.isfinite(labels).all()):
            raise ValueError("Features and labels must be finite.")
        buffer.append(
            (compute_bin_codes(values, edges), labels, batch["fold"].to_numpy())
        )
        if (buffered_rows := buffered_rows + len(batch)) >= BLOCK_ROWS:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffer:
        yield buffer


def _compute_bin_edges(values: np.ndarray, max_bins: int, lean: float) -> np.ndarray:
    """Return midpoints of adjacent distinct values: all if they fit, else those closest to equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2 + np.diff(lean * distinct)
    if len(distinct) <= max_bins:
        return midpoints
    edge_ranks = np.arange(max_bins - 1)
    nearest = np.searchsorted(
        (counts.cumsum() - counts / 2)[1:],
        (edge_ranks + 1) * len(values) / max_bins,
        side="right",
    )
    # A very frequent value can be nearest to several quantiles, so shift duplicate edges to the following values.
    indices = np.maximum.accumulate(nearest - edge_ranks) + edge_ranks
    return midpoints[indices[indices < len(midpoints)]]
