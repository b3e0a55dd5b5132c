"""Range-partition a corpus into shards of nearly equal byte size, using splitters from a size-weighted sample."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numbers import or_zero
from tablewright.llm.corpus import wrap_records, ensure_unique_ids, read_corpus_table
from tablewright.runtime import checkpoint, get_shuffle_partitions
from tablewright.sources.outputs import OutputStore

# Per-record overhead in bytes, in addition to the text.
RECORD_BYTES = 16

# The first pass samples this many splitters per maximum range size; each later pass multiplies the rate by this factor.
_OVERSAMPLING = 4
_SORT_KEY_COLUMNS = ("text_hash", "doc_id")
_ID_LIMITS = (-(2**63), 2**63 - 1)


class _KeyRanges(NamedTuple):
    """The key ranges between sorted splitters, with the byte size and row count of each."""

    splitters: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray


def shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, shards: int = 40
) -> DataFrame:
    """Write the documents to the ``shards`` table, partitioned by shard, and return a manifest of the written rows.

    The sharding strategy (``law``) is equal byte size. Boundaries are recomputed for every shard count, so
    ``grown_shard``, the shard a document would be assigned to if one shard were added, is null.
    """
    assigned = assign_shards(read_corpus_table(spark, data_dir), shards)
    written = OutputStore.of(spark, out_dir, "shard_manifest").write(
        "shards", assigned, ["shard"]
    )
    return written.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def assign_shards(
    docs: DataFrame, shards: int, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Add each document's ``size`` in bytes, its 0-based ``shard`` and its 0-based ``slot`` within that shard.

    Documents are ordered by text hash and then by id. This interleaves the sources and keeps duplicate texts
    in one shard, unless they alone exceed ``tolerance`` of a shard. A shard's size deviates from the mean by
    at most ``tolerance`` of the mean plus the largest document. Rows are sorted by shard and slot, and a
    shard can be written by any number of tasks.

    Null text is treated as empty, and text is never split or truncated. Small inputs may leave some shards
    empty, and empty input returns no rows. Ids are handled by :func:`ensure_unique_ids`. Other columns are
    preserved, but existing ``size``, ``shard`` and ``slot`` columns are replaced so a table can be resharded.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("Sharding needs at least one shard and a positive tolerance.")
    spark = docs.sparkSession
    docs = ensure_unique_ids(docs.drop("size", "shard", "slot"))
    text = F.coalesce("record.text", F.lit(""))
    keyed = wrap_records(docs).withColumns(
        {
            "text_hash": F.xxhash64(F.lit(seed), text),
            "size": F.octet_length(text).cast("long") + RECORD_BYTES,
        }
    )
    ranges = _compute_balanced_ranges(
        checkpoint(keyed.select(*_SORT_KEY_COLUMNS, "size")), tolerance / shards
    )

    # The lookup table has a small multiple of shards / tolerance rows, regardless of corpus size.
    n_tasks = get_shuffle_partitions(spark)
    range_lookup = spark.createDataFrame(
        _assign_ranges_to_shards(ranges, shards, n_tasks)
    )
    assigned = keyed.withColumn("range", _lookup_range_index(ranges.splitters)).join(
        F.broadcast(range_lookup), "range"
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(
            Window.partitionBy("task", "range").orderBy(*_SORT_KEY_COLUMNS)
        )
        - 1
    )
    input_columns = [
        F.col("record").getField(name).alias(name) for name in docs.columns
    ]
    with_slots = assigned.repartitionById(n_tasks, "task").select(
        *input_columns, "size", "shard", slot.alias("slot")
    )
    return with_slots.sortWithinPartitions("shard", "slot")


def _compute_balanced_ranges(keys: DataFrame, share: float) -> _KeyRanges:
    """Compute key ranges that each hold at most ``share`` of the total bytes, excluding their largest record.

    Keys are sampled with probability proportional to size. The ranges are then measured over all rows, and
    oversized ones are resampled at a higher rate until none remain. A sampled key adds a splitter on each side
    of its text's duplicates, and becomes a splitter itself only in a range that holds nothing but those duplicates.
    """
    max_bytes = max(keys.agg(or_zero(F.sum("size"))).first()[0] * share, 1)
    splitters = np.empty(0, "S16")
    to_split = keys.withColumn("mixed", F.lit(True))
    splitter_ids = F.when(F.col("mixed"), F.lit(list(_ID_LIMITS))).otherwise(
        F.array("doc_id")
    )
    aggregates = [
        F.sum("size"),
        F.count("*"),
        F.max("size"),
        (F.min("text_hash") < F.max("text_hash")).cast("long"),
    ]
    for attempt in itertools.count(1):
        uniform = F.xxhash64(*_SORT_KEY_COLUMNS, F.lit(attempt)) / 2.0**64 + 0.5
        sample = to_split.filter(
            uniform < F.col("size") * (_OVERSAMPLING**attempt / max_bytes)
        )
        splitters = np.union1d(
            splitters,
            _encode_sortable_keys(
                *sample.select("text_hash", F.explode(splitter_ids)).toArrow().columns
            ),
        )
        with_range = keys.withColumn("range", _lookup_range_index(splitters))
        range_stats = with_range.groupBy("range").agg(*aggregates).toArrow()
        sizes, row_counts, max_sizes, is_mixed = stats = np.zeros(
            (len(aggregates), len(splitters) + 1), np.int64
        )
        stats[:, range_stats["range"].to_numpy()] = [
            column.to_numpy() for column in range_stats.columns[1:]
        ]
        oversized = np.flatnonzero(sizes - max_sizes > max_bytes)
        if not len(oversized):
            return _KeyRanges(splitters, sizes, row_counts)
        oversized_df = keys.sparkSession.createDataFrame(
            pa.table({"range": oversized, "mixed": is_mixed[oversized] > 0})
        )
        to_split = with_range.join(F.broadcast(oversized_df), "range")


def _assign_ranges_to_shards(ranges: _KeyRanges, shards: int, n_tasks: int) -> pa.Table:
    """Assign each range to the shard and the writer task whose byte quantile contains the range's midpoint."""
    midpoints = (np.cumsum(ranges.sizes) - ranges.sizes / 2) / max(
        ranges.sizes.sum(), 1
    )
    shard, task = (
        np.minimum(midpoints * count, count - 1).astype(np.int32)
        for count in (shards, n_tasks)
    )
    row_offsets = np.cumsum(ranges.rows) - ranges.rows
    first_slot = row_offsets - row_offsets[np.searchsorted(shard, shard)]
    return pa.table(
        {
            "range": np.arange(len(shard)),
            "shard": shard,
            "task": task,
            "first_slot": first_slot,
        }
    )


def _lookup_range_index(splitters: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def search(text_hashes: pa.Array, doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                splitters, _encode_sortable_keys(text_hashes, doc_ids), side="right"
            )
        )

    # Make the result non-nullable; otherwise a join on it would evaluate the UDF again to filter out nulls.
    return or_zero(search(*_SORT_KEY_COLUMNS))


def _encode_sortable_keys(text_hashes: pa.Array, doc_ids: pa.Array) -> np.ndarray:
    """Encode pairs of signed integers as byte strings with the same sort order."""
    pairs = (
        np.column_stack([text_hashes.to_numpy(), doc_ids.to_numpy()])
        ^ np.iinfo(np.int64).min
    )
    return pairs.astype(">i8").view("S16").ravel()
