"""Rank rows by integer keys with a distributed least-significant-digit (LSD) radix sort.

Rows are partitioned into *blocks* of consecutive positions, and each digit takes one stable counting-sort pass:

1. Count the rows in each block by digit.
2. Compute prefix sums of those counts, by digit and then by block, to get each (block, digit) pair's output offset.
3. Within each block, assign positions from those offsets to the rows in their current order.

Keys are never compared or sampled, and blocks stay balanced regardless of key skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column
from tablewright.llm.arrays import concat_ranges
from tablewright.runtime import checkpoint, get_shuffle_partitions

# A full block holds many rows per digit value, so the counts table is small relative to the data.
DIGIT_BITS = 14
BLOCK_ROWS = 1 << 20

_MIN_BLOCK_ROWS = 1 << 12
_SIGN_BIT = -(2**63)


def descending_key(key: ColumnLike) -> Column:
    """Return an integer key that sorts in the reverse order of ``key``."""
    return F.bitwise_not(as_column(key).cast("long"))


def with_radix_rank(
    rows: DataFrame,
    keys: Sequence[ColumnLike],
    name: str = "rank",
    digit_bits: int = DIGIT_BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based row number ordered by ascending 64-bit ``keys``, with the most significant key first.

    Only the digits needed to cover a key's value range take a pass, and each pass is checkpointed. Rows that tie on all
    keys get consecutive ranks in unspecified order. A null key raises an error, and an existing ``name`` column is replaced.
    """
    if not 1 <= digit_bits <= 16:
        raise ValueError("A digit has 1 to 16 bits.")
    key_array = F.array(*[as_column(key).cast("long") for key in keys]).alias("keys")
    keyed = rows.select(
        key_array, F.struct(*map(as_column, rows.drop(name).columns)).alias("record")
    )
    key_columns = [F.col("keys")[index] for index in range(len(keys))]
    n_rows, *key_stats = keyed.agg(
        F.count("*"), *[F.array(F.count(x), F.min(x), F.max(x)) for x in key_columns]
    ).first()
    if any(n_non_null < n_rows for n_non_null, _, _ in key_stats):
        raise ValueError("A sort key is null.")
    if not n_rows:
        return keyed.select("record.*", F.lit(None).cast("long").alias(name))

    digits = [
        digit
        for key, (_, min_value, max_value) in reversed(
            list(zip(key_columns, key_stats, strict=True))
        )
        for digit in _extract_digits(key, min_value, max_value, digit_bits)
    ]
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    block_rows = min(block_rows, max(math.ceil(n_rows / n_partitions), _MIN_BLOCK_ROWS))
    n_blocks = math.ceil(n_rows / block_rows)
    # The first pass can start from any order, so its blocks are assigned by hash.
    block = F.pmod(F.xxhash64("keys"), F.lit(n_blocks))
    for digit in digits or [F.lit(0)]:
        pass_input = keyed.withColumns(
            {"block": block.cast("int"), "digit": digit.cast("int")}
        )
        keyed = checkpoint(_counting_sort_pass(pass_input, min(n_partitions, n_blocks)))
        block = F.call_function("div", F.col("position"), F.lit(block_rows))
    return keyed.select("record.*", (F.col("position") + 1).alias(name))


def _extract_digits(
    key: Column, min_value: int, max_value: int, max_digit_bits: int
) -> list[Column]:
    """Split a key's offset from its minimum value into equal-width digits, least significant first."""
    width = (max_value - min_value).bit_length()
    if not width:
        return []
    # Subtracting would overflow for a 64-bit range. Flipping the sign bit gives the same order.
    unsigned = key - min_value if width < 64 else key.bitwiseXOR(_SIGN_BIT)
    bits = math.ceil(width / math.ceil(width / max_digit_bits))
    return [
        F.shiftrightunsigned(unsigned, shift).bitwiseAND(2**bits - 1)
        for shift in range(0, width, bits)
    ]


def _counting_sort_pass(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Assign each row its ``position`` in a stable sort by ``digit``."""

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "block").groupBy("block")

    schema = rows.select("keys", "record").schema.add("position", "long")
    return (
        group_by_block(rows)
        .cogroup(group_by_block(_compute_digit_offsets(rows)))
        .applyInArrow(_assign_positions, schema)
    )


def _compute_digit_offsets(rows: DataFrame) -> DataFrame:
    """Return the row ``count`` and ``first`` output position for each ``block`` and ``digit``."""
    counts = rows.groupBy("block", "digit").count()

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("count").over(window) - F.col("count")

    # One row per digit value (at most 65,536), so the unpartitioned window and the broadcast are safe.
    totals = counts.groupBy("digit").agg(F.sum("count").alias("count"))
    digit_offsets = F.broadcast(
        totals.select(
            "digit", exclusive_prefix_sum(Window.orderBy("digit")).alias("below")
        )
    )
    first_position = F.col("below") + exclusive_prefix_sum(
        Window.partitionBy("digit").orderBy("block")
    )
    return (
        counts.join(digit_offsets, "digit")
        .select("block", "digit", "count", first_position)
        .toDF("block", "digit", "count", "first")
    )


def _assign_positions(rows: pa.Table, places: pa.Table) -> pa.Table:
    current_order = np.arange(len(rows))
    if "position" in rows.column_names:
        positions = rows["position"].to_numpy()
        current_order[positions - positions.min()] = np.arange(len(rows))
    # NumPy's stable sort uses radix sort for 16-bit integers, so it makes no comparisons.
    digit_order = current_order[
        np.argsort(
            rows["digit"].to_numpy()[current_order].astype(np.uint16), kind="stable"
        )
    ]
    places = places.sort_by("digit")
    new_positions = np.empty(len(rows), np.int64)
    new_positions[digit_order] = concat_ranges(
        places["first"].to_numpy(), places["count"].to_numpy()
    )
    return rows.select(["keys", "record"]).append_column(
        "position", pa.array(new_positions)
    )
