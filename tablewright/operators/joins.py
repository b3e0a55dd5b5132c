"""Broadcast and salted joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tablewright.functions.columns import as_column, numeric_columns, sum_columns
from tablewright.functions.numbers import or_zero
from tablewright.runtime import checkpoint, create_local_df

BROADCAST_THRESHOLD_KEY = "spark.tablewright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# A key is hot if it accounts for more than 1 / SALT_BUCKETS of the rows, so there are always fewer
# than SALT_BUCKETS hot keys.
SALT_BUCKETS = 4096

_FIELD_BYTES = 8


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large table to a lookup table that is usually small but grows with the data.

    The lookup is checkpointed and its size estimated. It is broadcast if it fits within
    ``spark.tablewright.broadcastBytes``, and joined with :func:`join_salted` otherwise.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, how)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it is small enough. Use for joins without key skew."""
    lookup = checkpoint(lookup)
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame and return whether its estimated size is within the broadcast threshold."""
    row_bytes = sum_columns(
        _estimate_value_bytes(as_column(field.name), field.dataType)
        for field in df.schema
    )
    return df.agg(or_zero(F.sum(row_bytes))).first()[0] <= _get_broadcast_threshold(df)


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``left`` in proportion to its row count.

    Hot keys, which may include null, are detected from the key columns alone. Their rows are salted
    by source partition id, and only the matching rows of ``right`` are replicated. This salt reads
    no data column, can spread identical rows, and is stable across task retries.
    """
    # Hash numeric keys as doubles, so that equal keys get the same hash even if their types differ between sides.
    numeric_names = numeric_columns(left)
    key_hash = F.xxhash64(
        *[F.col(key).cast("double") if key in numeric_names else key for key in keys]
    )
    hot_keys = _find_hot_keys(left.select(key_hash.alias("_key")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_left = add_salt(left, F.spark_partition_id() % n_salts)
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


def fill_missing_keys(
    df: DataFrame, key: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Return one row per expected key, with nulls for keys missing from ``df``. ``df`` must be unique on ``key``."""
    keys_df = create_local_df(
        df.sparkSession, [(value,) for value in expected_keys], f"{key} string"
    )
    return keys_df.join(F.broadcast(df), key, "left")


def full_outer_join_by_key(
    left: DataFrame, right: DataFrame, key: str, side_names: tuple[str, str]
) -> DataFrame:
    """Full outer join two tables on a unique key, and add a ``presence`` column showing where each key occurs.

    ``presence`` is ``both``, or one of the two ``side_names`` followed by ``_only``.
    """
    joined_df = left.withColumn("_left", F.lit(True)).join(
        right.withColumn("_right", F.lit(True)), key, "full"
    )
    presence = (
        F.when(F.col("_right").isNull(), f"{side_names[0]}_only")
        .when(F.col("_left").isNull(), f"{side_names[1]}_only")
        .otherwise("both")
    )
    return joined_df.withColumn("presence", presence).drop("_left", "_right")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return each hot ``_key`` with the number of ``_salts`` it needs. The result has fewer than ``SALT_BUCKETS`` rows."""
    counts = checkpoint(key_hashes.groupBy("_key").count())
    rows_per_bucket = max(
        counts.agg(or_zero(F.sum("count"))).first()[0] / SALT_BUCKETS, 1
    )
    hot_keys = [
        (key, math.ceil(count / rows_per_bucket))
        for key, count in counts.filter(F.col("count") > rows_per_bucket).collect()
    ]
    return create_local_df(key_hashes.sparkSession, hot_keys, "_key bigint, _salts int")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = F.lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return fixed_bytes + or_zero(F.octet_length(value))
    if isinstance(data_type, StructType):
        return fixed_bytes + sum_columns(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
        return F.coalesce(array_bytes, fixed_bytes)
    return fixed_bytes
