"""Deterministic random integers derived from a SHA-256 digest, so any tool can reproduce them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column

RANDOM_INT_BOUND = 2**32

_HEX_DIGITS = 8


def hash_random_ints(key: ColumnLike, seed: int, count: int) -> list[Column]:
    """Return up to eight integers below ``RANDOM_INT_BOUND``, from the leading 8-digit hex chunks of the digest of ``seed:key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")), 256)
    hex_chunks = [
        F.substring(digest, 1 + i * _HEX_DIGITS, _HEX_DIGITS) for i in range(count)
    ]
    return [F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks]
