"""Delimited text files: standard reads and writes, and lossless CSV round trips."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import as_column, text_columns
from tablewright.sources.commits import CommitLog

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Lossless CSV writes null as \N. These characters are escaped in string columns, backslash first, so that
# no value collides with the null marker and every record stays on one line, which keeps large files splittable.
_NULL_MARKER = r"\N"
_ESCAPE_SEQUENCES = {"\\": r"\b", "\n": r"\n", "\r": r"\r"}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    sep: str = ",",
    **options: object,
) -> DataFrame:
    """Read delimited files with a header row. Without a schema, infer one at the cost of a second pass.

    ``options`` are passed to Spark's CSV reader, for example ``encoding`` or ``dateFormat``. Encodings
    such as windows-1251 require ``spark.sql.legacy.javaCharsets=true``.
    """
    reader = spark.read.options(
        **{**_CSV_OPTIONS, "sep": sep, "inferSchema": schema is None, **options}
    )
    return (reader.schema(schema) if schema else reader).csv(path)


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", **options: object
) -> None:
    """Write UTF-8 delimited files with a header row to a new directory."""
    df.write.options(**{**_CSV_OPTIONS, "sep": sep, **options}).csv(path)


def write_lossless_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that :func:`read_lossless_csv` can read back without data loss."""
    escaped_columns = {}
    for name in text_columns(df):
        escaped_columns[name] = as_column(name)
        for char, escape_seq in _ESCAPE_SEQUENCES.items():
            escaped_columns[name] = F.replace(
                escaped_columns[name], F.lit(char), F.lit(escape_seq)
            )
    write_delimited(df.withColumns(escaped_columns), path, nullValue=_NULL_MARKER)


def read_lossless_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read files written by :func:`write_lossless_csv`. A malformed record fails the read."""
    df = read_delimited(spark, path, schema, nullValue=_NULL_MARKER, mode="FAILFAST")
    unescaped_columns = {}
    for name in text_columns(df):
        unescaped_columns[name] = as_column(name)
        for char, escape_seq in reversed(_ESCAPE_SEQUENCES.items()):
            unescaped_columns[name] = F.replace(
                unescaped_columns[name], F.lit(escape_seq), F.lit(char)
            )
    return df.withColumns(unescaped_columns)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a short hash of a file or directory, based only on file paths, sizes and modification times."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    summary = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()[:20]


def load_or_build(source_df: DataFrame, cache_dir: str, version: str) -> DataFrame:
    """Read ``source_df`` from its CSV cache, writing the cache first if no committed copy exists.

    ``version`` is the cache key. It identifies the input, so that a changed input never hits a stale copy.
    """
    spark = source_df.sparkSession
    commit_log = CommitLog(spark, f"{cache_dir}/{version}")
    commit = commit_log.latest()
    if commit is None:
        with commit_log.commit() as commit:
            write_lossless_csv(source_df, commit.path("rows"))
    return read_lossless_csv(spark, commit.path("rows"), source_df.schema)
