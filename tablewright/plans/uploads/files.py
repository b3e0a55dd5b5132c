"""File listing, encoding audit and note parsing for the landing folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import or_zero
from tablewright.functions.text import first_word, split_and_trim, try_decode_utf8
from tablewright.operators.custom import make_array_udf
from tablewright.runtime import spread
from tablewright.sources.folders import list_files, read_files
from tablewright.sources.landing import FALLBACK_ENCODINGS, detect_encoding
from tablewright.sources.tables import read_table

# Delimiter between the entries of a note. The letter is a Cyrillic A (U+0410), not a Latin one.
NOTE_MARKER = "//А//"


def read_uploads(
    spark: SparkSession, data_dir: str, raw_folder: bool = False
) -> DataFrame:
    """Read the ``landing_files`` table or, if ``raw_folder`` is set, the raw files in ``data_dir``."""
    return (
        read_files(spark, data_dir).drop("n_bytes")
        if raw_folder
        else read_table(spark, data_dir, "landing_files")
    )


def folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the path, name and size of every file in ``data_dir``, including hidden and empty files."""
    files = list_files(spark, data_dir).withColumnRenamed("file_path", "relative_path")
    return files.select(
        "relative_path",
        F.substring_index("relative_path", "/", -1).alias("file_name"),
        "n_bytes",
    )


def landing_file_audit(
    spark: SparkSession, data_dir: str, *, raw_folder: bool = False
) -> DataFrame:
    """Report each file's top-level folder, size and detected encoding, so that consumers know how to decode it.

    With ``raw_folder``, unreadable files are listed with their size and the fallback encoding ``other``.
    """
    if raw_folder:
        files = read_files(spark, data_dir, keep_unreadable=True)
    else:
        size = or_zero(F.length("file_bytes")).cast("long")
        files = spread(read_uploads(spark, data_dir), "file_path").withColumn(
            "n_bytes", size
        )
    is_unreadable = F.col("file_bytes").isNull() & (F.col("n_bytes") > 0)
    files_with_encoding = files.withColumn(
        "encoding",
        F.when(is_unreadable, "other").otherwise(detect_encoding("file_bytes")),
    )
    folder = F.regexp_extract("file_path", r"\A([^/]*)/", 1).alias("folder")
    is_guess = F.col("encoding").isin(*FALLBACK_ENCODINGS).alias("is_guess")
    return files_with_encoding.select(
        "file_path", folder, "n_bytes", "encoding", is_guess
    )


def marked_note_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    marker: str = NOTE_MARKER,
    rule: Callable[[str], Iterable[tuple[str, str]]] | None = None,
    raw_folder: bool = False,
) -> DataFrame:
    """Parse notes of alternating names and "amount item" entries, delimited by ``marker``, into (person, amount) rows.

    ``rule`` overrides the default parser with a function that maps a note's text to its pairs.
    """
    files = read_uploads(spark, data_dir, raw_folder).filter(
        F.col("file_path").startswith("notes/")
    )
    notes = files.select("file_path", try_decode_utf8("file_bytes").alias("text"))
    notes = notes.withColumn("pieces", split_and_trim("text", marker))
    pairs = (
        make_array_udf(rule, "person string, amount string")("text")
        if rule
        else _pair_persons_with_amounts(F.col("pieces"))
    )
    exploded = notes.select("file_path", F.posexplode(pairs).alias("place", "pair"))
    return exploded.select(
        "file_path", (F.col("place") + 1).alias("pair_number"), "pair.*"
    )


def _pair_persons_with_amounts(segments: Column) -> Column:
    entries = F.filter(segments, lambda _, i: i % 2 == 1)
    return F.transform(
        entries,
        lambda entry, i: F.struct(
            F.get(segments, 2 * i).alias("person"), first_word(entry).alias("amount")
        ),
    )
