"""Encoding detection and archive extraction for a table of raw uploaded files.

A files table has one row per file, with ``file_path``, ``arrived_at`` and ``file_bytes``.
"""

from __future__ import annotations

import codecs
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column
from tablewright.functions.numbers import or_zero

FALLBACK_ENCODINGS = ("windows-1251", "koi8-r", "other")

_ZIP_SIGNATURE = b"PK\x03\x04"
# Byte-order marks. The UTF-32 LE BOM starts with the UTF-16 LE BOM, so it must be checked first.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_CHUNK_SCHEMA = pa.schema(
    {
        "member": pa.string(),
        "header": pa.string(),
        "first": pa.int32(),
        "lines": pa.string(),
        "damage": pa.string(),
    }
)
_PIECE_CHARACTERS = 1024 * 1024
_BATCH_CHARACTERS = 16 * _PIECE_CHARACTERS


def decode_single_byte(content: ColumnLike) -> Column:
    """Decode bytes as ISO-8859-1. This never fails and preserves ASCII regardless of the surrounding bytes."""
    return F.decode(as_column(content), "ISO-8859-1")


def detect_encoding(content: ColumnLike) -> Column:
    """Classify content as ``empty``, ``zip``, ``ascii``, ``utf-8-bom``, ``utf-8`` or one of ``FALLBACK_ENCODINGS``.

    The fallback is a heuristic. Both Cyrillic encodings store letters in bytes C0 to FF, with the cases swapped.
    Unlike accented Latin text, Russian text has runs of such letters, and most of them are lowercase.
    """
    content = as_column(content)
    text = decode_single_byte(content)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    non_ascii_count = count_matches(r"[\x80-\xFF]")
    adjacent_letter_count = count_matches(
        r"[\xC0-\xFF](?=[\xC0-\xFF])|(?<=[\xC0-\xFF])[\xC0-\xFF]"
    )
    is_utf8 = F.is_valid_utf8(content.cast("string"))
    return (
        F.when(or_zero(F.length(content)) == 0, "empty")
        .when(F.substring(content, 1, 4) == F.lit(_ZIP_SIGNATURE), "zip")
        .when(~text.rlike(r"[\x80-\xFF]"), "ascii")
        .when(
            is_utf8 & (F.substring(content, 1, 3) == F.lit(codecs.BOM_UTF8)),
            "utf-8-bom",
        )
        .when(is_utf8, "utf-8")
        .when(
            (adjacent_letter_count * 2 <= non_ascii_count) | text.contains("\x00"),
            "other",
        )
        .when(
            count_matches(r"[\xE0-\xFF]") >= count_matches(r"[\xC0-\xDF]"),
            "windows-1251",
        )
        .otherwise("koi8-r")
    )


def read_csv_lines(files: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Return one row per non-empty data ``line`` of each file, or of the ``.csv`` members of each ``.zip`` file.

    Each row includes its ``member``, ``line_number`` and ``header`` (the first non-empty line). A byte-order
    mark overrides ``encoding``. A corrupt archive produces a single row instead, with the error message in
    ``damage``. Members are decompressed in chunks, regardless of their size.
    """
    metadata_df = files.drop("file_bytes")

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata_batch = batch.drop_columns(["file_bytes"])
            for row_indices, chunks in _iter_chunk_batches(batch, encoding):
                chunk_batch = pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)
                columns = [
                    *metadata_batch.take(row_indices).columns,
                    *chunk_batch.columns,
                ]
                yield pa.record_batch(
                    columns,
                    names=[*metadata_batch.schema.names, *chunk_batch.schema.names],
                )

    schema = f"{metadata_df.schema.toDDL()}, member string, header string, first int, lines string, damage string"
    lines = files.mapInArrow(extract_chunks, schema).select(
        "*", F.posexplode_outer(F.split("lines", r"\r?\n|\r\z"))
    )
    numbered_df = lines.withColumns(
        {"line_number": F.col("first") + F.col("pos"), "line": F.col("col")}
    )
    filtered_df = numbered_df.filter(
        (F.col("line") != "") | F.col("damage").isNotNull()
    )
    return filtered_df.select(
        *metadata_df.columns, "member", "header", "line_number", "line", "damage"
    )


def read_zipped_csv(files: DataFrame, schema: str, sep: str = ",") -> DataFrame:
    """Parse the CSV files in the ZIP archives of a files table. Each must have a header and one record per line.

    A corrupt archive fails the read; use :func:`read_csv_lines` to quarantine it instead.
    """
    lines = read_csv_lines(files.filter(F.col("file_path").endswith(".zip")))
    line = F.coalesce("line", F.raise_error(F.concat_ws(": ", "file_path", "damage")))
    return lines.select(
        F.from_csv(line, schema, {"sep": sep, "escape": '"'}).alias("record")
    ).select("record.*")


def _iter_chunk_batches(
    files: pa.RecordBatch, encoding: str
) -> Iterator[tuple[list[int], list[dict]]]:
    """Yield source row indices and their chunks, in batches of bounded size regardless of compression ratio."""
    row_indices, chunks, n_chars = [], [], 0
    for row_index, (path, content) in enumerate(
        zip(files["file_path"].to_pylist(), files["file_bytes"], strict=True)
    ):
        read_chunks = _iter_archive_chunks if path.endswith(".zip") else _iter_chunks
        for chunk in (
            read_chunks(io.BytesIO(data), encoding) if (data := content.as_py()) else ()
        ):
            row_indices.append(row_index)
            chunks.append(chunk)
            n_chars += len(chunk.get("lines", ""))
            if n_chars >= _BATCH_CHARACTERS:
                yield row_indices, chunks
                row_indices, chunks, n_chars = [], [], 0
    if chunks:
        yield row_indices, chunks


def _iter_archive_chunks(file: IO[bytes], encoding: str) -> Iterator[dict]:
    """Yield chunks of each CSV member. Validate the whole archive first, since any corruption must reject all of it."""
    try:
        archive = zipfile.ZipFile(file)
        for entry in archive.infolist():
            with archive.open(entry) as member:
                while member.read(_PIECE_CHARACTERS):
                    pass
    except _ARCHIVE_ERRORS as error:
        yield {"damage": f"damaged archive: {error}"}
        return
    for entry in archive.infolist():
        if entry.filename.endswith(".csv"):
            with archive.open(entry) as member:
                yield from (
                    chunk | {"member": entry.filename}
                    for chunk in _iter_chunks(member, encoding)
                )


def _iter_chunks(file: IO[bytes], encoding: str) -> Iterator[dict]:
    """Yield chunks of complete ``lines`` after the ``header``, each with its starting line number in ``first``."""
    buffered = io.BufferedReader(file)
    bom_codecs = (
        codec
        for bom, codec in _BOM_ENCODINGS.items()
        if buffered.peek(len(bom)).startswith(bom)
    )
    text = io.TextIOWrapper(
        buffered, next(bom_codecs, encoding), errors="replace", newline="\n"
    )
    start_line, header = next(
        ((n + 1, line) for n, line in enumerate(text, start=1) if line.strip("\r\n")),
        (0, ""),
    )
    while lines := text.readlines(_PIECE_CHARACTERS):
        yield {"header": header, "first": start_line, "lines": "".join(lines)}
        start_line += len(lines)
