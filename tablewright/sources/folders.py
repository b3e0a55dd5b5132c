"""Distributed recursive listing and reading of all files in a directory, regardless of file name.

Spark's built-in readers skip names that start with a dot or an underscore, treat brackets as glob patterns, return no
row for an empty file, and store all paths in the query plan. This module traverses breadth-first instead: directories
at each depth are distributed across tasks, which write their entries to a table page by page, and the subdirectories
form the next level. Tasks access files through PyArrow: on a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import count, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.functions.numbers import or_zero
from tablewright.runtime import new_scratch_dir, get_shuffle_partitions, create_local_df
from tablewright.sources.commits import qualified_path

LISTING_PAGE_SIZE = 10_000

_TASK_BYTES = 128 << 20
_BATCH_BYTES = 16 << 20
# Paths are stored as raw filesystem bytes, which may not be valid UTF-8.
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.binary(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "millis": pa.int64(),
    }
)


class Folder:
    """Filesystem client for one machine, rooted at a fully qualified path. All other paths are relative to the root."""

    def __init__(self, root_uri: str) -> None:
        scheme, _, path = root_uri.partition(":")
        uri = quote(re.sub(r"^s3[an]:", "s3:", root_uri), safe=":/@")
        self.system, self.path = (
            (fs.LocalFileSystem(), path)
            if scheme == "file"
            else fs.FileSystem.from_uri(uri)
        )
        self.is_mounted = isinstance(self.system, fs.LocalFileSystem)

    def entries(self, dir_path: bytes) -> Iterator[tuple[bytes, bool, int, int]]:
        """Yield ``(path, is_folder, size, mtime_ms)`` for each direct child. Directory paths end in a slash."""
        for name, is_folder, size, mtime_ns in (
            self._mounted if self.is_mounted else self._remote
        )(dir_path):
            yield dir_path + os.fsencode(
                name
            ) + b"/" * is_folder, is_folder, size or 0, (mtime_ns or 0) // 10**6

    def read(self, file_path: bytes) -> bytes:
        """Return the raw bytes of a file, without decompressing it."""
        full_path = self._place(file_path)
        with (
            open(full_path, "rb")
            if self.is_mounted
            else self.system.open_input_stream(full_path, None)
        ) as stream:
            return stream.read()

    def _place(self, path: bytes) -> str:
        return f"{self.path}/{os.fsdecode(path)}"

    def _mounted(self, dir_path: bytes) -> Iterator[tuple]:
        with os.scandir(self._place(dir_path)) as dir_entries:
            for entry in dir_entries:
                is_folder = entry.is_dir(follow_symlinks=False)
                if is_folder or not os.path.isdir(entry):
                    # An uploaded file may be moved between the listing and the stat call.
                    with suppress(FileNotFoundError):
                        stat_result = entry.stat(follow_symlinks=os.path.exists(entry))
                        yield entry.name, is_folder, stat_result.st_size, stat_result.st_mtime_ns

    def _remote(self, dir_path: bytes) -> Iterator[tuple]:
        for entry in self.system.get_file_info(
            fs.FileSelector(self._place(dir_path).rstrip("/"))
        ):
            yield entry.base_name, entry.type == fs.FileType.Directory, entry.size, entry.mtime_ns


def list_files(
    spark: SparkSession, root: str, page_entries: int = LISTING_PAGE_SIZE
) -> DataFrame:
    """Recursively list the relative ``file_path`` and ``n_bytes`` of every file, without opening any.

    Names are neither escaped nor unescaped, but invalid UTF-8 bytes become U+FFFD. Symlinks to files are followed;
    symlinks to directories are not. A missing or unlistable directory raises an error. A task holds one page of
    entries in memory for a mounted filesystem, and a whole directory's entries for a remote one.
    """
    return _materialize_listing(
        spark, qualified_path(spark, str(root)), page_entries
    ).select("file_path", "n_bytes")


def read_files(
    spark: SparkSession, root: str, keep_unreadable: bool = False
) -> DataFrame:
    """Recursively read all files into a files table with an additional ``n_bytes`` column.

    With ``keep_unreadable``, a file that cannot be read gets null ``file_bytes`` instead of failing the read.
    """
    root_uri = qualified_path(spark, str(root))
    files = _materialize_listing(spark, root_uri, LISTING_PAGE_SIZE)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root_uri)

        def read_file(path: bytes) -> bytes | None:
            with suppress(OSError if keep_unreadable else ()):
                return folder.read(path)

        for batch in batches:
            while batch:
                chunk = batch.slice(
                    0,
                    int((batch["n_bytes"].to_numpy().cumsum() < _BATCH_BYTES).sum())
                    + 1,
                )
                contents = pa.array(
                    map(read_file, chunk["path"].to_pylist()), pa.binary()
                )
                yield chunk.append_column("file_bytes", contents)
                batch = batch.slice(len(chunk))

    min_partitions = math.ceil(
        files.agg(or_zero(F.sum("n_bytes"))).first()[0] / _TASK_BYTES
    )
    repartitioned_df = files.repartition(
        max(min_partitions, spark.sparkContext.defaultParallelism), "path"
    )
    arrived_at = F.timestamp_millis("millis").cast("timestamp_ntz").alias("arrived_at")
    contents_df = repartitioned_df.mapInArrow(
        read_batches, f"{files.schema.toDDL()}, file_bytes binary"
    )
    return contents_df.select("file_path", arrived_at, "file_bytes", "n_bytes")


def _materialize_listing(
    spark: SparkSession, root_uri: str, page_entries: int
) -> DataFrame:
    """Write the recursive listing to a new table in the shared scratch directory and return its file entries."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(root_uri)
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in root.entries(path)
        )
        while page := list(islice(entries, page_entries)):
            yield pa.record_batch(list(zip(*page, strict=True)), schema=_LISTING_SCHEMA)

    listing_dir = new_scratch_dir(spark, "listing")
    schema = from_arrow_schema(_LISTING_SCHEMA)
    folders = create_local_df(spark, [(b"",)], "path binary")
    n_folders = 1
    for depth in count():
        repartitioned_df = folders.repartition(
            min(n_folders, get_shuffle_partitions(spark)), "path"
        )
        repartitioned_df.mapInArrow(list_folders, schema).write.parquet(
            f"{listing_dir}/depth={depth}"
        )
        folders = (
            spark.read.schema(schema)
            .parquet(f"{listing_dir}/depth={depth}")
            .where("is_folder")
            .select("path")
        )
        if not (n_folders := folders.count()):
            break
    files = spark.read.schema(schema).parquet(listing_dir).where(~F.col("is_folder"))
    return files.select(
        "path",
        F.make_valid_utf8(F.col("path").cast("string")).alias("file_path"),
        "n_bytes",
        "millis",
    )
