"""Partitioned state tables, where an update reads and writes only the affected partitions.

Keys are assigned to buckets by linear hashing (Litwin, 1980). Buckets are split in order as the state grows,
so their size stays stable and the cost of a batch depends on its keys rather than on the total state size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import ColumnLike
from tablewright.runtime import create_local_df
from tablewright.sources.commits import (
    CommitLog,
    bytes_in,
    names_in,
    read_text,
    write_text,
)
from tablewright.sources.outputs import OutputStore

NUM_BUCKETS = 8
BUCKET_BYTES = 32 << 20
BUCKET_BYTES_SETTING = "spark.tablewright.bucketBytes"

# Once a partition has this many fragments, the next append compacts the newest ones.
MAX_FRAGMENTS = 16

# Compaction includes an older fragment only if it is at most this many times the total size of all newer ones.
_TIER_RATIO = 2
_MANIFEST_FILE = "manifest.json"


class TableLayout(NamedTuple):
    """A table's full ``schema`` and its bucketing ``keys``."""

    schema: str | StructType
    keys: Sequence[ColumnLike]


class PartitionedTables:
    """The tables of a commit log as of its latest commit, whose manifest lists each partition's fragment directories.

    Rows to be written must have a ``part`` column holding their bucket ID, optionally after a prefix ending
    in ``_``. ``buckets`` is the initial bucket count. Buckets are added to keep their mean size within the
    session's ``spark.tablewright.bucketBytes``.
    """

    def __init__(self, commit_log: CommitLog, buckets: int = NUM_BUCKETS) -> None:
        latest_commit = commit_log.latest()
        manifest = (
            json.loads(read_text(commit_log.spark, latest_commit.path(_MANIFEST_FILE)))
            if latest_commit
            else {}
        )
        self.log = commit_log
        self.buckets = manifest.get("buckets", buckets)
        self.first_buckets: int = manifest.get("first_buckets", self.buckets)
        self.folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self._sizes: dict[str, int] = manifest.get("sizes", {})

    def bucket_of(self, *keys: ColumnLike) -> Column:
        """Return the bucket ID for the given key columns, as a string."""
        candidate = F.pmod(F.xxhash64(*keys), F.lit(2 * self._round))
        return (
            F.when(candidate < self.buckets, candidate)
            .otherwise(candidate - self._round)
            .cast("string")
        )

    def read(
        self,
        table: str,
        schema: str | StructType,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        fragments = self.folders.get(table, {})
        selected_parts = [
            part for part in fragments if partitions is None or part in partitions
        ]
        return self._read(
            [fragment for part in selected_parts for fragment in fragments[part]],
            schema,
        )

    def replace(self, commit: OutputStore, table: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""
        self.folders.setdefault(table, {}).update(self._write(commit, table, df))

    def append(
        self,
        commit: OutputStore,
        table: str,
        df: DataFrame,
        partitions: Collection[str],
    ) -> None:
        """Append rows to the given partitions, compacting any that have reached ``MAX_FRAGMENTS``."""
        fragments = self.folders.setdefault(table, {})
        to_compact = {
            fragment
            for part in partitions
            for fragment in self._to_merge(fragments.get(part, []))
        }
        if to_compact:
            df = df.unionByName(
                self._read(to_compact, df.drop("part").schema).withColumn(
                    "part", _partition_from_file_path()
                )
            )
        for part, new_fragments in self._write(commit, table, df).items():
            fragments[part] = [
                path for path in fragments.get(part, []) if path not in to_compact
            ] + new_fragments

    def publish(self, commit: OutputStore, layouts: Mapping[str, TableLayout]) -> None:
        """Finalize a commit: split buckets if their mean size exceeds the limit, then write the manifest."""
        max_bucket_bytes = int(
            self.log.spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES))
        )
        required_buckets = math.ceil(
            sum(self._current_sizes().values()) / max_bucket_bytes
        )
        if required_buckets > self.buckets:
            self._grow(commit, required_buckets, layouts)
        bucket_counts = {"buckets": self.buckets, "first_buckets": self.first_buckets}
        manifest = {
            **bucket_counts,
            "folders": self.folders,
            "sizes": self._current_sizes(),
        }
        write_text(self.log.spark, commit.path(_MANIFEST_FILE), json.dumps(manifest))

    @property
    def _round(self) -> int:
        """The bucket count at the start of the current linear hashing round."""
        return self.first_buckets << (
            (self.buckets // self.first_buckets).bit_length() - 1
        )

    def _grow(
        self, commit: OutputStore, buckets: int, layouts: Mapping[str, TableLayout]
    ) -> None:
        """Increase the bucket count to ``buckets``, rewriting only the buckets that are split."""
        candidates = {
            bucket % (2 * self._round) for bucket in range(self.buckets, buckets)
        }
        source_buckets = {
            str(bucket if bucket < self.buckets else bucket - self._round)
            for bucket in candidates
        }
        self.buckets = buckets
        for table, fragments in self.folders.items():
            parts_to_split = [
                part for part in fragments if part.rpartition("_")[2] in source_buckets
            ]
            if parts_to_split:
                schema, keys = layouts[table]
                df = self._read(
                    [
                        fragment
                        for part in parts_to_split
                        for fragment in fragments.pop(part)
                    ],
                    schema,
                )
                new_part = F.concat(
                    F.regexp_extract(_partition_from_file_path(), r"^.*_", 0),
                    self.bucket_of(*keys),
                )
                fragments.update(
                    self._write(
                        commit, f"{table}-split", df.withColumn("part", new_part)
                    )
                )

    def _to_merge(self, fragments: Sequence[str]) -> Sequence[str]:
        """Select the newest fragments of a full partition for compaction, stopping at one in a larger size tier."""
        if len(fragments) < MAX_FRAGMENTS:
            return []
        sizes = list(map(self._size, fragments))
        start = len(fragments) - 1
        while start and sizes[start - 1] <= _TIER_RATIO * sum(sizes[start:]):
            start -= 1
        return fragments[start:]

    def _current_sizes(self) -> dict[str, int]:
        return {
            path: self._size(path)
            for table in self.folders.values()
            for paths in table.values()
            for path in paths
        }

    def _size(self, fragment: str) -> int:
        if fragment not in self._sizes:
            self._sizes[fragment] = bytes_in(
                self.log.spark, f"{self.log.folder}/{fragment}"
            )
        return self._sizes[fragment]

    def _read(self, fragments: Iterable[str], schema: str | StructType) -> DataFrame:
        spark = self.log.spark
        paths = [f"{self.log.folder}/{fragment}" for fragment in fragments]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema)
        )

    def _write(
        self, commit: OutputStore, table: str, df: DataFrame
    ) -> dict[str, list[str]]:
        # Sort by the first column so that pushed-down filters on it can skip most of each file.
        commit.write(
            table,
            df.hint("rebalance", "part").sortWithinPartitions("part", df.columns[0]),
            ["part"],
        )
        table_dir = commit.path(table).removeprefix(f"{self.log.folder}/")
        partition_dirs = [
            name
            for name in names_in(self.log.spark, commit.path(table))
            if name.startswith("part=")
        ]
        return {
            name.removeprefix("part="): [f"{table_dir}/{name}"]
            for name in partition_dirs
        }


def collect_partitions(df: DataFrame) -> set[str]:
    """Collect the distinct values of the ``part`` column to the driver."""
    return {row.part for row in df.select("part").distinct().collect()}


def _partition_from_file_path() -> Column:
    return F.regexp_extract("_metadata.file_path", r"part=([^/]*)/[^/]*$", 1)
