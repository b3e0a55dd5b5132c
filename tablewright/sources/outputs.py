"""Output directory for the tables and models of a single job run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import parallel_map, new_scratch_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputStore:
    """Write-once store of named outputs in one directory. Writing the same name twice raises an error."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, out_dir: str | None, job: str) -> OutputStore:
        """Create a store in ``out_dir``, defaulting to a new scratch directory on the cluster's shared storage."""
        folder = str(out_dir).rstrip("/") if out_dir else new_scratch_dir(spark, job)
        log.info("%s writes to %s", job, folder)
        return cls(spark, folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables in parallel and read them back, keyed by name."""
        written_dfs = parallel_map(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def save_model(self, name: str, model: MLWritable) -> str:
        """Save a fitted model and return its path."""
        model.write().save(self.path(name))
        return self.path(name)
