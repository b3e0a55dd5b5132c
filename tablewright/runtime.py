"""Spark session configuration and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen would otherwise emit for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        _require_local_master(spark)
        shared_dir = tempfile.mkdtemp(prefix="tablewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_persistent_dir(spark: SparkSession, subdir: str) -> str:
    """Return a path that persists across sessions, under the shared directory if set, else the Spark warehouse.

    On a cluster, a warehouse on the local file system raises ``RuntimeError``.
    """
    if not (root := spark.conf.get(CHECKPOINT_SETTING, None)):
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:"):
            _require_local_master(spark)
    return f"{root.rstrip('/')}/{subdir}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use instead of :func:`checkpoint` for state that is self-joined in a loop.

    A checkpoint inherits Spark's size estimate, which for a join is the product of both sides. In a loop the estimate
    soon has millions of digits, and planning takes longer than execution. A Parquet table reports its actual size.
    """
    path = new_scratch_dir(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few splits across all cores, ahead of expensive per-row work.

    The shuffle is skipped if the scan already has enough input files or non-empty partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) >= parallelism
        or df.select(F.spark_partition_id()).distinct().count() >= parallelism
    ):
        return df
    return df.repartition(parallelism, *keys)


def group_round_robin(df: DataFrame, group_id_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based integer column, assigning the groups to partitions round-robin.

    This suits a few compute-heavy groups, which hash partitioning would skew and AQE would coalesce as too small.
    """
    n_partitions = min(get_shuffle_partitions(df.sparkSession), n_groups)
    assigned = df.withColumn("_task", (F.col(group_id_col) % n_partitions).cast("int"))
    return assigned.repartitionById(n_partitions, "_task").groupBy(
        "_task", group_id_col
    )


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to ``items`` in a thread pool to run independent Spark jobs concurrently, preserving order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent callables concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted values as a local relation, so reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return rows


def _require_local_master(spark: SparkSession) -> None:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
