"""Streaming upserts into the meter readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.uploads.meters import ReadingsTable
from tablewright.sources.commits import CommitLog
from tablewright.sources.outputs import OutputStore
from tablewright.sources.parts import NUM_BUCKETS
from tablewright.sources.tables import stream_table
from tablewright.streaming.batches import FILES_PER_BATCH, run_streams


def meter_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert meter uploads into the readings table as they arrive, and return each meter's status.

    Late uploads are never dropped. The table under ``meters`` tracks what it has merged, so replaying a batch
    is a no-op. A batch touches only the partitions for its own months, in the ``buckets`` that hold its meters.
    """
    outputs = OutputStore.of(spark, out_dir, "meter_upsert_stream")
    table = ReadingsTable(CommitLog(spark, outputs.path("meters")), buckets)
    uploads = stream_table(spark, data_dir, "landing_files", files_per_batch)
    run_streams(
        outputs,
        every,
        readings=uploads.writeStream.foreachBatch(
            lambda batch_df, _: table.merge(batch_df)
        ),
    )
    return table.status()
