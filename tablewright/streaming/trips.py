"""Streaming aggregation of hourly trip counts.

Store-and-forward trips arrive days late, so no watermark is set. None is needed: the state holds one
row per calendar hour, regardless of the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import hour_start
from tablewright.plans.trips.features import (
    NO_WEATHER_EVENT,
    has_valid_duration,
    read_hourly_weather,
)
from tablewright.sources.commits import CommitLog
from tablewright.sources.outputs import OutputStore
from tablewright.sources.tables import stream_table
from tablewright.streaming.batches import (
    FILES_PER_BATCH,
    make_idempotent_handler,
    run_streams,
)

HOURLY_SCHEMA = """
    hour_start timestamp_ntz, n_trips bigint, n_pending bigint, n_rejected bigint,
    mean_duration double, temperature double, weather_event string"""


def aggregate_hourly_trips(trips: DataFrame) -> DataFrame:
    """Compute total, pending and rejected trip counts and the mean valid duration per pickup hour (batch or stream)."""
    return trips.groupBy(hour_start("pickup_datetime").alias("hour_start")).agg(
        F.count("*").alias("n_trips"),
        F.count_if(F.col("trip_duration").isNull()).alias("n_pending"),
        F.count_if(~has_valid_duration()).alias("n_rejected"),
        F.avg(F.when(has_valid_duration(), F.col("trip_duration"))).alias(
            "mean_duration"
        ),
    )


def trip_hourly_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Count trips per pickup hour as trip files arrive, join the hourly weather, and return the latest table.

    Each batch commits ``hourly`` under ``batches`` and appends trips with an invalid duration to
    ``quarantine``. Rerun with the same ``out_dir`` to resume from the checkpoint.
    """
    outputs = OutputStore.of(spark, out_dir, "trip_hourly_stream")
    commit_log = CommitLog(spark, outputs.path("batches"))

    def write_hourly(hourly_df: DataFrame, commit: OutputStore) -> None:
        weather = read_hourly_weather(spark, data_dir).select(
            "hour_start", "temperature", "weather_event"
        )
        commit.write(
            "hourly",
            hourly_df.join(weather, "hour_start", "left").fillna(
                {"weather_event": NO_WEATHER_EVENT}
            ),
        )

    trips = stream_table(spark, data_dir, "taxi_trips", files_per_batch)
    rejected_df = trips.filter(~has_valid_duration())
    run_streams(
        outputs,
        every,
        hourly=aggregate_hourly_trips(trips)
        .writeStream.outputMode("complete")
        .foreachBatch(make_idempotent_handler(commit_log, write_hourly)),
        quarantine=rejected_df.writeStream.format("parquet").option(
            "path", outputs.path("quarantine")
        ),
    )
    return commit_log.read_latest("hourly", HOURLY_SCHEMA)
