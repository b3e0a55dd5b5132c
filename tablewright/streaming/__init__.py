"""Streaming jobs that update their results incrementally as files arrive and resume from checkpoints."""

from tablewright.streaming.experiments import ab_monitor_stream
from tablewright.streaming.meters import meter_upsert_stream
from tablewright.streaming.trips import trip_hourly_stream

__all__ = [
    "ab_monitor_stream",
    "meter_upsert_stream",
    "trip_hourly_stream",
]
