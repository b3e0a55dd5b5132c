"""Helpers for running streaming queries with exactly-once micro-batch semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablewright.sources.commits import CommitLog
from tablewright.sources.outputs import OutputStore

FILES_PER_BATCH = 1000


def run_streams(
    outputs: OutputStore, trigger_interval: str | None, **writers: DataStreamWriter
) -> None:
    """Run streaming queries concurrently, each checkpointed under its name in the output directory.

    Return once all available files are processed, or keep running if given a ``trigger_interval`` such as
    ``"1 minute"``. If any query fails or the wait is interrupted, all queries are stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", outputs.path(f"progress/{name}")
            )
            active_queries.append(checkpointed_writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def make_idempotent_handler(
    commit_log: CommitLog, write_batch: Callable[[DataFrame, OutputStore], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that commits by batch ID and skips committed batches replayed on restart."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in commit_log:
            # A stateful query saves its state as the batch is consumed, so even a skipped batch must be consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with commit_log.commit(batch_id) as commit:
                write_batch(batch_df, commit)

    return handle_batch
