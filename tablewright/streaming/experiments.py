"""Incremental daily experiment results, with retractions for users who appear in both arms.

Each batch appends its per-user daily totals to a ledger and applies a delta to the daily table: it adds
the batch's visits from users still in a single arm and retracts all earlier visits from users who have just
crossed over. The ledger is bucketed by user. A batch reads and writes only the buckets of its own
users, and within them skips experiments that are not in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import holds
from tablewright.operators.joins import join_lookup
from tablewright.plans.experiments.visits import (
    DAY_KEYS,
    TOTAL_COLUMNS,
    USER_KEYS,
    filter_assigned_visits,
    rate_metrics,
    total_aggregates,
    aggregate_user_days,
)
from tablewright.runtime import checkpoint
from tablewright.sources.commits import CommitLog
from tablewright.sources.outputs import OutputStore
from tablewright.sources.parts import (
    NUM_BUCKETS,
    TableLayout,
    PartitionedTables,
    collect_partitions,
)
from tablewright.sources.tables import stream_table
from tablewright.streaming.batches import (
    FILES_PER_BATCH,
    make_idempotent_handler,
    run_streams,
)

_DAILY_TOTALS_COLUMNS = "experiment string, arm string, visit_date date, visits bigint, purchases bigint, revenue double"
DAILY_SCHEMA = f"{_DAILY_TOTALS_COLUMNS}, conversion double"
LEDGER_SCHEMA = f"{_DAILY_TOTALS_COLUMNS}, user_id bigint"

_MAX_NAMES_IN_FILTER = 1000


def compute_daily_deltas(ledger: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the changes to the daily totals from incoming user-day rows, with retractions as negative rows."""
    experiments = [
        row.experiment
        for row in incoming_df.select("experiment")
        .distinct()
        .head(_MAX_NAMES_IN_FILTER + 1)
    ]
    if len(experiments) <= _MAX_NAMES_IN_FILTER:
        # This filter is pushed down to the file scan, skipping rows of experiments that have ended.
        ledger = ledger.filter(F.col("experiment").isin(experiments))
    history_df = join_lookup(
        ledger, incoming_df.select(*USER_KEYS).distinct(), USER_KEYS, "left_semi"
    )
    history_df = history_df.groupBy(*DAY_KEYS, "user_id").agg(*total_aggregates())
    is_new = F.col("is_new")
    user_window = Window.partitionBy(*USER_KEYS)
    all_df = history_df.withColumn("is_new", F.lit(False)).unionByName(
        incoming_df.withColumn("is_new", F.lit(True))
    )

    is_crossover, was_crossover = (
        holds(F.min(arm).over(user_window) != F.max(arm).over(user_window))
        for arm in (F.col("arm"), F.when(~is_new, F.col("arm")))
    )
    sign = F.when(is_new & ~is_crossover, 1).when(
        ~is_new & is_crossover & ~was_crossover, -1
    )
    signed_df = all_df.withColumn("sign", sign).dropna(subset="sign")
    return signed_df.select(
        *DAY_KEYS,
        *[(F.col("sign") * F.col(name)).alias(name) for name in TOTAL_COLUMNS],
    )


def ab_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Update each experiment's daily conversion rate as visit files arrive, and return the latest table.

    Each batch commits ``daily`` and its ``ledger`` fragments under ``batches``. Rerun with the same ``out_dir``
    to resume from the checkpoint. ``buckets`` is the ledger's initial bucket count; buckets split as it grows.
    """
    outputs = OutputStore.of(spark, out_dir, "ab_monitor_stream")
    commit_log = CommitLog(spark, outputs.path("batches"))

    def process_batch(visits: DataFrame, commit: OutputStore) -> None:
        state = PartitionedTables(commit_log, buckets)
        incoming_df = checkpoint(
            aggregate_user_days(visits).withColumn("part", state.bucket_of(*USER_KEYS))
        )
        affected_parts = collect_partitions(incoming_df)
        deltas = compute_daily_deltas(
            state.read("ledger", LEDGER_SCHEMA, affected_parts),
            incoming_df.drop("part"),
        )
        previous_df = commit_log.read_latest("daily", DAILY_SCHEMA).select(
            *DAY_KEYS, *TOTAL_COLUMNS
        )
        daily_df = (
            previous_df.unionByName(deltas)
            .groupBy(*DAY_KEYS)
            .agg(*total_aggregates())
            .filter(F.col("visits") > 0)
        )
        commit.write(
            "daily", daily_df.withColumn("conversion", rate_metrics()["conversion"])
        )
        state.append(commit, "ledger", incoming_df, affected_parts)
        state.publish(commit, {"ledger": TableLayout(LEDGER_SCHEMA, USER_KEYS)})

    visits = filter_assigned_visits(
        stream_table(spark, data_dir, "ab_visits", files_per_batch)
    )
    run_streams(
        outputs,
        every,
        daily=visits.writeStream.foreachBatch(
            make_idempotent_handler(commit_log, process_batch)
        ),
    )
    return commit_log.read_latest("daily", DAILY_SCHEMA)
