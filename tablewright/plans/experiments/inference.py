"""Significance tests and confidence intervals for comparing the arms of each experiment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.intervals import (
    DEFAULT_CONFIDENCE_LEVEL,
    mean_interval_t,
    mean_interval_z,
    proportion_difference_interval,
    proportion_interval,
)
from tablewright.functions.numbers import is_finite
from tablewright.operators.normality import shapiro_wilk
from tablewright.operators.significance import (
    ALPHA,
    mann_whitney,
    p_value,
    is_significant,
    aggregate_by_arm,
    ttest_independent,
    two_proportion_z,
)
from tablewright.plans.experiments.visits import (
    ARM_KEYS,
    daily_metrics,
    read_single_arm_visits,
    read_visits,
    total_aggregates,
    users_in_both_arms,
    with_cumulative_metrics,
)
from tablewright.runtime import checkpoint, run_concurrently
from tablewright.sources.outputs import OutputStore

# Population standard deviation of dwell time in seconds, assumed to be known.
DWELL_SIGMA = 75.0

_EXPERIMENT_KEYS = ["experiment"]
_CONVERSION_COUNT_COLUMNS = ("purchases_a", "visits_a", "purchases_b", "visits_b")


def date_coverage(daily: DataFrame) -> DataFrame:
    """Check that both arms of each experiment ran on the same dates, which a valid comparison requires."""
    daily_coverage = daily.groupBy("experiment", "visit_date").agg(
        (F.count("*") == 1).alias("one_arm")
    )
    return daily_coverage.groupBy("experiment").agg(
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
        F.count_if("one_arm").alias("days_with_one_arm"),
        (~F.bool_or("one_arm")).alias("same_dates"),
    )


def sales_confidence_intervals(
    daily: DataFrame, level: float = DEFAULT_CONFIDENCE_LEVEL
) -> DataFrame:
    """Compute confidence intervals for each arm's conversion and daily order value, and for B minus A conversion."""
    order_value_aggregates = [
        F.count("order_value").alias("days"),
        F.avg("order_value").alias("mean"),
        F.std("order_value").alias("std"),
    ]
    arm_stats = daily.groupBy(*ARM_KEYS).agg(
        *total_aggregates(), *order_value_aggregates
    )
    conversion_counts = _conversion_counts(daily).withColumn("arm", F.lit("B-A"))
    difference_interval = proportion_difference_interval(
        *_CONVERSION_COUNT_COLUMNS, level
    )
    interval_dfs = [
        _interval_rows(
            arm_stats,
            "conversion",
            F.col("visits"),
            proportion_interval("purchases", "visits", level),
        ),
        _interval_rows(
            arm_stats,
            "daily_order_value",
            F.col("days"),
            mean_interval_t("mean", "std", "days", level),
        ),
        _interval_rows(
            conversion_counts,
            "conversion_difference",
            F.col("visits_a") + F.col("visits_b"),
            difference_interval,
        ),
    ]
    return reduce(DataFrame.unionByName, interval_dfs)


def order_value_test(daily: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Test whether A's daily order value is lower, by t-test if both arms pass Shapiro-Wilk, else by Mann-Whitney."""
    normality, mann_whitney_result = run_concurrently(
        daily.sparkSession,
        lambda: shapiro_wilk(daily, "order_value", ARM_KEYS),
        lambda: mann_whitney(
            daily, "order_value", "arm", _EXPERIMENT_KEYS, alternative="less"
        ),
    )
    ttest_result = ttest_independent(
        daily, "order_value", "arm", _EXPERIMENT_KEYS, alternative="less"
    )
    both_testable = F.count("w_statistic") == 2
    both_normal = F.count_if(F.col("p_value") >= alpha) == 2
    test_name = (
        F.when(both_normal, "t").when(both_testable, "mann_whitney").alias("value_test")
    )
    p_value_dfs = [
        result.select(
            "experiment",
            F.lit(name).alias("value_test"),
            F.col("p_value").alias("value_p"),
        )
        for name, result in (("t", ttest_result), ("mann_whitney", mann_whitney_result))
    ]
    selected_tests = normality.groupBy("experiment").agg(test_name)
    return selected_tests.join(
        reduce(DataFrame.unionByName, p_value_dfs), ["experiment", "value_test"]
    )


def ab_readout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test, for each experiment, whether A has a higher conversion rate and whether B has a higher order value.

    Writes ``verdicts``, ``users_in_both_arms``, ``date_coverage``, ``daily_metrics`` and ``intervals``.
    """
    visits = read_visits(spark, data_dir)
    daily = checkpoint(daily_metrics(visits))
    test_results = (
        _conversion_counts(daily)
        .select(
            "experiment",
            two_proportion_z(*_CONVERSION_COUNT_COLUMNS).alias("conversion_z"),
        )
        .withColumn("conversion_p", p_value("conversion_z", "greater"))
        .join(order_value_test(daily, alpha), "experiment", "left")
        .withColumns(
            {
                "a_converts_better": is_significant("conversion_p", alpha),
                "b_sells_higher": is_significant("value_p", alpha),
            }
        )
    )
    written = OutputStore.of(spark, out_dir, "ab_readout").write_all(
        verdicts=test_results,
        users_in_both_arms=users_in_both_arms(visits),
        date_coverage=date_coverage(daily),
        daily_metrics=with_cumulative_metrics(daily),
        intervals=sales_confidence_intervals(daily),
    )
    return written["verdicts"]


def ab_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
    dwell_sigma: float = DWELL_SIGMA,
) -> DataFrame:
    """Compute confidence intervals for conversion, its difference between arms, daily order value and dwell time."""
    visits = read_visits(spark, data_dir)
    visits_with_dwell = read_single_arm_visits(spark, data_dir).filter(
        is_finite("dwell_seconds")
    )
    dwell_stats = visits_with_dwell.groupBy(*ARM_KEYS).agg(
        F.count("*").alias("n"), F.avg("dwell_seconds").alias("mean")
    )
    dwell_intervals = _interval_rows(
        dwell_stats,
        "dwell_seconds",
        F.col("n"),
        mean_interval_z("mean", dwell_sigma, "n", level),
    )
    return sales_confidence_intervals(
        checkpoint(daily_metrics(visits)), level
    ).unionByName(dwell_intervals)


def ab_dwell_mean_test(
    spark: SparkSession, data_dir: str, *, alpha: float = ALPHA
) -> DataFrame:
    """Test whether mean dwell time is shorter in A (one-sided t-test) and whether it differs (two-sided z-test)."""
    visits = read_single_arm_visits(spark, data_dir)
    result = ttest_independent(
        visits, "dwell_seconds", "arm", _EXPERIMENT_KEYS, alternative="less"
    )
    significance_cols = {
        "z_p_value": p_value("statistic"),
        "reject": is_significant("t_p_value", alpha),
    }
    return result.select(
        "experiment",
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "df",
        "statistic",
        F.col("p_value").alias("t_p_value"),
    ).withColumns(significance_cols)


def ab_dwell_rank_test(
    spark: SparkSession, data_dir: str, *, alpha: float = ALPHA
) -> DataFrame:
    """Test whether dwell time tends to be shorter in A with the Mann-Whitney U test, which is robust to outliers."""
    visits = read_single_arm_visits(spark, data_dir)
    result = mann_whitney(
        visits, "dwell_seconds", "arm", _EXPERIMENT_KEYS, alternative="less"
    )
    return result.withColumn("reject", is_significant("p_value", alpha))


def _conversion_counts(daily: DataFrame) -> DataFrame:
    return aggregate_by_arm(
        daily,
        "arm",
        {name: F.sum(name) for name in ("purchases", "visits")},
        _EXPERIMENT_KEYS,
    )


def _interval_rows(
    stats: DataFrame, metric: str, n: Column, interval: Column
) -> DataFrame:
    intervals = stats.filter(n > 0).select(
        *ARM_KEYS, n.alias("n"), interval.alias("interval")
    )
    return intervals.select(
        "experiment", F.lit(metric).alias("metric"), "arm", "n", "interval.*"
    )
