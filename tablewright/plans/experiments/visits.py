"""Visit filtering and per-arm metrics for A/B experiments.

A visit is valid if it has a user ID and its arm is exactly A or B. Crossover users, who appear in both
arms of an experiment, cannot be attributed to either, so all their visits to it are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import flag, named
from tablewright.functions.numbers import (
    finite_or_null,
    money_sum,
    or_zero,
    percent,
    safe_divide,
    is_non_constant,
)
from tablewright.operators.joins import join_lookup
from tablewright.operators.series import running_total
from tablewright.operators.significance import ARMS
from tablewright.sources.tables import read_table

USER_KEYS = ["experiment", "user_id"]
ARM_KEYS = ["experiment", "arm"]
DAY_KEYS = [*ARM_KEYS, "visit_date"]
TOTAL_COLUMNS = ["visits", "purchases", "revenue"]


def filter_assigned_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with a user ID and a valid arm. Supports batch and streaming DataFrames."""
    return visits.filter(F.col("user_id").isNotNull() & F.col("arm").isin(*ARMS))


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visits that have a user ID and a valid arm."""
    return filter_assigned_visits(read_table(spark, data_dir, "ab_visits"))


def users_in_both_arms(visits: DataFrame) -> DataFrame:
    """Return the users who appear in both arms, per experiment."""
    return (
        visits.groupBy(*USER_KEYS)
        .agg(is_non_constant(_is_first_arm()).alias("crossed"))
        .filter("crossed")
        .select(*USER_KEYS)
    )


def read_single_arm_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid visits, excluding crossover users."""
    visits = read_visits(spark, data_dir)
    return join_lookup(visits, users_in_both_arms(visits), USER_KEYS, "left_anti")


def aggregate_user_days(visits: DataFrame) -> DataFrame:
    """Aggregate visits by user, arm and day. This limits skew: even a bot has at most two rows per experiment and day."""
    return visits.groupBy(*DAY_KEYS, "user_id").agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("purchase") == 1).alias("purchases"),
        money_sum("price").alias("revenue"),
    )


def total_aggregates() -> list[Column]:
    """Return aggregate expressions that sum visits, purchases and revenue."""
    return named(
        {
            "visits": F.sum("visits"),
            "purchases": F.sum("purchases"),
            "revenue": money_sum("revenue"),
        }
    )


def rate_metrics(prefix: str = "") -> dict[str, Column]:
    """Return expressions for conversion (percent) and revenue per purchase, from the totals with the given prefix."""
    return {
        f"{prefix}conversion": percent(f"{prefix}purchases", f"{prefix}visits"),
        f"{prefix}order_value": safe_divide(f"{prefix}revenue", f"{prefix}purchases"),
    }


def daily_metrics(visits: DataFrame) -> DataFrame:
    """Compute totals and rates per experiment, arm and day, excluding crossover users."""
    single_arm_user_days = _flag_crossover_users(aggregate_user_days(visits)).filter(
        ~F.col("crossed")
    )
    return (
        single_arm_user_days.groupBy(*DAY_KEYS)
        .agg(*total_aggregates())
        .withColumns(rate_metrics())
    )


def with_cumulative_metrics(daily: DataFrame) -> DataFrame:
    """Add running totals and cumulative rates for each arm."""
    arm_window = Window.partitionBy(*ARM_KEYS).orderBy("visit_date")
    return daily.withColumns(
        {f"cum_{name}": running_total(name, arm_window) for name in TOTAL_COLUMNS}
    ).withColumns(rate_metrics("cum_"))


def ab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each arm's date range, totals, conversion and order value, with the count of dropped crossover users."""
    user_window = Window.partitionBy(*USER_KEYS).orderBy("arm", "visit_date")
    user_days = _flag_crossover_users(aggregate_user_days(read_visits(spark, data_dir)))
    user_days = user_days.withColumn("is_first", F.row_number().over(user_window) == 1)
    daily_totals = user_days.groupBy(*DAY_KEYS, "crossed").agg(
        *total_aggregates(), F.count_if("is_first").alias("users")
    )
    dropped_users = F.sum(F.when(F.col("crossed"), F.col("users"))).over(
        Window.partitionBy("experiment")
    )
    daily = daily_totals.withColumns(
        {**rate_metrics(), "dropped_users": or_zero(dropped_users)}
    ).filter(~F.col("crossed"))

    date_range = [
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
    ]
    summary_aggregates = {
        "mean_daily_conversion": F.avg("conversion"),
        "median_daily_conversion": F.median("conversion"),
        "dropped_users": F.max("dropped_users"),
    }
    arm_stats = daily.groupBy(*ARM_KEYS).agg(
        *date_range, *total_aggregates(), *named(summary_aggregates)
    )
    return arm_stats.select(
        *ARM_KEYS,
        "first_date",
        "last_date",
        *TOTAL_COLUMNS,
        *named(rate_metrics()),
        *summary_aggregates,
    )


def ab_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative conversion and order value per arm, to show whether the metrics have stabilized."""
    return with_cumulative_metrics(daily_metrics(read_visits(spark, data_dir)))


def ab_price_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases at each price point, pivoted by arm; null where an arm has no visits at that price."""
    priced_visits = read_single_arm_visits(spark, data_dir).filter(
        finite_or_null("price") > 0
    )
    purchase_flag = flag(F.col("purchase") == 1)
    purchases_by_arm = {
        f"purchases_{arm.lower()}": F.sum(F.when(F.col("arm") == arm, purchase_flag))
        for arm in ARMS
    }
    return priced_visits.groupBy("experiment", "price").agg(*named(purchases_by_arm))


def _is_first_arm() -> Column:
    return F.col("arm") == ARMS[0]


def _flag_crossover_users(user_days: DataFrame) -> DataFrame:
    user_window = Window.partitionBy(*USER_KEYS)
    return user_days.withColumn(
        "crossed",
        F.min(_is_first_arm()).over(user_window)
        != F.max(_is_first_arm()).over(user_window),
    )
