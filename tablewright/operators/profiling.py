"""Data profiling: column summaries, value frequencies and data for distribution plots.

Broadcast tables in this module have one row per profiled column, or per column and grid point.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column, named, text_columns
from tablewright.functions.distributions import normal_quantile
from tablewright.functions.numbers import (
    all_finite,
    finite_or_null,
    or_zero,
    percent,
    safe_divide,
    is_non_constant,
)
from tablewright.operators.cleaning import (
    count_levels,
    most_frequent_level,
    nan_as_null,
)
from tablewright.operators.joins import fill_missing_keys
from tablewright.operators.quantiles import (
    QUARTILES,
    exact_percentiles,
    unpivot_numeric,
    quantile_of_ranked,
)
from tablewright.operators.ranking import ranked_values, with_running_totals
from tablewright.runtime import create_local_df

MIN_DENSITY = 1e-12

# Beyond this many bandwidths from its centre, a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    ranked = ranked_values(
        unpivot_numeric(df, columns, name="column_name"), "value", ["column_name"]
    )
    value, n = F.col("value"), F.col("n")
    means = ranked.groupBy("column_name").agg(
        (F.sum(value * n) / F.sum(n)).alias("_mean")
    )
    sum_of_squares = F.when(
        is_non_constant(value), F.sum((value - F.col("_mean")) ** 2 * n)
    ).otherwise(0.0)
    summary = (
        ranked.join(F.broadcast(means), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n"),
            F.when(is_non_constant(value), F.max("_mean"))
            .otherwise(F.min(value))
            .alias("mean"),
            F.sqrt(safe_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *[
                quantile_of_ranked(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )
    return fill_missing_keys(summary, "column_name", columns).withColumn(
        "n", or_zero("n")
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return null counts and exact distinct counts for every column, and the mode of each text column."""
    summary = (
        count_levels(nan_as_null(df), df.columns)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_filled"),
            F.count("*").alias("n_distinct"),
            most_frequent_level().alias("top_value"),
            F.max("n").alias("top_count"),
        )
    )
    n_rows = F.lit(df.count()).cast("long")
    n_null = n_rows - or_zero("n_filled")
    is_text = F.col("column_name").isin(text_columns(df))
    return fill_missing_keys(summary, "column_name", df.columns).select(
        "column_name",
        F.when(is_text, "text").otherwise("number").alias("kind"),
        or_zero("n_filled").alias("n_filled"),
        n_null.alias("n_null"),
        percent(n_null, n_rows).alias("null_pct"),
        or_zero("n_distinct").alias("n_distinct"),
        F.when(is_text, F.col("top_value")).alias("top_value"),
        F.when(is_text, F.col("top_count")).alias("top_count"),
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each non-null value's count ``n``, ``share`` of the group and ``rank``, breaking ties by value."""
    counts = (
        df.filter(as_column(column).isNotNull())
        .groupBy(*by, as_column(column))
        .agg(F.count("*").alias("n"))
    )
    order = [F.desc("n"), as_column(column)]
    ranked = with_running_totals(
        counts.withColumn("place", F.lit(1)), order, ["n", "place"], by
    )
    share = safe_divide("n", "total_n").alias("share")
    rank = F.col("running_place").alias("rank")
    return ranked.select(*by, as_column(column), "n", share, rank)


def aggregate_with_total(
    df: DataFrame, key: str, measures: Mapping[str, Column], label: str = "Total"
) -> DataFrame:
    """Aggregate the measures by key, adding a grand total row flagged ``is_total`` in the same pass."""
    totals = df.rollup(key).agg(
        (F.grouping(key) == 1).alias("is_total"), *named(measures)
    )
    return totals.withColumn(
        key, F.when(F.col("is_total"), label).otherwise(F.col(key))
    )


def histogram(
    df: DataFrame, value: ColumnLike, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return counts ``n`` per group over equal-width bins shared by all groups, including empty bins.

    Each bin includes its lower edge; the last bin also includes its upper edge.
    """
    values = df.select(*by, finite_or_null(value).alias("_x")).filter(
        F.col("_x").isNotNull()
    )
    low, high = values.agg(or_zero(F.min("_x")), or_zero(F.max("_x"))).first()
    width = (high - low) / bins
    assigned_bin = F.least(
        or_zero(F.floor(safe_divide(F.col("_x") - low, F.lit(width)))), F.lit(bins - 1)
    ).cast("int")
    counts = values.groupBy(*by, assigned_bin.alias("bin_number")).count()
    count_maps = counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("bin_number", "count"))).alias("_n")
    )
    bin_number = F.col("bin_number")
    return count_maps.withColumn(
        "bin_number", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *by,
        bin_number,
        (low + bin_number * width).alias("bin_start"),
        F.when(bin_number == bins - 1, high)
        .otherwise(low + (bin_number + 1) * width)
        .alias("bin_end"),
        or_zero(F.try_element_at("_n", bin_number)).alias("n"),
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], points: int = 200, margin: float = 3.0
) -> DataFrame:
    """Compute each column's Gaussian KDE at ``points`` evenly spaced grid points, using Scott's bandwidth.

    The grid extends ``margin`` bandwidths beyond the minimum and maximum. Constant columns are omitted.
    """
    values = unpivot_numeric(df, columns)
    bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    grids = (
        values.groupBy("feature")
        .agg(
            F.when(is_non_constant("value"), bandwidth).alias("bandwidth"),
            F.count("*").alias("total"),
            (F.min("value") - margin * bandwidth).alias("start"),
            (
                (F.max("value") - F.min("value") + 2 * margin * bandwidth)
                / (points - 1)
            ).alias("step"),
        )
        .filter(F.col("bandwidth") > 0)
    )
    grids = create_local_df(df.sparkSession, grids.collect(), grids.schema)

    centre = (F.col("value") - F.col("start")) / F.col("step")
    radius = _KERNEL_CUTOFF * F.col("bandwidth") / F.col("step")
    first_index = F.greatest(F.floor(centre - radius), F.lit(0))
    last_index = F.least(F.ceil(centre + radius), F.lit(points - 1))
    x = F.col("start") + F.col("grid_index") * F.col("step")
    z = (x - F.col("value")) / F.col("bandwidth")
    kernel_sums = (
        values.groupBy("feature", "value")
        .count()
        .join(F.broadcast(grids), "feature")
        .withColumn(
            "grid_index",
            F.explode(F.sequence(first_index.cast("int"), last_index.cast("int"))),
        )
        .groupBy("feature", "grid_index")
        .agg(F.sum(F.exp(-z * z / 2) * F.col("count")).alias("height"))
    )
    density = F.col("height") / (
        F.col("total") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        grids.withColumn(
            "grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .join(F.broadcast(kernel_sums), ["feature", "grid_index"], "left")
        .select(
            "feature",
            "grid_index",
            x.alias("x"),
            "bandwidth",
            F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )
    )


def qq_points(
    df: DataFrame, value: ColumnLike, percents: Sequence[int] = range(1, 100)
) -> DataFrame:
    """Return Q-Q plot data: exact sample quantiles, standard normal quantiles and the normal reference line."""
    moments = df.agg(
        F.struct(
            F.avg(finite_or_null(value)).alias("mean"),
            F.stddev_pop(finite_or_null(value)).alias("std"),
        )
    ).scalar()
    points = exact_percentiles(df, value, percents).select(
        "percent",
        F.col("quantile").alias("sample_quantile"),
        normal_quantile(F.col("percent") / 100).alias("normal_quantile"),
    )
    return points.withColumn(
        "line_value", moments["mean"] + moments["std"] * F.col("normal_quantile")
    )


def trend_lines(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a simple least-squares regression of the target on each feature, per group, and report its ``r2``."""
    pairs = unpivot_numeric(
        df.filter(all_finite([target])).withColumn("_y", finite_or_null(target)),
        features,
        [*by, "_y"],
    )
    x, y = F.col("value"), F.col("_y")
    slope = F.when(is_non_constant(x), safe_divide(F.covar_pop(x, y), F.var_pop(x)))
    r2 = safe_divide(F.covar_pop(x, y) ** 2, F.var_pop(x) * F.var_pop(y))
    return pairs.groupBy(*by, "feature").agg(
        F.count("*").alias("n"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.when(is_non_constant(x) & is_non_constant(y), r2).alias("r2"),
    )
