"""Standard, min-max and robust scaling, fitted once and applicable to any DataFrame.

Unlike MLlib's scalers, these use the population standard deviation and exact quartiles, and map constant
features to 0. The fitted parameters are a small table of ``feature``, ``method``, ``centre`` and ``spread``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, named
from tablewright.functions.numbers import (
    finite_or_null,
    clamped_mean,
    or_zero,
    is_non_constant,
)
from tablewright.operators.quantiles import QUARTILES, exact_quantiles, unpivot_numeric

SCALING_METHODS = ("standard", "minmax", "robust")


class ScalerParams(NamedTuple):
    """Parameters of the transform ``(value - centre) / spread``. If ``centre`` is None, every value maps to null."""

    centre: float | None = None
    spread: float = 1.0

    def of(self, value: ColumnLike) -> Column:
        """Return the scaled value, or null if the input is null or non-finite."""
        return (finite_or_null(value) - F.lit(self.centre)) / self.spread


def fit_scaling(
    df: DataFrame, features: Sequence[str], methods: Sequence[str] = SCALING_METHODS
) -> DataFrame:
    """Compute the centre and spread of each feature's finite values per method, replacing a spread of 0 with 1."""
    values = unpivot_numeric(df, features)
    value = F.col("value")
    measures = {
        "mean": clamped_mean(value),
        "std": or_zero(F.when(is_non_constant(value), F.stddev_pop(value))),
        "low": F.min(value),
        "high": F.max(value),
    }
    stats = values.groupBy("feature").agg(*named(measures))
    if "robust" in methods:
        stats = stats.join(
            F.broadcast(exact_quantiles(values, value, QUARTILES, ["feature"])),
            "feature",
        )
    params_by_method = {
        "standard": (F.col("mean"), F.col("std")),
        "minmax": (F.col("low"), F.col("high") - F.col("low")),
        "robust": (F.col("median"), F.col("q3") - F.col("q1")),
    }

    def build_params_struct(method: str) -> Column:
        centre, spread = params_by_method[method]
        divisor = F.when(spread == 0, 1.0).otherwise(spread)
        return F.struct(
            F.lit(method).alias("method"),
            centre.alias("centre"),
            divisor.alias("spread"),
        )

    return stats.select(
        "feature", F.inline(F.array(*map(build_params_struct, methods)))
    )


def collect_scaler_params(params_df: DataFrame) -> dict[tuple[str, str], ScalerParams]:
    """Collect a fitted or reloaded parameter table into a dict keyed by feature and method."""
    return {
        (row.feature, row.method): ScalerParams(row.centre, row.spread)
        for row in params_df.collect()
    }


def scale_columns(
    df: DataFrame, features: Sequence[str], method: str, prefix: str = ""
) -> DataFrame:
    """Fit and apply scaling to the features, replacing them or adding new columns with ``prefix``."""
    params = collect_scaler_params(fit_scaling(df, features, [method]))
    return df.withColumns(
        {
            prefix + name: params.get((name, method), ScalerParams()).of(name)
            for name in features
        }
    )
