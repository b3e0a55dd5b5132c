"""Evaluation metrics for any scored DataFrame, regardless of which model produced the predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column, named, sum_columns
from tablewright.functions.numbers import or_zero, safe_divide, is_non_constant
from tablewright.operators.quantiles import box_stats, exact_quantiles
from tablewright.operators.ranking import with_running_totals
from tablewright.runtime import checkpoint

_COUNT_COLUMNS = ("support", "n_predicted", "n_correct")
_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def regression_measures(actual: ColumnLike, predicted: ColumnLike) -> dict[str, Column]:
    """Return aggregate expressions for ``n``, ``mae``, ``mse``, ``rmse``, ``r2``, ``mape``, ``n_zero`` and ``rmsle``.

    ``mape`` is a percentage and excludes the ``n_zero`` rows whose actual value is 0.
    """
    actual = as_column(actual).cast("double")
    predicted = as_column(predicted)
    residual = actual - predicted
    mse = F.avg(residual * residual)
    return {
        "n": F.count(residual),
        "mae": F.avg(F.abs(residual)),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "r2": F.when(is_non_constant(actual), 1 - safe_divide(mse, F.var_pop(actual))),
        "mape": 100 * F.avg(F.abs(safe_divide(residual, actual))),
        "n_zero": F.count_if(actual == 0),
        "rmsle": F.sqrt(F.avg((F.log1p(actual) - F.log1p(predicted)) ** 2)),
    }


def regression_metrics(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all :func:`regression_measures` per group in one pass."""
    return df.groupBy(*by).agg(*named(regression_measures(actual, predicted)))


def median_absolute_error(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median_abs_error`` per group."""
    return exact_quantiles(
        df,
        F.abs(as_column(actual) - as_column(predicted)),
        {"median_abs_error": 0.5},
        by,
    )


def residual_profile(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike, by: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics of the residuals (actual minus predicted) per group."""
    return box_stats(df, as_column(actual) - as_column(predicted), by)


def binary_metrics(
    is_positive: Column, is_predicted_positive: Column
) -> dict[str, Column]:
    """Return aggregate expressions for ``n``, the confusion counts, ``accuracy``, ``precision``, ``recall`` and ``f1``."""
    tp = F.count_if(is_positive & is_predicted_positive)
    fp = F.count_if(~is_positive & is_predicted_positive)
    fn = F.count_if(is_positive & ~is_predicted_positive)
    tn = F.count_if(~is_positive & ~is_predicted_positive)
    return {
        "n": tp + fp + fn + tn,
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": or_zero(safe_divide(tp + tn, tp + fp + fn + tn)),
        "precision": or_zero(safe_divide(tp, tp + fp)),
        "recall": or_zero(safe_divide(tp, tp + fn)),
        "f1": or_zero(safe_divide(2 * tp, 2 * tp + fp + fn)),
    }


def confusion_matrix(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for each observed pair of ``actual`` and ``predicted`` classes."""
    class_cols = [
        as_column(actual).alias("actual"),
        as_column(predicted).alias("predicted"),
    ]
    return df.groupBy(*by, *class_cols).agg(F.count("*").alias("n"))


def classification_report(
    confusion_df: DataFrame, labels: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class counts, precision, recall and F1 from a confusion matrix.

    Two extra rows, labelled ``macro`` and ``weighted``, hold the averages. Division by zero gives 0.
    """

    def count_where(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("n"))))

    def build_class_row(label: object) -> Column:
        is_actual = F.col("actual") == label
        is_predicted = F.col("predicted") == label
        support = count_where(is_actual)
        n_predicted = count_where(is_predicted)
        n_correct = count_where(is_actual & is_predicted)
        scores = (
            safe_divide(n_correct, n_predicted),
            safe_divide(n_correct, support),
            safe_divide(2 * n_correct, support + n_predicted),
        )
        return _report_row(str(label), (support, n_predicted, n_correct), scores)

    class_rows = [F.col("_classes")[i] for i in range(len(labels))]
    counts = [sum_columns(row[name] for row in class_rows) for name in _COUNT_COLUMNS]
    macro_avg = [
        sum_columns(row[name] for row in class_rows) / len(labels)
        for name in _SCORE_COLUMNS
    ]
    weighted_avg = [
        safe_divide(
            sum_columns(row[name] * row["support"] for row in class_rows), counts[0]
        )
        for name in _SCORE_COLUMNS
    ]
    averages = F.array(
        _report_row("macro", counts, macro_avg),
        _report_row("weighted", counts, weighted_avg),
    )
    accuracy = or_zero(safe_divide(counts[2], counts[0])).alias("accuracy")
    per_class_df = confusion_df.groupBy(*by).agg(
        F.array(*map(build_class_row, labels)).alias("_classes")
    )
    return per_class_df.select(*by, F.inline(F.concat("_classes", averages)), accuracy)


def precision_recall_curve(
    df: DataFrame, is_positive: Column, score_col: str
) -> DataFrame:
    """Compute precision, recall and F1 at each distinct score, predicting positive at or above that threshold.

    ``is_best`` marks the highest F1, breaking ties by the lowest ``threshold``. ``pr_auc`` is the trapezoidal
    area under the curve, starting at recall 0 and precision 1. The result is empty if there are no positive rows.
    """
    curve_df = checkpoint(_curve_points(df, is_positive, score_col))
    optimal_threshold, pr_auc = curve_df.agg(
        _best_threshold_expr(), F.sum("_area")
    ).first()
    summary_cols = {
        "is_best": F.col("threshold") == F.lit(optimal_threshold),
        "pr_auc": F.lit(pr_auc).cast("double"),
    }
    return curve_df.withColumns(summary_cols).drop("_area")


def best_threshold(df: DataFrame, is_positive: Column, score_col: str) -> float | None:
    """Return the lowest score threshold that maximises F1, or None if there are no positive rows."""
    return (
        _curve_points(df, is_positive, score_col).agg(_best_threshold_expr()).first()[0]
    )


def _best_threshold_expr() -> Column:
    return F.min(F.struct(-F.col("f1_score"), "threshold"))["threshold"]


def _curve_points(df: DataFrame, is_positive: Column, score_col: str) -> DataFrame:
    threshold_counts_df = (
        df.filter(is_positive.isNotNull() & as_column(score_col).isNotNull())
        .groupBy(as_column(score_col).alias("threshold"))
        .agg(F.count_if(is_positive).alias("hits"), F.count("*").alias("calls"))
    )
    cumulative_df = with_running_totals(
        threshold_counts_df, [F.desc("threshold")], ["hits", "calls"]
    )
    tp = F.col("running_hits")
    n_predicted = F.col("running_calls")
    n_positive = F.col("total_hits")
    previous_precision = F.coalesce(
        safe_divide(tp - F.col("hits"), n_predicted - F.col("calls")), F.lit(1.0)
    )
    return cumulative_df.filter(n_positive > 0).select(
        "threshold",
        tp.alias("tp"),
        (n_predicted - tp).alias("fp"),
        safe_divide(tp, n_predicted).alias("precision_score"),
        safe_divide(tp, n_positive).alias("recall_score"),
        safe_divide(2 * tp, n_predicted + n_positive).alias("f1_score"),
        (
            safe_divide("hits", n_positive)
            * (safe_divide(tp, n_predicted) + previous_precision)
            / 2
        ).alias("_area"),
    )


def _report_row(
    label: str, counts: Sequence[Column], scores: Sequence[Column]
) -> Column:
    fields = dict(
        zip(
            (*_COUNT_COLUMNS, *_SCORE_COLUMNS),
            (*counts, *map(or_zero, scores)),
            strict=True,
        )
    )
    return F.struct(F.lit(label).alias("label"), *named(fields))
