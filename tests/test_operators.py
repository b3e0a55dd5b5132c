"""Tests for ranking, quantile, join, split and statistical operators, including on skewed, multi-partition data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import (
    cleaning,
    correlation,
    metrics,
    normality,
    quantiles,
    ranking,
    significance,
    splits,
)
from tablewright.operators.custom import make_pandas_udf
from tablewright.operators.joins import (
    BROADCAST_THRESHOLD_KEY,
    fits_broadcast,
    join_lookup,
    join_salted,
)
from tablewright.operators.profiling import histogram
from tablewright.runtime import create_local_df
from tests import brute
from tests.support import assert_rows_equal, local, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 900 skewed rows: a third with one hot key, a third with a null key, and the rest in many small groups."""
    rng = np.random.default_rng(2)
    rows = [
        (
            i,
            ["hot", None, f"g{i % 50}"][i % 3],
            float(rng.integers(40)) if i % 17 else None,
        )
        for i in range(900)
    ]
    return create_local_df(spark, rows, "id int, g string, x double").repartition(7)


def make_samples_df(spark, **groups):
    return create_local_df(
        spark,
        [(name, float(x)) for name in groups for x in groups[name]],
        "g string, x double",
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_numbers_and_running_totals_match_window_functions(skewed, by):
    order = [F.desc_nulls_last("x"), "id"]
    window = Window.partitionBy(*by)
    numbered_df = skewed.select(
        "*", F.count("*").over(window), F.row_number().over(window.orderBy(*order))
    )
    assert_rows_equal(
        ranking.with_row_number(skewed, order, by, size="size"), numbered_df.collect()
    )
    totals_df = skewed.select(
        "*", F.sum("x").over(window.orderBy(*order)), F.sum("x").over(window)
    )
    assert_rows_equal(
        ranking.with_running_totals(skewed, order, ["x"], by), totals_df.collect()
    )


def test_explode_ranked_values_expands_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_BLOCK_ROWS", 4)
    values = [1] * 9 + [2] + [3] * 8
    exploded_df = ranking.explode_ranked_values(
        ranking.ranked_values(make_samples_df(spark, a=values), "x", ["g"])
    )
    assert_rows_equal(
        exploded_df.select("position", "value"), enumerate(values, start=1)
    )


def test_exact_quantiles_match_numpy(skewed):
    groups = local(skewed.fillna({"g": "null"})).dropna().groupby("g").x
    expected = [
        (name, percent, np.percentile(x, percent))
        for name, x in groups
        for percent in (0, 1, 33, 50, 100)
    ]
    assert_rows_equal(
        quantiles.exact_percentiles(skewed, "x", [0, 1, 33, 50, 100], ["g"]).fillna(
            {"g": "null"}
        ),
        expected,
    )
    medians_df = quantiles.exact_quantiles(skewed, "x", {"median": 0.5}, ["g"]).fillna(
        {"g": "null"}
    )
    assert_rows_equal(medians_df, groups.median().items())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), ("g2", 3), (None, 4), ("absent", 5)],
        "g string, v int",
    )
    assert_rows_equal(
        join_lookup(skewed, lookup_df, ["g"], how),
        skewed.join(lookup_df, "g", how).collect(),
    )


def test_salted_join_distributes_duplicate_rows_and_null_keys_evenly(spark):
    df = spark.range(0, 900, 1, 150).select(
        F.when(F.col("id") % 3 > 0, "hot").alias("g")
    )
    joined_df = join_salted(
        df, create_local_df(spark, [("hot", 1)], "g string, v int"), ["g"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 1.5 * 900 / 8


def test_salted_join_matches_int_and_bigint_keys(spark, skewed):
    df = skewed.withColumn("k", F.col("id") % 2)
    lookup_df = create_local_df(spark, [(0,), (1,)], "k bigint")
    assert join_salted(df, lookup_df, ["k"], "inner").count() == 900


def test_fits_broadcast_uses_actual_data_size(spark):
    def make_lookup_df(length):
        return create_local_df(
            spark, [([{"text": "x" * length}],)], "items array<struct<text: string>>"
        )

    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1000"}):
        assert fits_broadcast(make_lookup_df(10)) and not fits_broadcast(
            make_lookup_df(1000)
        )


def test_ordered_split_and_unshuffled_folds_are_contiguous(skewed):
    assert (
        local(
            splits.ordered_split(skewed.where("id < 11"), ["id"], 0.2), "id"
        ).split.tolist()
        == ["train"] * 8 + ["test"] * 3
    )
    assert local(
        splits.assign_folds(skewed.where("id < 7"), "id", folds=3, seed=None), "id"
    ).fold.tolist() == [0, 0, 0, 1, 1, 2, 2]


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    df = make_samples_df(spark, a=[-2, 1, 2, 3, 6.01])
    bounds = cleaning.compute_iqr_bounds(df, "x")
    assert bounds == (-2, 6)
    assert_rows_equal(df.where(bounds.excludes("x")), [("a", 6.01)])
    assert cleaning.compute_sigma_bounds(make_samples_df(spark, a=[0.1] * 7), "x") == (
        None,
        None,
    )


def test_histogram_puts_constant_values_in_first_bin(spark):
    assert_rows_equal(
        histogram(make_samples_df(spark, a=[4, 4]), "x", 2, ["g"]),
        [("a", 0, 4, 4, 2), ("a", 1, 4, 4, 0)],
    )


def test_correlation_handles_large_offsets_outliers_and_constants(spark):
    rows = [(1e12 + i, float(i * i), 0.1, float(i < 5)) for i in range(5)] + [
        (1e30, None, 0.1, 0.0)
    ]
    pairs = local(
        correlation.correlation_pairs(
            create_local_df(spark, rows, "a double, b double, c double, d double"),
            list("abcd"),
        )
    )
    assert pairs.dropna()[["column_a", "column_b", "n"]].values.tolist() == [
        ["a", "d", 6],
        ["a", "b", 5],
    ]
    assert pairs.r[1] == pytest.approx(
        np.corrcoef(range(5), np.arange(5) ** 2)[0, 1], rel=1e-12
    )


def test_shapiro_wilk_matches_published_example_and_reference_implementation(spark):
    # Body weights of eleven men, from the original Shapiro-Wilk paper.
    groups = {
        "men": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
        "flat": [2, 2, 2],
        "two": [1, 2],
    }
    groups |= {
        f"n{n}": np.random.default_rng(n).gamma(4, size=n)
        for n in (3, 4, 5, 6, 12, 300)
    }
    actual_df = normality.shapiro_wilk(
        make_samples_df(spark, **groups, many=range(5001)), "x", ["g"]
    )
    expected = [
        (name, len(x), *brute.shapiro(np.array(x))) for name, x in groups.items()
    ]
    assert_rows_equal(
        actual_df, [*expected, ("many", 5001, brute.shapiro(np.arange(5001))[0], None)]
    )
    assert expected[0][2:] == pytest.approx((0.78881, 0.006704), abs=1e-5)


def test_dagostino_matches_published_example(spark):
    # Cholesterol values from D'Agostino, Belanger and D'Agostino (1990), who report K^2 = 14.75.
    values = """
        167 184 192 198 200 202 210 211 212 215 216 217 218 220 225 225 226 230 230 230 230
        231 232 232 232 234 234 236 236 238 240 243 246 247 248 254 254 254 256 256 258 263
        264 267 267 267 268 270 270 272 278 278 283 285 300 300 308 327 334 336 353 393""".split()
    actual = local(
        normality.dagostino_k2(
            make_samples_df(spark, study=values, few=range(7)), "x", ["g"]
        ),
        "g",
    )
    assert actual.loc["study"].tolist() == pytest.approx(
        [62, 1.02, 4.58, 14.75, 0.0006], abs=0.006
    )
    assert math.isnan(actual.k2_statistic["few"])


def test_p_values_are_consistent_across_alternative_hypotheses(spark):
    df = make_samples_df(spark, A=[1, 2, 2, 5, 3], B=[2, 6, 7, 5, 9, 8])
    for stat_test in (significance.ttest_independent, significance.mann_whitney):
        p_less, p_two_sided = (
            stat_test(df, "x", "g", alternative=side).first().p_value
            for side in ("less", "two-sided")
        )
        assert p_two_sided == pytest.approx(2 * p_less)
        assert stat_test(
            df, "x", "g", arms="BA", alternative="greater"
        ).first().p_value == pytest.approx(p_less)
    ttest = significance.ttest_independent(df, "x", "g").first()
    anova = significance.anova_oneway(df, "x", "g").first()
    assert (anova.statistic, anova.p_value) == pytest.approx(
        (ttest.statistic**2, ttest.p_value)
    )


def test_p_value_is_null_for_constant_samples(spark):
    df = make_samples_df(spark, A=[0.1] * 7, B=[0.1] * 3)
    for stat_test in (
        significance.ttest_independent,
        significance.mann_whitney,
        significance.anova_oneway,
    ):
        assert stat_test(df, "x", "g").first().p_value is None


def test_multiclass_classification_report(spark):
    predictions_df = create_local_df(
        spark, zip("aabbc", "abbbb", strict=True), "actual string, called string"
    )
    report = local(
        metrics.classification_report(
            metrics.confusion_matrix(predictions_df, "actual", "called"), "abc"
        ),
        "label",
    )
    expected = pd.Series(
        {"a": 2 / 3, "b": 2 / 3, "c": 0, "macro": 4 / 9, "weighted": 8 / 15}
    )
    assert np.allclose(report.f1_score, expected) and set(report.accuracy) == {0.6}


def test_pandas_udf_receives_series_arguments(spark):
    clip_udf = make_pandas_udf(lambda values, limits: values.clip(upper=limits), "long")
    assert_rows_equal(
        spark.range(4).select(clip_udf("id", F.lit(2))), [(0,), (1,), (2,), (2,)]
    )
