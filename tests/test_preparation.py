"""Tests for per-column preprocessing pipelines, high-cardinality encoding and the pay model that uses them."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablewright.operators.learning.estimators import Ridge, feature_importances
from tablewright.operators.learning.preparation import (
    PreprocessingEstimator,
    fit_preparation,
)
from tablewright.operators.learning.steps import (
    BinningStep,
    OneHotStep,
    NumericStep,
    resolve_steps,
)
from tablewright.plans import job_market
from tablewright.runtime import create_local_df
from tablewright.sources.outputs import OutputStore
from tests import brute
from tests.support import (
    assert_rows_equal,
    uses_fitted_job,
    read_pandas,
    local,
    read_rows,
)


def test_saved_pipeline_applies_per_column_steps(spark, tmp_path):
    schema = "id int, `a.b` string, big long, kind string, s double, m double, r double, label double"
    train_rows = [
        (0, "é", 10, "x", 1.0, 0.0, 1.0, 0.0),
        (1, "Z", 9, "y", 3.0, 4.0, 2.0, 1.0),
        (2, "a", 2**60 + 1, "z", None, 8.0, 3.0, 2.0),
        (3, "a", 2**60, "z", 4.0, 2.0, 4.0, 3.0),
        (4, None, -3, None, 2.0, 2.0, 100.0, 4.0),
    ]
    steps = {
        "a.b": "ordinal",
        "s": NumericStep("standard", fill="zero"),
        "kind": OneHotStep(drop_first=True),
    }
    steps |= {"big": "ordinal", "m": "minmax", "r": "robust"}
    PreprocessingEstimator(Ridge(), steps=steps).fit(
        create_local_df(spark, train_rows, schema)
    ).save(f"{tmp_path}/model")
    model = PipelineModel.load(f"{tmp_path}/model")
    preprocessor = model.stages[0]
    outputs = OutputStore(spark, str(tmp_path))

    df = create_local_df(
        spark,
        [*train_rows[:3], (5, "new", 11, "new", math.inf, 16.0, None, None)],
        schema,
    )
    expected = [
        (0, 2, -(0.5**0.5), 0, 0, 2, 0.0, -1.0),
        (1, 0, 0.5**0.5, 1, 0, 1, 0.5, -0.5),
        (2, 1, -(2**0.5), 0, 1, 4, 1.0, 0.0),
        (5, -1, -(2**0.5), 0, 0, -1, 2.0, 0.0),
    ]
    assert_rows_equal(
        [(row.id, *row.features.toArray()) for row in model.transform(df).collect()],
        expected,
    )
    assert preprocessor.names() == ["a.b", "s", "kind_y", "kind_z", "big", "m", "r"]
    preprocessor.write_columns(df, "id", outputs, "prepared")
    columns = [
        "id",
        "a.b_code",
        "s_scaled",
        "kind_y",
        "kind_z",
        "big_code",
        "m_scaled",
        "r_scaled",
    ]
    assert_rows_equal(
        local(outputs.read("prepared"))[columns].values.tolist(), expected
    )
    importances_from_names = feature_importances(
        spark, model.stages[1], preprocessor.names()
    ).collect()
    assert_rows_equal(
        feature_importances(spark, model.stages[1], preprocessor.entries(spark)),
        importances_from_names,
    )


def test_high_cardinality_levels_are_fitted_saved_and_loaded_as_a_table(
    spark, tmp_path, monkeypatch, as_if_large
):
    level = F.least("id", F.lit(99_999))
    input_df = spark.range(150_000).select(
        "id", level.alias("shop"), F.format_string("%06d", level).alias("item")
    )
    collected_counts = []
    for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):

        def spy_action(df, original_action=getattr(type(input_df), action)):
            collected_counts.append(len(result := original_action(df)))
            return result

        monkeypatch.setattr(type(input_df), action, spy_action)

    PipelineModel(
        [fit_preparation(input_df, steps={"shop": "ordinal", "item": "indicators"})]
    ).save(f"{tmp_path}/model")
    vector = F.unwrap_udt("features")
    is_correct = (
        (vector["values"][0] == level)
        & (vector["indices"][1] == level + 1)
        & (vector["size"] == 100_001)
    )
    transformed_df = PipelineModel.load(f"{tmp_path}/model").transform(input_df)
    assert transformed_df.agg(F.count_if(is_correct)).first()[0] == 150_000
    assert max(collected_counts) <= 2 and len(transformed_df.schema.json()) < 2000
    assert (
        sum(
            file.stat().st_size
            for file in Path(tmp_path).glob("model/**/metadata/part-*")
        )
        < 2000
    )


def test_equal_frequency_bins_round_trip_through_save_and_load(spark, tmp_path):
    train_df = spark.range(100).selectExpr(
        "pow(id, 3) AS skewed", "int(id > 89) AS rare", "double(null) AS blank"
    )
    PipelineModel(
        [
            fit_preparation(
                train_df, steps=dict.fromkeys(train_df.columns, BinningStep(4))
            )
        ]
    ).save(f"{tmp_path}/model")
    df = train_df.union(
        create_local_df(
            spark, [(None, 7, None), (-1e9, -1, None)], "a double, b int, c double"
        )
    )
    actual = [
        row.features
        for row in PipelineModel.load(f"{tmp_path}/model").transform(df).collect()
    ]
    assert_rows_equal(
        actual, [*[(n // 25, int(n > 89), 0) for n in range(100)], (1, 1, 0), (0, 0, 0)]
    )


def test_feature_selection_keeps_ordinal_features(spark):
    df = spark.range(60).selectExpr(
        "id % 7 AS rank",
        "id % 3 AS kind",
        "id % 2 AS noise",
        "int(id % 3 = 1) AS label",
    )
    preprocessor = fit_preparation(
        df, ["noise"], ["kind"], keep_best=1, steps={"rank": "ordinal"}
    )
    assert preprocessor.names() == ["kind_1", "rank"]


@pytest.mark.parametrize("steps", [{}, {"price": "logarithm"}])
def test_resolve_steps_rejects_empty_or_unknown_steps(steps):
    with pytest.raises(ValueError, match="ordinal"):
        resolve_steps(steps)


def reference_preprocessing(train_dir, data_dir):
    def read_vacancies(directory):
        rows = read_rows(directory, "vacancies")
        for row in rows:
            bounds = row["salary_from"], row["salary_to"]
            row["pay"] = None if None in bounds else sum(bounds) / 2
            row["skills"] = sum(map(bool, (row["key_skills"] or "").split("\t")))
        return rows

    train_rows = [row for row in read_vacancies(train_dir) if row["pay"] is not None]
    ordinal_cols = ("title", "employer_id")
    one_hot_cols = ("experience", "schedule", "employment")
    levels = {
        name: sorted({row[name] for row in train_rows} - {None})
        for name in ordinal_cols + one_hot_cols
    }
    mean, std = (
        stat_fn([row["skills"] for row in train_rows]) for stat_fn in (np.mean, np.std)
    )
    return [
        (
            row["vacancy_id"],
            row["pay"],
            *[
                levels[name].index(row[name]) if row[name] in levels[name] else -1
                for name in ordinal_cols
            ],
            "|".join(
                f"{name}_{row[name]}"
                for name in one_hot_cols
                if row[name] in levels[name]
            ),
            (row["skills"] - mean) / (std or 1),
        )
        for row in read_vacancies(data_dir)
    ]


@uses_fitted_job(job_market.vacancy_pay_estimates)
def test_pay_estimates_correlate_with_lower_bound_of_open_ended_salaries(
    spark, sample_dir, awkward_dir, fitted
):
    result_df, out_dir = fitted
    assert_rows_equal(
        result_df.drop("predicted_pay"), reference_preprocessing(sample_dir, sample_dir)
    )
    actual = local(result_df).merge(read_pandas(sample_dir, "vacancies"))
    open_ended = actual[actual.salary_to.isna()]
    assert open_ended.predicted_pay.corr(open_ended.salary_from) > 0.35

    scored_df = job_market.score_vacancy_pay(
        spark, awkward_dir, model_dir=f"{out_dir}/model"
    )
    assert_rows_equal(
        scored_df.drop("predicted_pay"),
        reference_preprocessing(sample_dir, awkward_dir),
    )
    assert (
        pd.concat([actual, local(scored_df)])
        .predicted_pay.between(actual.pay.min(), actual.pay.max())
        .all()
    )


@pytest.mark.parametrize("model", ["stack", "boosting"])
def test_custom_steps_and_models_are_evaluated_on_separate_test_table(
    spark, sample_dir, tiny_dir, tmp_path, model
):
    steps = {
        "experience": "indicators",
        "title": "indicators",
        "area": "ordinal",
        "skills": "robust",
    }
    options = {
        "steps": steps,
        "model": model,
        "n_trees": 3,
        "max_depth": 2,
        "test_dir": sample_dir,
    }
    actual_df = job_market.vacancy_pay_estimates(
        spark, tiny_dir, str(tmp_path), **options
    )
    assert actual_df.columns == [
        "vacancy_id",
        "pay",
        "area_code",
        "indicators",
        "skills_scaled",
        "predicted_pay",
    ]

    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(
        spark.read.parquet(f"{sample_dir}/vacancies.parquet")
    )
    test = local(
        scored_df.selectExpr("(salary_from + salary_to) / 2 AS pay", "predicted_pay")
    ).dropna()
    metrics = brute.r_squared(test.pay, test.predicted_pay), np.sqrt(
        np.mean((test.pay - test.predicted_pay) ** 2)
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/validation"), [(len(test), *metrics)]
    )
