"""Pay prediction for all vacancies, trained on those with a full salary range.

The saved model is a single pipeline from raw vacancies to ``predicted_pay``. In addition to the vacancy columns, it can
use the derived features ``employer`` (employer id), ``area`` (area id) and ``skills`` (number of listed skills).
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.learning.ensembles import fit_boosted_early_stop, fit_stacked
from tablewright.operators.learning.estimators import (
    Ridge,
    forest_regressor,
    tree_regressor,
)
from tablewright.operators.learning.examples import (
    FEATURES_COL,
    LABEL_COL,
    repartition_for_training,
)
from tablewright.operators.learning.preparation import (
    PreprocessorModel,
    fit_preparation,
)
from tablewright.operators.learning.steps import NumericStep, Steps
from tablewright.operators.learning.validation import regressor_metrics
from tablewright.operators.splits import random_fold, random_holdout
from tablewright.shortage import empty_on_insufficient_data
from tablewright.sources.outputs import OutputStore
from tablewright.sources.tables import read_table

PAY_STEPS = {
    "title": "ordinal",
    "employer": "ordinal",
    "experience": "indicators",
    "schedule": "indicators",
    "employment": "indicators",
    "skills": NumericStep("standard", fill="zero"),
}
PAY_SCHEMA = """
    vacancy_id bigint, pay double, title_code bigint, employer_code bigint, indicators string, skills_scaled double,
    predicted_pay double"""

_MODEL_INPUTS_SQL = r"""
    SELECT *, employer_id AS employer, area_id AS area, coalesce(regexp_count(key_skills, '[^\t]+'), 0) AS skills
    FROM __THIS__"""
_CLIP_PREDICTION_SQL = (
    "SELECT *, least(greatest(prediction, {!r}D), {!r}D) AS predicted_pay FROM __THIS__"
)
# Adjacent ordinal codes are largely unrelated, so trees need many more split candidates than MLlib's default 32 bins.
_TREE_PARAMS = {"maxBins": 128}


@empty_on_insufficient_data(PAY_SCHEMA)
def vacancy_pay_estimates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    steps: Steps = PAY_STEPS,
    model: str = "forest",
    n_trees: int = 100,
    max_depth: int = 10,
    min_leaf: int | None = None,
    test_dir: str | None = None,
) -> DataFrame:
    """Train a pay model on vacancies with both salary bounds, then save it, reload it and score all vacancies.

    ``steps`` maps each feature to its preprocessing: ``ordinal``, ``indicators``, ``plain``, ``standard``, ``minmax`` or
    ``robust``. ``model`` is ``forest`` (random forest), ``stack`` (the same forest stacked on ridge and decision tree
    base models) or ``boosting`` (up to ``n_trees`` trees, with early stopping on a 20% holdout). ``min_leaf`` defaults
    to 20 for boosting and 1 otherwise.

    Writes ``model`` and the outputs of :func:`score_vacancy_pay`. If a second data directory is given as ``test_dir``,
    also writes ``validation``: the R-squared and RMSE on its vacancies with known pay.
    """
    trainers = {
        "forest": _fit_forest,
        "stack": _fit_stack,
        "boosting": partial(_fit_boosting, min_leaf=20),
    }
    if model not in trainers:
        raise ValueError(f"Unknown model {model!r}; use one of {tuple(trainers)}.")
    outputs = OutputStore.of(spark, out_dir, "vacancy_pay_estimates")
    input_stage = SQLTransformer(statement=_MODEL_INPUTS_SQL)
    labelled_df = input_stage.transform(_read_vacancies_with_pay(spark, data_dir))
    preprocessor = fit_preparation(labelled_df, steps=steps)
    train_df = repartition_for_training(
        preprocessor.transform(labelled_df).select(
            "vacancy_id", FEATURES_COL, LABEL_COL
        ),
        ["vacancy_id"],
    )
    tree_limits = {"max_depth": max_depth} | (
        {"min_leaf": min_leaf} if min_leaf else {}
    )
    fitted_model = trainers[model](train_df, n_trees, **tree_limits, **_TREE_PARAMS)
    clip_stage = SQLTransformer(
        statement=_CLIP_PREDICTION_SQL.format(
            *train_df.agg(F.min(LABEL_COL), F.max(LABEL_COL)).first()
        )
    )
    pipeline = PipelineModel([input_stage, preprocessor, fitted_model, clip_stage])
    if test_dir:
        metrics = pipeline.transform(_read_vacancies_with_pay(spark, test_dir)).agg(
            *regressor_metrics()
        )
        outputs.write("validation", metrics.select("n", "r2", "rmse"))
    return score_vacancy_pay(
        spark, data_dir, outputs.folder, model_dir=outputs.save_model("model", pipeline)
    )


def score_vacancy_pay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, model_dir: str
) -> DataFrame:
    """Score all vacancies with a saved model, returning the stated ``pay``, preprocessed features and ``predicted_pay``.

    Nothing is refitted. ``indicators`` concatenates the names of the active indicators. Writes the result as
    ``estimates``, and the features with one column per indicator as ``prepared``.
    """
    outputs = OutputStore.of(spark, out_dir, "score_vacancy_pay")
    pipeline = PipelineModel.load(model_dir)
    preprocessor: PreprocessorModel = pipeline.stages[1]
    vacancies = _read_vacancies(spark, data_dir)
    preprocessor.write_columns(
        pipeline.stages[0].transform(vacancies), "vacancy_id", outputs, "prepared"
    )

    def get_output_cols(kind: str) -> list[str]:
        return [
            feature.output for feature in preprocessor.features if feature.kind == kind
        ]

    indicators = F.array_join("indicators", "|").alias("indicators")
    columns = [
        "vacancy_id",
        "pay",
        *get_output_cols("ordinal"),
        indicators,
        *get_output_cols("number"),
        "predicted_pay",
    ]
    return outputs.write(
        "estimates",
        preprocessor.as_columns(pipeline.transform(vacancies)).select(*columns),
    )


def _read_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    pay = (F.col("salary_from").cast("double") + F.col("salary_to")) / 2
    return read_table(spark, data_dir, "vacancies").withColumn("pay", pay)


def _read_vacancies_with_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_vacancies(spark, data_dir)
        .filter(F.col("pay").isNotNull())
        .withColumn(LABEL_COL, F.col("pay"))
    )


def _fit_forest(rows: DataFrame, n_trees: int, **limits: int) -> Transformer:
    return forest_regressor(n_trees, **limits).fit(rows)


def _fit_stack(rows: DataFrame, n_trees: int, **limits: int) -> Transformer:
    base_estimators = {"ridge_pay": Ridge(), "tree_pay": tree_regressor(**limits)}
    df_with_folds = rows.withColumn("fold", random_fold("vacancy_id"))
    return fit_stacked(
        df_with_folds, base_estimators, forest_regressor(n_trees, **limits)
    ).model


def _fit_boosting(rows: DataFrame, n_trees: int, **limits: int) -> Transformer:
    df_with_split = rows.withColumn("split", random_holdout("vacancy_id", 0.2))
    return fit_boosted_early_stop(
        df_with_split, "vacancy_id", rate=0.1, most_trees=n_trees, patience=20, **limits
    )[0]
