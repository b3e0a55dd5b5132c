"""Review score prediction, and detection of hotels whose scores deviate from the predictions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import holds
from tablewright.functions.numbers import clamp, finite_or_null
from tablewright.operators.joins import join_lookup
from tablewright.operators.learning.estimators import (
    feature_importances,
    forest_regressor,
)
from tablewright.operators.learning.examples import (
    FEATURES_COL,
    LABEL_COL,
    repartition_for_training,
    get_train_split,
)
from tablewright.operators.learning.preparation import (
    PreprocessorModel,
    fit_preparation,
)
from tablewright.operators.learning.validation import (
    evaluate_model,
    predict_out_of_fold,
    regressor_metrics,
)
from tablewright.operators.neighbours import nearest_neighbours, majority_class
from tablewright.operators.ranking import with_row_number
from tablewright.operators.sentiment import SENTIMENT_COLUMNS, Lexicon, with_sentiment
from tablewright.operators.splits import DEFAULT_NUM_FOLDS, assign_folds, random_holdout
from tablewright.plans.reviews.features import (
    COUNT_COLUMNS,
    REVIEW_SIDES,
    VALENCES,
    is_labelled,
    nationality_group,
    read_reviews,
    with_parsed_fields,
)
from tablewright.runtime import checkpoint, parallel_map, create_local_df, spread
from tablewright.shortage import empty_on_insufficient_data
from tablewright.sources.delimited import write_delimited
from tablewright.sources.outputs import OutputStore

SITE_FEATURES = ["average_score", *COUNT_COLUMNS]
DATE_FEATURES = [
    "days_since",
    "review_year",
    "review_month",
    "review_day_of_month",
    "review_weekday",
]
# The later of two collinear features is dropped, so each text's overall score is listed before its sentiment proportions.
SENTIMENT_FEATURES = [
    f"{side}_{score}" for score in reversed(SENTIMENT_COLUMNS) for side in REVIEW_SIDES
]
NUMERIC_FEATURES = [
    *SITE_FEATURES,
    *SENTIMENT_FEATURES,
    *DATE_FEATURES,
    "local_reviewer",
]
HOTEL_KEY = ["hotel_name", "hotel_address"]
SIMILARITY_COUNT_COLUMNS = [
    "negative_word_count",
    "positive_word_count",
    "reviewer_review_count",
]

# Validation error is lowest at this depth and increased at every greater depth tested.
FOREST_DEPTH = 8


def build_review_examples(
    reviews: DataFrame, valences: Mapping[str, float]
) -> DataFrame:
    """Build each review's parsed features, sentiment features and label, dropping the raw text."""
    features_df = with_parsed_fields(spread(reviews, "review_id"))
    for side in REVIEW_SIDES:
        features_df = with_sentiment(
            features_df, f"{side}_review", Lexicon(valences), f"{side}_"
        )
    categorical_cols = ["hotel_country", "hotel_city", "nationality"]
    return features_df.select(
        "review_id",
        *HOTEL_KEY,
        *categorical_cols,
        *NUMERIC_FEATURES,
        finite_or_null("reviewer_score").alias(LABEL_COL),
    )


@empty_on_insufficient_data("review_id bigint, split string, predicted_score double")
def review_score_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    valences: Mapping[str, float] = VALENCES,
    forest_depth: int = FOREST_DEPTH,
    min_leaf: int = 1,
) -> DataFrame:
    """Predict every review's score with a random forest trained on 80% of the labelled reviews.

    The forest has 100 trees of maximum depth ``forest_depth``, with at least ``min_leaf`` reviews per leaf.

    Writes ``predictions``, ``validation`` metrics for this model and a baseline trained only on ``SITE_FEATURES``,
    the top feature ``importances``, and ``submission``, a CSV with a header holding the unlabelled reviews' predictions.
    """
    outputs = OutputStore.of(spark, out_dir, "review_score_model")
    split = F.when(F.col(LABEL_COL).isNull(), "unlabelled").otherwise(
        random_holdout("review_id", 0.2, "valid")
    )
    examples = checkpoint(
        build_review_examples(read_reviews(spark, data_dir), valences).withColumn(
            "split", split
        )
    )
    examples = examples.withColumn(
        "nationality", nationality_group(get_train_split(examples))
    )
    train_df = get_train_split(examples)
    validation_df = examples.filter(F.col("split") == "valid")
    feature_configs = {
        "full": (
            NUMERIC_FEATURES,
            ["hotel_country", "hotel_city", "nationality"],
            0.75,
        ),
        "numeric_baseline": (SITE_FEATURES, [], None),
    }

    def fit_and_evaluate(name: str) -> tuple[PreprocessorModel, Transformer, tuple]:
        numeric_cols, categorical_cols, collinearity_threshold = feature_configs[name]
        preprocessor = fit_preparation(
            train_df,
            numeric_cols,
            categorical_cols,
            "robust",
            collinear_above=collinearity_threshold,
        )
        train_vectors = repartition_for_training(
            preprocessor.transform(train_df).select(
                "review_id", FEATURES_COL, LABEL_COL
            ),
            ["review_id"],
        )
        forest = forest_regressor(100, forest_depth, min_leaf).fit(train_vectors)
        metrics = evaluate_model(
            forest, preprocessor.transform(validation_df), regressor_metrics()
        )
        return preprocessor, forest, (name, metrics.n, metrics.mae, metrics.mape)

    (preprocessor, forest, metrics), (_, _, baseline_metrics) = parallel_map(
        spark, fit_and_evaluate, feature_configs
    )
    clipped_prediction = clamp(
        F.col("prediction"), *train_df.agg(F.min(LABEL_COL), F.max(LABEL_COL)).first()
    )
    scored_df = forest.transform(preprocessor.transform(examples))
    importances = feature_importances(spark, forest, preprocessor.entries(spark))
    predictions = outputs.write_all(
        predictions=scored_df.select(
            "review_id", "split", clipped_prediction.alias("predicted_score")
        ),
        validation=create_local_df(
            spark,
            [metrics, baseline_metrics],
            "model string, n bigint, mae double, mape double",
        ),
        importances=importances.filter(F.col("importance_rank") <= 15),
    )["predictions"]
    write_delimited(
        predictions.filter(F.col("split") == "unlabelled").drop("split"),
        outputs.path("submission"),
    )
    return predictions


def suspicious_hotels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    valences: Mapping[str, float] = VALENCES,
    n_trees: int = 100,
    forest_depth: int = FOREST_DEPTH,
    min_leaf: int = 1,
) -> DataFrame:
    """Rank hotels by the absolute gap between their mean actual and predicted scores, to detect inflated ratings.

    Folds are grouped by hotel, so no hotel is scored by a forest trained on its own reviews. Each forest has ``n_trees``
    trees of maximum depth ``forest_depth``, with at least ``min_leaf`` reviews per leaf. Writes ``hotels``.
    """
    labelled_df = build_review_examples(
        read_reviews(spark, data_dir).filter(is_labelled()), valences
    )
    examples = checkpoint(labelled_df.withColumn("hotel", F.struct(*HOTEL_KEY)))
    hotel_stats = (
        _predict_out_of_fold_by_hotel(
            examples, forest_regressor(n_trees, forest_depth, min_leaf)
        )
        .groupBy(*HOTEL_KEY)
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg(LABEL_COL).alias("mean_score"),
            F.avg("predicted").alias("mean_predicted"),
            F.avg(F.abs(F.col(LABEL_COL) - F.col("predicted"))).alias("mean_abs_error"),
        )
        .withColumn("gap", F.col("mean_score") - F.col("mean_predicted"))
    )
    ranked = with_row_number(
        checkpoint(hotel_stats),
        [F.abs("gap").desc(), *map(F.asc_nulls_last, HOTEL_KEY)],
        name="gap_rank",
    )
    ranked = ranked.withColumn(
        "gap_rank", F.when(F.col("gap").isNotNull(), F.col("gap_rank"))
    )
    return OutputStore.of(spark, out_dir, "suspicious_hotels").write("hotels", ranked)


def unlabelled_review_classes(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Predict each unlabelled review's integer score class by majority vote of its ``k`` nearest labelled neighbours.

    Distance is based on the word counts of both texts and the reviewer's review count. Returns both uniform and
    distance-weighted votes. The result is empty if there are fewer than ``k`` labelled reviews.
    """
    reviews = read_reviews(spark, data_dir).fillna(0, SIMILARITY_COUNT_COLUMNS)
    score = F.col("reviewer_score")
    labelled_df = reviews.filter(is_labelled()).withColumn(
        "score_class", score - score % 1
    )
    unlabelled_df = reviews.filter(~holds(is_labelled())).select(
        "review_id", *SIMILARITY_COUNT_COLUMNS
    )
    neighbours_df = nearest_neighbours(
        unlabelled_df,
        "review_id",
        SIMILARITY_COUNT_COLUMNS,
        k,
        ["score_class"],
        among=labelled_df,
    )
    votes = {
        "uniform": majority_class("score_class"),
        "weighted": majority_class("score_class", by_distance=True),
    }
    return neighbours_df.filter(F.size("neighbours") == k).select(
        "review_id",
        F.get("neighbours", 0)["review_id"].alias("nearest_id"),
        F.get("neighbours", 2)["distance"].alias("third_distance"),
        *[
            vote[field].alias(f"{name}_{field}")
            for name, vote in votes.items()
            for field in ("class", "probability")
        ],
    )


def _predict_out_of_fold_by_hotel(
    examples: DataFrame, estimator: Estimator
) -> DataFrame:
    hotels = examples.select("hotel").distinct()
    num_folds = min(hotels.count(), DEFAULT_NUM_FOLDS)
    if num_folds < 2:
        return examples.withColumn("predicted", F.lit(None).cast("double"))
    features_df = examples.withColumn("nationality", nationality_group(examples))
    preprocessed_df = fit_preparation(
        features_df, NUMERIC_FEATURES, ["nationality"]
    ).transform(features_df)
    df_with_folds = join_lookup(
        preprocessed_df, assign_folds(hotels, "hotel", folds=num_folds), ["hotel"]
    )
    train_df = repartition_for_training(
        df_with_folds.select("review_id", *HOTEL_KEY, "fold", FEATURES_COL, LABEL_COL),
        ["review_id"],
        num_folds,
    )
    return predict_out_of_fold(
        {"predicted": estimator}, train_df, num_folds, refit=False
    )[0]
