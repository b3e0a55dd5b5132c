"""Feature extraction from the address, date, nationality, text and tag fields of hotel reviews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import flag
from tablewright.functions.dates import iso_weekday, parse_month_first_date
from tablewright.functions.numbers import is_finite
from tablewright.functions.text import (
    nullify_placeholders,
    parse_address,
    parse_leading_int,
    parse_tags,
    strip_space,
)
from tablewright.operators.encoding import collapse_rare, get_top_levels
from tablewright.operators.profiling import value_counts
from tablewright.operators.scaling import (
    SCALING_METHODS,
    ScalerParams,
    fit_scaling,
    collect_scaler_params,
)
from tablewright.operators.sentiment import (
    SENTIMENT_COLUMNS,
    Lexicon,
    score_sentiment_with_join,
    with_sentiment,
)
from tablewright.runtime import spread
from tablewright.sources.outputs import OutputStore
from tablewright.sources.tables import read_table

COUNT_COLUMNS = [
    "negative_word_count",
    "positive_word_count",
    "hotel_review_count",
    "reviewer_review_count",
    "extra_score_count",
]
REVIEW_SIDES = ("negative", "positive")
TOP_NATIONALITY_COUNT = 7

# Default sentiment lexicon: the valence of each word in the context of a hotel review.
VALENCES = {
    **dict.fromkeys(["great", "lovely", "excellent"], 3.0),
    **dict.fromkeys(["friendly", "comfortable"], 2.0),
    **dict.fromkeys(["good", "clean", "quiet"], 1.5),
    **dict.fromkeys(["cold", "cramped"], -1.0),
    **dict.fromkeys(["noisy", "broken", "dirty"], -2.0),
    **dict.fromkeys(["bad", "rude", "terrible"], -2.5),
}


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reviews, including unlabelled ones."""
    return read_table(spark, data_dir, "hotel_reviews")


def is_labelled() -> Column:
    """Return a predicate that is true for reviews with a finite score."""
    return is_finite("reviewer_score")


def with_parsed_fields(reviews: DataFrame) -> DataFrame:
    """Add the hotel's country and city, the review's date and age, and the reviewer's nationality."""
    country, city = parse_address("hotel_address")
    parsed_cols = {
        "hotel_country": country,
        "hotel_city": city,
        "review_day": parse_month_first_date("review_date"),
        "days_since": parse_leading_int("days_since_review"),
        "nationality": nullify_placeholders(strip_space("reviewer_nationality"), ""),
    }
    derived_cols = {
        "review_year": F.year("review_day"),
        "review_month": F.month("review_day"),
        "review_day_of_month": F.dayofmonth("review_day"),
        "review_weekday": iso_weekday("review_day"),
        "local_reviewer": flag(F.col("nationality") == F.col("hotel_country")),
    }
    return reviews.withColumns(parsed_cols).withColumns(derived_cols)


def nationality_group(train_df: DataFrame) -> Column:
    """Return the nationality if it is among the most frequent in the parsed reviews ``train_df``, else ``Other``."""
    return collapse_rare(
        "nationality",
        get_top_levels(train_df, ["nationality"], TOP_NATIONALITY_COUNT)["nationality"],
    )


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hotel location, review date, review age and reviewer nationality from each review's string fields."""
    parsed = with_parsed_fields(read_reviews(spark, data_dir))
    return parsed.select(
        "review_id",
        "hotel_country",
        "hotel_city",
        "review_day",
        "review_year",
        "review_month",
        "review_weekday",
        "days_since",
        nationality_group(parsed).alias("nationality_group"),
        "local_reviewer",
    )


def read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews and unpivot them to two rows per ``review_id``, one with the ``text`` of each ``side``."""
    text_cols = [F.col(f"{side}_review").alias(side) for side in REVIEW_SIDES]
    reviews = spread(
        read_reviews(spark, data_dir).select("review_id", *text_cols), "review_id"
    )
    return reviews.unpivot("review_id", list(REVIEW_SIDES), "side", "text")


def review_sentiment(
    spark: SparkSession, data_dir: str, *, valences: Mapping[str, float] = VALENCES
) -> DataFrame:
    """Score the sentiment of each review's negative and positive text using an in-memory lexicon."""
    return with_sentiment(
        read_review_texts(spark, data_dir), "text", Lexicon(valences)
    ).select("review_id", "side", *SENTIMENT_COLUMNS)


def score_reviews_by_lexicon(
    spark: SparkSession, data_dir: str, *, lexicon_dir: str
) -> DataFrame:
    """Score the sentiment of both texts of each review by joining a Parquet lexicon (``word``, ``valence``) of any size."""
    lexicon = spark.read.parquet(lexicon_dir)
    return score_sentiment_with_join(
        read_review_texts(spark, data_dir), ["review_id", "side"], "text", lexicon
    )


def review_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tags by descending frequency and flag the length-of-stay tags."""
    counts = value_counts(
        read_reviews(spark, data_dir).select(
            F.explode(parse_tags("tags")).alias("tag")
        ),
        "tag",
    )
    is_stay = F.col("tag").contains("Stayed").alias("is_stay")
    return counts.select(
        "tag",
        F.col("n").alias("n_uses"),
        "share",
        is_stay,
        F.col("rank").alias("tag_rank"),
    )


def review_feature_scaling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    features: Sequence[str] = (
        "negative_word_count",
        "positive_word_count",
        "reviewer_review_count",
        "average_score",
    ),
    scaling_dir: str | None = None,
) -> DataFrame:
    """Apply standard, min-max and robust scaling, fitted on the labelled reviews, to every review's features.

    Writes the fitted statistics as ``scaling``. Pass that directory as ``scaling_dir`` to reuse them on new data.
    """
    reviews = read_reviews(spark, data_dir)
    if scaling_dir:
        scaler_params = collect_scaler_params(spark.read.parquet(scaling_dir))
    else:
        scaling_stats = fit_scaling(reviews.filter(is_labelled()), features)
        scaler_params = collect_scaler_params(
            OutputStore.of(spark, out_dir, "review_feature_scaling").write(
                "scaling", scaling_stats
            )
        )

    def scale_feature(feature: str) -> Column:
        scaled_cols = [
            scaler_params.get((feature, method), ScalerParams())
            .of(feature)
            .alias(f"{method}_scaled")
            for method in SCALING_METHODS
        ]
        return F.struct(F.lit(feature).alias("feature"), *scaled_cols)

    return reviews.select("review_id", F.inline(F.array(*map(scale_feature, features))))
