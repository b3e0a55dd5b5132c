"""Profiling for the reviews table: missing values, duplicates, distributions and feature relevance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import DEFAULT_SEED, finite_or_null, or_zero
from tablewright.operators.cleaning import find_duplicates, impute_by_group
from tablewright.operators.joins import fill_missing_keys
from tablewright.operators.normality import shapiro_wilk
from tablewright.operators.profiling import density_curves, describe_columns
from tablewright.operators.quantiles import unpivot_numeric
from tablewright.operators.significance import (
    ALPHA,
    anova_oneway,
    chi2_of_sums,
    is_significant,
)
from tablewright.operators.splits import shuffle_rows
from tablewright.plans.reviews.features import (
    COUNT_COLUMNS,
    is_labelled,
    read_reviews,
    with_parsed_fields,
)
from tablewright.runtime import parallel_map
from tablewright.sources.outputs import OutputStore


def review_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each review column: null count, distinct count and most frequent string value."""
    return describe_columns(read_reviews(spark, data_dir))


def review_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return reviews that duplicate an earlier review, ignoring the ID and coordinates.

    Writes ``duplicates`` and ``distinct_reviews`` (the deduplicated reviews).
    """
    reviews = read_reviews(spark, data_dir)
    outputs = OutputStore.of(spark, out_dir, "review_duplicates")
    dedup_cols = [
        name for name in reviews.columns if name not in ("review_id", "lat", "lng")
    ]
    matches = find_duplicates(reviews, "review_id", dedup_cols).withColumnRenamed(
        "first_id", "first_review_id"
    )
    duplicates = outputs.write("duplicates", matches)
    outputs.write(
        "distinct_reviews", reviews.join(duplicates, "review_id", "left_anti")
    )
    return duplicates


def review_coordinates_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's hotel coordinates, imputing missing values with the median for the same city."""
    group_cols = ["hotel_country", "hotel_city"]
    was_missing = finite_or_null("lat").isNull() | finite_or_null("lng").isNull()
    reviews = with_parsed_fields(read_reviews(spark, data_dir))
    reviews = reviews.select(
        "review_id", *group_cols, "lat", "lng", was_missing.alias("was_missing")
    )
    return impute_by_group(reviews, group_cols, ["lat", "lng"])


def review_seeded_shuffle(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shuffle the reviews deterministically and flag the first ``sample_size`` for manual inspection."""
    shuffled = shuffle_rows(
        read_reviews(spark, data_dir).select("review_id"),
        "review_id",
        "shuffle_position",
        seed,
    )
    return shuffled.withColumn("in_sample", F.col("shuffle_position") <= sample_size)


def review_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve for each numeric review feature."""
    return density_curves(
        read_reviews(spark, data_dir), [*COUNT_COLUMNS, "average_score"]
    )


def review_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature against the integer part of the reviewer score, using ANOVA F or chi-square."""
    tests = {
        "anova": (anova_oneway, COUNT_COLUMNS),
        "chi2": (chi2_of_sums, ["average_score", "lat"]),
    }
    score = F.col("reviewer_score")
    labelled = (
        read_reviews(spark, data_dir)
        .filter(is_labelled())
        .withColumn("score_class", score - score % 1)
    )

    def score_features(method: str) -> DataFrame:
        test_fn, features = tests[method]
        imputed = labelled.withColumns(
            {name: or_zero(finite_or_null(name)) for name in features}
        )
        results = test_fn(
            unpivot_numeric(imputed, features, ["score_class"]),
            "value",
            "score_class",
            ["feature"],
        )
        all_results = fill_missing_keys(results, "feature", features)
        return all_results.select(
            "feature",
            F.lit(method).alias("method"),
            F.col("statistic").alias("score"),
            "p_value",
        )

    return DataFrame.unionByName(*parallel_map(spark, score_features, tests))


def hotel_score_normality(
    spark: SparkSession, data_dir: str, *, alpha: float = ALPHA
) -> DataFrame:
    """Run a Shapiro-Wilk normality test on each hotel's reviewer scores."""
    results = shapiro_wilk(
        read_reviews(spark, data_dir), "reviewer_score", ["hotel_name"]
    )
    return results.withColumn("reject", is_significant("p_value", alpha))
