"""Tests for review jobs with no SQL equivalent, using reference implementations and holdout metrics."""

import math

import numpy as np
import pytest

from tablewright.plans import reviews
from tablewright.plans.reviews.features import COUNT_COLUMNS, VALENCES
from tests import brute
from tests.support import assert_rows_equal, read_pandas, local, read_rows, write_table


def test_score_normality(spark, data_dir):
    expected = []
    for hotel, group in (
        read_pandas(data_dir, "hotel_reviews")
        .dropna(subset="reviewer_score")
        .groupby("hotel_name")
    ):
        w, p = brute.shapiro(group.reviewer_score.to_numpy())
        expected.append((hotel, len(group), w, p, p is not None and p < 0.05))
    assert_rows_equal(reviews.hotel_score_normality(spark, data_dir), expected)


def test_feature_scores(spark, data_dir):
    labelled = read_pandas(data_dir, "hotel_reviews").dropna(subset="reviewer_score")
    classes = np.trunc(labelled.reviewer_score)
    actual = local(reviews.review_feature_scores(spark, data_dir), "feature")
    for feature in COUNT_COLUMNS:
        expected = brute.anova(labelled[feature].fillna(0), classes)
        assert actual.loc[feature, ["score", "p_value"]].tolist() == pytest.approx(
            expected
        )
    for feature in ("average_score", "lat"):
        values = labelled[feature].fillna(0)
        null_sums = classes.value_counts() * values.mean()
        chi2 = (
            ((values.groupby(classes).sum() - null_sums) ** 2 / null_sums).sum()
            if values.min() >= 0
            else math.nan
        )
        assert actual.score[feature] == pytest.approx(chi2, nan_ok=True)


def test_sentiment_scores_long_text_in_full_with_custom_lexicon(spark, tmp_path):
    text = "filler " * 50_000 + "NOT a very Überb stay"
    data_dir = write_table(
        tmp_path, "hotel_reviews", [{"review_id": 1, "positive_review": text}]
    )
    valence = -0.74 * 2.293
    total = 50_005 - valence
    expected_row = (
        1,
        "positive",
        (1 - valence) / total,
        50_004 / total,
        0.0,
        round(valence / math.hypot(valence, 15**0.5), 4),
    )
    assert_rows_equal(
        reviews.review_sentiment(spark, data_dir, valences={"überb": 2}),
        [(1, "negative", 0, 0, 0, 0), expected_row],
    )


def test_deduplicated_output_has_no_duplicates(spark, awkward_dir, tmp_path):
    duplicate_count = reviews.review_duplicates(
        spark, awkward_dir, str(tmp_path)
    ).count()
    deduplicated = local(spark.read.parquet(f"{tmp_path}/distinct_reviews"))
    assert len(deduplicated) + duplicate_count == len(
        read_rows(awkward_dir, "hotel_reviews")
    )
    assert not deduplicated.drop(columns=["review_id", "lat", "lng"]).duplicated().any()


def test_saved_scaling_applies_to_new_reviews(spark, tmp_path):
    train_rows = [
        {"review_id": i, "average_score": score, "reviewer_score": 9.0}
        for i, score in enumerate([6.0, 8.0])
    ]
    reviews.review_feature_scaling(
        spark,
        write_table(tmp_path / "old", "hotel_reviews", train_rows),
        f"{tmp_path}/out",
    )
    new_dir = write_table(
        tmp_path / "new", "hotel_reviews", [{"review_id": 5, "average_score": 10.0}]
    )
    scaled_df = reviews.review_feature_scaling(
        spark, new_dir, scaling_dir=f"{tmp_path}/out/scaling"
    )
    assert_rows_equal(scaled_df.dropna(), [(5, "average_score", 3.0, 2.0, 3.0)])


def test_seeded_shuffle_is_a_deterministic_permutation(spark, data_dir, tmp_path):
    actual = local(reviews.review_seeded_shuffle(spark, data_dir), "review_id")
    positions = actual.shuffle_position
    assert sorted(positions) == list(
        range(1, len(read_rows(data_dir, "hotel_reviews")) + 1)
    )
    assert (actual.in_sample == (positions <= 10)).all()
    assert abs(np.corrcoef(positions, range(len(positions)))[0, 1]) < 4 / math.sqrt(
        len(positions)
    )
    reversed_dir = write_table(
        tmp_path, "hotel_reviews", read_rows(data_dir, "hotel_reviews")[::-1]
    )
    assert local(
        reviews.review_seeded_shuffle(spark, reversed_dir), "review_id"
    ).equals(actual)
    assert not local(
        reviews.review_seeded_shuffle(spark, data_dir, seed=1), "review_id"
    ).equals(actual)


@pytest.mark.slow
def test_score_model_outperforms_mean_baseline(spark, sample_dir, tmp_path):
    actual = local(reviews.review_score_model(spark, sample_dir, str(tmp_path)))
    actual = actual.merge(read_pandas(sample_dir, "hotel_reviews"), how="outer")
    train_scores = actual.query("split == 'train'").reviewer_score
    valid = actual.query("split == 'valid'")
    assert ((actual.split == "unlabelled") == actual.reviewer_score.isna()).all()
    assert actual.predicted_score.between(train_scores.min(), train_scores.max()).all()
    mae = (valid.reviewer_score - valid.predicted_score).abs().mean()
    assert mae < 0.85 * (valid.reviewer_score - train_scores.mean()).abs().mean()

    reported_mae = local(spark.read.parquet(f"{tmp_path}/validation"), "model").mae
    assert reported_mae["full"] == pytest.approx(mae)
    assert spark.read.parquet(f"{tmp_path}/importances").count() == 15
    assert (
        spark.read.csv(f"{tmp_path}/submission", header=True).count()
        == actual.reviewer_score.isna().sum()
    )


@pytest.mark.slow
def test_text_features_outperform_numeric_baseline_when_word_counts_are_null(
    spark, sample_dir, tmp_path
):
    null_counts = {"negative_word_count": None, "positive_word_count": None}
    data_dir = write_table(
        tmp_path,
        "hotel_reviews",
        [row | null_counts for row in read_rows(sample_dir, "hotel_reviews")],
    )
    reviews.review_score_model(spark, data_dir, f"{tmp_path}/out")
    reported_mae = local(spark.read.parquet(f"{tmp_path}/out/validation"), "model").mae
    assert reported_mae["full"] < reported_mae["numeric_baseline"]


@pytest.mark.slow
def test_hotel_with_inflated_scores_ranks_first(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "hotel_reviews")
    # Reassign the lowest-scoring reviews to a synthetic hotel and give them the maximum score.
    for row in sorted(rows, key=lambda row: row["reviewer_score"] or 10)[:10]:
        row.update(hotel_name="Inflated", hotel_address=None, reviewer_score=10.0)
    data_dir = write_table(tmp_path, "hotel_reviews", rows)
    hotels = local(reviews.suspicious_hotels(spark, data_dir), "gap_rank")
    scores = read_pandas(data_dir, "hotel_reviews").reviewer_score
    assert (
        hotels.hotel_name[1] == "Inflated" and hotels.gap.abs().is_monotonic_decreasing
    )
    assert hotels.n_reviews.sum() == scores.count()
    assert (
        np.average(hotels.mean_abs_error, weights=hotels.n_reviews)
        < 0.9 * (scores - scores.mean()).abs().mean()
    )


def test_suspicious_hotels_returns_null_metrics_for_single_hotel(spark, tmp_path):
    rows = [
        {"review_id": i, "hotel_name": "Only", "reviewer_score": score}
        for i, score in enumerate([7.0, 9.0, None])
    ]
    hotels_df = reviews.suspicious_hotels(
        spark, write_table(tmp_path, "hotel_reviews", rows)
    )
    assert_rows_equal(hotels_df, [("Only", None, 2, 8.0, None, None, None, None)])


def test_unlabelled_reviews_are_classified_by_knn_vote(spark, data_dir):
    reviews_pdf = (
        read_pandas(data_dir, "hotel_reviews").set_index("review_id").sort_index()
    )
    points = reviews_pdf[
        ["negative_word_count", "positive_word_count", "reviewer_review_count"]
    ].fillna(0)
    classes = np.trunc(reviews_pdf.reviewer_score.dropna())
    expected = []
    for review_id, point in points[reviews_pdf.reviewer_score.isna()].iterrows():
        nearest = np.sqrt(
            ((points.loc[classes.index] - point) ** 2).sum(axis=1)
        ).sort_values(kind="stable")[:3]
        votes = []
        for weights in (
            nearest * 0 + 1,
            nearest == 0 if (nearest == 0).any() else 1 / nearest,
        ):
            vote_shares = (weights / weights.sum()).groupby(classes).sum()
            votes += [vote_shares.round(9).idxmax(), vote_shares.max()]
        expected.append((review_id, int(nearest.index[0]), nearest.iloc[2], *votes))
    assert_rows_equal(reviews.unlabelled_review_classes(spark, data_dir), expected)


def test_lexicon_table_scores_match_in_memory_lexicon(spark, data_dir, tmp_path):
    lexicon_rows = [
        *[(word.upper(), float(valence)) for word, valence in VALENCES.items()],
        ("the", None),
        (None, 1.0),
    ]
    spark.createDataFrame(
        lexicon_rows * 2, "word string, valence double"
    ).write.parquet(str(tmp_path / "lexicon"))
    actual_df = reviews.score_reviews_by_lexicon(
        spark, data_dir, lexicon_dir=str(tmp_path / "lexicon")
    )
    assert_rows_equal(
        actual_df.drop("n_matched"), reviews.review_sentiment(spark, data_dir).collect()
    )
