"""Test reports on small synthetic inputs against hand-calculated results."""

import math
from datetime import date, datetime

from tablewright.plans import (
    campaign,
    experiments,
    job_market,
    retail,
    reviews,
    trips,
    vectors,
)
from tests.support import assert_rows_equal, write_table


def table(data_dir, name, columns, rows, **shared):
    return write_table(
        data_dir,
        name,
        [shared | dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def test_margins_by_season_and_category(spark, tmp_path):
    rows = [
        ("summer", "drinks", 10.0, 3, 30.0),
        ("summer", "meat", 20.0, 1, 20.0),
        ("winter", "meat", 10.0, 6, 60.0),
        (None, "meat", 10.0, 2, 20.0),
    ]
    data_dir = table(
        tmp_path,
        "grocery_sales",
        "season category price quantity revenue",
        rows,
        store="s",
        product="p",
    )
    assert_rows_equal(
        retail.retail_margin_by_season(spark, data_dir),
        [
            ("spring", 1, None, None, None, None, None, False, False),
            ("summer", 2, 50.0, 24.0, 4, 45.0, 48.0, True, False),
            ("autumn", 3, None, None, None, None, None, False, False),
            ("winter", 4, 60.0, 18.0, 6, 30.0, 30.0, False, True),
        ],
    )
    assert_rows_equal(
        retail.retail_category_seasonality(spark, data_dir),
        [
            ("drinks", "summer", 30.0, 3, 18.0, 100.0, 60.0, 60.0),
            ("meat", "summer", 20.0, 1, 6.0, 20.0, 30.0, 30.0),
            ("meat", "winter", 60.0, 6, 18.0, 60.0, 30.0, 30.0),
        ],
    )


def test_experiment_totals_exclude_users_in_both_arms(spark, tmp_path):
    day1, day2 = date(2025, 3, 1), date(2025, 3, 2)
    rows = [
        (1, day1, "A", 1, 10.0),
        (1, day2, "A", 1, 30.0),
        *[(2, day2, "A", 0, None)] * 3,
    ]
    rows += [
        (3, day1, "B", 0, 0.0),
        (4, day1, "A", 1, 99.0),
        (4, day2, "B", 1, 99.0),
        (5, day1, "a", 1, 99.0),
    ]
    data_dir = table(
        tmp_path,
        "ab_visits",
        "user_id visit_date arm purchase price",
        rows,
        experiment="e",
    )
    assert_rows_equal(
        experiments.ab_summary(spark, data_dir),
        [
            ("e", "A", day1, day2, 5, 2, 40.0, 40.0, 20.0, 62.5, 62.5, 1),
            ("e", "B", day1, day1, 1, 0, 0.0, 0.0, None, 0.0, 0.0, 1),
        ],
    )
    assert_rows_equal(
        experiments.ab_daily_cumulative(spark, data_dir),
        [
            ("e", "A", day1, 1, 1, 10.0, 100.0, 10.0, 1, 1, 10.0, 100.0, 10.0),
            ("e", "A", day2, 4, 1, 30.0, 25.0, 30.0, 5, 2, 40.0, 40.0, 20.0),
            ("e", "B", day1, 1, 0, 0.0, 0.0, None, 1, 0, 0.0, 0.0, None),
        ],
    )


def test_precision_and_recall_with_tied_scores(spark, tmp_path):
    rows = [
        (1, 30, "yes"),
        (2, 20, "yes"),
        (3, 20, "no"),
        (4, 10, "no"),
        (5, None, "yes"),
        (6, 40, "maybe"),
    ]
    data_dir = table(tmp_path, "bank_contacts", "contact_id duration deposit", rows)
    pr_auc = 0.5 * 1 + 0.5 * (1 + 2 / 3) / 2
    assert_rows_equal(
        campaign.campaign_precision_recall(spark, data_dir),
        [
            (30, 1, 0, 1.0, 0.5, 2 / 3, False, pr_auc),
            (20, 2, 1, 2 / 3, 1.0, 0.8, True, pr_auc),
            (10, 2, 2, 0.5, 1.0, 2 / 3, False, pr_auc),
        ],
    )


def test_response_profile_imputes_missing_values_and_drops_outliers(spark, tmp_path):
    # The median of 100, 200, 300 and 9,000 is 250; after imputation, the upper IQR fence is 450.
    rows = [
        (1, 30, "cook", "100,00 $", "yes"),
        (2, 31, "cook", " 200 ", "no"),
        (3, 40, "pilot", "300,0", "yes"),
        (4, 0, "unknown", "n/a", "no"),
        (5, 70, "nurse", "9 000,00 $", "yes"),
    ]
    data_dir = table(
        tmp_path, "bank_contacts", "contact_id age job balance deposit", rows
    )
    assert_rows_equal(
        campaign.campaign_response_profile(spark, data_dir),
        [
            ("age_group", "<30", 1, 0, 1.0, 100.0),
            ("age_group", "30-40", 1, 1, 0.5, 250.0),
            ("job", "cook", 1, 2, 1 / 3, 550 / 3),
            ("job", "pilot", 1, 0, 1.0, 300.0),
        ],
    )


def test_route_errors_deduplicate_routes(spark, tmp_path):
    table(
        tmp_path,
        "taxi_trips",
        "trip_id trip_duration",
        [("a", 0), ("b", 10), ("c", 20), ("d", 5)],
        vendor_id=1,
    )
    routes = [("a", 1.0), ("b", 10.0), ("c", 15.0), ("c", 15.0)]
    result_df = trips.route_estimate_errors(
        spark, table(tmp_path, "trip_routes", "trip_id total_travel_time", routes)
    )
    rmsle = math.sqrt((math.log(2) ** 2 + math.log(21 / 16) ** 2) / 3)
    assert_rows_equal(
        result_df,
        [
            (
                1,
                3,
                2.0,
                26 / 3,
                math.sqrt(26 / 3),
                0.87,
                12.5,
                1,
                rmsle,
                1.0,
                -0.5,
                0.0,
                2.5,
                0,
            )
        ],
    )


def test_zscore_flags_single_long_trip_as_outlier(spark, tmp_path):
    # For one value x and fifteen zeros, the mean is x/16 and the standard deviation is x/4.
    table(
        tmp_path,
        "taxi_trips",
        "trip_id trip_duration",
        [("long", 99), *[(str(n), 0) for n in range(15)]],
    )
    x = math.log(100)
    result_df = trips.trip_zscore_outliers(
        spark, write_table(tmp_path, "trip_routes", [])
    )
    assert_rows_equal(
        result_df, [("long", 1, "trip_duration", 99.0, -11 * x / 16, 13 * x / 16)]
    )


def test_duration_box_plot_stats_by_attribute(spark, tmp_path):
    rows = [(str(seconds), seconds) for seconds in (0, 10, 20, 30, 40, 400)]
    common_fields = {"vendor_id": 2, "pickup_datetime": datetime(2025, 1, 1, 7)}
    data_dir = table(
        tmp_path, "taxi_trips", "trip_id trip_duration", rows, **common_fields
    )
    attributes = {
        "vendor_id": "2",
        "pickup_hour": "7",
        "pickup_weekday": "3",
        "pickup_holiday": "1",
    }
    box_stats = (5, 100.0, 20.0, 30.0, 40.0, 10.0, 40.0, 1)
    assert_rows_equal(
        trips.trip_duration_by_attribute(spark, data_dir),
        [(*item, *box_stats) for item in attributes.items()],
    )


def test_best_paid_title_merges_areas_with_same_name(spark, tmp_path):
    table(
        tmp_path, "areas", "area_id area_name", [(1, "Twin"), (2, "Twin"), (3, "Tie")]
    )
    rows = [
        (1, "cook", 100, 201),
        (2, "cook", 100, 200),
        (2, "pilot", 100, 200),
        (1, "chief", 900, None),
    ]
    rows += [(3, None, 5, 5), (3, "b", 5, 5), (3, "a", 4, 6), (9, "lost", 999, 999)]
    data_dir = table(tmp_path, "vacancies", "area_id title salary_from salary_to", rows)
    assert_rows_equal(
        job_market.best_paid_title_by_city(spark, data_dir),
        [("Twin", "cook", 2, 150.3), ("Tie", "a", 1, 5.0)],
    )


def test_data_role_skills_are_deduplicated_per_vacancy(spark, tmp_path):
    rows = [
        (1, "Data Scientist", "SQL\t sql \tBig  Data\t"),
        (2, "ML engineer", "Sql"),
        (3, "HTML coder", "CSS"),
    ]
    result_df = job_market.data_role_skills(
        spark, table(tmp_path, "vacancies", "vacancy_id title key_skills", rows)
    )
    assert_rows_equal(result_df, [("sql", 2, 2 / 3, 1), ("big data", 1, 1 / 3, 2)])


def test_missing_coordinates_are_imputed_with_city_median(spark, tmp_path):
    rows = [
        (1, "1 Road Oak Land", 1.0, 10.0),
        (2, "2 Lane Oak Land", 4.0, math.nan),
        (3, "Oak Land", None, 30.0),
    ]
    data_dir = table(
        tmp_path,
        "hotel_reviews",
        "review_id hotel_address lat lng",
        [*rows, (4, "Elm Land", None, 5.0)],
    )
    assert_rows_equal(
        reviews.review_coordinates_filled(spark, data_dir),
        [
            (1, "Land", "Oak", 1.0, 10.0, False),
            (2, "Land", "Oak", 4.0, 20.0, True),
            (3, "Land", "Oak", 2.5, 30.0, True),
            (4, "Land", "Elm", None, 5.0, True),
        ],
    )


def test_vector_centroid_measures(spark, tmp_path):
    data_dir = table(
        tmp_path,
        "embeddings",
        "vec_id embedding",
        [(1, [3, 4]), (2, [3, -4]), (3, [0, 0]), (4, [9])],
    )
    assert_rows_equal(
        vectors.vector_centroid_measures(spark, data_dir, dimensions=2),
        [
            (1, 5.0, 6.0, math.sqrt(17), 0.4),
            (2, 5.0, 6.0, math.sqrt(17), 0.4),
            (3, 0.0, 0.0, 2.0, None),
        ],
    )
