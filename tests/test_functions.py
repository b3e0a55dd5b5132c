"""Test column expressions against edge cases and published reference values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tablewright.functions import (
    columns,
    dates,
    distributions,
    geometry,
    intervals,
    numbers,
    text,
)
from tablewright.runtime import create_local_df


def apply_expression(spark, expression_fn, data_type, values):
    """Evaluate ``expression_fn`` on each value, using a column name that requires quoting."""
    df = create_local_df(spark, [(value,) for value in values], f"`a.b c` {data_type}")
    return [row[0] for row in df.select(expression_fn("a.b c")).collect()]


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


TEXT_CASES = {
    text.parse_money: {
        " 2 343,00 $ ": 2343.0,
        "-1,5": -1.5,
        "1,2,3": None,
        "1e3": None,
        "5\n": None,
        "9" * 400: None,
    },
    text.parse_leading_int: {
        "13 days": 13,
        "\t7": 7,
        "1234567890 days": None,
        "13days": None,
        "-1 day": None,
        "": None,
    },
    text.parse_tags: {
        "[' a ', ' b, c ', ' ']": ["a", "b, c"],
        "[]": [],
        "": [],
        None: None,
    },
    text.count_items: {"a\tb\t": 3, "": 1, None: None},
    text.strip_space: {"  a b\n": "a b", " \t": ""},
    text.normalize_text: {" Машинное \n ОБУЧЕНИЕ ": "машинное обучение"},
    dates.parse_iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-1": None,
        "0000-01-01": None,
    },
    dates.parse_month_first_date: {
        "2/9/2024": date(2024, 2, 9),
        "2/30/2024": None,
        "2/9/24": None,
        "13/1/2024": None,
    },
}


@pytest.mark.parametrize("parse", TEXT_CASES, ids=lambda parse: parse.__name__)
def test_parsing(spark, parse):
    assert apply_expression(spark, parse, "string", TEXT_CASES[parse]) == list(
        TEXT_CASES[parse].values()
    )


def test_parse_address(spark):
    cases = {
        "1 Long  Road Aville Bland": ("Bland", "Aville"),
        "2 Road Ctown Q1 0ZX Upper Kingdom": ("Upper Kingdom", "Ctown"),
        "Upper Kingdom": ("Upper Kingdom", None),
        "Kingdom": (None, None),
        " Bland ": ("Bland", None),
        "": (None, None),
    }
    assert apply_expression(
        spark, lambda address: F.struct(*text.parse_address(address)), "string", cases
    ) == list(cases.values())


def test_bins_include_upper_edge(spark):
    values = [None, 0.0, 0.1, 5.0, 10.0, 11.0]
    assert apply_expression(
        spark, lambda x: numbers.bin_labeled(x, [0, 5, 10], "ab"), "double", values
    ) == [None, None, *"aab", None]
    assert apply_expression(
        spark, lambda x: numbers.bin_ordinal(x, [0, 5, 10], True), "double", values
    ) == [0, 0, 1, 1, 2, 3]


def test_round_half_even_tolerates_floating_point_error(spark):
    rounded = apply_expression(
        spark,
        lambda x: numbers.round_half_even(columns.as_column(x)),
        "double",
        [0.125, 0.135, 12.345 + 2e-15],
    )
    assert rounded == [0.12, 0.14, 12.34]


def test_grid_index_floors_values_of_any_magnitude(spark):
    assert apply_expression(
        spark, lambda x: numbers.grid_index(x, 2.0), "double", [-0.1, 3.9, 4.0, 2e300]
    ) == [-1, 1, 2, 1e300]


def test_map_values_falls_back_to_default(spark):
    assert apply_expression(
        spark,
        lambda x: columns.map_values(x, {"a": 1.5}, 9.0),
        "string",
        ["a", "A", None],
    ) == [1.5, 9, 9]


def test_seasons_change_at_month_boundaries(spark):
    days = [date(2024, month, 1) for month in (2, 3, 5, 6, 8, 9, 11, 12)]
    assert (
        apply_expression(spark, dates.season_of, "date", days)
        == "winter spring spring summer summer autumn autumn winter".split()
    )


def test_hour_start_ignores_daylight_saving(spark):
    assert apply_expression(
        spark, dates.hour_start, "timestamp_ntz", [datetime(2025, 3, 9, 2, 30)]
    ) == [datetime(2025, 3, 9, 2)]


def test_great_circle_distance_and_bearing(spark):
    def distance_and_bearing(*coords):
        coord_cols = list(map(F.lit, coords))
        return evaluate_expression(
            spark,
            F.array(
                geometry.haversine_km(*coord_cols),
                geometry.bearing_degrees(*coord_cols),
            ),
        )

    assert distance_and_bearing(0, 0, 0, -90) == pytest.approx(
        [6371 * math.pi / 2, -90]
    )
    assert distance_and_bearing(-45, 10, 45, -170)[0] == pytest.approx(6371 * math.pi)
    assert distance_and_bearing(40.7, -73.9, 40.7, -73.9) == [0, 0]
    assert distance_and_bearing(math.nan, 0, 1, 1) == [None, None]


def test_distributions_match_statistical_tables(spark):
    cases = {
        0.975: distributions.normal_cdf(F.lit(1.959963985)),
        -2.326347874: distributions.normal_quantile(F.lit(0.01)),
        0.05: distributions.student_cdf(F.lit(-1.812461123), F.lit(10)),
        2.144786688: distributions.student_critical_value(F.lit(14), 0.95),
        1.959963985: distributions.student_critical_value(F.lit(10**12), 0.95),
        0.01: distributions.f_upper_tail(F.lit(6.012904835), F.lit(2), F.lit(18)),
        0.1: distributions.chi2_upper_tail(F.lit(9.236356900), F.lit(5)),
    }
    assert evaluate_expression(spark, F.array(*cases.values())) == pytest.approx(
        list(cases), rel=1e-8
    )


def test_confidence_intervals_match_worked_examples(spark):
    def get_bounds(interval):
        return list(evaluate_expression(spark, interval)[1:])

    lit = F.lit
    assert get_bounds(
        intervals.mean_interval_z(lit(100), 10, lit(25))
    ) == pytest.approx([96.080072, 103.919928])
    assert get_bounds(
        intervals.mean_interval_t(lit(100), lit(10), lit(25))
    ) == pytest.approx([95.872203, 104.127797])
    assert get_bounds(intervals.mean_interval_t(lit(100), lit(0), lit(1))) == [
        None,
        None,
    ]
    assert get_bounds(
        intervals.proportion_interval(lit(20), lit(100), 0.9)
    ) == pytest.approx([13.420585, 26.579415])
    diff_interval = intervals.proportion_difference_interval(
        lit(20), lit(100), lit(10), lit(100)
    )
    assert get_bounds(diff_interval) == pytest.approx([-19.79982, -0.20018], abs=1e-5)
