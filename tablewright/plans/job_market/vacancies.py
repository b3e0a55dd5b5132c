"""Vacancy statistics: titles, locations, skills and salaries.

Vacancies are pre-aggregated by id before being joined to a lookup table, so very large areas do not skew the join.
Names are compared exactly, and ties are broken by ascending name with nulls last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of
from tablewright.functions.numbers import range_midpoint
from tablewright.functions.text import (
    KeywordRule,
    contains_any,
    count_items,
    normalize_text,
    split_literal,
)
from tablewright.operators.joins import join_lookup
from tablewright.operators.profiling import value_counts
from tablewright.operators.ranking import top_rows, top_rows_per_group, with_row_number
from tablewright.sources.tables import read_table

# Keywords that identify data-related, data science and entry-level vacancies,
# and keywords for the skills of interest.
DATA_KEYWORDS = ("data", "данн")
DATA_SCIENCE_TITLES = KeywordRule(
    phrases=(
        "data scientist",
        "data science",
        "исследователь данных",
        "machine learning",
        "машинн%обучен",
    ),
    acronyms=(("ML", "HTML"),),
)
ENTRY_LEVEL_KEYWORDS = {
    "title": ("junior",),
    "experience": ("нет опыта",),
    "employment": ("стажировка",),
}
SKILL_KEYWORDS = {"sql": ("sql", "postgres"), "python": ("python",)}


def job_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row: job market entity counts, the number of vacancies with a salary and mean salary bounds."""
    employers = read_table(spark, data_dir, "employers")
    industry_count = employers.select(F.explode("industries").alias("industry")).agg(
        F.count_distinct("industry")
    )
    vacancy_stats = read_table(spark, data_dir, "vacancies").agg(
        F.count("*").alias("n_vacancies"),
        F.count(_salary_midpoint()).alias("n_with_salary"),
        *[
            F.round(F.avg(bound)).cast("long").alias(f"mean_{bound}")
            for bound in ("salary_from", "salary_to")
        ],
    )
    return vacancy_stats.select(
        "n_vacancies",
        employers.agg(F.count("*")).scalar().alias("n_employers"),
        read_table(spark, data_dir, "areas")
        .agg(F.count("*"))
        .scalar()
        .alias("n_areas"),
        industry_count.scalar().alias("n_industries"),
        *vacancy_stats.columns[1:],
    )


def vacancy_top_areas(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the areas with the most vacancies. Areas that share a name are combined."""
    counts_by_id = read_table(spark, data_dir, "vacancies").groupBy("area_id").count()
    grouped = counts_by_id.join(
        read_table(spark, data_dir, "areas"), "area_id"
    ).groupBy("area_name")
    totals = grouped.agg(F.sum("count").alias("n_vacancies"))
    ranked = top_rows(totals, [F.desc("n_vacancies"), "area_name"], count, "area_rank")
    return ranked.select("area_rank", *totals.columns)


def vacancy_schedule_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies by work schedule and employment type, ranked by descending count."""
    group_cols = ["schedule", "employment"]
    counts = (
        read_table(spark, data_dir, "vacancies")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_vacancies"))
    )
    ranked = with_row_number(
        counts, [F.desc("n_vacancies"), *map(F.asc_nulls_last, group_cols)]
    )
    return ranked.select(
        F.col("position").cast("int").alias("mix_rank"), *counts.columns
    )


def vacancy_top_titles(
    spark: SparkSession, data_dir: str, *, count: int = 15
) -> DataFrame:
    """Return the most frequent titles and their mean salary, among vacancies with a full salary range."""
    grouped = _read_vacancies_with_salary_range(spark, data_dir).groupBy("title")
    title_stats = grouped.agg(
        F.count("*").alias("n_vacancies"),
        F.round(F.avg(_salary_midpoint()), 1).alias("mean_salary"),
    )
    ranked = top_rows(
        title_stats,
        [F.desc("n_vacancies"), F.asc_nulls_last("title")],
        count,
        "title_rank",
    )
    return ranked.select("title_rank", *title_stats.columns)


def best_paid_title_by_city(
    spark: SparkSession, data_dir: str, *, cities: Sequence[str] | None = None
) -> DataFrame:
    """Return the title with the highest mean salary per city (all, or only ``cities``), using full salary ranges only."""
    areas = read_table(spark, data_dir, "areas")
    if cities is not None:
        areas = areas.filter(F.col("area_name").isin(list(cities)))
    grouped = _read_vacancies_with_salary_range(spark, data_dir).groupBy(
        "area_id", "title"
    )
    sums = join_lookup(
        grouped.agg(F.count("*").alias("n"), F.sum(_salary_midpoint()).alias("pay")),
        areas,
        ["area_id"],
        "inner",
    )
    title_stats = sums.groupBy("area_name", "title").agg(
        F.sum("n").alias("n_vacancies"),
        F.round(F.sum("pay") / F.sum("n"), 1).alias("mean_salary"),
    )
    return top_rows_per_group(
        title_stats,
        ["area_name"],
        [F.desc("mean_salary"), F.asc_nulls_last("title")],
        1,
    ).drop("rank")


def experience_demand_and_pay(
    spark: SparkSession, data_dir: str, *, roles: KeywordRule = DATA_SCIENCE_TITLES
) -> DataFrame:
    """Rank experience levels by ascending vacancy count, with the mean salary of data science roles at each level."""
    role_salary = F.when(roles.matches("title"), _salary_midpoint()).alias(
        "role_salary"
    )
    experience_stats = (
        read_table(spark, data_dir, "vacancies")
        .select("experience", role_salary)
        .groupBy("experience")
        .agg(
            F.count("*").alias("n_vacancies"),
            F.count("role_salary").alias("n_paid_roles"),
            F.avg("role_salary").alias("mean_salary"),
        )
    )
    ranked = with_row_number(
        experience_stats, ["n_vacancies", F.asc_nulls_last("experience")]
    )
    return ranked.select(
        F.col("position").cast("int").alias("demand_rank"), *experience_stats.columns
    )


def data_role_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: Sequence[str] = DATA_KEYWORDS,
    roles: KeywordRule = DATA_SCIENCE_TITLES,
    entry_level: Mapping[str, Sequence[str]] = ENTRY_LEVEL_KEYWORDS,
    skills: Mapping[str, Sequence[str]] = SKILL_KEYWORDS,
) -> DataFrame:
    """Count data-related and data science vacancies, with entry-level and skill statistics for the latter."""
    is_role = F.col("is_role")
    is_entry_level = any_of(
        contains_any(column, keywords) for column, keywords in entry_level.items()
    )
    vacancies = read_table(spark, data_dir, "vacancies").withColumn(
        "is_role", roles.matches("title")
    )
    return vacancies.agg(
        F.count_if(contains_any("title", topic)).alias("n_data"),
        F.count_if(is_role).alias("n_roles"),
        F.count_if(is_role & is_entry_level).alias("n_entry_level"),
        *[
            F.count_if(is_role & contains_any("key_skills", keywords)).alias(
                f"n_{name}"
            )
            for name, keywords in skills.items()
        ],
        F.round(F.avg(F.when(is_role, count_items("key_skills"))), 2).alias(
            "mean_skills"
        ),
    )


def data_role_skills(
    spark: SparkSession, data_dir: str, *, roles: KeywordRule = DATA_SCIENCE_TITLES
) -> DataFrame:
    """Rank the skills listed in data science roles by vacancy count, normalizing case and whitespace."""
    distinct_skills = F.array_remove(
        F.array_distinct(
            F.transform(split_literal("key_skills", "\t"), normalize_text)
        ),
        "",
    )
    role_vacancies = read_table(spark, data_dir, "vacancies").filter(
        roles.matches("title")
    )
    exploded = role_vacancies.select(F.explode(distinct_skills).alias("skill"))
    return value_counts(exploded, "skill").withColumnsRenamed(
        {"n": "n_vacancies", "rank": "skill_rank"}
    )


def _salary_midpoint() -> Column:
    return range_midpoint("salary_from", "salary_to")


def _read_vacancies_with_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    has_both_bounds = F.col("salary_from").isNotNull() & F.col("salary_to").isNotNull()
    return read_table(spark, data_dir, "vacancies").filter(has_both_bounds)
