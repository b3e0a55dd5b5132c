"""Employer statistics: vacancy counts, geographic reach and industries.

Vacancies are pre-aggregated by id before they are joined, so large employers do not cause
data skew in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import or_zero
from tablewright.functions.text import strip_space, try_decode_utf8
from tablewright.operators.joins import join_lookup
from tablewright.operators.profiling import aggregate_with_total
from tablewright.operators.ranking import top_rows, with_row_number
from tablewright.runtime import create_local_df, spread
from tablewright.sources.outputs import OutputStore
from tablewright.sources.pages import extract_table_cells
from tablewright.sources.tables import read_table

# Layout of the city table in a saved page: table index, cells per row and index of the city name cell.
CITY_TABLE_INDEX = 2
CELLS_PER_ROW = 5
CITY_CELL_INDEX = 2

_FOOTNOTE_PATTERN = r"\[[^\]]*\]"


def extract_cities(files_df: DataFrame) -> DataFrame:
    """Extract distinct ``city`` names from the pages in a files table, stripping footnote markers."""
    pages = spread(
        files_df.filter(F.col("file_path").startswith("pages/")), "file_path"
    )
    cells = extract_table_cells(pages, try_decode_utf8("file_bytes"), CITY_TABLE_INDEX)
    city_name = strip_space(F.regexp_replace("text", _FOOTNOTE_PATTERN, ""))
    return (
        cells.filter(F.col("cell_number") % CELLS_PER_ROW == CITY_CELL_INDEX)
        .select(city_name.alias("city"))
        .distinct()
    )


def get_top_employer(vacancies: DataFrame, employers: DataFrame) -> str | None:
    """Return the employer name with the most vacancies across all its ids, breaking ties by ascending name."""
    counts_by_id = (
        vacancies.groupBy("employer_id")
        .count()
        .join(employers.dropna(subset="employer_name"), "employer_id")
    )
    counts_by_name = counts_by_id.groupBy("employer_name").agg(
        F.sum("count").alias("n")
    )
    return counts_by_name.agg(
        F.min(F.struct(-F.col("n"), "employer_name"))["employer_name"]
    ).first()[0]


def employer_city_breakdown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    employer: str | None = None,
) -> DataFrame:
    """Count an employer's vacancies in each large city listed in the saved web pages, with a total row.

    ``employer`` defaults to the one with the most vacancies. Writes ``cities``.
    """
    vacancies = read_table(spark, data_dir, "vacancies")
    employers = read_table(spark, data_dir, "employers")
    outputs = OutputStore.of(spark, out_dir, "employer_city_breakdown")
    cities = outputs.write(
        "cities", extract_cities(read_table(spark, data_dir, "landing_files"))
    )
    employer_name = F.lit(
        get_top_employer(vacancies, employers) if employer is None else employer
    ).cast("string")

    employer_ids = employers.filter(F.col("employer_name") == employer_name).select(
        "employer_id"
    )
    area_counts = (
        vacancies.groupBy("employer_id", "area_id")
        .count()
        .join(employer_ids, "employer_id", "left_semi")
    )
    areas = read_table(spark, data_dir, "areas").withColumnRenamed("area_name", "city")
    city_counts = area_counts.join(areas.join(cities, "city", "left_semi"), "area_id")
    counts = aggregate_with_total(city_counts, "city", {"n_vacancies": F.sum("count")})
    return counts.select(
        "city", "is_total", employer_name.alias("employer_name"), "n_vacancies"
    )


def employers_at_ranks(
    spark: SparkSession, data_dir: str, *, ranks: Sequence[int] = (1, 5)
) -> DataFrame:
    """Return the employers at the given ranks by vacancy count. Employers that share a name are ranked separately."""
    counts = (
        read_table(spark, data_dir, "vacancies")
        .groupBy("employer_id")
        .agg(F.count("*").alias("n_vacancies"))
    )
    employer_counts = (
        read_table(spark, data_dir, "employers")
        .select("employer_id", "employer_name")
        .join(counts, "employer_id")
    )
    ranked = top_rows(
        employer_counts,
        [F.desc("n_vacancies"), "employer_id"],
        max(ranks),
        "employer_rank",
    )
    return ranked.filter(F.col("employer_rank").isin(list(ranks))).select(
        "employer_rank", *employer_counts.columns
    )


def employer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employer names by the number of distinct areas they post vacancies in, descending."""
    employer_areas = (
        read_table(spark, data_dir, "vacancies")
        .select("employer_id", "area_id")
        .distinct()
    )
    employer_names = read_table(spark, data_dir, "employers").select(
        "employer_id", "employer_name"
    )
    grouped = join_lookup(
        employer_areas, employer_names, ["employer_id"], "inner"
    ).groupBy("employer_name")
    reach = grouped.agg(F.count_distinct("area_id").alias("n_areas"))
    ranked = with_row_number(
        reach, [F.desc("n_areas"), F.asc_nulls_last("employer_name")], name="reach_rank"
    )
    return ranked.select("reach_rank", *reach.columns)


def areas_without_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas with no vacancies and the number of employers based in each."""
    vacancy_area_ids = (
        read_table(spark, data_dir, "vacancies").select("area_id").distinct()
    )
    employer_counts = (
        read_table(spark, data_dir, "employers").groupBy("area_id").count()
    )
    unmatched_areas = read_table(spark, data_dir, "areas").join(
        vacancy_area_ids, "area_id", "left_anti"
    )
    return (
        unmatched_areas.join(employer_counts, "area_id", "left")
        .groupBy("area_name")
        .agg(or_zero(F.sum("count")).alias("n_employers"))
    )


def employers_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employers per industry. Always includes a null-industry row counting the employers that list none."""
    exploded = read_table(spark, data_dir, "employers").select(
        F.explode_outer(_distinct_industries()).alias("industry")
    )
    null_industry_row = create_local_df(spark, [(None, 0)], "industry string, n int")
    return (
        exploded.withColumn("n", F.lit(1))
        .unionByName(null_industry_row)
        .groupBy("industry")
        .agg(F.sum("n").alias("n_employers"))
    )


def employers_with_four_industries(
    spark: SparkSession, data_dir: str, *, industries: int = 4
) -> DataFrame:
    """List employer names whose industry count equals ``industries``, numbered alphabetically with the third flagged."""
    grouped = read_table(spark, data_dir, "employers").groupBy("employer_name")
    matching = grouped.agg(
        or_zero(F.sum(F.array_size(_distinct_industries()))).alias("n")
    ).filter(F.col("n") == industries)
    numbered = with_row_number(
        matching, [F.asc_nulls_last("employer_name")], name="list_position"
    )
    return numbered.select(
        "list_position",
        "employer_name",
        (F.col("list_position") == 3).alias("is_third"),
    )


def _distinct_industries() -> Column:
    return F.array_distinct(F.array_compact("industries"))
