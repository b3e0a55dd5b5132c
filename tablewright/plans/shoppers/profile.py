"""Retail customer profiling: derived features, distributions and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import flag, map_values, numeric_columns, sum_columns
from tablewright.operators.cleaning import is_complete_row
from tablewright.operators.correlation import (
    COLLINEARITY_THRESHOLD,
    correlation_pairs,
    drop_collinear,
)
from tablewright.operators.profiling import describe_numeric, trend_lines
from tablewright.operators.quantiles import box_stats, unpivot_numeric
from tablewright.operators.significance import ALPHA, anova_oneway, is_significant
from tablewright.sources.outputs import OutputStore
from tablewright.sources.tables import read_table

AMOUNT_COLUMNS = [
    "mnt_wines",
    "mnt_fruits",
    "mnt_meat",
    "mnt_fish",
    "mnt_sweets",
    "mnt_gold",
]
ACTIVITY_COLUMNS = [
    "num_deals_purchases",
    "num_web_purchases",
    "num_catalog_purchases",
    "num_store_purchases",
    "num_web_visits_month",
]
CAMPAIGN_COLUMNS = [f"accepted_cmp{number}" for number in range(1, 6)]

AS_OF_YEAR = 2014
AGE_LIMIT = 90
INCOME_LIMIT = 600_000

# Marital statuses that count as living with a partner, and the mapping from education to education level.
PARTNERED_STATUSES = ("Married", "Together")
EDUCATION_LEVELS = {
    "Basic": "Undergraduate",
    "2n Cycle": "Undergraduate",
    "Graduation": "Graduate",
    "Master": "Postgraduate",
    "PhD": "Postgraduate",
}


def read_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shoppers table, which has one row per registered customer."""
    return read_table(spark, data_dir, "shoppers")


def total_spent() -> Column:
    """Return a customer's total spend across product categories, or null if any amount is null."""
    return sum_columns(F.col(name).cast("long") for name in AMOUNT_COLUMNS)


def number_of_children() -> Column:
    """Return the number of children and teenagers in the household, or null on integer overflow."""
    return F.try_add("kidhome", "teenhome")


def is_plausible(as_of_year: int = AS_OF_YEAR) -> Column:
    """Return a condition that is true when age and income are both below their outlier limits."""
    return (F.col("year_birth") > as_of_year - AGE_LIMIT) & (
        F.col("income") < INCOME_LIMIT
    )


def with_derived_features(
    shoppers: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Drop incomplete rows and outliers, then add age, tenure, spending, household and education features."""
    complete_rows = shoppers.filter(is_complete_row(shoppers))
    has_partner = F.col("marital_status").isin(*PARTNERED_STATUSES)
    children = number_of_children()
    return complete_rows.filter(is_plausible(as_of_year)).withColumns(
        {
            "age": as_of_year - F.col("year_birth"),
            "customer_days": F.datediff(
                complete_rows.agg(F.max("dt_customer")).scalar(), "dt_customer"
            ),
            "spent": total_spent(),
            "living_with": F.when(has_partner, "Partner").otherwise("Alone"),
            "children": children,
            "family_size": F.try_add(children, 1 + flag(has_partner)),
            "is_parent": flag(children > 0),
            "education_level": map_values(
                "education", EDUCATION_LEVELS, F.col("education")
            ),
        }
    )


def shopper_features(
    spark: SparkSession, data_dir: str, *, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return the derived features for each customer, excluding incomplete rows and outliers."""
    shoppers = read_shoppers(spark, data_dir)
    return with_derived_features(shoppers, as_of_year).drop(
        *shoppers.drop("shopper_id").columns
    )


def shopper_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion and exact quartiles of each numeric customer column."""
    shoppers = read_shoppers(spark, data_dir)
    return describe_numeric(shoppers, numeric_columns(shoppers, without=["shopper_id"]))


def shopper_group_box_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "education",
    features: Sequence[str] = (
        "income",
        "recency",
        "mnt_wines",
        "mnt_meat",
        "num_deals_purchases",
    ),
) -> DataFrame:
    """Compute box plot statistics for each feature by customer group."""
    return box_stats(
        unpivot_numeric(_grouped(spark, data_dir, group), features, [group]),
        "value",
        [group, "feature"],
    )


def shopper_spending_anova(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "education",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a one-way ANOVA across customer groups for income and for spend in each product category."""
    amounts = unpivot_numeric(
        _grouped(spark, data_dir, group), ["income", *AMOUNT_COLUMNS], [group]
    )
    return anova_oneway(amounts, "value", group, ["feature"]).withColumn(
        "reject", is_significant("p_value", alpha)
    )


def shopper_trend_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "education",
    target: str = "mnt_wines",
    features: Sequence[str] = (
        "income",
        "recency",
        "kidhome",
        "teenhome",
        "num_web_purchases",
        "num_store_purchases",
    ),
) -> DataFrame:
    """Fit a simple linear regression of ``target`` on each feature within each customer group."""
    return trend_lines(_grouped(spark, data_dir, group), features, target, [group])


def shopper_correlations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    redundant_above: float = COLLINEARITY_THRESHOLD,
) -> DataFrame:
    """Compute pairwise correlations between numeric customer columns, strongest first.

    Writes ``shoppers_reduced``, the shoppers table with collinear columns dropped.
    """
    shoppers = read_shoppers(spark, data_dir)
    pairs = correlation_pairs(
        shoppers, numeric_columns(shoppers, without=["shopper_id"]), redundant_above
    )
    OutputStore.of(spark, out_dir, "shopper_correlations").write(
        "shoppers_reduced", drop_collinear(shoppers, pairs)
    )
    return pairs


def _grouped(spark: SparkSession, data_dir: str, group_col: str) -> DataFrame:
    return read_shoppers(spark, data_dir).filter(F.col(group_col).isNotNull())
