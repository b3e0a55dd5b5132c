"""Sales margin analysis, modelling cost as a fixed fraction of price for each category."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import map_values
from tablewright.functions.dates import SEASONS
from tablewright.functions.numbers import (
    finite_or_null,
    money_sum,
    or_zero,
    percent,
    safe_divide,
    round_half_even,
)
from tablewright.operators.ranking import top_rows, with_row_number
from tablewright.plans.retail.sales import quantity_sum, read_sales
from tablewright.runtime import checkpoint, create_local_df
from tablewright.sources.outputs import OutputStore

# Cost as a fraction of price, by category.
COST_RATIOS = {
    "fruit": 0.55,
    "vegetables": 0.50,
    "dairy": 0.65,
    "meat": 0.70,
    "drinks": 0.40,
    "bakery": 0.45,
}
DEFAULT_COST_RATIO = 0.5

HIGH_MARGIN_THRESHOLD = 40
LOW_MARGIN_THRESHOLD = 30

CostRatios = Mapping[str, float]


def with_margins(
    sales: DataFrame, cost_ratios: CostRatios, default_ratio: float
) -> DataFrame:
    """Add cost price, unit margin, total margin, margin percent and return on sales columns."""
    price = finite_or_null("price")
    cost = price * map_values("category", cost_ratios, default_ratio)
    margin = (price - cost) * F.col("quantity")
    return sales.withColumns(
        {
            "cost_price": cost,
            "margin_per_unit": price - cost,
            "total_margin": margin,
            "margin_percent": F.bround(percent(price - cost, price), 2),
            "return_on_sales": F.bround(percent(margin, finite_or_null("revenue")), 2),
        }
    )


def aggregate_margin_sums(
    sales: DataFrame, cost_ratios: CostRatios, default_ratio: float, *group_cols: str
) -> DataFrame:
    """Compute additive sums by category and ``group_cols``. The cost ratio is applied after aggregation, not per row."""
    sums = sales.groupBy("category", *group_cols).agg(
        money_sum("revenue").alias("revenue"),
        quantity_sum().alias("quantity"),
        money_sum("price", times="quantity").alias("turnover"),
        money_sum("price").alias("price_sum"),
        F.count(finite_or_null("price")).alias("prices"),
        F.count_if(finite_or_null("price") != 0).alias("nonzero_prices"),
    )
    return sums.withColumn(
        "kept_share", 1 - map_values("category", cost_ratios, default_ratio)
    )


def compute_margin_metrics(sums: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up :func:`aggregate_margin_sums`. ``margin_percent`` is the unweighted mean over sales with a nonzero price."""
    # Nine decimal places exceed the precision of any cost ratio, so rounding makes equal margins compare as equal.
    margin = F.round(or_zero(F.sum(F.col("turnover") * F.col("kept_share"))), 9)
    mean_margin_percent = percent(
        F.sum(F.col("nonzero_prices") * F.col("kept_share")), F.sum("nonzero_prices")
    )
    return sums.groupBy(*group_cols).agg(
        money_sum("revenue").alias("revenue"),
        margin.alias("total_margin"),
        quantity_sum().alias("quantity"),
        round_half_even(safe_divide(money_sum("price_sum"), F.sum("prices"))).alias(
            "mean_price"
        ),
        round_half_even(mean_margin_percent).alias("margin_percent"),
        round_half_even(percent(margin, money_sum("revenue"))).alias("margin_ratio"),
    )


def margin_by_category(sums: DataFrame) -> DataFrame:
    """Compute each category's margin metrics, share of overall margin, margin band and rank."""
    overall_margin = compute_margin_metrics(sums).select("total_margin").scalar()
    margin_percent = F.col("margin_percent")
    derived_cols = {
        "margin_share": round_half_even(percent("total_margin", overall_margin)),
        "band": F.when(margin_percent > HIGH_MARGIN_THRESHOLD, "high")
        .when(margin_percent < LOW_MARGIN_THRESHOLD, "low")
        .otherwise("middle"),
        "margin_rank": F.col("position").cast("int"),
    }
    category_metrics = compute_margin_metrics(
        sums.filter(F.col("category").isNotNull()), "category"
    )
    return (
        with_row_number(category_metrics, [F.desc("total_margin"), "category"])
        .withColumns(derived_cols)
        .drop("position")
    )


def margin_by_season(sums: DataFrame) -> DataFrame:
    """Compute metrics for all four seasons and flag the highest and lowest margin percent. Ties go to the earlier season."""
    all_seasons = create_local_df(
        sums.sparkSession,
        enumerate(SEASONS, start=1),
        "season_order int, season string",
    )
    metrics = compute_margin_metrics(
        sums.filter(F.col("season").isin(*SEASONS)), "season"
    ).drop("mean_price")
    season_metrics = all_seasons.join(F.broadcast(metrics), "season", "left")
    margin_percent = F.col("margin_percent")

    def is_top_ranked(order_by: Column) -> Column:
        # An unpartitioned window is safe here: there are only four rows, one per season.
        return margin_percent.isNotNull() & (
            F.row_number().over(Window.orderBy(order_by, "season_order")) == 1
        )

    return season_metrics.withColumns(
        {
            "is_best": is_top_ranked(margin_percent.desc_nulls_last()),
            "is_worst": is_top_ranked(margin_percent.asc_nulls_last()),
        }
    )


def top_products_by_margin(sums: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products ranked by total margin."""
    product_metrics = compute_margin_metrics(
        sums.filter(F.col("category").isNotNull()), "category", "product"
    )
    ranked = top_rows(
        product_metrics,
        [F.desc("total_margin"), "category", "product"],
        count,
        "margin_rank",
    )
    metric_cols = [
        "total_margin",
        "revenue",
        "quantity",
        "margin_percent",
        "margin_ratio",
    ]
    return ranked.select("margin_rank", "category", "product", *metric_cols)


def retail_margin_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cost_ratios: CostRatios = COST_RATIOS,
    default_ratio: float = DEFAULT_COST_RATIO,
) -> DataFrame:
    """Report each category's margin and share of the total, labelling high- and low-margin categories.

    Writes ``sales_with_margins``, ``categories``, ``seasons``, ``top_products`` and ``overall``.
    """
    sales = read_sales(spark, data_dir)
    sums = checkpoint(
        aggregate_margin_sums(sales, cost_ratios, default_ratio, "product", "season")
    )
    output_tables = OutputStore.of(spark, out_dir, "retail_margin_report").write_all(
        sales_with_margins=with_margins(sales, cost_ratios, default_ratio),
        categories=margin_by_category(sums),
        seasons=margin_by_season(sums),
        top_products=top_products_by_margin(sums, 10),
        overall=compute_margin_metrics(sums).select(
            "revenue", "total_margin", "margin_percent"
        ),
    )
    return output_tables["categories"]


def retail_margin_by_season(
    spark: SparkSession,
    data_dir: str,
    *,
    cost_ratios: CostRatios = COST_RATIOS,
    default_ratio: float = DEFAULT_COST_RATIO,
) -> DataFrame:
    """Return the margin per season, numbered in calendar order, with the best and worst seasons flagged."""
    return margin_by_season(
        aggregate_margin_sums(
            read_sales(spark, data_dir), cost_ratios, default_ratio, "season"
        )
    )


def retail_top_products_by_margin(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 15,
    cost_ratios: CostRatios = COST_RATIOS,
    default_ratio: float = DEFAULT_COST_RATIO,
) -> DataFrame:
    """Return the products with the highest total margin."""
    sums = aggregate_margin_sums(
        read_sales(spark, data_dir), cost_ratios, default_ratio, "product"
    )
    return top_products_by_margin(sums, count)


def retail_category_seasonality(
    spark: SparkSession,
    data_dir: str,
    *,
    cost_ratios: CostRatios = COST_RATIOS,
    default_ratio: float = DEFAULT_COST_RATIO,
) -> DataFrame:
    """Break down each category's revenue and margin by season."""
    categorised_sales = read_sales(spark, data_dir).filter(
        F.col("category").isNotNull()
    )
    sums = checkpoint(
        aggregate_margin_sums(categorised_sales, cost_ratios, default_ratio, "season")
    )
    category_totals = sums.groupBy("category").agg(
        money_sum("revenue").alias("category_revenue")
    )
    season_metrics = compute_margin_metrics(
        sums.filter(F.col("season").isNotNull()), "category", "season"
    ).join(category_totals, "category")
    revenue_share = round_half_even(percent("revenue", "category_revenue")).alias(
        "revenue_pct_in_category"
    )
    total_cols = ["revenue", "quantity", "total_margin"]
    return season_metrics.select(
        "category",
        "season",
        *total_cols,
        revenue_share,
        "margin_percent",
        "margin_ratio",
    )
