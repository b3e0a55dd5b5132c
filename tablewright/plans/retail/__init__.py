"""Grocery sales analysis: seasonality, margins and revenue forecasting."""

from tablewright.plans.retail.margins import (
    retail_category_seasonality,
    retail_margin_by_season,
    retail_margin_report,
    retail_top_products_by_margin,
)

__all__ = [
    "retail_category_seasonality",
    "retail_margin_by_season",
    "retail_margin_report",
    "retail_top_products_by_margin",
]
