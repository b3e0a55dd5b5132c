"""Tests for the retail jobs' options and output files."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tablewright.plans import retail
from tests.support import assert_rows_equal, write_table


def make_sale(**overrides):
    return {
        "sale_date": date(2024, 3, 9),
        "store": "s",
        "product": "p",
        "season": "spring",
        **overrides,
    }


def test_margin_report_accepts_custom_cost_ratios(spark, tmp_path):
    rows = [
        make_sale(category=name, price=10.0, quantity=2, revenue=20.0)
        for name in ("tea", "rice")
    ]
    data_dir = write_table(tmp_path, "grocery_sales", rows)
    report_df = retail.retail_margin_report(
        spark,
        data_dir,
        f"{tmp_path}/out",
        cost_ratios={"tea": 0.25},
        default_ratio=0.75,
    )
    assert_rows_equal(
        report_df.select("category", "margin_share", "band"),
        [("tea", 75.0, "high"), ("rice", 25.0, "low")],
    )
    margins_df = spark.read.parquet(f"{tmp_path}/out/sales_with_margins")
    assert_rows_equal(
        margins_df.select(*margins_df.columns[-5:]),
        [(2.5, 7.5, 15.0, 75.0, 75.0), (7.5, 2.5, 5.0, 25.0, 25.0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/overall"), [(40.0, 20.0, 50.0)]
    )
