"""Tests for the physical plans Spark executes when no lookup table is small enough to broadcast."""

import re

import pytest

from tablewright.operators.splits import stratified_split
from tablewright.plans import experiments
from tests.support import executed_plans

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_price_mix_prunes_unused_columns(spark, tiny_dir):
    with executed_plans(spark) as plans:
        experiments.ab_price_mix(spark, tiny_dir).collect()
    scans = [
        scan
        for plan in plans
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == {
        "experiment",
        "user_id",
        "arm",
        "purchase",
        "price",
    }


def test_stratified_split_shuffles_rows_once(spark):
    def count_shuffled_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_shuffled_rows(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return rows_written + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    with executed_plans(spark, count_shuffled_rows) as counts:
        stratified_split(
            spark.range(10_000).selectExpr("id", "id % 3 = 0 AS label"),
            "id",
            "label",
            0.2,
        ).collect()
    assert 10_000 <= sum(counts) < 10_100
