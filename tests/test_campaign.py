"""Test campaign jobs that have no SQL equivalent, using direct computation and holdout accuracy."""

import logging
import math

import numpy as np
import pytest

from tablewright.plans import campaign
from tests import brute
from tests.support import assert_rows_equal, read_pandas, local, read_rows, write_table


def read_labelled_contacts(data_dir):
    return (
        read_pandas(data_dir, "bank_contacts")
        .query("deposit in ['yes', 'no']")
        .eval("opened = deposit == 'yes'")
    )


def test_deposit_rate_z_test(spark, data_dir):
    expected = []
    for job, opened in read_labelled_contacts(data_dir).groupby("job").opened:
        z = (
            (opened.mean() - 0.4) / opened.std(ddof=0) * math.sqrt(len(opened))
            if opened.nunique() > 1
            else None
        )
        p = None if z is None else 2 * brute.normal_cdf(-abs(z))
        expected.append(
            (job, len(opened), opened.mean(), z, p, p is not None and p < 0.05)
        )
    assert_rows_equal(campaign.deposit_rate_test(spark, data_dir), expected)


def test_stratified_folds(spark, data_dir, tmp_path):
    folds_pdf = local(campaign.campaign_stratified_folds(spark, data_dir), "contact_id")
    assert folds_pdf.index.tolist() == sorted(
        read_labelled_contacts(data_dir).contact_id
    )
    for _, stratum in folds_pdf.groupby("deposit"):
        assert (
            (stratum.split == "test").sum()
            == stratum.fold.isna().sum()
            == (33 * len(stratum) + 50) // 100
        )
        fold_sizes = stratum.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    reordered_dir = write_table(
        tmp_path, "bank_contacts", read_rows(data_dir, "bank_contacts")[::-1]
    )
    assert local(
        campaign.campaign_stratified_folds(spark, reordered_dir), "contact_id"
    ).equals(folds_pdf)


def test_cleaning_with_custom_rule_reports_imputed_values_and_outlier_bounds(
    spark, tmp_path
):
    rows = [
        {"contact_id": i, "balance": text, "job": "cook"}
        for i, text in enumerate(["a", "bb", "ccc", "d" * 99, None])
    ]
    data_dir = write_table(tmp_path, "bank_contacts", rows)
    campaign.campaign_cleaning(
        spark,
        data_dir,
        f"{tmp_path}/out",
        balance_rule=lambda text: text and float(len(text)),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/report"), [(2.5, "cook", None, 0.5, 4.5, 1)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/outliers").select("contact_id"), [(3,)]
    )
    assert spark.read.parquet(f"{tmp_path}/out/cleaned").count() == 4


def test_encoding_with_saved_levels_preserves_schema_on_new_data(spark, tmp_path):
    def write_contacts(subdir, jobs):
        rows = [
            {"contact_id": i, "job": job, "deposit": "no"} for i, job in enumerate(jobs)
        ]
        return write_table(tmp_path / subdir, "bank_contacts", rows)

    campaign.campaign_encoding(
        spark,
        write_contacts("old", ["Ant", "Cook", "admin.", "cook"]),
        f"{tmp_path}/first",
    )
    campaign.campaign_encoding(
        spark,
        write_contacts("new", ["cook", "pilot"]),
        f"{tmp_path}/next",
        levels_dir=f"{tmp_path}/first/levels",
    )
    encoded_pdf = local(
        spark.read.parquet(f"{tmp_path}/next/encoded"), "contact_id"
    ).filter(like="job_")
    assert encoded_pdf.to_dict("list") == {
        "job_Cook": [0, 0],
        "job_admin.": [0, 0],
        "job_cook_3": [1, 0],
    }


def test_failed_expectations_are_logged_as_errors(spark, tmp_path, caplog):
    data_dir = write_table(
        tmp_path, "bank_contacts", [{"contact_id": 1, "age": 140, "deposit": "no"}]
    )
    with caplog.at_level(logging.ERROR, "tablewright"):
        assert campaign.campaign_expectations(spark, data_dir).count() == 7
    assert sorted(record.args[0] for record in caplog.records) == [
        "age_out_of_range",
        "married_share_of_yes",
        "yes_share",
    ]


def test_missing_columns_fail_checks_without_raising(spark, tiny_dir, tmp_path):
    read_labelled_contacts(tiny_dir)[["contact_id", "marital", "deposit"]].to_parquet(
        tmp_path / "bank_contacts.parquet"
    )
    failed_df = campaign.campaign_expectations(spark, str(tmp_path)).where("not passed")
    assert_rows_equal(
        failed_df.select("check_name"), [("column_count",), ("age_missing",)]
    )


@pytest.mark.slow
def test_high_cardinality_encoding_is_split_across_tables(spark, tmp_path):
    contacts = [
        {"contact_id": n, "job": f"{n:05d}", "deposit": "yes"} for n in range(10_050)
    ]
    result_df = campaign.campaign_encoding(
        spark, write_table(tmp_path, "bank_contacts", contacts), f"{tmp_path}/out"
    )
    expected = [(n, f"job_{n:05d}" if n else "", 10_049) for n in range(10_050)]
    assert_rows_equal(
        result_df.select("contact_id", "indicators", "n_indicators"), expected
    )
    last_table_df = spark.read.parquet(f"{tmp_path}/out/encoded_10")
    assert len(last_table_df.columns) == 50 and last_table_df.where(
        "job_10049 = 1"
    ).select("contact_id").collect() == [(10_049,)]
