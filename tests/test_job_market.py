"""Test job-market jobs that read HTML pages, query a database or run user-supplied SQL."""

import html
import os
import re
from datetime import datetime

import pytest

from tablewright.functions.text import KeywordRule
from tablewright.plans import job_market
from tablewright.plans.job_market.employers import extract_cities
from tablewright.runtime import create_local_df
from tablewright.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, read_pandas, read_rows, write_table


def test_city_breakdown(spark, data_dir, tmp_path):
    cities = set()
    for file in read_rows(data_dir, "landing_files"):
        page = re.sub(
            "(?s)<!--.*?-->", "", (file["file_bytes"] or b"").decode(errors="replace")
        )
        for table in re.findall("(?is)<table.*?</table>", page)[1:2]:
            cells = re.findall("(?is)<td.*?</td>", table)[1::5]
            cities |= {
                re.sub(r"\[.*?\]", "", html.unescape(re.sub("<.*?>", "", cell))).strip()
                for cell in cells
            }
    vacancies_pdf = read_pandas(data_dir, "vacancies").merge(
        read_pandas(data_dir, "employers")[["employer_id", "employer_name"]]
    )
    top_employer, second_employer = (
        vacancies_pdf.groupby("employer_name")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index[:2]
    )

    for name, employer_arg in (
        (top_employer, None),
        (second_employer, second_employer),
    ):
        with_areas_pdf = vacancies_pdf[vacancies_pdf.employer_name == name].merge(
            read_pandas(data_dir, "areas")
        )
        counts = with_areas_pdf.area_name[
            with_areas_pdf.area_name.isin(cities)
        ].value_counts()
        expected = [(city, False, name, n) for city, n in counts.items()]
        expected += [("Total", True, name, int(counts.sum()))] if expected else []
        out_dir = tmp_path / str(employer_arg is None)
        assert_rows_equal(
            job_market.employer_city_breakdown(
                spark, data_dir, str(out_dir), employer=employer_arg
            ),
            expected,
        )
        assert_rows_equal(
            spark.read.parquet(f"{out_dir}/cities"), [(city,) for city in cities]
        )


def test_extract_cities_handles_malformed_html(spark):
    # These pages are synthetic and intentionally malformed.
    pages = [
        b"<!-- <table> --><table></table><TABLE><tr><th>x<tr><td>1<td>&nbsp;<b>A</b>&amp;B<sup>[1]</sup>[b]<td>3",
        b"<table><td>1<td>only one table</table>",
        b"<table></table><table><td>1<td>not text \xff</table>",
        None,
    ]
    files = [
        (f"pages/{i}.html", datetime(2025, 1, 1), page) for i, page in enumerate(pages)
    ]
    assert_rows_equal(
        extract_cities(create_local_df(spark, files, SCHEMAS["landing_files"])),
        [("A&B",)],
    )


def test_role_rules_and_skills_are_configurable(spark, tmp_path):
    titles = ["QA lead", "AQUA QA", "Tester of\nsoftware", "cook"]
    rows = [
        {"vacancy_id": i, "title": title, "key_skills": "JAVA\tGit"}
        for i, title in enumerate(titles)
    ]
    tester_rule = KeywordRule(phrases=["test%software"], acronyms=[("QA", "AQUA")])
    demand_df = job_market.data_role_demand(
        spark,
        write_table(tmp_path, "vacancies", rows),
        roles=tester_rule,
        skills={"java": ["java"], "go": ["go"]},
    )
    assert_rows_equal(
        demand_df.select("n_roles", "n_java", "n_go", "mean_skills"), [(2, 2, 0, 2.0)]
    )
