"""Test the landing-folder jobs against a line-by-line reference parser. The corrupt files here are synthetic."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tablewright.plans import uploads
from tests.support import assert_rows_equal, local, read_rows, write_table
from tests.uploads import reference_readings, make_upload, make_zip


def test_ingest(spark, data_dir):
    assert_rows_equal(
        uploads.meter_file_ingest(spark, data_dir), reference_readings(data_dir)
    )


def test_monthly_output(spark, data_dir):
    readings = pd.DataFrame(reference_readings(data_dir))
    expected = []
    for meter, rows in readings.groupby(0):
        observed = rows[2].replace(-1, np.nan)
        interpolated = observed.interpolate(limit_area="inside")
        daily = pd.DataFrame(
            {
                "n": 1,
                "repaired": observed.isna() & interpolated.notna(),
                "output": interpolated.diff(),
            }
        )
        monthly = daily.groupby(rows[1].map(lambda day: day.replace(day=1))).sum()
        expected += [(meter, *month) for month in monthly.itertuples()]
    assert_rows_equal(uploads.meter_monthly_output(spark, data_dir), expected)


def test_audit_detects_each_encoding(spark, tmp_path):
    russian_csv = "date;note\n2024-01-01;Панель очищена, ёмкость в норме"
    contents = {
        "empty": [None, b""],
        "zip": [make_zip({"a": "b"})],
        "ascii": [b"plain\x00\x7f"],
        "utf-8-bom": [russian_csv.encode("utf-8-sig")],
        "utf-8": [russian_csv.encode()],
        "windows-1251": [russian_csv.encode("cp1251")],
        "koi8-r": [russian_csv.encode("koi8-r")],
        "other": [
            "café déjà vu".encode("latin-1"),
            russian_csv.encode("utf-16"),
            russian_csv.encode("cp866"),
        ],
    }
    files = [
        make_upload(f"{name}/deep/{i}.csv", content)
        for name in contents
        for i, content in enumerate(contents[name])
    ]
    audit = local(
        uploads.landing_file_audit(
            spark,
            write_table(tmp_path, "landing_files", [*files, make_upload("x", "é")]),
        )
    )
    assert audit.query("folder != encoding").values.tolist() == [
        ["x", "", 2, "utf-8", False]
    ]
    assert set(audit[audit.is_guess].encoding) == {"windows-1251", "koi8-r", "other"}


def test_audit_guessed_encodings_decode_to_mostly_lowercase_cyrillic(spark, sample_dir):
    audit = local(uploads.landing_file_audit(spark, sample_dir), "file_path")
    for file in read_rows(sample_dir, "landing_files"):
        audit_row = audit.loc[file["file_path"]]
        assert audit_row.n_bytes == len(file["file_bytes"] or b"")
        if audit_row.is_guess:
            text = file["file_bytes"].decode(audit_row.encoding)
            assert len(re.findall("[а-я]", text)) > len(re.findall("[А-Я]", text))


def test_raw_folder_is_ingested_like_landing_table(spark, tmp_path):
    csv_path = tmp_path / "in box" / "meters" / "m 1" / "2024" / "a.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("date,cum_power\n2024-01-01,3")
    readings_df = uploads.meter_file_ingest(
        spark, str(tmp_path / "in box"), raw_folder=True
    )
    assert_rows_equal(
        readings_df, [("m 1", date(2024, 1, 1), 3.0, "meters/m 1/2024/a.csv", 1)]
    )


def test_raw_folder_handles_empty_unreadable_utf16_and_utf32_files(spark, tmp_path):
    root = tmp_path / "in 100% box"
    csv_text = "\r\n\ndate;cum_power;note\r\n2024-01-01;3;Њ ਊ\r\n"
    codecs = ["utf-16-le", "utf-16-be", "utf-32-le"]
    bom_files = {
        f"meters/{codec}/a.csv": ("\ufeff" + csv_text).encode(codec) for codec in codecs
    }
    for name, content in {
        **bom_files,
        "meters/plain/a.csv": csv_text.encode(),
        "meters/é #1/none%20.csv": b"",
    }.items():
        (root / name).parent.mkdir(parents=True)
        (root / name).write_bytes(content)
    readings_df = uploads.meter_file_ingest(spark, str(root), raw_folder=True)
    assert_rows_equal(
        readings_df.select("meter", "cum_power"),
        [(meter, 3.0) for meter in ["plain", *codecs]],
    )

    # A dangling symlink can be listed, but not read.
    (root / "broken.txt").symlink_to("gone")
    (root / ".hidden.gz").write_bytes(b"plain")
    assert_rows_equal(
        uploads.landing_file_audit(spark, str(root), raw_folder=True).select(
            "file_path", "n_bytes", "encoding"
        ),
        [
            *[(name, len(content), "other") for name, content in bom_files.items()],
            ("meters/plain/a.csv", len(csv_text.encode()), "utf-8"),
            ("meters/é #1/none%20.csv", 0, "empty"),
            ("broken.txt", 4, "other"),
            (".hidden.gz", 5, "ascii"),
        ],
    )


def test_note_pairs(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "landing_files"):
        text = (file["file_bytes"] or b"").decode(errors="replace")
        if file["file_path"].startswith("notes/") and "\ufffd" not in text:
            segments = [
                segment.strip() for segment in text.split("//А//") if segment.strip()
            ]
            pairs = enumerate(zip(segments[::2], segments[1::2], strict=False), start=1)
            expected += [
                (file["file_path"], number, name, entry.split()[0])
                for number, (name, entry) in pairs
            ]
    assert_rows_equal(uploads.marked_note_pairs(spark, data_dir), expected)


def test_note_pairs_with_custom_parsing_rule(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "landing_files",
        [make_upload("notes/a", "x=1 y=2"), make_upload("notes/b", b"\xff")],
    )
    pairs_df = uploads.marked_note_pairs(
        spark, data_dir, rule=lambda text: re.findall(r"(\w)=(\d)", text)
    )
    assert_rows_equal(pairs_df, [("notes/a", 1, "x", "1"), ("notes/a", 2, "y", "2")])
