"""Helpers for building test uploads, and a line-by-line reference parser for meter files."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime

import pandas as pd

from tests.support import read_rows


def make_upload(path, content, day=1):
    content = content.encode() if isinstance(content, str) else content
    return {
        "file_path": path,
        "arrived_at": datetime(2025, 1, day),
        "file_bytes": content,
    }


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def extract_csv_contents(file):
    if file["file_path"].endswith(".csv"):
        return [file["file_bytes"]]
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
        return [
            archive.read(name) for name in archive.namelist() if name.endswith(".csv")
        ]
    except zipfile.BadZipFile:
        return []


def reference_readings(data_dir):
    """Return the latest value for each meter and date, with its source file and the number of versions.

    Ties on arrival time are broken by the highest value, then by file path.
    """
    versions_by_key = defaultdict(list)
    for file in read_rows(data_dir, "landing_files"):
        if not (file["file_path"].startswith("meters/") and file["file_bytes"]):
            continue
        for csv_bytes in extract_csv_contents(file):
            header, *lines = re.split("\r?\n", csv_bytes.decode("latin-1"))
            for line in lines:
                day, value, *_ = [*line.split(re.search("[,;\t]", header)[0]), ""]
                if re.fullmatch(r"-?\d+(\.\d+)?", value) and re.fullmatch(
                    r"\d{4}-\d\d-\d\d", day
                ):
                    if pd.notna(
                        parsed := pd.to_datetime(
                            day, format="%Y-%m-%d", errors="coerce"
                        )
                    ):
                        version = (
                            datetime.max - file["arrived_at"],
                            -float(value),
                            file["file_path"],
                        )
                        versions_by_key[
                            file["file_path"].split("/")[1], parsed.date()
                        ].append(version)
    return [
        (*key, -min(versions)[1], min(versions)[2], len(versions))
        for key, versions in sorted(versions_by_key.items())
    ]
