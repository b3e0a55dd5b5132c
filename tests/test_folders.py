"""Test listing and reading on-disk folders, including hidden files and names with special characters."""

import os

import pytest
from pyarrow import fs
from pyspark.errors import PySparkException

from tablewright.plans.uploads import folder_listing
from tablewright.sources.folders import Folder, list_files, read_files
from tests.support import assert_rows_equal

FILES = {
    "a/x.csv": b"x",
    "a/_y.csv": b"yy",
    "a/.z.csv": b"zzz",
    "a/.x.csv.crc": b"not a checksum",
    "_b/w.csv": b"x",
    "_SUCCESS": b"",
    ".c/[a] %20/{d,e}/*?/f=1/late._COPYING_": b"deep",
    "é 😀/12:30 #1\\\n.gz": b"not compressed",
}


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return root


def test_lists_and_reads_all_files_regardless_of_name(spark, tmp_path):
    root = write_files(
        tmp_path / "_in [100%] box", {**FILES, os.fsdecode(b"latin \xe9"): b"old"}
    )
    (root / "no files" / "here").mkdir(parents=True)
    (root / "a" / "loop").symlink_to(root)
    (root / "link").symlink_to("a/_y.csv")
    expected_files = {**FILES, "latin \ufffd": b"old", "link": b"yy"}
    expected_listing = [
        (path, path.rpartition("/")[2], len(content))
        for path, content in expected_files.items()
    ]
    assert_rows_equal(folder_listing(spark, str(root)), expected_listing)
    assert_rows_equal(
        read_files(spark, root).select("file_path", "file_bytes"),
        expected_files.items(),
    )


def test_paginated_listing_does_not_embed_file_names_in_query_plan(spark, tmp_path):
    files = {f"{'below/' * (i % 2)}upload-{i}": b"" for i in range(500)}
    listing_df = list_files(spark, write_files(tmp_path, files), page_entries=7)
    assert_rows_equal(listing_df, [(name, 0) for name in files])
    assert (
        len(listing_df.inputFiles()) == 2
        and "Local" not in listing_df._jdf.queryExecution().toString()
    )


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_files(spark, tmp_path).collect() == []
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        list_files(spark, tmp_path / "missing")


def test_remote_and_mounted_file_systems_return_same_contents(tmp_path):
    mounted = Folder(f"file:{write_files(tmp_path / 'box', FILES)}")
    remote = Folder("mock:///box")
    remote.system, remote.path = (
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
        "box",
    )

    def walk_files(folder, subdir=b""):
        for path, is_folder, size, _ in folder.entries(subdir):
            yield from (
                walk_files(folder, path)
                if is_folder
                else [(path.decode(), size, folder.read(path))]
            )

    expected = sorted((path, len(content), content) for path, content in FILES.items())
    assert sorted(walk_files(remote)) == sorted(walk_files(mounted)) == expected
