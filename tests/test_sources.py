"""Tests for file sources, output writes, checkpointing, the shared directory and the CLI."""

import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tablewright.__main__ import main
from tablewright.catalog import get_all_jobs
from tablewright.runtime import (
    checkpoint,
    collect_bounded,
    get_persistent_dir,
    get_shared_dir,
    create_local_df,
    checkpoint_to_parquet,
)
from tablewright.sources.delimited import load_or_build, read_delimited
from tablewright.sources.landing import read_csv_lines, read_zipped_csv
from tablewright.sources.outputs import OutputStore
from tablewright.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, settings
from tests.uploads import make_zip


def test_load_or_build_round_trips_values_losslessly(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        '"',
        'a,"b"',
        "x\r\ny\n",
        "\\N",
        "\\",
        "\\n\\b",
        "﻿é😀",
        "\x00",
        "#",
        "null",
        "w" * 99_999,
    ]
    amounts = [None, math.nan, -math.inf, 0.1 + 0.2, 5e-324]
    rows = [
        (text, amounts[i % 5], date(2024, 1, 1 + i)) for i, text in enumerate(texts)
    ] + [(None, None, None)]
    source_df = create_local_df(spark, rows, "text string, amount double, day date")
    assert_rows_equal(load_or_build(source_df, str(tmp_path), "v1"), rows, tolerance=0)


@pytest.mark.parametrize(
    ("sep", "codec", "encoding"),
    [(";", "utf-8-sig", "UTF-8"), ("\t", "cp1251", "windows-1251")],
)
def test_read_delimited_supports_custom_separator_and_encoding(
    spark, tmp_path, sep, codec, encoding
):
    (tmp_path / "a.csv").write_text(
        f"day{sep}name\n2024-05-01{sep}Ёж\n", encoding=codec
    )
    with settings(spark, {"spark.sql.legacy.javaCharsets": "true"}):
        df = read_delimited(spark, str(tmp_path), sep=sep, encoding=encoding)
        assert df.first().asDict() == {"day": date(2024, 5, 1), "name": "Ёж"}


def test_read_zipped_csv(spark):
    archive = make_zip(
        {
            "a.csv": 'n,name\r\n1,"x, y"\r\n',
            "more/b.csv": "n,name\n2,z",
            "skip.txt": "n\n3",
        }
    )
    files_df = create_local_df(
        spark, [("a.zip", datetime(2025, 1, 1), archive)], SCHEMAS["landing_files"]
    )
    assert_rows_equal(
        read_zipped_csv(files_df, "n int, name string"), [(1, "x, y"), (2, "z")]
    )


def test_corrupt_archives_do_not_fail_the_read(spark):
    # Corrupt each byte of a synthetic archive in turn, and also truncate the archive at every length.
    intact = make_zip({"a.csv": "n\n1", "é.csv": "n\n2"})
    corrupted = [
        intact[:i] + bytes([intact[i] ^ mask]) + intact[i + 1 :]
        for i in range(len(intact))
        for mask in (1, 8, 255)
    ]
    archives = [
        ("a.zip", content)
        for content in [*corrupted, *[intact[:length] for length in range(len(intact))]]
    ]
    lines_df = read_csv_lines(
        create_local_df(spark, archives, "file_path string, file_bytes binary")
    )
    assert_rows_equal(
        lines_df.filter("damage is null").select("header", "line").distinct(),
        [("n\n", "1"), ("n\n", "2")],
    )


def test_large_archive_member_is_read_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("tablewright.sources.landing._PIECE_CHARACTERS", 50)
    monkeypatch.setattr("tablewright.sources.landing._BATCH_CHARACTERS", 200)
    archive = make_zip({"a.csv": "n\r\n" + "".join(f"{n}\r\n" for n in range(2, 1000))})
    lines_df = read_csv_lines(
        create_local_df(
            spark, [("a.zip", archive)], "file_path string, file_bytes binary"
        )
    )
    assert_rows_equal(
        lines_df.select("line_number", "line"), [(n, str(n)) for n in range(2, 1000)]
    )


def test_persistent_dir_never_falls_back_to_temp_dir():
    context = SimpleNamespace(master="local[2]")
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/warehouse"}, sparkContext=context
    )
    assert get_persistent_dir(session, "copies") == "file:/warehouse/copies"
    context.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_persistent_dir(session, "copies")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_persistent_dir(session, "copies") == "hdfs:///shared/copies"


def test_results_are_never_overwritten(spark, tmp_path):
    outputs = OutputStore.of(spark, str(tmp_path), "job")
    outputs.write("result", spark.range(3))
    with pytest.raises(AnalysisException):
        outputs.write("result", spark.range(1))
    assert outputs.read("result").count() == 3


def test_checkpoint_uses_reliable_checkpointing(spark):
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )


def test_parquet_checkpoint_keeps_size_estimate_bounded_across_iterations(spark):
    state_df = spark.range(5)
    for _ in range(3):
        state_df = checkpoint_to_parquet(
            state_df.join(state_df, "id").join(state_df, "id")
        )
    assert (
        state_df.count() == 5
        and state_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    def make_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(
            make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_dir(make_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session("yarn", {}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_cli_lists_describes_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    main([])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
    main(["ab_readout"])
    assert "--set alpha=" in capsys.readouterr().out
    main(["vacancy_top_areas", tiny_dir, "--out", str(tmp_path), "--set", "count=2"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2
    with pytest.raises(SystemExit):
        main(["vacancy_top_areas", tiny_dir, "--set", "unknown=1"])
