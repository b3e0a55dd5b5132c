"""Test that streaming results match a single batch run, regardless of micro-batch boundaries and restarts."""

import time
from datetime import date

import pandas as pd
import pytest

from tablewright import streaming
from tablewright.sources.parts import PartitionedTables
from tests.support import assert_rows_equal, write_table
from tests.uploads import reference_readings, make_upload


def test_user_in_both_arms_is_retracted_once(spark, tmp_path):
    def process_batch(*visits):
        common = {
            "experiment": "e",
            "visit_date": date(2025, 3, 1),
            "purchase": 1,
            "price": 9.99,
        }
        data_dir = write_table(
            tmp_path,
            "ab_visits",
            [{**common, "user_id": user, "arm": arm} for user, arm in visits],
        )
        return streaming.ab_monitor_stream(
            spark, data_dir, str(tmp_path / "out")
        ).select("arm", "visits", "revenue")

    assert_rows_equal(
        process_batch((1, "A"), (1, "A"), (2, "B")), [("A", 2, 19.98), ("B", 1, 9.99)]
    )
    assert_rows_equal(process_batch((1, "B")), [("B", 1, 9.99)])
    assert_rows_equal(process_batch((1, "A"), (1, "B"), (2, "B")), [("B", 2, 19.98)])


def reference_meter_status(data_dir):
    expected = []
    for meter, rows in pd.DataFrame(reference_readings(data_dir)).groupby(0):
        valid_rows = rows[rows[2] != -1]
        expected.append(
            (
                meter,
                len(rows),
                len(rows) - len(valid_rows),
                valid_rows[1].iloc[-1],
                valid_rows[2].iloc[-1],
            )
        )
    return expected


@pytest.fixture
def parts_read(monkeypatch):
    """Record the (table, partition) of every state file that is read."""
    partitions = set()
    original_read = PartitionedTables.read

    def recording_read(*args):
        df = original_read(*args)
        partitions.update(tuple(file.split("/")[-3:-1]) for file in df.inputFiles())
        return df

    monkeypatch.setattr(PartitionedTables, "read", recording_read)
    return partitions


def get_written_partitions(commits_dir):
    return {
        partition_dir.parts[-2:]
        for partition_dir in max(commits_dir.iterdir()).glob("*/part=*")
    }


def test_single_meter_upsert_touches_one_month_of_one_bucket(
    spark, tmp_path, parts_read
):
    def process_batch(files):
        return streaming.meter_upsert_stream(
            spark, write_table(tmp_path, "landing_files", files), f"{tmp_path}/out"
        )

    process_batch(
        [
            make_upload(
                f"meters/m{n}/a.csv", "date,cum_power\n2024-01-01,1\n2024-02-01,2"
            )
            for n in range(40)
        ]
    )
    parts_read.clear()
    status_df = process_batch(
        [make_upload("meters/m0/b.csv", "date,cum_power\n2024-02-01,-1", day=2)]
    )
    unchanged_rows = [(f"m{n}", 2, 0, date(2024, 2, 1), 2.0) for n in range(1, 40)]
    assert_rows_equal(status_df, [("m0", 2, 1, date(2024, 1, 1), 1.0), *unchanged_rows])
    written_partitions = get_written_partitions(tmp_path / "out/meters")
    assert sorted(table for table, _ in written_partitions) == [
        "months",
        "readings",
        "uploads",
    ]
    # Only the returned status reads other partitions, and only from the monthly summary table.
    assert {table for table, _ in parts_read - written_partitions} == {"months"}
