"""Copies of the sample tables with injected edge cases. All edge-case values are synthetic test data."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources.tables import SCHEMAS
from tests.support import write_table

NON_NULLABLE_COLUMNS = {
    "grocery_sales": ["sale_date", "store", "product"],
    "vacancies": ["vacancy_id"],
    "employers": ["employer_id"],
    "areas": ["area_id", "area_name"],
    "taxi_trips": ["trip_id", "vendor_id", "pickup_datetime"],
    "trip_routes": ["trip_id"],
    "weather_hours": ["observed_at"],
    "hotel_reviews": ["review_id", "hotel_name"],
    "bank_contacts": ["contact_id"],
    "shoppers": ["shopper_id"],
    "ab_visits": ["experiment", "visit_date"],
    "landing_files": ["file_path", "arrived_at"],
    "embeddings": ["vec_id"],
}
KEYLESS_TABLES = ("grocery_sales", "ab_visits")
EXACT_DUPLICATE_TABLES = ("trip_routes", "weather_hours")

EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -3.5],
    pa.int32(): [None, 0, -1],
    pa.int64(): [None, 0, -1],
    pa.string(): [None, "", " ", 'a.b `c` "d", é😀', "two\nlines", "\\N", "Kingdom"],
    pa.binary(): [None, b"", b"\xff\x00\xfe", b"PK\x03\x04 cut off"],
    pa.list_(pa.string()): [None, [], [None], ["twice", "twice", None]],
    pa.list_(pa.float32()): [None, [1.0], [0.0] * 64, [math.nan] * 64, [None] * 64],
}
EDGE_CASE_FRACTION = 0.04


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Inject edge-case values into nullable columns, and add skew by making a third of the rows copies of one row."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        duplicates = [dict(rows[3]) for _ in range(len(rows) // 2)]
        key = table.schema.names[0]
        for field in table.schema:
            if field.name not in NON_NULLABLE_COLUMNS[name]:
                for row in rng.sample(rows, math.ceil(EDGE_CASE_FRACTION * len(rows))):
                    row[field.name] = rng.choice(_get_edge_case_values(field.type))
        if name in EXACT_DUPLICATE_TABLES:
            row_by_key = {row[key]: row for row in [*rows, duplicates[0]]}
            rows = [row_by_key[row[key]] for row in rows]
        elif name not in KEYLESS_TABLES:
            for new_id, dup in enumerate(duplicates, start=1_000_000):
                dup[key] = (
                    new_id
                    if isinstance(dup[key], int)
                    else f"{dup[key]}-{new_id}{Path(dup[key]).suffix}"
                )
        rows += duplicates
        rng.shuffle(rows)
        for file_index in range(3):
            write_table(target_dir, name, rows[file_index::3])
    return str(target_dir)


def _get_edge_case_values(dtype: pa.DataType) -> list:
    return next(
        (
            values
            for value_type, values in EDGE_CASE_VALUES.items()
            if value_type == dtype
        ),
        [None],
    )
