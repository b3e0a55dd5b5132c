"""Input table schemas, with batch and streaming readers.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "grocery_sales": """
        sale_date date, store string, store_region string, category string, product string,
        quantity bigint, price double, revenue double, season string""",
    "vacancies": """
        vacancy_id bigint, title string, key_skills string, schedule string, experience string,
        employment string, salary_from bigint, salary_to bigint, area_id bigint, employer_id bigint""",
    "employers": "employer_id bigint, employer_name string, area_id bigint, industries array<string>",
    "areas": "area_id bigint, area_name string",
    "taxi_trips": """
        trip_id string, vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        passenger_count int, pickup_longitude double, pickup_latitude double, dropoff_longitude double,
        dropoff_latitude double, store_and_fwd_flag string, trip_duration bigint""",
    "trip_routes": "trip_id string, total_distance double, total_travel_time double, number_of_steps int",
    "weather_hours": """
        observed_at timestamp_ntz, temperature double, visibility double, wind_speed double,
        precip double, weather_event string""",
    "hotel_reviews": """
        review_id bigint, hotel_name string, hotel_address string, review_date string,
        days_since_review string, reviewer_nationality string, negative_review string,
        positive_review string, tags string, negative_word_count int, positive_word_count int,
        hotel_review_count int, reviewer_review_count int, extra_score_count int, average_score double,
        lat double, lng double, reviewer_score double""",
    "bank_contacts": """
        contact_id bigint, age int, job string, marital string, education string, credit_default string,
        balance string, housing string, loan string, contact string, contact_day int,
        contact_month string, duration int, campaign int, pdays int, previous int, poutcome string,
        deposit string""",
    "shoppers": """
        shopper_id bigint, year_birth int, education string, marital_status string, income double,
        kidhome int, teenhome int, dt_customer date, recency int, mnt_wines int, mnt_fruits int,
        mnt_meat int, mnt_fish int, mnt_sweets int, mnt_gold int, num_deals_purchases int,
        num_web_purchases int, num_catalog_purchases int, num_store_purchases int,
        num_web_visits_month int, accepted_cmp1 int, accepted_cmp2 int, accepted_cmp3 int,
        accepted_cmp4 int, accepted_cmp5 int, complain int, response int""",
    "ab_visits": """
        user_id bigint, visit_date date, experiment string, arm string, purchase int, price double,
        dwell_seconds double""",
    "landing_files": "file_path string, arrived_at timestamp_ntz, file_bytes binary",
    "embeddings": "vec_id bigint, embedding array<float>",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_schema(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Validate that ``df`` has every column and type in ``schema``, ignoring numeric width, and return it."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if _widen_type(actual_types.get(name, "")) != _widen_type(dtype)
    ]
    if mismatches:
        raise SchemaError(f"Table {table}: {'; '.join(mismatches)}.")
    return df


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and validate its schema."""
    return require_schema(
        spark.read.parquet(table_path(data_dir, table)), SCHEMAS[table], table
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream, using its declared schema."""
    # A file stream source cannot take a single file path, but it accepts a glob that matches only that path.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    pattern = table_path(escaped_dir, "{" + table + "}")
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def _widen_type(dtype: str) -> str:
    return re.sub(r"\b(tiny|small)?int\b", "bigint", dtype).replace("float", "double")
