"""Ingestion of daily cumulative solar meter readings from plain or zipped CSV files in mixed formats.

A date may be uploaded several times. Deduplication prefers the latest upload, then the largest value,
then the smallest path. The result is order-independent, so uploads can be merged incrementally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_iso_date
from tablewright.functions.numbers import or_zero
from tablewright.functions.text import nullify_placeholders, parse_decimal
from tablewright.operators.joins import join_lookup
from tablewright.operators.series import difference, interpolate_gaps
from tablewright.plans.uploads.files import read_uploads
from tablewright.runtime import checkpoint, spread, run_concurrently
from tablewright.sources.commits import CommitLog
from tablewright.sources.landing import read_csv_lines
from tablewright.sources.outputs import OutputStore
from tablewright.sources.parts import (
    NUM_BUCKETS,
    TableLayout,
    PartitionedTables,
    collect_partitions,
)

# Value that a meter reports in place of a missing reading.
MISSING_READING_SENTINEL = -1

READINGS_SCHEMA = """
    meter string, reading_date date, cum_power double, source_path string, n_versions bigint,
    arrived_at timestamp_ntz"""
STATUS_SCHEMA = (
    "meter string, n_dates bigint, n_lost bigint, last_date date, last_cum_power double"
)

_MONTHLY_STATUS_SCHEMA = f"{STATUS_SCHEMA}, origin string"
_UPLOAD_PATH_PATTERN = r"(?s)\Ameters/([^/]+)/.*\.(csv|zip)\z"
_UPLOAD_KEY = ["file_path", "arrived_at"]


def filter_meter_uploads(files: DataFrame) -> DataFrame:
    """Filter a files table to the CSV and ZIP uploads under ``meters/<meter>/``."""
    is_meter_upload = F.col("file_path").startswith("meters/") & F.col(
        "file_path"
    ).rlike(_UPLOAD_PATH_PATTERN)
    return spread(files.filter(is_meter_upload), "file_path")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one row per data line or corrupt archive. Rows with a null ``problem`` are valid readings."""
    # Dates and numbers are ASCII, so Latin-1 decodes them correctly in any file without a byte order mark.
    lines = read_csv_lines(uploads, "latin-1").withColumn(
        "separator", F.regexp_extract("header", r"[,;\t]", 0)
    )

    def extract_field(position: int) -> Column:
        prefix = F.call_function(
            "substring_index", F.col("line"), F.col("separator"), F.lit(position)
        )
        return F.call_function("substring_index", prefix, F.col("separator"), F.lit(-1))

    parse_error = (
        F.when(F.col("damage").isNotNull(), F.col("damage"))
        .when(F.col("separator") == "", "no separator in the header")
        .when(F.col("reading_date").isNull(), "not a date")
        .when(F.col("cum_power").isNull(), "not a number")
    )
    return (
        lines.withColumns(
            {
                "reading_date": parse_iso_date(extract_field(1)),
                "cum_power": parse_decimal(extract_field(2)),
            }
        )
        .withColumn("problem", parse_error)
        .withColumn("line", F.when(F.col("problem").isNotNull(), F.col("line")))
        .drop("damage", "header", "separator")
    )


def extract_valid_readings(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_uploads`, each as one version of a meter's reading for a date."""
    return parsed.dropna(subset=["reading_date", "cum_power"]).select(
        _extract_meter_id().alias("meter"),
        "reading_date",
        "cum_power",
        F.col("file_path").alias("source_path"),
        F.lit(1).cast("long").alias("n_versions"),
        "arrived_at",
    )


def deduplicate_readings(versions: DataFrame) -> DataFrame:
    """Keep the highest-priority version for each meter and date, along with the total version count."""
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("arrived_at")
    preferred_version = F.min(
        F.struct(age, -F.col("cum_power"), "source_path", "cum_power", "arrived_at")
    )
    deduplicated = versions.groupBy("meter", "reading_date").agg(
        preferred_version.alias("won"), F.sum("n_versions").alias("n_versions")
    )
    return deduplicated.select(
        "meter",
        "reading_date",
        "won.cum_power",
        "won.source_path",
        "n_versions",
        "won.arrived_at",
    )


@dataclass(frozen=True)
class ReadingsTable:
    """A table of readings keyed by meter and date, which also tracks processed uploads and quarantined lines.

    Readings are partitioned by month and meter bucket, and stored alongside a monthly summary per
    meter. A merge reads and writes only the partitions and buckets affected by its uploads.
    """

    log: CommitLog
    buckets: int = NUM_BUCKETS

    def readings(self) -> DataFrame:
        """Return the current readings."""
        return PartitionedTables(self.log).read("readings", READINGS_SCHEMA)

    def status(self) -> DataFrame:
        """Return each meter's date count, missing reading count and latest non-missing reading."""
        return (
            PartitionedTables(self.log)
            .read("months", STATUS_SCHEMA)
            .groupBy("meter")
            .agg(*_status_aggregations())
        )

    def quarantine(self) -> DataFrame:
        """Return all malformed lines and corrupt archives so far, with their location and error reason."""
        schema = "file_path string, member string, line_number int, line string, problem string"
        return self.log.read_all("quarantine", schema)

    def merge(self, files: DataFrame) -> None:
        """Atomically upsert the readings from any meter uploads in ``files`` that have not been merged yet."""
        tables = PartitionedTables(self.log, self.buckets)
        parsed = checkpoint(
            parse_uploads(_filter_new_uploads(filter_meter_uploads(files), tables))
        )
        uploads = parsed.select(
            *_UPLOAD_KEY, tables.bucket_of(_extract_meter_id()).alias("part")
        ).distinct()
        if not (affected_buckets := collect_partitions(uploads)):
            return
        month = F.substring_index(F.col("reading_date").cast("string"), "-", 2)
        partition_key = F.concat_ws("_", month, tables.bucket_of("meter"))
        new_readings = extract_valid_readings(parsed)
        affected_partitions = collect_partitions(
            new_readings.withColumn("part", partition_key)
        )
        merged = deduplicate_readings(
            new_readings.unionByName(
                tables.read("readings", READINGS_SCHEMA, affected_partitions)
            )
        )
        summaries = tables.read("months", _MONTHLY_STATUS_SCHEMA, affected_buckets)
        # A summary's bucket may have been split since it was written, so only the month in `origin` is still reliable.
        current_partition_key = F.concat_ws(
            "_", F.substring_index("origin", "_", 1), tables.bucket_of("meter")
        )
        unchanged_summaries = summaries.filter(
            ~current_partition_key.isin(affected_partitions)
        )

        def write_readings() -> None:
            tables.replace(commit, "readings", merged.withColumn("part", partition_key))
            daily_status = _readings_to_status(
                tables.read("readings", READINGS_SCHEMA, affected_partitions)
            )
            monthly_status = (
                daily_status.groupBy("meter", partition_key.alias("origin"))
                .agg(*_status_aggregations())
                .unionByName(unchanged_summaries)
            )
            tables.replace(
                commit,
                "months",
                monthly_status.withColumn("part", tables.bucket_of("meter")),
            )

        layouts = {
            "readings": TableLayout(READINGS_SCHEMA, ["meter"]),
            "months": TableLayout(_MONTHLY_STATUS_SCHEMA, ["meter"]),
            "uploads": TableLayout(uploads.drop("part").schema, [_extract_meter_id()]),
        }
        with self.log.commit() as commit:
            run_concurrently(
                self.log.spark,
                write_readings,
                lambda: tables.append(commit, "uploads", uploads, affected_buckets),
                lambda: commit.write(
                    "quarantine",
                    parsed.dropna(subset="problem").drop("reading_date", "cum_power"),
                ),
            )
            tables.publish(commit, layouts)


def compute_daily_output(readings: DataFrame) -> DataFrame:
    """Interpolate missing readings into ``repaired`` and add ``output``, the change since the previous reading."""
    interpolated = interpolate_gaps(
        readings,
        ["meter"],
        "reading_date",
        nullify_placeholders("cum_power", MISSING_READING_SENTINEL),
        "repaired",
    )
    return interpolated.withColumns(
        {
            "is_repaired": (F.col("cum_power") == MISSING_READING_SENTINEL)
            & F.col("repaired").isNotNull(),
            "output": difference(
                "repaired", Window.partitionBy("meter").orderBy("reading_date")
            ),
        }
    )


def meter_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    raw_folder: bool = False,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge new meter uploads into the readings table in the output folder, and return that table.

    Malformed lines and corrupt archives are quarantined. Reruns merge only newly arrived uploads.
    ``buckets`` is the initial number of meter buckets, which split as the table grows.
    """
    table = ReadingsTable(
        CommitLog(
            spark, OutputStore.of(spark, out_dir, "meter_file_ingest").path("meters")
        ),
        buckets,
    )
    table.merge(read_uploads(spark, data_dir, raw_folder))
    return table.readings().drop("arrived_at")


def meter_monthly_output(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    raw_folder: bool = False,
) -> DataFrame:
    """Compute each meter's monthly energy output after interpolating missing readings.

    Writes ``daily`` and ``monthly``.
    """
    outputs = OutputStore.of(spark, out_dir, "meter_monthly_output")
    versions = extract_valid_readings(
        parse_uploads(filter_meter_uploads(read_uploads(spark, data_dir, raw_folder)))
    )
    readings = deduplicate_readings(versions).select(
        "meter", "reading_date", "cum_power"
    )
    daily = outputs.write("daily", compute_daily_output(readings))
    monthly = daily.groupBy(
        "meter", F.trunc("reading_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_readings"),
        F.count_if("is_repaired").alias("n_repaired"),
        or_zero(F.sum("output")).alias("energy"),
    )
    return outputs.write("monthly", monthly)


def _extract_meter_id() -> Column:
    return F.substring_index(F.substring_index("file_path", "/", 2), "/", -1)


def _filter_new_uploads(uploads: DataFrame, tables: PartitionedTables) -> DataFrame:
    """Drop uploads that were already merged. Keys are anti-joined first to avoid shuffling file contents."""
    if not tables.folders:
        return uploads
    upload_keys = checkpoint(
        uploads.select(
            *_UPLOAD_KEY, tables.bucket_of(_extract_meter_id()).alias("part")
        )
    )
    processed_keys = tables.read(
        "uploads", upload_keys.drop("part").schema, collect_partitions(upload_keys)
    )
    return join_lookup(
        uploads,
        upload_keys.join(processed_keys, _UPLOAD_KEY, "left_anti"),
        _UPLOAD_KEY,
        "left_semi",
    )


def _readings_to_status(readings: DataFrame) -> DataFrame:
    """Add per-reading status columns, ready to be combined by :func:`_status_aggregations`."""
    is_missing = F.col("cum_power") == MISSING_READING_SENTINEL
    last_reading_cols = {
        "last_date": F.when(~is_missing, F.col("reading_date")),
        "last_cum_power": F.col("cum_power"),
    }
    return readings.withColumns(
        {"n_dates": F.lit(1), "n_lost": is_missing.cast("int"), **last_reading_cols}
    )


def _status_aggregations() -> list[Column]:
    counts = [F.sum(name).alias(name) for name in ("n_dates", "n_lost")]
    last_value = F.max_by("last_cum_power", "last_date")
    return [
        *counts,
        F.max("last_date").alias("last_date"),
        last_value.alias("last_cum_power"),
    ]
