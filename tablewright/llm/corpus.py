"""Corpus table schemas and helpers for reading, deduplicating and filtering documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.runtime import spread
from tablewright.sources.tables import require_schema, table_path

log = logging.getLogger(__name__)

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "benchmark": "text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

_SIGN_BIT = -(2**63)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table and validate the columns required by every job."""
    return require_schema(
        spark.read.parquet(table_path(data_dir, table)), SCHEMAS[table], table
    )


def ensure_unique_ids(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Ensure every row has a unique, non-null ID. All operators in this package apply this to their input.

    Null IDs are replaced with a negative hash of the content. Rows are then deduplicated by ID, keeping
    the one with the maximum content value; a warning reports how many distinct content values were dropped.
    If the IDs are already unique and non-null, this costs only one scan of the ID column.
    """
    df = df.withColumn(key, F.col(key).cast("long"))
    if (
        df.groupBy(key)
        .count()
        .filter((F.col("count") > 1) | F.col(key).isNull())
        .isEmpty()
    ):
        return df
    keyed_df = df.withColumn(
        key, F.coalesce(key, F.xxhash64(content_col).bitwiseOR(_SIGN_BIT))
    )
    duplicate_keys_df = keyed_df.groupBy(key).count().filter(F.col("count") > 1)
    joined_df = join_lookup(wrap_records(keyed_df, key), duplicate_keys_df, [key])
    max_record = F.max_by(
        "record", F.struct(F.col("record")[content_col], F.to_json("record"))
    )
    duplicates_df = joined_df.filter(F.col("count").isNotNull())
    counts_df = duplicates_df.groupBy(key).agg(
        F.count_distinct(F.xxhash64(F.col("record")[content_col])).alias("n")
    )
    if dropped_count := counts_df.agg(F.sum(F.col("n") - 1)).first()[0]:
        log.warning(
            "Left out %d distinct values of %s that share their %s with another.",
            dropped_count,
            content_col,
            key,
        )
    deduped_df = duplicates_df.groupBy(key).agg(max_record.alias("record"))
    return (
        joined_df.filter(F.col("count").isNull())
        .select("record.*")
        .unionByName(deduped_df.select("record.*"))
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return each unique ``doc_id`` and its ``text``, partitioned for expensive per-row work. Null text becomes empty."""
    return spread(
        ensure_unique_ids(docs.select("doc_id", "text")).fillna({"text": ""}), "doc_id"
    )


def wrap_records(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the key plus the full row as a ``record`` struct, so input columns cannot collide with temporary ones."""
    return df.select(key, F.struct("*").alias("record"))


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join the documents against ``rejected_df`` on ``doc_id``, preserving all their columns."""
    rejected_ids_df = broadcast_if_small(rejected_df.select("doc_id"))
    return (
        ensure_unique_ids(docs)
        .alias("kept")
        .join(
            rejected_ids_df.alias("gone"),
            F.expr("kept.doc_id = gone.doc_id"),
            "left_anti",
        )
    )
