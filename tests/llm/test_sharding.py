"""Test that shards are balanced by byte size, complete and contiguously numbered."""

import zlib

import pytest
from pyspark.sql import functions as F

from tablewright.llm import sharding
from tablewright.llm.sharding import assign_shards, shard_manifest
from tests.llm.support import EDGE_CASE_TEXTS, corpus, random_text
from tests.support import assert_rows_equal, local, read_rows


def assert_shards_balanced(assignments, n_shards, tolerance):
    sizes = (
        assignments.groupby("shard")["size"]
        .sum()
        .reindex(range(n_shards), fill_value=0)
    )
    assert sizes.sum() == assignments["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= tolerance * sizes.mean() + assignments[
        "size"
    ].max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus where a third of the rows share one text and many other texts appear twice."""
    duplicate_pairs = [random_text(n // 2, n // 2 % 30 + 2) for n in range(4000)]
    return corpus(
        spark, [*EDGE_CASE_TEXTS[:-1], *duplicate_pairs, *[random_text(0, 20)] * 2000]
    )


def test_splits_hot_key_and_colocates_other_duplicates(docs, as_if_large):
    assignments = local(assign_shards(docs, 10), "doc_id")
    assert assignments.index.tolist() == list(range(docs.count()))
    assert_shards_balanced(assignments, 10, 0.01)
    shards_per_text = assignments.groupby("text").shard.nunique()
    assert shards_per_text[random_text(0, 20)] >= 3 and (shards_per_text > 1).sum() < 10
    assert assignments.equals(local(assign_shards(docs.repartition(5), 10), "doc_id"))


def test_shards_match_exact_range_partitioning_within_tolerance(docs):
    hashed_df = docs.withColumn(
        "hashed", F.xxhash64(F.lit(0), F.coalesce("text", F.lit("")))
    )
    assignments = local(assign_shards(hashed_df, 10)).sort_values(["hashed", "doc_id"])
    assert (
        assignments.shard.is_monotonic_increasing
        and (assignments.slot == assignments.groupby("shard").cumcount()).all()
    )
    sizes = assignments.text.fillna("").map(lambda text: len(text.encode()) + 16)
    midpoints = sizes.cumsum() - sizes / 2
    shard_bytes = sizes.sum() / 10
    margin = (0.01 * shard_bytes + sizes.max()) / 2
    assert assignments.shard.between(
        (midpoints - margin) // shard_bytes, (midpoints + margin) // shard_bytes
    ).all()


def test_duplicates_within_size_tolerance_share_a_shard(spark):
    assignments = local(
        assign_shards(
            corpus(spark, [random_text(n % 500, 10) for n in range(4000)]),
            20,
            tolerance=0.1,
        )
    )
    assert_shards_balanced(assignments, 20, 0.1)
    assert (assignments.groupby("text").shard.nunique() == 1).all()


def test_reshards_table_with_very_long_text(spark):
    docs_df = corpus(spark, ["é" * 2_000_000, *[random_text(n, 5) for n in range(20)]])
    resharded_df = assign_shards(assign_shards(docs_df, 2), 3)
    assert resharded_df.columns == ["doc_id", "text", "size", "shard", "slot"]
    assert_rows_equal(
        resharded_df.drop("text"), assign_shards(docs_df, 3).drop("text").collect()
    )
    assert resharded_df.filter("doc_id = 0").select(
        F.length("text"), "size"
    ).first() == (2_000_000, 4_000_016)


def test_oversized_ranges_are_subdivided(docs, monkeypatch):
    monkeypatch.setattr(sharding, "_OVERSAMPLING", 1.3)
    assert_shards_balanced(local(assign_shards(docs, 30, tolerance=0.1)), 30, 0.1)


def test_fewer_documents_than_shards(spark):
    assignments = local(assign_shards(corpus(spark, EDGE_CASE_TEXTS), 40))
    assert len(assignments) == len(EDGE_CASE_TEXTS)
    assert_shards_balanced(assignments, 40, 0.01)


def test_job_writes_documents_partitioned_by_shard(spark, sample_dir, tmp_path):
    manifest_df = shard_manifest(spark, sample_dir, str(tmp_path))
    docs = read_rows(sample_dir, "documents")
    assert_shards_balanced(local(manifest_df), 40, 0.01)
    assert_rows_equal(
        manifest_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        [
            (
                doc["doc_id"],
                len(text_bytes := doc["text"].encode()) + 16,
                zlib.crc32(text_bytes),
                "bytes",
                None,
            )
            for doc in docs
        ],
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 40
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(*docs[0]),
        [doc.values() for doc in docs],
    )
