"""Select documents that resemble a target dataset using importance resampling (Xie et al. 2023).

The first pass counts hashed n-grams in the corpus and in the target. The log ratio of their relative frequencies
gives one value per bucket, which a second pass uses to weight each document. Adding Gumbel noise and taking the
top scores then samples documents without replacement, with probabilities that increase with their weights.

Log ratios, weights and scores are fixed-point integers, in thousandths of a natural log unit. This makes sums
order-independent and allows ranking by radix sort. Only ids and numeric values are shuffled, never text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.arrays import slice_batches
from tablewright.llm.corpus import (
    wrap_records,
    ensure_unique_ids,
    read_corpus_table,
    prepare_texts,
)
from tablewright.llm.draws import RANDOM_INT_BOUND, hash_random_ints
from tablewright.llm.hashed_ngrams import NgramHasher
from tablewright.llm.radix_sort import descending_key, with_radix_rank
from tablewright.llm.words import SLICE_BYTES
from tablewright.operators.joins import broadcast_if_small
from tablewright.runtime import checkpoint, run_concurrently

_FIXED_POINT_SCALE = 1000
_WEIGHT_SCHEMA = "doc_id long, n_words long, n_features long, weight long"


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings to sample ``percent`` (rounded down) of documents with at least ``fewest_words``, scored on ``features``."""

    percent: float = 10
    fewest_words: int = 20
    seed: int = 2024
    features: NgramHasher = NgramHasher()

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("A draw takes 0 to 100 percent.")


DEFAULT_RESAMPLING_CONFIG = ResamplingConfig()


def resampling_report(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: float = 10,
    longest_ngram: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """Report each document's importance weight against the benchmark, and its rank if it is sampled."""
    docs, target = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    config = ResamplingConfig(percent, seed=seed, features=NgramHasher(longest_ngram))
    return rank_by_importance(docs, target, config).drop("n_words")


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Return the documents sampled by :func:`rank_by_importance`, with all their columns."""
    sampled_ids = (
        rank_by_importance(docs, target, config)
        .filter(F.col("rank").isNotNull())
        .select("doc_id")
    )
    return (
        wrap_records(ensure_unique_ids(docs))
        .join(broadcast_if_small(sampled_ids), "doc_id", "left_semi")
        .select("record.*")
    )


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, a 1-based ``rank``.

    The weight is the mean log ratio of the document's features, rounded down. The score adds noise derived
    deterministically from the seed and the id. The top scores are sampled, with ties broken by the smaller id.

    Text that is null or has no words has no features and a weight of 0. Text is never truncated. Ids are handled by
    :func:`ensure_unique_ids`, so duplicate rows count once, whereas every ``text`` in ``target`` counts. An empty
    target favours no bucket, and an empty corpus returns no rows. Other columns are ignored.
    """
    (random_int,) = hash_random_ints("doc_id", config.seed, 1)
    noise = F.floor(
        -_FIXED_POINT_SCALE * F.log(-F.log((random_int + 0.5) / RANDOM_INT_BOUND))
    )
    scored = checkpoint(
        compute_importance_weights(docs, target, config.features).withColumn(
            "score", F.col("weight") + noise
        )
    )

    is_eligible = F.col("n_words") >= config.fewest_words
    sample_size = math.floor(
        scored.filter(is_eligible).count() * Fraction(str(config.percent)) / 100
    )
    ranked = with_radix_rank(
        scored.filter(is_eligible), [descending_key("score"), "doc_id"]
    )
    with_sample_rank = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return with_sample_rank.unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    )


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, hasher: NgramHasher
) -> DataFrame:
    """Compute the first four columns of :func:`rank_by_importance`, which involve no randomness."""
    texts = prepare_texts(docs)
    corpus_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: count_features_by_bucket(texts, hasher),
        lambda: count_features_by_bucket(target, hasher),
    )
    # Add-one smoothing keeps a feature that is missing from either side from dominating the weight.
    corpus_smoothed = corpus_counts + 1.0
    target_smoothed = target_counts + 1.0
    log_ratios = np.floor(
        _FIXED_POINT_SCALE
        * np.log(
            target_smoothed
            * corpus_smoothed.sum()
            / (corpus_smoothed * target_smoothed.sum())
        )
    )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ngrams = hasher.of(batch["text"])
            counts = np.bincount(ngrams.text, minlength=len(batch))
            totals = np.bincount(
                ngrams.text, log_ratios.take(ngrams.bucket), len(batch)
            ).astype(np.int64)
            metrics = {
                "n_words": ngrams.n_words,
                "n_features": counts,
                "weight": totals // np.maximum(counts, 1),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **metrics})

    return texts.mapInArrow(compute_weights, _WEIGHT_SCHEMA)


def count_features_by_bucket(texts: DataFrame, hasher: NgramHasher) -> np.ndarray:
    """Count the features of the ``text`` column per hash bucket. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(hasher.buckets, np.int64)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            np.add.at(counts, hasher.of(batch["text"]).bucket, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = (
        texts.select("text").dropna().mapInArrow(count_partition, "bucket long, n long")
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(hasher.buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals
