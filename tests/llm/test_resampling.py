"""Test importance weights, radix sort and resampling against pure Python reference implementations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm.hashed_ngrams import NgramHasher, crc32_of_spans
from tablewright.llm.radix_sort import descending_key, with_radix_rank
from tablewright.llm.resampling import (
    ResamplingConfig,
    rank_by_importance,
    resample_documents,
    resampling_report,
)
from tablewright.runtime import create_local_df
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    corpus,
    lower,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, read_rows


def reference_resample(texts, target_texts, config):
    n_buckets = config.features.buckets

    def extract_features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        ngram_sizes = range(1, config.features.longest + 1)
        ngrams = [
            " ".join(words[start : start + n])
            for n in ngram_sizes
            for start in range(len(words) - n + 1)
        ]
        return len(words), [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]

    features_by_doc = {doc_id: extract_features(text) for doc_id, text in texts.items()}
    source_counts = Counter(
        bucket for _, buckets in features_by_doc.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in extract_features(text)[1]
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, (n_words, buckets) in features_by_doc.items():
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        uniform = (
            int(hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            + 0.5
        ) / 2**32
        rows.append(
            (
                doc_id,
                n_words,
                len(buckets),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
            )
        )
    eligible = sorted(
        (-row[4], row[0]) for row in rows if row[1] >= config.fewest_words
    )
    sampled = eligible[: int(config.percent * len(eligible) // 100)]
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(sampled, start=1)}
    return [(*row, ranks.get(row[0])) for row in rows]


@given(st.lists(st.binary(max_size=120)))
def test_checksums_match_zlib(spans):
    offsets = np.cumsum([0, *map(len, spans)])
    checksums = crc32_of_spans(
        np.frombuffer(b"".join(spans), np.uint8), offsets[:-1], offsets[1:]
    )
    assert checksums.tolist() == [zlib.crc32(span) for span in spans]


def test_report_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    expected = reference_resample(
        texts,
        [row["text"] for row in read_rows(sample_dir, "benchmark")],
        ResamplingConfig(),
    )
    report_df = resampling_report(spark, sample_dir)
    assert report_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert sorted(report_df.collect()) == sorted((row[0], *row[2:]) for row in expected)


def test_longer_ngrams_on_edge_case_and_very_long_texts(spark, as_if_large):
    random_texts = [random_text(n, n, "abc") for n in range(60)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                "A-b_c`d{e 0/9:Z@[",
                random_text(1, 200_000),
                "語" * 500_000,
            ],
            start=-20,
        )
    )
    target_texts = [None, "", *[random_text(5, 50, "ab")] * 2, "École word"]
    config = ResamplingConfig(
        percent=37.5, fewest_words=2, seed=5, features=NgramHasher(3, 257)
    )
    assert_rows_equal(
        rank_by_importance(corpus(spark, texts), corpus(spark, target_texts), config),
        reference_resample(texts, target_texts, config),
    )


def test_breaks_ties_by_smallest_id_and_allows_empty_target(spark):
    texts = dict.fromkeys(range(3000), "the same words")
    config = ResamplingConfig(percent=100, fewest_words=0)
    expected = reference_resample(texts, [], config)
    assert len({row[4] for row in expected}) < 2500
    assert_rows_equal(
        rank_by_importance(corpus(spark, texts), corpus(spark, []), config), expected
    )


def test_sampled_documents_resemble_target_and_preserve_columns(spark):
    docs_df = corpus(
        spark, [random_text(n, 60, "ab" if n % 5 == 0 else "yz") for n in range(500)]
    )
    docs_df = with_colliding_columns(
        docs_df.union(docs_df).withColumns(
            {"rank": F.lit("first"), "score": F.lit(None)}
        )
    )
    sampled_df = resample_documents(
        docs_df, corpus(spark, [random_text(n, 500, "ab") for n in range(1000, 1100)])
    )
    rows = sampled_df.collect()
    assert sampled_df.columns == docs_df.columns and all(
        row[name] == "theirs" for row in rows for name in COLLIDING_COLUMN_NAMES
    )
    assert (
        len({row.doc_id for row in rows}) == len(rows) == 50
        and sum(row.doc_id % 5 == 0 for row in rows) > 40
    )


@pytest.mark.parametrize(("extreme", "digit_bits"), [(40, 3), (2**63 - 1, 16)])
def test_radix_rank_matches_comparison_sort(spark, extreme, digit_bits):
    rng = random.Random(1)
    scores = [
        extreme,
        -extreme - 1,
        *[7] * 200,
        *[rng.randint(-extreme, extreme) for _ in range(300)],
    ]
    rows = list(zip(scores, rng.sample(range(-250, 260), len(scores)), strict=True))
    df = create_local_df(spark, rows, "position long, block int")
    ranked_df = with_radix_rank(
        df, [descending_key("position"), "block"], digit_bits=digit_bits, block_rows=37
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert sorted(ranked_df.collect(), key=lambda row: row[2]) == [
        (*row, n) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_radix_rank_handles_ties_and_empty_input_and_rejects_null_keys(spark):
    df = spark.range(50).withColumns({"key": F.lit(3), "rank": F.lit("theirs")})
    assert sorted(
        row["rank"] for row in with_radix_rank(df, ["key"], block_rows=8).collect()
    ) == list(range(1, 51))
    assert with_radix_rank(df.limit(0), ["key"]).collect() == []
    with pytest.raises(ValueError, match="null"):
        with_radix_rank(df, [F.nullif("id", F.lit(4))])
