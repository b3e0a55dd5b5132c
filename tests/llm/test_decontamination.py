"""Tests that winnowing finds exactly the same overlaps as an exhaustive sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.llm.decontamination import (
    benchmark_overlap_report,
    find_benchmark_overlaps,
    winnow,
)
from tablewright.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, corpus, lower, random_text
from tests.support import assert_rows_equal, read_rows


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_overlaps(texts, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = split(text)
        hits = [
            (i, i + n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        matched_ids = {
            item_id for start, end in hits for item_id in ngram_index[words[start:end]]
        } - {None}
        yield doc_id, len(words), len(
            {position for hit in hits for position in range(*hit)}
        ), sorted(matched_ids)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("window", [10, 3])
def test_overlaps_match_brute_force(spark, as_if_large, window):
    rng = random.Random(window)
    items = [(n, random_text(n, n)) for n in range(1, 16)]
    items += [
        (20, None),
        (21, "..."),
        (None, random_text(22, 12)),
        (15, random_text(23, 12)),
        (24, random_text(15, 15)),
        (25, "ΟΔΟΣ Α"),
    ]
    items += [
        (26, "la " * 12),
        (27, "École"),
        *[(30 + n, " ".join(rng.choices("ab", k=n))) for n in (8, 11, 14)],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la, " * 5000,
        f"{random_text(99, 50_000)} {items[11][1]}",
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(10)]
    for _, text in items[:15] * 4:
        words = text.upper().split()[rng.randrange(2) : rng.randrange(9, 16)]
        prefix = random_text(rng.random(), rng.randrange(9))
        suffix = random_text(rng.random(), rng.randrange(3))
        texts.append(f"{prefix} {'; '.join(words)} {suffix}")
    texts = dict(enumerate([*texts, random_text(22, 12)]))
    overlaps_df = find_benchmark_overlaps(
        corpus(spark, texts), benchmark(spark, items), window
    )
    expected = [
        (doc_id, n_hit, ids)
        for doc_id, _, n_hit, ids in reference_overlaps(texts, items, window)
        if n_hit
    ]
    assert_rows_equal(overlaps_df.select("doc_id", "n_hit", "item_ids"), expected)


def test_hits_extend_to_maximal_spans(spark):
    overlaps_df = find_benchmark_overlaps(
        corpus(spark, ["x A, b; c d e y b c d"]),
        benchmark(spark, [(7, "a b c d e")]),
        3,
    )
    assert_rows_equal(
        overlaps_df.select("spans", "item_ids", "n_hit"), [([(1, 6), (7, 10)], [7], 8)]
    )


def test_empty_benchmark_has_no_overlaps(spark):
    assert find_benchmark_overlaps(
        corpus(spark, ["a b c"]), benchmark(spark, [])
    ).isEmpty()


def test_winnowing_density_is_about_one_third(spark):
    n_fingerprints = (
        corpus(spark, [random_text(0, 3000)])
        .select(F.size(winnow(F.split("text", " "), 10)))
        .first()[0]
    )
    assert 900 < n_fingerprints < 1100


def test_report_matches_reference_on_sample_tables(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    items = [
        (item["item_id"], item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n, n_hit, ids in reference_overlaps(texts, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_overlap_report(spark, sample_dir), expected)
