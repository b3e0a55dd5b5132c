"""Tests that corpus-wide counts are exact for any number of hops and that per-node shuffle output is bounded."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import counting
from tablewright.llm.counting import BLOCK_BYTES, CorpusCounter, KeyCounts, plan_hops
from tablewright.llm.language_model import score_documents
from tablewright.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, corpus, random_text, words_of
from tests.support import assert_rows_equal

# A third of the generated texts end with the same passage.
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        f"{random_text(n, 40, 'ab')} {random_text(99, 20) * (n % 3 == 0)}"
        for n in range(60)
    ],
]


@pytest.mark.parametrize(
    ("size", "n_hops"), [(1, 1), (30e9, 1), (1e12, 2), (100e12, 2), (1e15, 3)]
)
def test_hop_plan_covers_all_buckets_with_little_overhead(size, n_hops):
    n_buckets = int(size // BLOCK_BYTES) + 1
    hops = plan_hops(n_buckets)
    assert len(hops) == n_hops and all(
        hop.fan_out <= counting.MOST_FAN_OUT for hop in hops
    )
    assert n_buckets <= hops[0].reach <= 1.05 * n_buckets and hops[-1].stride == 1


def test_shuffle_output_per_block_is_bounded_regardless_of_corpus_size():
    keys, routes = np.random.default_rng(0).integers(
        2**64, size=(2, 10**6), dtype=np.uint64
    )
    key_counts = KeyCounts(keys, routes, np.ones(len(keys), np.int64))
    small_corpus_requests = plan_hops(60)[0].send(key_counts, 7)
    for hop in plan_hops(int(100e12 / BLOCK_BYTES)):
        requests = hop.send(key_counts, 7)
        assert (
            len(requests) <= counting.MOST_FAN_OUT
            and requests.nbytes < 1.5 * small_corpus_requests.nbytes
        )


@pytest.mark.parametrize(("fan_out", "n_hops"), [(5, 2), (3, 3)])
def test_multi_hop_counts_match_brute_force(spark, monkeypatch, fan_out, n_hops):
    monkeypatch.setattr(counting, "MOST_FAN_OUT", fan_out)
    docs = corpus(spark, TEXTS)
    words_by_doc = list(map(words_of, TEXTS))
    assert len(CorpusCounter(docs, 3000).hops) == n_hops

    bigrams = [list(zip(words, words[1:], strict=False)) for words in words_by_doc]
    counts = Counter(gram for doc in bigrams for gram in doc)
    covered = [
        {
            i + offset
            for i, gram in enumerate(doc)
            if counts[gram] > 1
            for offset in (0, 1)
        }
        for doc in bigrams
    ]
    cleaned_df = remove_repeated_passages(docs, window=2, block_bytes=3000)
    assert_rows_equal(
        cleaned_df.select("doc_id", "n_removed"), list(enumerate(map(len, covered)))
    )


def test_multi_hop_counting_preserves_language_model_scores(spark, monkeypatch):
    def compute_scores():
        return score_documents(
            corpus(spark, TEXTS), F.col("doc_id") % 3 == 1, block_bytes=3000
        )

    single_hop_scores = compute_scores().collect()
    monkeypatch.setattr(counting, "MOST_FAN_OUT", 5)
    assert_rows_equal(compute_scores(), single_hop_scores)


def test_task_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(counting, "TASK_BYTES", 1000)
    assert CorpusCounter(corpus(spark, ["x" * 984] * 50)).tasks == 50
