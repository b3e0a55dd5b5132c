"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import itertools
import random

import pytest

from tablewright.llm import near_dedup
from tablewright.llm.near_dedup import (
    SimilarityConfig,
    find_near_duplicate_groups,
    near_duplicate_report,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    lower,
    random_text,
    reference_connected_components,
    words_of,
)
from tests.support import assert_rows_equal, read_rows


def reference_duplicate_groups(texts, threshold_percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in components.items()
    ]


@pytest.mark.parametrize("percent", [85, 60])
def test_groups_match_brute_force(spark, as_if_large, percent):
    long_text = random_text(1, 30_000)
    boilerplate = random_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 0, 300).upper(),
        "la " * 5,
        "la " * 500,
    ]
    # One pair with a Jaccard similarity of exactly 0.85, and one just below it.
    texts += [
        random_text(3, 104),
        random_text(3, 89),
        random_text(4, 104),
        random_text(4, 88),
    ]
    # A cluster near the threshold, a transitive chain whose endpoints do not overlap, and mostly boilerplate texts.
    texts += [
        replace_random_words(random_text(5, 200), seed, 1 + seed % 6)
        for seed in range(90)
    ]
    texts += [
        " ".join(random_text(6, 400).split()[start : start + 100])
        for start in range(0, 300, 7)
    ]
    texts += [
        f"{boilerplate} {random_text(100 + seed, seed % 30)}" for seed in range(90)
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        corpus(spark, texts), SimilarityConfig(percent / 100), tile_shingles=20_000
    )
    assert_rows_equal(
        groups_df, reference_duplicate_groups(dict(enumerate(texts)), percent)
    )


def test_verification_cost_is_linear_with_large_cluster_and_shared_boilerplate(
    spark, monkeypatch
):
    verified_counts = []
    original_in_tile_order = near_dedup.in_tile_order
    monkeypatch.setattr(
        near_dedup,
        "in_tile_order",
        lambda df: verified_counts.append(df.count()) or original_in_tile_order(df),
    )
    near_duplicates = [
        replace_random_words(random_text(0, 300), seed, 1) for seed in range(1500)
    ]
    boilerplate_texts = [
        f"{random_text(1, 60)} {random_text(10 + seed, 150)}" for seed in range(1500)
    ]
    groups_df = find_near_duplicate_groups(
        corpus(
            spark, [*near_duplicates, *boilerplate_texts, *[random_text(2, 50)] * 1500]
        )
    )
    assert groups_df.filter("kept").count() == 1 + 1500 + 1
    assert sum(verified_counts) < 4 * len(near_duplicates)


def test_candidate_filter_allows_for_sketch_estimation_error():
    assert 0.55 < SimilarityConfig(0.85).least_estimate() < 0.65
    assert SimilarityConfig(0.85, sketch_size=256).least_estimate() > 0.7
    assert SimilarityConfig(1.0).least_estimate() == 1


def test_report_matches_reference_on_sample_tables(spark, tiny_dir):
    expected = reference_duplicate_groups(
        {doc["doc_id"]: doc["text"] for doc in read_rows(tiny_dir, "documents")}, 85
    )
    assert not all(kept for *_, kept in expected)
    assert_rows_equal(near_duplicate_report(spark, tiny_dir), expected)
