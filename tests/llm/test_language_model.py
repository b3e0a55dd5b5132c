"""Tests for n-gram automaton scores against a Counter-based implementation of the interpolation formula."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.llm.language_model import language_model_scores, score_documents
from tests.llm.support import EDGE_CASE_TEXTS, corpus, lower, random_text, words_of
from tests.support import assert_rows_equal, local, read_rows

COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
]


def reference_scores(texts, is_held_out, order):
    padded_docs = {
        doc_id: (" begin", *words_of(lower(text)), " end")
        for doc_id, text in texts.items()
    }
    train_docs = [
        tokens for doc_id, tokens in padded_docs.items() if not is_held_out(doc_id)
    ]
    counts = Counter(
        doc[i : i + n]
        for doc in train_docs
        for n in range(1, order + 1)
        for i in range(len(doc) - n + 1)
    )
    tokens = [token for doc in train_docs for token in doc[1:]]
    smoothed_total = len(tokens) + 0.5 * (len(set(tokens)) + 1)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / smoothed_total
        context_count = counts[ngram[:-1]]
        weight = 0.5 * context_count / (context_count + 4)
        return weight * counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    for doc_id, doc in padded_docs.items():
        ngrams = [doc[max(end - order, 0) : end] for end in range(2, len(doc) + 1)]
        n_known = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score, score = (
            sum(math.log10(probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        yield doc_id, is_held_out(doc_id), len(ngrams), n_known, len(
            tokens
        ), base_score, score


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_interpolation_formula(spark, as_if_large, order):
    rng = random.Random(0)
    random_texts = [
        " ".join(rng.choices("aAbcd", k=rng.randrange(400))) for _ in range(40)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *random_texts,
                random_text(1, 20_000, "ab"),
            ]
        )
    )
    scores_df = score_documents(
        corpus(spark, texts), F.col("doc_id") % 3 == 1, order, block_bytes=10_000
    )
    assert_rows_equal(
        scores_df.select(COLUMNS),
        reference_scores(texts, lambda doc_id: doc_id % 3 == 1, order),
    )


def test_model_learns_word_order(spark):
    texts = ["the cat sat on the mat"] * 20 + [
        "the cat sat on the mat",
        "mat the on sat cat the",
    ]
    scores = local(
        score_documents(corpus(spark, texts), F.col("doc_id") >= 20), "doc_id"
    )
    assert scores.base_score[20] == pytest.approx(scores.base_score[21])
    assert scores.score[20] > scores.base_score[20] > scores.score[21]


def test_empty_training_set(spark):
    scores_df = score_documents(corpus(spark, ["a b", None]), F.lit(True))
    assert_rows_equal(
        scores_df,
        [(0, True, 3, 0, 0, 0.0, 0.0, 1.0), (1, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    scores = language_model_scores(spark, sample_dir).select(COLUMNS).collect()
    assert_rows_equal(
        scores,
        reference_scores(
            texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1, 3
        ),
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
