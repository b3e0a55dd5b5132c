"""Test substring deduplication against a brute-force count of every sliding window of words."""

import hashlib
from collections import Counter

import pytest

from tablewright.llm.substring_dedup import (
    remove_repeated_passages,
    repeated_passage_report,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, random_text, words_of
from tests.support import assert_rows_equal, read_rows


def reference_kept_words(texts, window):
    tokenized_docs = [words_of(text) for text in texts]
    counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for words in tokenized_docs:
        duplicate_starts = [
            i for i in range(len(words)) if counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        yield [word for pos, word in enumerate(words) if pos not in removed_positions]


@pytest.mark.parametrize("window", [1, 4, 35])
def test_removal_matches_brute_force(spark, as_if_large, window):
    passage = random_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{random_text(seed, seed)}\n{passage}  {random_text(-seed - 100, seed % 3)}"
            for seed in range(1, 40)
        ],
        passage.upper(),
        " ".join(passage.split()[:34]),
        f"{random_text(50, 35)} between {random_text(50, 35)}",
        "again " * 36,
        "once " * 35,
        random_text(51, 60_000),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            corpus(spark, texts), window, 20_000
        ).collect()
    }
    assert len(rows_by_id) == len(texts)
    for doc_id, kept_words in enumerate(reference_kept_words(texts, window)):
        row, words = rows_by_id[doc_id], words_of(texts[doc_id])
        assert (words_of(row.text), row.n_words, row.n_removed) == (
            kept_words,
            len(words),
            len(words) - len(kept_words),
        )
        removed_positions = {
            pos for start, end in row.removed for pos in range(start, end)
        }
        assert [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ] == kept_words
        assert all(
            start - 1 not in removed_positions and end not in removed_positions
            for start, end in row.removed
        )


def test_whitespace_is_preserved_and_windows_do_not_span_documents(spark):
    texts = ["Title\n\n  a b c\tend\n", "a b c", "x a b", "c y", "start a b c "]
    assert_rows_equal(
        remove_repeated_passages(corpus(spark, texts), 3).select(
            "doc_id", "text", "removed"
        ),
        [
            (0, "Title\n\n  end\n", [(1, 4)]),
            (1, "", [(0, 3)]),
            (2, "x a b", []),
            (3, "c y", []),
            (4, "start ", [(1, 4)]),
        ],
    )


def test_report_matches_reference_on_sample_tables(spark, tiny_dir):
    docs = read_rows(tiny_dir, "documents")
    expected = []
    for doc, kept_words in zip(
        docs, reference_kept_words([doc["text"] for doc in docs], 35), strict=True
    ):
        n_words = len(words_of(doc["text"]))
        digest = hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        expected.append((doc["doc_id"], n_words, n_words - len(kept_words), digest))
    assert_rows_equal(repeated_passage_report(spark, tiny_dir), expected)


def test_distinguishes_long_windows_whose_hashes_collide_modulo_power_of_two(spark):
    # The Thue-Morse sequence and its complement.
    texts = [
        " ".join(words[pos.bit_count() % 2] for pos in range(1024))
        for words in ("ab", "ba")
    ]
    assert [
        row.n_removed
        for row in remove_repeated_passages(corpus(spark, texts), window=1024).collect()
    ] == [0, 0]
