"""Tests for document IDs, word splitting, hashing and other shared corpus utilities."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm.arrays import slice_batches
from tablewright.llm.corpus import ensure_unique_ids, exclude_documents
from tablewright.llm.expressions import merge_spans, sliding_reduce
from tablewright.llm.tiles import assign_tiles
from tablewright.llm.words import Words, rabin_karp
from tablewright.runtime import create_local_df
from tests.llm.support import corpus, lower, with_colliding_columns, words_of


def test_ensure_unique_ids_deduplicates_and_fills_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "c"),
        (None, "c"),
        (None, None),
        (3, "d"),
    ]
    actual = dict(
        ensure_unique_ids(
            create_local_df(spark, rows, "doc_id int, text string")
        ).collect()
    )
    assert {doc_id: text for doc_id, text in actual.items() if doc_id >= 0} == {
        1: "b",
        2: None,
        3: "d",
    }
    assert Counter(text for doc_id, text in actual.items() if doc_id < 0) == {
        "c": 1,
        None: 1,
    }


def test_warns_with_count_of_texts_dropped_for_duplicate_ids(spark, caplog):
    rows = [(2, "c"), (2, "c"), (None, "d"), (None, "e")]
    ensure_unique_ids(create_local_df(spark, rows, "doc_id int, text string"))
    assert not caplog.messages
    ensure_unique_ids(
        create_local_df(
            spark,
            [*rows, (1, "a"), (1, "a"), (1, "b"), (1, None)],
            "doc_id int, text string",
        )
    )
    assert caplog.messages == [
        "Left out 2 distinct values of text that share their doc_id with another."
    ]


def test_exclude_documents_preserves_columns_and_column_order(spark):
    docs = with_colliding_columns(corpus(spark, ["a", "b"]).select("text", "doc_id"))
    remaining_df = exclude_documents(docs, docs.filter("doc_id = 0"))
    assert remaining_df.columns == docs.columns
    assert remaining_df.collect() == docs.filter("doc_id = 1").collect()


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAÉ \t\n\x0b\x00\x1c\xa0😀", max_size=60), min_size=2, max_size=6)
)
def test_word_splitting_and_hashing_match_python_strings(texts):
    words = Words(pa.array(texts)[1:], lower=True)
    expected = [words_of(lower(text)) for text in texts[1:]]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert [
        bytes(words.data[a:b]).decode()
        for a, b in zip(words.starts, words.ends, strict=True)
    ] == all_words
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes(), strict=True)))
    )


def test_long_words_are_hashed_without_truncation():
    chunks = ["aaaaaaaa", "bbbbbbbb"]
    text = " ".join(
        [
            "x" * 999 + "a",
            "x" * 999 + "b",
            "x" * 1000,
            "".join(chunks),
            "".join(reversed(chunks)),
        ]
    )
    assert len(set(Words(pa.array([text])).hashes())) == 5


def test_window_hashes_depend_only_on_content_and_order():
    word_hashes = Words(pa.array(["a b c a b c b a c"])).hashes()
    hashes = rabin_karp(word_hashes, np.arange(7), 3, 0x9E3779B97F4A7C15)
    assert hashes[0] == hashes[3] and len(set(hashes)) == 6


def test_slice_batches_preserves_all_rows():
    batch = pa.record_batch({"text": ["", "abc", "x" * 50, "", "de", "f"]})
    slices = [
        rows["text"].to_pylist()
        for rows in slice_batches([batch, batch[:0]], "text", 10)
    ]
    assert slices == [["", "abc", "x" * 50], ["", "de", "f"]]


def test_array_expressions(spark):
    values = [5, 3, 8, 9, 7, 6, 1, 4]
    spans = F.expr("array((9, 12), (0, 7), (2, 3), (7, 8))").cast(
        "array<struct<start: int, end: int>>"
    )
    sliding_min_cols = [
        sliding_reduce(F.lit(values), width, F.least) for width in range(1, 9)
    ]
    *minima, merged = (
        spark.range(1).select(*sliding_min_cols, merge_spans(spans)).first()
    )
    assert minima == [
        [min(values[i : i + w]) for i in range(9 - w)] for w in range(1, 9)
    ]
    assert merged == [(0, 8), (9, 12)]


def test_tiles_pair_each_probe_with_each_group_member_once(spark):
    members_df = spark.range(90).withColumns(
        {"group": F.col("id") % 3, "probe": F.expr("id % 3 < 2 AND id < 40")}
    )
    tiles = assign_tiles(members_df, "id", F.lit(1), 4).collect()
    pair_counts = Counter(
        (a.id, b.id)
        for a in tiles
        for b in tiles
        if a.as_probe and b.as_target and (a.group, a.tile) == (b.group, b.tile)
    )
    assert pair_counts == {
        (a, b): 1 for a in range(40) for b in range(90) if a % 3 == b % 3 < 2
    }
