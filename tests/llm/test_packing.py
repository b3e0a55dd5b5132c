"""Test that sequence packing includes every token exactly once and groups similar documents."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.llm import tokens
from tablewright.llm.arrays import mix64
from tablewright.llm.hilbert import hilbert_keys
from tablewright.llm.packing import (
    NUM_HASHED_FEATURES,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    token_ids,
    get_vocabulary_path,
)
from tests.support import read_rows


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("vocabulary", [tokens.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_sequences_unpack_to_original_token_ids(
    spark, as_if_large, monkeypatch, vocabulary
):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 500)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 64)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(seed, 7 * seed, "ab") for seed in range(40)],
        *["same text"] * 30,
        random_text(50, 20_000),
    ]
    pieces_df = pack_documents(
        corpus(spark, texts), 64, tokenizer_file=get_vocabulary_path(vocabulary)
    )
    sequences = (
        assemble_sequences(pieces_df, 64, pad_id=7).orderBy("sequence_id").collect()
    )

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(row.n_tokens == 64 for row in sequences[:-1])
    unpacked = defaultdict(list)
    for row in sequences:
        *parts, padding = np.split(
            np.frombuffer(row.ids, "<u4"), [*row.offsets[1:], row.n_tokens]
        )
        assert padding.tolist() == [7] * (64 - row.n_tokens)
        for doc_id, ids in zip(row.doc_ids, parts, strict=True):
            unpacked[doc_id] += ids.tolist()
    assert unpacked == {
        doc_id: token_ids(text, 1, vocabulary) for doc_id, text in enumerate(texts)
    }


def test_adjacent_documents_share_topic_regardless_of_partitioning(spark):
    topics = ["abcd", "efgh", "ijkl", "mnop", "qrst"]
    docs_df = corpus(
        spark, [random_text(seed, 400, topics[seed % 5]) for seed in range(200)]
    )
    original_order, repartitioned_order = (
        [
            row.doc_id
            for row in pack_documents(df)
            .filter("start = 0")
            .orderBy("sequence_id", "offset")
            .collect()
        ]
        for df in (docs_df, docs_df.repartition(11))
    )
    assert original_order == repartitioned_order
    assert np.mean(np.diff(original_order) % 5 == 0) > 0.8


def test_document_order_matches_sort_by_hilbert_key(spark):
    texts = [
        None,
        "",
        *["same text"] * 3,
        *[random_text(seed, 5 + seed) for seed in range(80)],
    ]
    projection = np.random.default_rng(0).standard_normal((NUM_HASHED_FEATURES, 4))

    def project_text(text):
        features = Counter(
            (
                mix64(np.array(token_ids(text, 1), np.uint64)) % NUM_HASHED_FEATURES
            ).tolist()
        )
        return sum(
            (count / features.total()) ** 0.5 * projection[feature]
            for feature, count in features.items()
        )

    points = np.array(list(map(project_text, texts)))
    normalized = np.tanh((points - points.mean(axis=0)) / points.std(axis=0))
    keys = hilbert_keys(np.rint((normalized + 1) / 2 * (2**15 - 1)), 15)
    first_pieces_df = (
        pack_documents(corpus(spark, texts), 64)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    assert [row.doc_id for row in first_pieces_df.collect()] == np.argsort(
        keys, kind="stable"
    ).tolist()


def test_job_packs_all_tokens_of_sample_tables(spark, tiny_dir):
    tokens_by_doc = {
        doc["doc_id"]: token_ids(doc["text"], 1)
        for doc in read_rows(tiny_dir, "documents")
    }
    global_offset, packed_counts = 0, defaultdict(int)
    for piece in (
        packed_pieces(spark, tiny_dir).orderBy("sequence_id", "offset").collect()
    ):
        doc_tokens = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(doc_tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(doc_tokens[piece.start : piece.start + piece.length], "<u4")
        )
        global_offset += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
