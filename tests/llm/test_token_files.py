"""Test that length-limited Huffman codes are optimal and that token files round-trip losslessly."""

import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tablewright.llm.huffman import (
    CHECKPOINT_INTERVAL,
    CanonicalCode,
    compute_code_lengths,
)
from tablewright.llm.token_files import (
    read_token_files,
    token_file_round_trip,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, random_text, token_ids
from tests.support import assert_rows_equal, read_rows


def reference_token_records(texts):
    start = 0
    for doc_id in sorted(texts):
        ids = np.array(token_ids(texts[doc_id], 2), "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    candidates = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits)
    assert lengths[0] == 0 and lengths[1:].tolist() in candidates.tolist()
    assert lengths[1:] @ np.array(counts) == (candidates @ counts).min()


def test_codes_are_canonical():
    payload, _ = CanonicalCode(np.array([3, 1, 0, 3, 2])).encode(np.array([1, 4, 0, 3]))
    assert (
        "".join(f"{byte:08b}" for byte in payload).rstrip("0")
        == "0" + "10" + "110" + "111"
    )


@pytest.mark.parametrize(("n_ids", "max_bits"), [(1, 1), (40, 6), (40, 24)])
def test_decodes_from_any_checkpoint(n_ids, max_bits):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(n_ids), max_bits))
    ids = np.random.default_rng(0).integers(n_ids, size=1000)
    payload, checkpoints = code.encode(ids)
    assert code.width == max_bits
    for checkpoint_index in range(len(checkpoints)):
        remaining_ids = ids[checkpoint_index * CHECKPOINT_INTERVAL :]
        assert (
            code.decode(
                payload, checkpoints[checkpoint_index:], len(remaining_ids)
            ).tolist()
            == remaining_ids.tolist()
        )


def test_raises_when_max_bits_is_too_small():
    with pytest.raises(ValueError, match="Cannot code 5 ids in 2 bits"):
        compute_code_lengths(np.ones(5, np.int64), 2)


def test_round_trip(spark, as_if_large, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(seed, seed) for seed in range(150)],
        random_text(200, 20_000),
    ]
    texts = {(-1) ** n * n * 10**15: text for n, text in enumerate(texts)}
    write_token_files(
        corpus(spark, texts), str(tmp_path), max_bits=12, block_bytes=2000
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), reference_token_records(texts)
    )

    blocks = [
        block
        for file in sorted(tmp_path.glob("blocks/*.parquet"))
        for block in pq.read_table(file).to_pylist()
    ]
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == sorted(texts)
    assert sum(len(block["payload"]) for block in blocks) < 1.25 * sum(
        block["n_tokens"] for block in blocks
    )


def test_detects_corrupted_block(spark, tmp_path):
    write_token_files(corpus(spark, [random_text(0, 100)]), str(tmp_path / "sound"))
    for table in ("code", "index", "blocks"):
        df = spark.read.parquet(str(tmp_path / "sound" / table))
        # Deliberately corrupt the payload by dropping its first byte.
        df = (
            df.withColumn("payload", F.substr("payload", F.lit(2)))
            if table == "blocks"
            else df
        )
        df.write.parquet(str(tmp_path / "damaged" / table))
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_job_matches_reference_on_sample_tables(spark, tiny_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(tiny_dir, "documents")}
    expected = [
        (*index_fields, zlib.crc32(ids))
        for *index_fields, ids in reference_token_records(texts)
    ]
    assert_rows_equal(token_file_round_trip(spark, tiny_dir), expected)
