"""Read and write token ids, Huffman-coded by their corpus-wide frequency.

A token folder contains three Parquet tables, so it can be stored on any file system that Spark supports:

* ``code``: the code length in ``bits`` of each ``token_id`` that occurs, which determines the canonical code.
* ``blocks``: sequences of whole documents, sorted by ``doc_id`` across files. Each block stores its
  ``doc_ids`` and their ``doc_tokens``, the encoded ``payload`` with its ``checkpoints``, and a ``crc32`` of
  its token ids. Blocks can be decoded independently.
* ``index``: the ``first_doc_id`` of each block, and its global token offset as ``block_start``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    to_binary_array,
    get_values_and_offsets,
    slice_batches,
    to_list_array,
    lengths_to_offsets,
)
from tablewright.llm.corpus import read_corpus_table, prepare_texts
from tablewright.llm.huffman import CanonicalCode, compute_code_lengths
from tablewright.llm.tokens import DocumentEncoder, materialize_tokenized
from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.ranking import with_running_totals
from tablewright.runtime import create_local_df
from tablewright.sources.outputs import OutputStore

# Block size, in bytes of uncompressed token ids.
BLOCK_BYTES = 1 << 20

_BLOCK_SCHEMA = """
    first_doc_id long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    checkpoints array<long>, payload binary, crc32 long"""
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to a token folder, read it back, and return each document's offset, length and CRC-32."""
    folder = OutputStore.of(spark, out_dir, "token_files").folder
    write_token_files(
        read_corpus_table(spark, data_dir), folder, tokenizer_file=tokenizer_file
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int = 2,
    max_bits: int = 18,
    tokenizer_file: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them with Huffman codes of at most ``max_bits``.

    Null or empty text is encoded as just ``end_id``, and empty input produces a folder with no blocks. Document
    ids are handled by :func:`ensure_unique_ids`; other columns are ignored. Text is never truncated. The folder
    must not already contain token files.
    """
    spark = docs.sparkSession
    store = OutputStore(spark, folder)
    encoder = DocumentEncoder(spark, end_id, tokenizer_file)
    tokenized = materialize_tokenized(
        prepare_texts(docs).mapInArrow(
            partial(_tokenize, encoder), "doc_id long, ids binary"
        )
    )

    partial_counts = tokenized.mapInArrow(
        partial(_count_tokens, encoder.dtype, encoder.n_ids), "token_id long, n long"
    )
    lengths = compute_code_lengths(
        _collect_by_token_id(partial_counts.groupBy("token_id").sum("n")), max_bits
    )
    code_rows = [
        (token_id, bits) for token_id, bits in enumerate(lengths.tolist()) if bits
    ]
    store.write(
        "code",
        create_local_df(spark, code_rows, "token_id long, bits long").coalesce(1),
    )

    sorted_docs = tokenized.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = store.write(
        "blocks",
        sorted_docs.mapInArrow(
            partial(_encode_blocks, encoder.dtype, lengths, block_bytes), _BLOCK_SCHEMA
        ),
    )
    running_totals = with_running_totals(
        blocks.select("first_doc_id", "n_tokens"), ["first_doc_id"], ["n_tokens"]
    )
    block_start = F.col("running_n_tokens") - F.col("n_tokens")
    store.write(
        "index", running_totals.select("first_doc_id", block_start.alias("block_start"))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``start`` is the total token count of all preceding documents. A corrupt block fails the job.
    """
    store = OutputStore(spark, folder)
    blocks = store.read("blocks").join(
        broadcast_if_small(store.read("index")), "first_doc_id"
    )
    return blocks.mapInArrow(
        partial(_decode_blocks, _collect_by_token_id(store.read("code"))),
        _DOCUMENT_SCHEMA,
    )


def _collect_by_token_id(pairs: DataFrame) -> np.ndarray:
    """Collect (token id, value) rows into an array indexed by token id. Its size is bounded by the vocabulary."""
    token_ids, values = (column.to_numpy() for column in pairs.toArrow().columns)
    values_by_id = np.zeros(token_ids.max(initial=0) + 1, np.int64)
    values_by_id[token_ids] = values
    return values_by_id


def _tokenize(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, offsets in encoder.encode(batches):
        yield pa.record_batch({"doc_id": doc_ids, "ids": to_binary_array(ids, offsets)})


def _count_tokens(
    dtype: np.dtype, n_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for docs in slice_batches(batches, "ids", BLOCK_BYTES):
        counts += np.bincount(
            get_values_and_offsets(docs["ids"], dtype)[0], minlength=n_ids
        )
    yield pa.record_batch({"token_id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _encode_blocks(
    dtype: np.dtype,
    lengths: np.ndarray,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    for docs in slice_batches(batches, "ids", block_bytes):
        ids, offsets = get_values_and_offsets(docs["ids"], dtype)
        payload, checkpoints = code.encode(ids)
        list_columns = {
            "doc_ids": docs["doc_id"],
            "doc_tokens": np.diff(offsets),
            "checkpoints": checkpoints,
        }
        yield pa.record_batch(
            {
                "first_doc_id": docs["doc_id"][:1],
                "n_tokens": [len(ids)],
                **{
                    name: to_list_array(values, [0, len(values)])
                    for name, values in list_columns.items()
                },
                "payload": [payload],
                "crc32": [zlib.crc32(ids.astype("<u4"))],
            }
        )


def _decode_blocks(
    lengths: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    for batch in batches:
        for block in batch.to_struct_array():
            ids = code.decode(
                block["payload"].as_py(),
                block["checkpoints"].values,
                block["n_tokens"].as_py(),
            )
            if zlib.crc32(ids) != block["crc32"].as_py():
                raise ValueError(
                    f"The block that begins with document {block['first_doc_id']} is damaged."
                )
            offsets = lengths_to_offsets(block["doc_tokens"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": block["block_start"].as_py() + offsets[:-1],
                    "n_tokens": block["doc_tokens"].values,
                    "ids": to_binary_array(ids, offsets),
                }
            )
