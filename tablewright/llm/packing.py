"""Sequence packing that places similar documents in the same training context."""

from __future__ import annotations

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
    mix64,
    lengths_to_row_indices,
    concat_ranges,
)
from tablewright.llm.corpus import read_corpus_table, prepare_texts
from tablewright.llm.hilbert import hilbert_keys
from tablewright.llm.tokens import DocumentEncoder, materialize_tokenized
from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.ranking import with_running_totals

NUM_HASHED_FEATURES = 512

# Fixed-point scale for coordinates, so that their sums do not depend on row order.
_RESOLUTION = 1 << 16
_KEY_BITS = 60
_ID_BYTES = 4
_SPLIT_BATCH_BYTES = 4 << 20
_TOKENIZED_SCHEMA = "doc_id long, doc_tokens long, point array<long>, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents and return each piece's position and the CRC-32 of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir),
        sequence_length,
        tokenizer_file=tokenizer_file,
    )
    return with_checksums(pieces).drop("ids")


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 2048,
    end_id: int = 1,
    dimensions: int = 4,
    seed: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split the token stream into fixed-length sequences.

    Each document's hashed token counts are randomly projected to a few ``dimensions``, and the curve keeps
    nearby points close in the ordering. Only the last sequence can be partial. Each output row is a piece:
    ``length`` tokens of ``doc_id`` beginning at ``start``, placed at ``offset`` in ``sequence_id``. ``ids`` holds the
    token ids as little-endian unsigned 32-bit integers, and ``doc_tokens`` is the document's total token count.

    Every document ends with ``end_id``, which is the only token of a null or empty text. Ties on the curve are
    broken by ``doc_id``. Document ids are handled as in :func:`ensure_unique_ids`; other columns are ignored. A long
    text spans as many sequences as it needs, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("A sequence needs room for at least one token.")
    encoder = DocumentEncoder(docs.sparkSession, end_id, tokenizer_file)
    directions = np.random.default_rng(seed).standard_normal(
        (NUM_HASHED_FEATURES, dimensions)
    )
    tokenized = materialize_tokenized(
        prepare_texts(docs).mapInArrow(
            partial(_tokenize, encoder, directions), _TOKENIZED_SCHEMA
        )
    )
    # Sort only keys and lengths, then join the offsets back, to keep the token ids out of the sort.
    running_totals = with_running_totals(
        _compute_hilbert_keys(tokenized, dimensions), ["key", "doc_id"], ["doc_tokens"]
    )
    stream_offsets = running_totals.select(
        "doc_id", (F.col("running_doc_tokens") - F.col("doc_tokens")).alias("place")
    )
    with_offsets = tokenized.select("doc_id", "ids").join(
        broadcast_if_small(stream_offsets), "doc_id"
    )
    return with_offsets.mapInArrow(
        partial(_cut, encoder.dtype, sequence_length), _PIECE_SCHEMA
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, a checksum for verifying a copy of each piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids,
            _ID_BYTES * sequence_length,
            F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize(
    encoder: DocumentEncoder, directions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_to_feature = (
        mix64(np.arange(encoder.n_ids, dtype=np.uint64))
        % np.uint64(NUM_HASHED_FEATURES)
    ).astype(np.int16)
    for doc_ids, ids, offsets in encoder.encode(batches):
        # Square roots of relative frequencies form a unit vector and keep the most frequent tokens from dominating.
        points = [
            np.sqrt(
                np.bincount(doc_features, minlength=NUM_HASHED_FEATURES)
                / len(doc_features)
            )
            @ directions
            for doc_features in np.split(token_to_feature[ids], offsets[1:-1])
        ]
        coordinates = np.rint(np.concatenate(points) * _RESOLUTION).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "doc_tokens": np.diff(offsets),
                "point": to_list_array(
                    coordinates, np.arange(len(offsets)) * directions.shape[1]
                ),
                "ids": to_binary_array(ids, offsets),
            }
        )


def _compute_hilbert_keys(tokenized: DataFrame, dimensions: int) -> DataFrame:
    """Return each document's Hilbert ``key``, on a grid that is finest where the corpus is densest."""
    axes = [F.col("point")[axis].cast("decimal(12, 0)") for axis in range(dimensions)]
    moments = tokenized.agg(
        *[F.avg(axis) for axis in axes], *[F.avg(axis * axis) for axis in axes]
    ).first()
    mean, mean_square = np.array([moment or 0 for moment in moments], float).reshape(
        2, -1
    )
    stddev = np.sqrt(np.maximum(mean_square - mean**2, 1))
    bits = min(_KEY_BITS // dimensions, 30)

    @F.arrow_udf("long")
    def to_hilbert_key(points: pa.Array) -> pa.Array:
        z_scores = (points.flatten().to_numpy().reshape(-1, dimensions) - mean) / stddev
        return pa.array(
            hilbert_keys(np.rint((np.tanh(z_scores) + 1) / 2 * (2**bits - 1)), bits)
        )

    return tokenized.select(
        "doc_id", "doc_tokens", to_hilbert_key("point").alias("key")
    )


def _cut(
    dtype: np.dtype, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "ids", _SPLIT_BATCH_BYTES):
        ids, offsets = get_values_and_offsets(docs["ids"], dtype)
        stream_offsets = docs["place"].to_numpy()
        doc_lengths = np.diff(offsets)
        first_sequence_ids = stream_offsets // sequence_length
        n_pieces = (
            (stream_offsets + doc_lengths - 1) // sequence_length
            - first_sequence_ids
            + 1
        )
        doc_indices = lengths_to_row_indices(n_pieces)
        sequence_ids = concat_ranges(first_sequence_ids, n_pieces)
        starts = np.maximum(
            sequence_ids * sequence_length - stream_offsets[doc_indices], 0
        )
        piece_boundaries = np.append(offsets[doc_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_boundaries),
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": (stream_offsets[doc_indices] + starts) % sequence_length,
                "ids": to_binary_array(ids.astype("<u4"), piece_boundaries),
            }
        )
