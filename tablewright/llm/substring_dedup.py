"""Remove duplicate passages from a corpus, detected with Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tablewright.llm.corpus import read_corpus_table, prepare_texts
from tablewright.llm.counting import BLOCK_BYTES, CorpusCounter, KeyCounts
from tablewright.llm.words import Words, rabin_karp_modulo

# Arbitrary bases with the three largest 32-bit primes. Two hashes form a window's key; the third picks its partition.
_HASH_PARAMS = (
    (0x9E3779B9, 2**32 - 5),
    (0x7F4A7C15, 2**32 - 17),
    (0xD1342543, 2**32 - 65),
)

_CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def repeated_passage_report(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Report the number of words removed from each document as duplicates, with a digest of the remaining words.

    ``kept_sha256`` is the SHA-256 of the remaining words joined by single spaces.
    """
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir), window)
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position in any document.

    Duplicates are detected on the original input, and all occurrences are removed. The result has one row per
    document: ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``, ``n_removed``, and
    ``removed``, the maximal half-open intervals of 0-based word indices.

    Words are compared exactly. Null text is treated as empty, and text shorter than a window is unchanged.
    Ids are handled by :func:`ensure_unique_ids`, so a duplicate row is not a duplicate passage; other columns
    are ignored. Text is never truncated, and empty input returns no rows. Windows are compared by hash, with
    a collision rate of about one in 10**13 regardless of corpus size and window width.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    return CorpusCounter(prepare_texts(docs), block_bytes).apply(
        partial(_WindowBlock, window=window), _CLEANED_SCHEMA
    )


class _WindowBlock:
    """The sliding windows of a block of documents. Word indices are relative to the whole block."""

    def __init__(self, docs: pa.RecordBatch, window: int) -> None:
        self.ids = docs["doc_id"]
        self.window = window
        self.words = Words(docs["text"])
        self.starts = concat_ranges(
            self.words.offsets[:-1], np.maximum(self.words.counts - window + 1, 0)
        )

    def tally(self) -> KeyCounts:
        hashes = self.words.hashes()
        high, low, partition_hashes = (
            rabin_karp_modulo(hashes, self.starts, self.window, *params)
            for params in _HASH_PARAMS
        )
        return KeyCounts(
            high << np.uint64(32) | low,
            partition_hashes,
            np.ones(len(partition_hashes), np.int64),
        )

    def finish(self, totals: np.ndarray) -> pa.Table:
        docs, starts, ends = self._merged(self.starts[totals > 1])
        word_offsets = self.words.offsets[docs]
        intervals = pa.StructArray.from_arrays(
            [starts - word_offsets, ends - word_offsets], ["start", "end"]
        )
        interval_offsets = lengths_to_offsets(
            np.bincount(docs, minlength=len(self.ids))
        )
        return pa.table(
            {
                "doc_id": self.ids,
                "text": self._texts_without(docs, starts, ends, interval_offsets),
                "n_words": self.words.counts,
                "n_removed": np.diff(
                    lengths_to_offsets(ends - starts)[interval_offsets]
                ),
                "removed": to_list_array(intervals, interval_offsets),
            }
        )

    def _merged(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent windows, and return each interval's document index, start and end."""
        docs = np.searchsorted(self.words.offsets, starts, side="right") - 1
        is_interval_start = np.ones(len(starts), bool)
        is_interval_start[1:] = (np.diff(starts) > self.window) | (np.diff(docs) > 0)
        return (
            docs[is_interval_start],
            starts[is_interval_start],
            starts[np.roll(is_interval_start, -1)] + self.window,
        )

    def _texts_without(
        self,
        docs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        interval_offsets: np.ndarray,
    ) -> pa.Array:
        """Return the texts with the given word intervals and their trailing whitespace removed."""
        words = self.words
        text_starts = words.text_starts[:-1]
        text_ends = words.text_starts[1:] - 1
        removed_ends = np.where(
            ends < words.offsets[docs + 1],
            words.starts.take(ends, mode="clip"),
            text_ends[docs],
        )
        kept_starts = np.sort(np.concatenate([text_starts, removed_ends]))
        kept_ends = np.sort(np.concatenate([words.starts[starts], text_ends]))
        kept_bytes = np.concatenate(
            [
                words.data[start:end]
                for start, end in zip(kept_starts, kept_ends, strict=True)
            ]
        )
        # A text with n removed intervals leaves n + 1 segments.
        return to_binary_array(
            kept_bytes,
            lengths_to_offsets(kept_ends - kept_starts)[
                interval_offsets + np.arange(len(interval_offsets))
            ],
        ).cast(pa.string())
