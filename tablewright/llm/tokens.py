"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tablewright.llm.arrays import slice_batches, lengths_to_offsets, concat_ranges
from tablewright.llm.words import SLICE_BYTES, Words
from tablewright.runtime import new_scratch_dir

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_REMEMBERED_WORDS = 1 << 22
_REMEMBERED_IDS = 1 << 24
# Latin, Greek and Cyrillic, whose letters never combine with each other.
_ALPHABETIC_CODE_POINTS = range(0x530)
_BRACKETED_TOKEN_PATTERN = re.compile(r"[<\[]\S*[>\]]")
_PROBE_TEXT = " It's  a\ttest,\nOf 12 words\r\n\n- né \x0bhere\x0c. Unlikelyword. We'll, 3.5, e.g. I'D."


class DocumentEncoder:
    """A serializable tokenizer for use in Spark tasks that appends ``end_id`` to every document.

    The tokenizer file is read on the driver, by default from the ``TOKENIZER_DIR`` directory.
    Token ids use ``dtype``, the smallest unsigned type that can represent all ``n_ids`` values.
    """

    def __init__(
        self, spark: SparkSession, end_id: int, tokenizer_file: str | None = None
    ) -> None:
        path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = path.read_text(encoding="utf-8")
        self.end_id = end_id
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.dtype = np.min_scalar_type(self.n_ids - 1)
        # Workers reuse broadcast values across tasks, so the word cache stored in this one is reused too.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, concatenated token ids and per-document offsets for each slice of ``doc_id`` and ``text``."""
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = _CachingTokenizer(
                worker_state["definition"], self.dtype
            )
        for docs in slice_batches(batches, "text", SLICE_BYTES):
            ids, offsets = worker_state["tokenizer"].encode(docs["text"])
            yield docs["doc_id"], np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


def materialize_tokenized(tokenized: DataFrame) -> DataFrame:
    """Materialize tokenized documents as compressed Parquet in shared scratch storage to avoid tokenizing them again."""
    spark = tokenized.sparkSession
    scratch_dir = new_scratch_dir(spark, "token-ids")
    tokenized.write.parquet(scratch_dir, compression="zstd")
    return spark.read.schema(tokenized.schema).parquet(scratch_dir)


class _NormalizedWords(Words):
    """Words with an initial capital lowercased, and a trailing comma or period split off as a separate word.

    Both changes apply only next to an ASCII letter, where they cannot affect Unicode normalization.
    """

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        self.data = self.data.copy()
        self.data[
            self.starts[
                self._within(self.starts, "AZ") & self._within(self.starts + 1, "az")
            ]
        ] += 32
        ends_in_punct = self._within(self.ends - 1, "..") | self._within(
            self.ends - 1, ",,"
        )
        to_split = np.flatnonzero(ends_in_punct & self._within(self.ends - 2, "az"))
        punct_starts = self.ends[to_split] - 1
        self.starts, self.ends = np.insert(
            self.starts, to_split + 1, punct_starts
        ), np.insert(self.ends, to_split, punct_starts)
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def _within(self, places: np.ndarray, char_range: str) -> np.ndarray:
        byte_values = self.data[places]
        return (byte_values >= ord(char_range[0])) & (byte_values <= ord(char_range[1]))


class _CachingTokenizer:
    """Encodes each distinct word once and caches the result in a fixed-size table keyed by its 64-bit hash.

    This requires a tokenizer that drops whitespace, folds case and splits off punctuation. If the tokenizer
    fails this check on a probe text, encoding falls back to whole texts.
    """

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table = np.zeros(
            _REMEMBERED_WORDS,
            [("hash", np.uint64), ("start", np.int32), ("size", np.int32)],
        )
        self.pool = np.empty(_REMEMBERED_IDS, dtype)
        self.used = 0
        self.spellings = self._spellings()
        self.letters = frozenset(map(chr, self.spellings))
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe_ok = self._by_word(pa.array([_PROBE_TEXT]))[0].tolist() == self._whole(
            _PROBE_TEXT
        )
        self.encode = (
            self._by_word
            if probe_ok and all(map(_BRACKETED_TOKEN_PATTERN.fullmatch, added_tokens))
            else self._by_text
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self._whole(text), self.pool.dtype) for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.used > _REMEMBERED_IDS:
            self.table[:], self.used = 0, 0
        words = _NormalizedWords(texts)
        hashes = words.hashes()
        slots = (hashes % np.uint64(len(self.table))).view(np.int64)
        entries = self.table.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        self.table[slots[unique_misses]] = new_entries = self._learn(
            words, unique_misses, hashes[unique_misses]
        )
        entries[misses] = new_entries[inverse]
        return (
            self.pool[concat_ranges(entries["start"], entries["size"])],
            lengths_to_offsets(entries["size"])[words.offsets],
        )

    def _learn(
        self, words: Words, word_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Tokenize the given words, append their token ids to the pool, and return their cache entries."""
        data = words.data.tobytes()
        model = self.tokenizer.model
        ids = []
        ends = [0]
        for start, end in zip(
            words.starts[word_indices].tolist(),
            words.ends[word_indices].tolist(),
            strict=True,
        ):
            word = data[start:end].decode()
            if self.letters.issuperset(word):
                ids += [
                    token.id for token in model.tokenize(word.translate(self.spellings))
                ]
            else:
                ids += self._whole(word)
            ends.append(len(ids))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.resize(self.pool, self.used + len(ids))
        self.pool[self.used : self.used + len(ids)] = ids
        starts, self.used = self.used + np.array(ends[:-1]), self.used + len(ids)
        return np.rec.fromarrays([hashes, starts, np.diff(ends)], self.table.dtype)

    def _spellings(self) -> dict[int, str]:
        """Map each letter that the normalizer and pre-tokenizer keep within a word to its normalized form.

        Those steps are more expensive than the model itself, and words made only of these letters can skip them.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        translation_table = {}
        for letter in (
            filter(str.isalpha, map(chr, _ALPHABETIC_CODE_POINTS))
            if normalizer and pre_tokenizer
            else ()
        ):
            pieces = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            if len(pieces) == 1 and (match := re.fullmatch("a(.+)a", pieces[0][0])):
                translation_table[ord(letter)] = match[1]
        return translation_table

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids
