"""Score documents with an n-gram language model trained on the same corpus, run as a weighted backoff automaton.

The model contains every training n-gram and grows with the corpus, so it is never collected on a
single node. Each block of documents looks up the global counts of its own n-grams, builds the part
of the automaton reachable from its texts, and traverses it.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import holds
from tablewright.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from tablewright.llm.corpus import ensure_unique_ids, read_corpus_table
from tablewright.llm.counting import BLOCK_BYTES, CorpusCounter, KeyCounts
from tablewright.llm.words import Words
from tablewright.runtime import spread

# Unigram counts are keyed by 64-bit hashes; higher-order n-grams use fingerprints of this many bits.
FINGERPRINT_BITS = 44

# Placeholder hashes for the begin-of-sequence (BOS) and end-of-sequence (EOS) tokens.
_BEGIN, _END = np.uint64(1), np.uint64(2)
_ROOT_STATE = 0
_SYMBOL_BITS = 32
_LANE_TOKENS = 128
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class Smoothing(NamedTuple):
    """Parameters for interpolating a history's estimate with that of the next shorter history.

    A history seen ``c`` times has weight ``most_trust * c / (c + half_trust_count)``. Unigrams, including a
    single out-of-vocabulary class, use additive smoothing with ``pseudo_count``. Probabilities sum to one.
    """

    most_trust: float = 0.5
    half_trust_count: float = 4.0
    pseudo_count: float = 0.5


DEFAULT_SMOOTHING = Smoothing()


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 3
) -> DataFrame:
    """Score every document with an n-gram model trained on an 80% split of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_corpus_table(spark, data_dir), held_out, order)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score every document.

    Tokens are the ASCII-lowercased words plus one EOS token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (unigram baseline) and ``score`` (full model), and the
    model's ``perplexity``.

    A null or empty text is a single EOS token. With no training documents, every token is out of
    vocabulary and has probability one. Ids follow :func:`ensure_unique_ids`; other columns are ignored.
    About one n-gram in ten million has a fingerprint collision and shares its count with another. Texts
    are never truncated, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    flagged_df = ensure_unique_ids(
        docs.select("doc_id", "text", holds(held_out).alias("held_out"))
    )
    counter = CorpusCounter(
        spread(flagged_df.fillna({"text": ""}), "doc_id"), block_bytes
    )
    vocab_size, train_tokens = counter.distinct_and_total(_count_training_tokens)
    mass = train_tokens + smoothing.pseudo_count * (vocab_size + 1)
    scored_df = counter.apply(
        partial(_NgramBlock, order=order, smoothing=smoothing, mass=mass), _SCORE_SCHEMA
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class BackoffAutomaton(NamedTuple):
    """A weighted automaton over n-gram histories that follows failure arcs until a state has an arc for the token.

    ``labels`` holds the sorted (state, symbol) keys of the arcs, each with a target state and a log10
    probability. A failure arc drops the oldest token from the history and applies the backoff weight.
    The root has an arc for every symbol. A history is at most ``memory`` tokens long.
    """

    labels: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray
    memory: int

    def walk(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol, computed in a single left-to-right pass.

        The stream is split into lanes that advance in lockstep. Each lane warms up on the preceding
        ``memory`` symbols, so it starts in the final state of the previous lane.
        """
        lane_starts = np.arange(0, len(symbols), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        scores = []
        for offset in range(-self.memory, _LANE_TOKENS):
            scores.append(
                self._advance(states, symbols.take(lane_starts + offset, mode="clip"))
            )
        return np.column_stack(scores[self.memory :]).ravel()[: len(symbols)]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one symbol each, and return the summed weights of the arcs taken."""
        scores = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            lookup_keys = current_states << _SYMBOL_BITS | symbols[pending]
            arcs = np.searchsorted(self.labels[:-1], lookup_keys)
            found = self.labels[arcs] == lookup_keys
            scores[pending] += np.where(
                found, self.weights[arcs], self.failure_weights[current_states]
            )
            states[pending] = np.where(
                found, self.targets[arcs], self.failures[current_states]
            )
            pending = pending[~found]
        return scores


class _NgramBlock:
    """A trie of the distinct n-grams in a block of documents.

    Nodes are numbered by n-gram length, starting at the root. A node's label packs its history node and its
    last symbol; its suffix link points to the n-gram without its first symbol.
    """

    def __init__(
        self, docs: pa.RecordBatch, order: int, smoothing: Smoothing, mass: float
    ) -> None:
        self.docs = docs.select(["doc_id", "held_out"])
        self.smoothing = smoothing
        self.mass = mass
        tokens, self.offsets = _tokenize_with_boundaries(docs["text"])
        self.vocabulary, symbols = np.unique(tokens, return_inverse=True)
        self.symbols = symbols.astype(np.int32)
        is_train = np.repeat(
            ~docs["held_out"].to_numpy(zero_copy_only=False), np.diff(self.offsets)
        )

        # Start with the root (the empty history) and the unigrams.
        labels = [np.arange(-1, len(self.vocabulary))]
        suffixes = [np.full(len(labels[0]), _ROOT_STATE, np.int32)]
        token_nodes = symbols + 1
        counts = [np.bincount(token_nodes[is_train], minlength=len(labels[0]))]
        self.levels = [1, len(labels[0])]
        has_full_history = np.ones(len(tokens), bool)
        for history_len in range(1, order):
            has_full_history[
                np.minimum(self.offsets[:-1] + history_len, self.offsets[1:]) - 1
            ] = False
            ends = np.flatnonzero(has_full_history)
            level_labels, inverse = np.unique(
                token_nodes[ends - 1] << _SYMBOL_BITS | symbols[ends],
                return_inverse=True,
            )
            labels.append(level_labels)
            counts.append(
                np.bincount(inverse[is_train[ends]], minlength=len(level_labels))
            )
            suffixes.append(np.empty(len(level_labels), np.int32))
            suffixes[-1][inverse] = token_nodes[ends]
            token_nodes[ends] = inverse + self.levels[-1]
            self.levels.append(self.levels[-1] + len(level_labels))
        self.labels = np.concatenate(labels)
        self.suffixes = np.concatenate(suffixes)
        self.counts = np.concatenate(counts, dtype=np.int32)

    def tally(self) -> KeyCounts:
        hashes = np.zeros(len(self.labels), np.uint64)
        hashes[1 : self.levels[1]] = self.vocabulary
        for level in self._longer_levels():
            histories, symbols = np.divmod(self.labels[level], 1 << _SYMBOL_BITS)
            hashes[level] = mix64(mix64(hashes[histories]) + self.vocabulary[symbols])
        partition_hashes = mix64(hashes)
        hashes[self.levels[1] :] >>= np.uint64(64 - FINGERPRINT_BITS)
        return KeyCounts(hashes, partition_hashes, self.counts)

    def finish(self, totals: np.ndarray) -> pa.Table:
        automaton = self._automaton(totals)
        scores = {
            "n_tokens": np.diff(self.offsets) - 1,
            "n_known": self._per_document(np.sign(totals[1:][self.symbols])),
            "base_score": self._per_document(automaton.weights[self.symbols]),
            "score": self._per_document(automaton.walk(self.symbols)),
        }
        return pa.table(
            {"doc_id": self.docs["doc_id"], "held_out": self.docs["held_out"], **scores}
        )

    def _automaton(self, totals: np.ndarray) -> BackoffAutomaton:
        """Build the automaton, smoothing from unigrams up. Higher-order n-grams get an arc only if seen in training."""
        max_weight, half_weight_count, pseudo_count = self.smoothing
        probs = (totals + pseudo_count) / self.mass
        backoffs = np.ones(self.levels[-2])
        for level in self._longer_levels():
            histories = self.labels[level] >> _SYMBOL_BITS
            suffixes = self.suffixes[level]
            # Fingerprint collisions can inflate a count, so cap it at the counts of the n-gram's history and suffix.
            totals[level] = np.minimum(
                totals[level], np.minimum(totals[histories], totals[suffixes])
            )
            weight_per_count = max_weight / (totals[histories] + half_weight_count)
            backoffs[histories] = 1 - weight_per_count * totals[histories]
            probs[level] = (
                weight_per_count * totals[level] + backoffs[histories] * probs[suffixes]
            )

        has_arc = totals > 0
        has_arc[_ROOT_STATE], has_arc[1 : self.levels[1]] = False, True
        arcs = np.flatnonzero(has_arc)
        targets = np.where(arcs < len(backoffs), arcs, self.suffixes[arcs])
        return BackoffAutomaton(
            self.labels[arcs],
            targets,
            np.log10(probs[arcs]),
            self.suffixes,
            np.log10(backoffs),
            len(self.levels) - 2,
        )

    def _longer_levels(self) -> list[slice]:
        """Return the node ranges of the bigrams, trigrams and so on."""
        return [slice(*bounds) for bounds in pairwise(self.levels[1:])]

    def _per_document(self, token_values: np.ndarray) -> np.ndarray:
        """Sum token values per document, excluding BOS tokens, which are context only and never predicted."""
        token_values[self.offsets[:-1]] = 0
        return np.add.reduceat(token_values, self.offsets[:-1])


def _tokenize_with_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes wrapped in BOS and EOS tokens, and the token offsets of the texts."""
    words = Words(texts, lower=True)
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END)
    tokens[offsets[:-1]] = _BEGIN
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    return tokens, offsets


def _count_training_tokens(docs: pa.RecordBatch) -> KeyCounts:
    tokens, offsets = _tokenize_with_boundaries(
        docs["text"].filter(~docs["held_out"].to_numpy(zero_copy_only=False))
    )
    keys, counts = np.unique(np.delete(tokens, offsets[:-1]), return_counts=True)
    return KeyCounts(keys, mix64(keys), counts)
