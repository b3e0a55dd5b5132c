"""Count hashed keys across a corpus and return the totals to the documents that contain them.

There is about one key per word, so an explode, group-by and join would shuffle roughly ten times the
corpus size. Instead, documents are partitioned into *blocks* of a few megabytes, and keys into the
same number of *buckets*:

1. Each block pre-aggregates its keys and sends each bucket one request, packed into a single row.
2. Each bucket aggregates its requests and responds to each with the totals, in request order.
3. Each block is cogrouped with its responses. It recomputes its keys, so positions are never shuffled.

With millions of buckets, a request would hold a single key. Fan-out is therefore capped at ``MOST_FAN_OUT``:
beyond that, requests are routed in multiple *hops*, each of which resolves one digit of the bucket id.
Intermediate nodes aggregate the requests they forward and return responses along the same path. One hop
handles 32 GB of text, and two handle 128 TB.

A key costs one entry per sender regardless of its frequency, and no task holds more than one block or
bucket at a time. Blocks depend only on document ids, so a retried task sends the same requests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablewright.functions.numbers import or_zero
from tablewright.llm.arrays import slice_batches, lengths_to_offsets
from tablewright.runtime import get_shuffle_partitions

BLOCK_BYTES = 8 << 20
TASK_BYTES = 128 << 20
MOST_FAN_OUT = 4096

# Blocks may shrink by up to this factor to keep all cores busy on a small corpus.
_MAX_COMPRESSION_RATIO = 16
_ROW_BYTES = 16
_REQUEST_SCHEMA = (
    "sender int, receiver int, size long, keys binary, routes binary, counts binary"
)
_RESPONSE_SCHEMA = "sender int, receiver int, size long, counts binary"


class KeyCounts(NamedTuple):
    """Unsigned 64-bit keys, possibly repeated, with their count increments; an increment of 0 is a lookup only.

    ``routes`` are secondary hashes that select the bucket. Two distinct values collide only if both key
    and bucket match, so the collision risk depends on the bucket size rather than the corpus size.
    """

    keys: np.ndarray
    routes: np.ndarray
    counts: np.ndarray


class DocumentBlock(Protocol):
    """Operator-specific processing of one block of documents."""

    def tally(self) -> KeyCounts:
        """Return the block's keys and their local counts."""

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Return the block's result, given the corpus-wide count of each key from :meth:`tally`."""


class CorpusCounter:
    """Counts keys over a table with a unique ``doc_id`` and a non-null ``text``."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        total_bytes = docs.agg(
            or_zero(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES))
        ).first()[0]
        min_tasks = min(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_bytes / block_bytes * _MAX_COMPRESSION_RATIO),
        )
        self.docs = docs
        self.tasks = max(min_tasks, math.ceil(total_bytes / TASK_BYTES), 1)
        self.hops = plan_hops(max(math.ceil(total_bytes / block_bytes), self.tasks))

    def apply(
        self, block_factory: Callable[[pa.RecordBatch], DocumentBlock], schema: str
    ) -> DataFrame:
        """Count keys across all blocks and return the results that each block computes from its totals."""
        first_hop = self.hops[0]

        def build_block(docs: pa.Table) -> DocumentBlock:
            return block_factory(
                docs.sort_by("doc_id").combine_chunks().to_batches()[0]
            )

        def build_requests(docs: pa.Table) -> pa.Table:
            return first_hop.send(build_block(docs).tally(), docs["block"][0].as_py())

        def finish_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
            block = build_block(docs)
            return block.finish(
                _CountRequest(block.tally(), first_hop).totals(responses)
            )

        block_docs = self.docs.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(first_hop.reach)).cast("int")
        )
        *relay_requests, bucket_requests = self._routed(
            self._grouped(block_docs, "block").applyInArrow(
                build_requests, _REQUEST_SCHEMA
            )
        )
        responses = bucket_requests.applyInArrow(_aggregate_requests, _RESPONSE_SCHEMA)
        for hop, requests in reversed(
            list(zip(self.hops[1:], relay_requests, strict=True))
        ):
            responses = requests.cogroup(
                self._grouped(responses, "sender")
            ).applyInArrow(_make_response_step(hop), _RESPONSE_SCHEMA)
        return (
            self._grouped(block_docs, "block")
            .cogroup(self._grouped(responses, "sender"))
            .applyInArrow(finish_block, schema)
        )

    def distinct_and_total(
        self, count_keys: Callable[[pa.RecordBatch], KeyCounts]
    ) -> tuple[int, int]:
        """Return the number of distinct keys in the corpus and the sum of their counts."""
        first_hop = self.hops[0]

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Use one sender per task, so a key takes the same route even if a retry splits the batches differently.
            sender = TaskContext.get().partitionId() % first_hop.reach
            for batch in batches:
                slice_counts = map(
                    count_keys, slice_batches([batch], "text", BLOCK_BYTES)
                )
                yield from first_hop.send(
                    KeyCounts(*map(np.concatenate, zip(*slice_counts, strict=True))),
                    sender,
                ).to_batches()

        def summarize_bucket(requests: pa.Table) -> pa.Table:
            keys = np.sort(_decompress_ints(requests, "keys", running=True))
            total = int(_decompress_ints(requests, "counts").sum())
            return pa.table(
                {"keys": [1 + np.count_nonzero(np.diff(keys))], "total": [total]}
            )

        *_, bucket_requests = self._routed(
            self.docs.mapInArrow(build_requests, _REQUEST_SCHEMA)
        )
        bucket_stats = bucket_requests.applyInArrow(
            summarize_bucket, "keys long, total long"
        )
        return tuple(
            bucket_stats.agg(or_zero(F.sum("keys")), or_zero(F.sum("total"))).first()
        )

    def _routed(self, requests: DataFrame) -> list[GroupedData]:
        """Return each hop's requests, grouped by receiver. The last hop's groups are the buckets."""
        requests_by_hop = [self._grouped(requests, "receiver")]
        for hop in self.hops[1:]:
            requests_by_hop.append(
                self._grouped(
                    requests_by_hop[-1].applyInArrow(
                        _make_forward_step(hop), _REQUEST_SCHEMA
                    ),
                    "receiver",
                )
            )
        return requests_by_hop

    def _grouped(self, rows: DataFrame, id_col: str) -> GroupedData:
        """Group by ``id_col``, assigning groups to tasks round-robin; hashing so few large groups would cause skew."""
        return rows.repartitionById(self.tasks, id_col).groupBy(id_col)


class ShuffleHop(NamedTuple):
    """A shuffle from each node to the ``fan_out`` nodes whose ids differ only in the digit with place value ``stride``."""

    fan_out: int
    stride: int

    @property
    def reach(self) -> int:
        """The number of buckets reachable from a node through this and subsequent hops."""
        return self.fan_out * self.stride

    def send(self, key_counts: KeyCounts, sender: int) -> pa.Table:
        """Build one request for each node that the sender has keys for."""
        return _CountRequest(key_counts, self).rows(sender)


def plan_hops(n_buckets: int) -> list[ShuffleHop]:
    """Return the fewest hops of equal fan-out that reach at least ``n_buckets`` buckets."""
    n_hops = next(n for n in count(1) if MOST_FAN_OUT**n >= n_buckets)
    fan_out = next(width for width in count(1) if width**n_hops >= n_buckets)
    return [
        ShuffleHop(fan_out, fan_out**remaining_hops)
        for remaining_hops in reversed(range(n_hops))
    ]


class _CountRequest:
    """Key counts prepared for the shuffle: sorted by bucket and key, then deduplicated."""

    def __init__(self, key_counts: KeyCounts, hop: ShuffleHop) -> None:
        buckets = (key_counts.routes % np.uint64(hop.reach)).astype(
            np.min_scalar_type(hop.reach)
        )
        key_order = np.argsort(key_counts.keys)
        self.hop = hop
        self.order = key_order[np.argsort(buckets[key_order], kind="stable")]
        self.keys, self.buckets, self.counts = (
            key_counts.keys[self.order],
            buckets[self.order],
            key_counts.counts,
        )
        self.is_new = np.ones(len(self.order), bool)
        self.is_new[1:] = (self.keys[1:] != self.keys[:-1]) | (
            self.buckets[1:] != self.buckets[:-1]
        )

    def rows(self, sender: int) -> pa.Table:
        """Build one row per receiver. ``routes`` holds the bucket id digits that later hops resolve."""
        group_starts, (fan_out, stride) = np.flatnonzero(self.is_new), self.hop
        keys = self.keys[group_starts]
        counts = np.add.reduceat(self.counts[self.order], group_starts)
        digits, routes = np.divmod(self.buckets[group_starts], stride)
        digits, sizes = np.unique(digits, return_counts=True)
        return pa.table(
            {
                "sender": np.full(len(digits), sender, np.int32),
                "receiver": sender
                + (digits.astype(np.int32) - sender // stride % fan_out) * stride,
                "size": sizes,
                "keys": _compress_ints(keys, sizes, running=True),
                "routes": (
                    _compress_ints(routes, sizes, running=True)
                    if stride > 1
                    else pa.nulls(len(sizes), pa.binary())
                ),
                "counts": _compress_ints(counts, sizes),
            }
        )

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Decode the totals from ``responses``, in the original key order."""
        totals = np.empty(len(self.order), np.int64)
        totals[self.order] = _decompress_ints(responses.sort_by("receiver"), "counts")[
            np.cumsum(self.is_new) - 1
        ]
        return totals


def _make_forward_step(hop: ShuffleHop) -> Callable[[pa.Table], pa.Table]:
    """Return a function that aggregates a node's requests from the previous hop and forwards them."""

    def forward_requests(requests: pa.Table) -> pa.Table:
        return hop.send(_decode_key_counts(requests), requests["receiver"][0].as_py())

    return forward_requests


def _make_response_step(hop: ShuffleHop) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that responds to a node's requests from the previous hop, given the downstream responses."""

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            requests, _CountRequest(_decode_key_counts(requests), hop).totals(responses)
        )

    return relay_responses


def _decode_key_counts(requests: pa.Table) -> KeyCounts:
    keys, routes = (
        _decompress_ints(requests, column, running=True)
        for column in ("keys", "routes")
    )
    return KeyCounts(keys, routes, _decompress_ints(requests, "counts"))


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    _, key_indices = np.unique(
        _decompress_ints(requests, "keys", running=True), return_inverse=True
    )
    return _build_responses(
        requests,
        np.bincount(key_indices, _decompress_ints(requests, "counts"))[key_indices],
    )


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    compressed = _compress_ints(totals, requests["size"].to_numpy())
    return requests.select(["sender", "receiver", "size"]).append_column(
        "counts", compressed
    )


def _compress_ints(
    values: np.ndarray, sizes: np.ndarray, running: bool = False
) -> pa.Array:
    """Split each chunk of integers into byte planes and compress it. If ``running``, delta-encode it first."""
    codec = pa.Codec("zstd")
    values = values.astype("<u8", copy=False)
    compressed = []
    for start, end in pairwise(lengths_to_offsets(sizes)):
        chunk = values[start:end].copy()
        if running:
            chunk[1:] -= values[start : end - 1]
        compressed.append(
            codec.compress(chunk.view(np.uint8).reshape(-1, 8).T.copy(), asbytes=True)
        )
    return pa.array(compressed, pa.binary())


def _decompress_ints(rows: pa.Table, column: str, running: bool = False) -> np.ndarray:
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets(rows["size"].to_numpy())
    values = np.empty(offsets[-1], "<u8")
    for compressed, (start, end) in zip(
        rows[column].to_pylist(), pairwise(offsets), strict=True
    ):
        chunk = values[start:end]
        byte_planes = np.frombuffer(
            codec.decompress(compressed, chunk.nbytes), np.uint8
        ).reshape(8, -1)
        chunk.view(np.uint8).reshape(-1, 8)[:] = byte_planes.T
        if running:
            np.cumsum(chunk, out=chunk)
    return values
