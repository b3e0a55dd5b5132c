"""Near-duplicate document detection with bottom-k MinHash sketches.

A sketch holds the k smallest hashes of a document's shingles under a single hash function. Candidate
pairs come from an inverted index on those values, the sketch of their union estimates their similarity,
and the full shingle sets verify it. Four optimizations keep hot values and large duplicate clusters cheap:

* Exact deduplication: documents with identical shingle sets share one representative.
* Prefix filtering: a document is indexed only under its rarest sketch values, just enough that any match
  must share one. Boilerplate common to many otherwise different documents therefore adds no postings.
* Overlap filtering: shingles unique to one indexed document bound its similarity to all others. This prunes
  most of the edited copies that sketches are too coarse to distinguish from matches.
* Leader probing: each posting list is first compared only with its most typical member. This connects a
  cluster in linear time, and only the remaining documents are then compared with the whole list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    slice_batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tablewright.llm.corpus import read_corpus_table, prepare_texts, exclude_documents
from tablewright.llm.counting import CorpusCounter, KeyCounts
from tablewright.llm.tiles import (
    TILE_KEY_COLUMNS,
    assign_tiles,
    iter_tiles,
    in_tile_order,
)
from tablewright.llm.words import SLICE_BYTES, Words, rabin_karp
from tablewright.operators.clustering.components import (
    connected_components,
    label_local_components,
)
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.runtime import checkpoint

# Approximate shingle budget for each side of a tile. Every document also adds a fixed overhead to the count.
MAX_SHINGLES_PER_TILE = 1 << 18
_PER_DOCUMENT_OVERHEAD = 1 << 10

_SHINGLE_BASE = 0x9E3779B97F4A7C15
_TILES_PER_BATCH = 1000
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch array<long>"


class SimilarityConfig(NamedTuple):
    """Matching criteria: two documents match if the Jaccard similarity of their word shingles is at least ``threshold``.

    ``miss_rate`` bounds the false-negative probability of sketches with ``sketch_size`` values for a pair
    exactly at the threshold. That probability drops steeply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity of a candidate pair: the binomial quantile at the miss rate."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, shared) * p**shared * (1 - p) ** (k - shared)
            for shared in range(k + 1)
        )
        return max(sum(probability <= self.miss_rate for probability in cdf), 1) / k

    def reached(
        self, shared: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether ``shared / union`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return shared * ratio.denominator >= union * ratio.numerator


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_report(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(threshold)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicate_groups` keeps, with all their columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, similarity).filter(~F.col("kept"))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_shingles: int = MAX_SHINGLES_PER_TILE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The document with that id is marked ``kept``. Shingles ignore whitespace differences and ASCII case, and are
    compared by 63-bit hashes. A text shorter than a shingle yields one shingle. A text that is null or has no
    words yields none and matches nothing. Ids are handled as in :func:`ensure_unique_ids`; other columns are ignored.
    Texts are never truncated, the threshold is inclusive, and empty input produces empty output.
    """
    if not 0 < similarity.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = prepare_texts(docs)
    sketches = checkpoint(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    digest_groups = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*"))
    )
    exact_duplicates = (
        digest_groups.toDF("digest", "first", "copies")
        .filter("copies > 1")
        .drop("copies")
    )
    grouped = join_lookup(sketches, exact_duplicates, ["digest"]).withColumn(
        "component", F.coalesce("first", "doc_id")
    )

    candidates = checkpoint(
        _with_prefix_filter_values(grouped.filter("component = doc_id"), similarity)
    )
    candidate_texts = checkpoint(
        texts.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        )
    )
    candidates = checkpoint(
        _filter_by_shared_shingles(candidates, candidate_texts, similarity)
    )
    find_edges = partial(
        _find_verified_edges,
        texts=candidate_texts,
        similarity=similarity,
        capacity=tile_shingles,
    )
    leader_labels = connected_components(
        find_edges(_group_with_leader_probes(candidates))
    )
    residual_labels = connected_components(
        find_edges(
            _group_with_residual_probes(
                _relabel_components(candidates, leader_labels), similarity
            )
        )
    )

    labelled = _relabel_components(
        _relabel_components(
            grouped.select("doc_id", "n_shingles", "component"), leader_labels
        ),
        residual_labels,
    )
    is_kept = F.col("component") == F.col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_kept.alias("kept"),
    )


def _with_prefix_filter_values(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents that could have a match, with the sketch ``values`` to index them under, rarest first.

    Two sketches that share ``n`` values must share one that is not among the ``n - 1`` most frequent of either.
    ``typicality`` is the summed document frequency of a sketch's shared values.
    """
    min_overlap = (
        F.ceil(F.size("sketch") * similarity.least_estimate())
        .cast("int")
        .alias("needed")
    )
    postings = (
        sketches.select("doc_id", min_overlap, "sketch")
        .withColumn("value", F.explode("sketch"))
        .drop("sketch")
    )
    shared = join_lookup(
        postings,
        postings.groupBy("value").count().filter("count > 1"),
        ["value"],
        "inner",
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    ranked = shared.groupBy("doc_id", "needed").agg(
        by_frequency.alias("values"), F.sum("count").alias("typicality")
    )
    slack = F.size("values") - F.col("needed")
    prefixes = ranked.filter(slack >= 0).select(
        "doc_id", "typicality", F.slice("values", 1, slack + 1).alias("values")
    )
    return sketches.select("doc_id", "component", "n_shingles", "sketch").join(
        broadcast_if_small(prefixes), "doc_id"
    )


def _filter_by_shared_shingles(
    listed: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``n_shared``, the number of shingles also found in another candidate, and drop documents with too few."""
    counts = CorpusCounter(texts).apply(
        partial(_ShingleBlock, similarity.shingle_words), "doc_id long, n_shared long"
    )
    return listed.join(counts, "doc_id").filter(
        similarity.reached(F.col("n_shared"), F.col("n_shingles"))
    )


def _group_with_leader_probes(listed: DataFrame) -> DataFrame:
    """Group documents by the leader (most typical member) of each of their posting lists; the leader is the probe."""
    postings = listed.select("doc_id", "typicality", F.explode("values").alias("value"))
    leader = F.min_by("doc_id", F.struct(-F.col("typicality"), "doc_id"))
    leaders = (
        postings.groupBy("value")
        .agg(leader.alias("group"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    members = (
        join_lookup(postings, leaders.drop("members"), ["value"], "inner")
        .select("group", "doc_id")
        .distinct()
    )
    probe_columns = {
        "probe": F.col("group") == F.col("doc_id"),
        "rarer": F.array().cast("array<long>"),
    }
    return members.join(listed, "doc_id").withColumns(probe_columns)


def _group_with_residual_probes(
    listed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group documents by posting list, marking those outside the list's largest component as probes.

    ``rarer`` holds a document's preceding prefix values. A pair sharing one of them is compared in that list instead.
    A document is pruned from a list if its union with even the smallest member would be too large for a match.
    """
    postings = listed.select("*", F.posexplode("values").alias("place", "group"))
    largest_component = F.max_by("component", F.struct("count", "component")).alias(
        "largest"
    )
    min_shingles = F.min("n_shingles").alias("n_shingles")
    component_sizes = postings.groupBy("group", "component").agg(
        F.count("*").alias("count"), min_shingles
    )
    group_stats = component_sizes.groupBy("group").agg(
        largest_component,
        min_shingles.alias("smallest"),
        F.count("*").alias("components"),
    )
    probe_columns = {
        "probe": F.col("component") != F.col("largest"),
        "rarer": F.slice("values", 1, F.col("place")),
    }
    members = join_lookup(
        postings, group_stats.filter("components > 1"), ["group"], "inner"
    ).withColumns(probe_columns)
    shared = F.col("n_shared")
    return members.filter(
        similarity.reached(shared, F.col("n_shingles") + F.col("smallest") - shared)
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, capacity: int
) -> DataFrame:
    """Return edges between components connected by a verified match of a probe and a member of its group.

    A text is shuffled to a tile only if the sketches indicate a candidate pair for it there.
    """
    columns = [
        "group",
        "doc_id",
        "component",
        "probe",
        "n_shingles",
        "n_shared",
        "sketch",
        "rarer",
    ]
    members = checkpoint(members.select(*columns))
    tiles = assign_tiles(
        members, "doc_id", F.col("n_shingles") + _PER_DOCUMENT_OVERHEAD, capacity
    )
    candidates = tiles.alias("a").join(
        tiles.alias("b"), _candidate_pair_conditions(similarity), "left_semi"
    )
    to_verify = checkpoint(
        candidates.select(*TILE_KEY_COLUMNS, "doc_id", "component", "as_probe")
    ).join(texts, "doc_id")
    return in_tile_order(to_verify).mapInArrow(
        partial(_verify_tiles, similarity), "first long, second long"
    )


def _candidate_pair_conditions(similarity: SimilarityConfig) -> list[Column]:
    """Return the self-join conditions on ``a`` and ``b``, cheapest first. The last is the union-sketch estimate."""
    max_shared = F.least("a.n_shared", "b.n_shared")
    union = F.slice(
        F.sort_array(F.array_union("a.sketch", "b.sketch")), 1, similarity.sketch_size
    )
    shared = F.array_intersect(union, F.array_intersect("a.sketch", "b.sketch"))
    return [
        *[F.col(f"a.{key}") == F.col(f"b.{key}") for key in TILE_KEY_COLUMNS],
        F.col("a.as_probe") & F.col("b.as_target")
        | F.col("b.as_probe") & F.col("a.as_target"),
        F.col("a.component") != F.col("b.component"),
        similarity.reached(
            max_shared, F.col("a.n_shingles") + F.col("b.n_shingles") - max_shared
        ),
        ~F.arrays_overlap("a.rarer", "b.rarer"),
        F.size(shared) >= F.size(union) * similarity.least_estimate(),
    ]


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``component`` with the component it was merged into, if any."""
    merged = join_lookup(rows, components.toDF("component", "merged"), ["component"])
    return merged.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


class _ShingleBlock:
    """Shingle sets for a block of documents, used to count each shingle's document frequency."""

    def __init__(self, shingle_words: int, docs: pa.RecordBatch) -> None:
        self.ids = docs["doc_id"]
        self.sets = _sets_to_list_array(
            _compute_shingle_sets(docs["text"], shingle_words)
        )

    def tally(self) -> KeyCounts:
        shingles = self.sets.values.to_numpy().view(np.uint64)
        return KeyCounts(shingles, shingles, np.ones(len(shingles), np.int64))

    def finish(self, totals: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "doc_id": self.ids,
                "n_shared": np.diff(lengths_to_offsets(totals > 1)[self.sets.offsets]),
            }
        )


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(texts, lower=True)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = rabin_karp(
        words.hashes(),
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(widths, counts),
        _SHINGLE_BASE,
    )
    return [
        _sorted_unique(doc_hashes)
        for doc_hashes in np.split(
            (hashes >> np.uint64(1)).view(np.int64), np.cumsum(counts)[:-1]
        )
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets([len(values) for values in sets])
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "text", SLICE_BYTES):
        shingle_sets = _compute_shingle_sets(docs["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "sketch": _sets_to_list_array(
                    [shingles[: similarity.sketch_size] for shingles in shingle_sets]
                ),
            }
        )


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def with_shingles(docs: pa.RecordBatch) -> pa.RecordBatch:
        shingles = _sets_to_list_array(
            _compute_shingle_sets(docs["text"], similarity.shingle_words)
        )
        return docs.drop_columns("text").append_column("shingles", shingles)

    tiles = iter_tiles(map(with_shingles, slice_batches(batches, "text", SLICE_BYTES)))
    while edges := [
        _find_tile_edges(tile, similarity) for tile in islice(tiles, _TILES_PER_BATCH)
    ]:
        yield pa.record_batch(list(np.hstack(edges)), ["first", "second"])


def _find_tile_edges(tile: pa.RecordBatch, similarity: SimilarityConfig) -> np.ndarray:
    """Compare each probe with every document in the tile, and return just enough edges to connect the matches."""
    offsets = tile["shingles"].offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    unique_shingles, shingle_ids = np.unique(
        tile["shingles"].values.to_numpy(), return_inverse=True
    )
    probes = np.flatnonzero(tile["as_probe"].to_numpy(zero_copy_only=False))
    shared = np.empty((len(probes), len(tile)), np.int64)
    for probe, counts in zip(probes, shared, strict=True):
        in_probe = np.zeros(len(unique_shingles), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        np.add.reduceat(in_probe[shingle_ids], offsets[:-1], out=counts)
    probe_indices, match_indices = np.nonzero(
        similarity.reached(shared, sizes[probes, None] + sizes - shared)
    )
    components = tile["component"].to_numpy()
    edges = np.array(
        [
            components,
            components[
                label_local_components(probes[probe_indices], match_indices, len(tile))
            ],
        ]
    )
    return edges[:, edges[0] != edges[1]]
