"""Find near-duplicate vectors by sorting on random projections over multiple passes (after Charikar, 2002).

Each pass hashes every vector to the signs of 64 random projections, sorts by that key and compares each
vector with a window of those that follow. Similar vectors tend to share a long key prefix, so some pass
sorts them close together. Only ids and short signatures are sorted; full vectors verify the candidates.

A window cannot cover all links of a vector with more neighbours than the window size. Such vectors and
their neighbours form *dense clusters*, whose links are counted exactly without materializing the pairs.

A window also cannot cover an oversized *bucket* of vectors that share a prefix. Each label gets a prefix
length that keeps its buckets small, even if its vectors are skewed in one direction, and as many passes as
that length requires. Buckets that still exceed the window are compared exhaustively, in tiles. A pair that
shares a prefix in any pass is therefore found regardless of the local density.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import holds
from tablewright.functions.numbers import or_zero, deterministic_uniform
from tablewright.llm.arrays import to_binary_array
from tablewright.llm.corpus import ensure_unique_ids, read_corpus_table
from tablewright.llm.pass_plan import (
    KEY_BITS,
    PassPlan,
    max_hamming_distance,
    plan_passes,
)
from tablewright.llm.tiles import assign_tiles, map_tiles
from tablewright.operators.clustering.components import (
    connected_components,
    label_local_components,
)
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.operators.ranking import with_row_number
from tablewright.runtime import checkpoint

MAX_VECTORS_PER_TILE = 1024
PLANNING_SAMPLE_SIZE = 128

_CHUNK_ROWS = 8192
_ROUNDING_TOLERANCE = 1e-9
_SORT_KEY_SCHEMA = (
    "pass int, key long, signature binary, peers long, vec_id long, prefix_bits long"
)
_PLAN_SCHEMA = "peers long, prefix_bits long, passes long, signature_bits long"
_LINK_SCHEMA = "vec_id long, links long, joins long"


def embedding_duplicate_report(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.98
) -> DataFrame:
    """Report each vector's number of near duplicates with the same label, and the representative kept for its group."""
    return find_embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    window: int = 16,
    miss_rate: float = 1e-5,
    seed: int = 0,
    tile_vectors: int = MAX_VECTORS_PER_TILE,
    sample_vectors: int = PLANNING_SAMPLE_SIZE,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Each ``vec_id`` is returned with its ``n_links`` and its ``component_id``, the smallest id in its connected
    component, which is the row marked ``kept``. There are no false positives. Each label gets enough passes that
    a pair at the threshold is missed with a probability of about ``miss_rate``, so the pass count grows slowly
    with the label's size. That probability holds for any distribution of vectors. About ``sample_vectors``
    vectors per label are sampled to choose the cheapest plan.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths are not compared. Identical vectors are linked, as is a
    pair exactly at the threshold. Ids are handled as in :func:`ensure_unique_ids`, other columns are ignored,
    and empty input yields empty output.
    """
    if not 0 < threshold < 1 or window < 1:
        raise ValueError(
            "The threshold must lie between 0 and 1, and a window must hold a vector."
        )
    rows = ensure_unique_ids(
        vectors.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    rows = rows.withColumn(
        "digest",
        F.struct(*[F.xxhash64(F.lit(salt), "label", "embedding") for salt in (0, 1)]),
    )
    rows = rows.withColumn("digest", F.when(_is_valid_embedding(), F.col("digest")))
    unique_vectors = checkpoint(_deduplicate_vectors(rows))

    angle = math.acos(threshold)
    planner = partial(plan_passes, angle=angle, window=window, miss_rate=miss_rate)
    ranked = _rank_by_sort_key(
        unique_vectors,
        checkpoint(_build_pass_plans(unique_vectors, planner, sample_vectors, seed)),
        seed,
    )
    candidates = _find_candidate_pairs(ranked, angle, window)
    near_pairs = checkpoint(
        _with_cosines(candidates, unique_vectors).filter(
            F.col("cosine") >= math.cos(2 * angle)
        )
    )
    near_pairs = near_pairs.unionByName(
        near_pairs.withColumns({"a": F.col("b"), "b": F.col("a")})
    )
    clusters = _find_dense_clusters(near_pairs, window)
    window_links = near_pairs.filter(F.col("cosine") >= threshold).select(
        "a.vec_id", F.col("b.copies").alias("links"), F.col("b.vec_id").alias("joins")
    )
    bucket_links = _find_links_within_buckets(
        _find_oversized_buckets(ranked, window),
        unique_vectors,
        clusters,
        threshold,
        tile_vectors,
    )
    links = checkpoint(
        _find_links_outside_clusters(
            window_links.unionByName(bucket_links).distinct(), clusters
        ).unionByName(
            _find_links_within_clusters(
                unique_vectors.join(clusters, "vec_id"), threshold, tile_vectors
            )
        )
    )

    components = connected_components(links.select("vec_id", "joins")).toDF(
        "vec_id", "component"
    )
    degrees = (
        links.groupBy("vec_id")
        .agg(F.sum("links").alias("links"))
        .join(components, "vec_id")
    )
    results_by_digest = unique_vectors.join(degrees, "vec_id", "left").select(
        "digest",
        (or_zero("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return join_lookup(
        rows, results_by_digest.filter("n_links > 0"), ["digest"]
    ).select(
        "vec_id",
        or_zero("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: holds(F.abs(value) < math.inf))
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate vectors within each label, counting their ``copies``. ``peers`` is the blocking key for comparisons."""
    blocking_key = F.xxhash64("label", F.size("embedding")).alias("peers")
    return (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest", blocking_key)
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )


def _build_pass_plans(
    unique_vectors: DataFrame,
    planner: Callable[[np.ndarray, int], PassPlan],
    sample_vectors: int,
    seed: int,
) -> DataFrame:
    """Build a :class:`PassPlan` for each ``peers`` group from its size and a sample of its vectors."""
    with_counts = join_lookup(
        unique_vectors, unique_vectors.groupBy("peers").count(), ["peers"]
    )
    sample = with_counts.filter(
        deterministic_uniform("vec_id", "pass plan", seed) * F.col("count")
        < sample_vectors
    )
    # Always include each group's first vector, so that no sample is empty.
    first_vectors = unique_vectors.groupBy("peers").agg(
        F.count("*").alias("count"), F.min_by("embedding", "vec_id")
    )
    planning_sample = sample.select("peers", "count", "embedding").union(first_vectors)

    def plan_group(batch: pa.RecordBatch) -> pa.RecordBatch:
        plan = planner(_l2_normalize(batch["embedding"]), batch["count"][0].as_py())
        return pa.RecordBatch.from_pylist(
            [{"peers": batch["group"][0].as_py(), **plan._asdict()}]
        )

    return map_tiles(
        planning_sample.withColumnRenamed("peers", "group").withColumn(
            "tile", F.lit(0)
        ),
        plan_group,
        _PLAN_SCHEMA,
    )


def _rank_by_sort_key(
    unique_vectors: DataFrame, plans: DataFrame, seed: int
) -> DataFrame:
    """Compute each vector's ``key`` for each ``pass``, and its ``position`` in the global sort order."""
    with_plans = join_lookup(
        unique_vectors.select("vec_id", "peers", "embedding"), plans, ["peers"]
    )
    return with_row_number(
        with_plans.mapInArrow(partial(_compute_sort_keys, seed), _SORT_KEY_SCHEMA),
        ["pass", "peers", "key", "vec_id"],
    )


def _find_candidate_pairs(ranked: DataFrame, angle: float, window: int) -> DataFrame:
    """Find id pairs that sort within a window of each other in some pass and have similar signatures."""
    # Chunks overlap by one window, so that no pair is lost at a task boundary.
    chunk_size = max(_CHUNK_ROWS, window)
    first_chunk, last_chunk = (
        F.floor(position / chunk_size)
        for position in (F.col("position") - window, F.col("position"))
    )
    chunks = ranked.drop("key", "prefix_bits").withColumn(
        "stretch", F.explode(F.sequence(first_chunk, last_chunk))
    )

    def find_pairs(chunk: pa.Table) -> pa.Table:
        return _find_chunk_candidates(chunk.sort_by("position"), window, angle)

    return (
        chunks.groupBy("stretch")
        .applyInArrow(find_pairs, "low long, high long")
        .distinct()
    )


def _with_cosines(pairs: DataFrame, unique_vectors: DataFrame) -> DataFrame:
    """Return each pair as structs ``a`` and ``b`` of id and copy count, with its ``cosine`` similarity."""
    endpoints = unique_vectors.select(
        "vec_id", F.struct("vec_id", "copies"), "embedding"
    )
    joined = pairs.join(endpoints.toDF("low", "a", "u"), "low").join(
        endpoints.toDF("high", "b", "v"), "high"
    )
    return joined.select("a", "b", _cosine_similarity("u", "v").alias("cosine"))


def _find_dense_clusters(near_pairs: DataFrame, window: int) -> DataFrame:
    """Return each ``vec_id`` with at least ``window`` neighbours, and those neighbours, with their cluster id as ``group``."""
    edges = near_pairs.select("a.vec_id", F.col("b.vec_id").alias("other"))
    high_degree = edges.groupBy("vec_id").count().filter(F.col("count") >= window)
    return connected_components(
        edges.join(broadcast_if_small(high_degree), "vec_id", "left_semi")
    ).toDF("vec_id", "group")


def _find_oversized_buckets(ranked: DataFrame, window: int) -> DataFrame:
    """Return each ``vec_id`` in a bucket that spans more than a window, with the bucket's first position as ``group``."""
    bucket_cols = ["pass", "peers", "prefix"]
    prefix = F.call_function(
        "shiftright", F.col("key"), (KEY_BITS - F.col("prefix_bits")).cast("int")
    )
    rows = ranked.withColumn("prefix", prefix).select(
        *bucket_cols, "vec_id", "position"
    )
    buckets = rows.groupBy(*bucket_cols).agg(
        F.min("position").alias("group"), F.max("position").alias("last")
    )
    oversized_buckets = buckets.filter(F.col("last") - F.col("group") > window).drop(
        "last"
    )
    return join_lookup(rows, oversized_buckets, bucket_cols, "inner").select(
        "group", "vec_id"
    )


def _find_links_within_buckets(
    buckets: DataFrame,
    unique_vectors: DataFrame,
    clusters: DataFrame,
    threshold: float,
    tile_vectors: int,
) -> DataFrame:
    """Find links within a bucket but not within a dense cluster, in both directions and possibly with duplicates.

    Members of a bucket's largest cluster need not be compared with each other, so only the rest are probes.
    """
    with_clusters = buckets.join(clusters.toDF("vec_id", "crowd"), "vec_id", "left")
    members = checkpoint(
        with_clusters.withColumn("crowd", F.coalesce("crowd", "vec_id"))
    )
    cluster_sizes = members.groupBy("group", "crowd").count()
    largest_clusters = cluster_sizes.groupBy("group").agg(
        F.max(F.struct("count", "crowd"))["crowd"].alias("largest")
    )
    flagged = join_lookup(members, largest_clusters, ["group"]).withColumn(
        "probe", F.col("crowd") != F.col("largest")
    )
    tiles = assign_tiles(flagged.drop("largest"), "vec_id", F.lit(1), tile_vectors)
    with_embeddings = tiles.join(
        unique_vectors.select("vec_id", "copies", "embedding"), "vec_id"
    )
    return map_tiles(
        with_embeddings,
        partial(_find_cross_cluster_tile_links, threshold),
        _LINK_SCHEMA,
    )


def _find_links_outside_clusters(links: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop intra-cluster links. Each row has a ``vec_id``, ``links`` to add to its count, and a connected id in ``joins``."""
    with_clusters = links.join(clusters, "vec_id", "left").join(
        clusters.toDF("joins", "other_group"), "joins", "left"
    )
    return with_clusters.filter(~holds(F.col("group") == F.col("other_group"))).select(
        *links.columns
    )


def _find_links_within_clusters(
    members: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """Return link counts and component edges for all links within each dense cluster.

    By the triangle inequality, vectors within half the threshold angle of the centroid are all linked to
    each other. Only the remaining vectors, the probes, need to be compared with the whole cluster.
    """
    members = checkpoint(members.select("group", "vec_id", "copies", "embedding"))
    means = (
        members.select("group", F.posexplode("embedding"))
        .groupBy("group", "pos")
        .agg(F.avg("col").alias("mean"))
    )
    centroids = means.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias("centre")
    )
    is_core = (
        _cosine_similarity("embedding", "centre")
        >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    flagged = checkpoint(
        join_lookup(members, centroids, ["group"])
        .withColumn("probe", ~is_core)
        .drop("centre")
    )

    core_members = flagged.filter(~F.col("probe"))
    core_stats = core_members.groupBy("group").agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("joins")
    )
    core_links = join_lookup(core_members, core_stats, ["group"]).select(
        "vec_id", F.expr("size - copies").alias("links"), "joins"
    )
    tiles = assign_tiles(flagged, "vec_id", F.lit(1), tile_vectors)
    return core_links.unionByName(
        map_tiles(tiles, partial(_find_tile_links, threshold), _LINK_SCHEMA)
    )


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    @F.arrow_udf("double")
    def cosine_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = np.empty(len(left))
        for indices in _group_indices_by_length(left):
            similarities[indices] = np.einsum(
                "ij,ij->i",
                _l2_normalize(left.take(indices)),
                _l2_normalize(right.take(indices)),
            )
        return pa.array(similarities)

    return cosine_udf(left_col, right_col)


def _group_indices_by_length(vectors: pa.Array) -> list[np.ndarray]:
    return _group_indices_by_value(pc.list_value_length(vectors))


def _group_indices_by_value(column: pa.Array) -> list[np.ndarray]:
    values = column.to_numpy()
    return [np.flatnonzero(values == value) for value in np.unique(values)]


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Scale vectors of equal dimension to unit L2 norm, in double precision; zero vectors stay zero."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    tiny = np.finfo(np.float64).tiny
    matrix /= np.maximum(np.abs(matrix).max(axis=1, keepdims=True), tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), tiny)


def _compute_sort_keys(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches_by_length = (
        batch.take(indices)
        for batch in batches
        for indices in _group_indices_by_length(batch["embedding"])
    )
    for rows in (
        batch.take(indices)
        for batch in batches_by_length
        for indices in _group_indices_by_value(batch["signature_bits"])
    ):
        unit_vectors = _l2_normalize(rows["embedding"])
        rng = np.random.default_rng(seed)
        passes = rows["passes"].to_numpy()
        bits = _random_projection_bits(
            unit_vectors, rng, rows["signature_bits"][0].as_py()
        )
        passthrough_columns = {
            name: rows[name] for name in ("peers", "vec_id", "prefix_bits")
        }
        signatures = to_binary_array(
            bits.ravel(), np.arange(len(rows) + 1) * bits.shape[1]
        )
        for pass_index in range(passes.max()):
            keys = (
                _random_projection_bits(unit_vectors, rng, KEY_BITS)
                .view(np.int64)
                .ravel()
            )
            columns = {
                "pass": np.full(len(rows), pass_index, np.int32),
                "key": keys,
                "signature": signatures,
                **passthrough_columns,
            }
            yield pa.record_batch(columns).filter(pass_index < passes)


def _random_projection_bits(
    unit_vectors: np.ndarray, rng: np.random.Generator, n_bits: int
) -> np.ndarray:
    return np.packbits(
        unit_vectors @ rng.standard_normal((unit_vectors.shape[1], n_bits)) > 0, axis=1
    )


def _find_chunk_candidates(chunk: pa.Table, window: int, angle: float) -> pa.Table:
    ids, blocking_keys, passes = (
        chunk[name].to_numpy() for name in ("vec_id", "peers", "pass")
    )
    # Signature length varies by label, and NumPy zero-pads the shorter signatures.
    signatures = (
        np.array(chunk["signature"].to_pylist()).view(np.uint64).reshape(len(ids), -1)
    )
    max_distances = max_hamming_distance(
        8 * pc.binary_length(chunk["signature"]).to_numpy(), angle
    )
    pairs = []
    for offset in range(1, window + 1):
        is_candidate = (
            np.bitwise_count(signatures[offset:] ^ signatures[:-offset]).sum(axis=1)
            <= max_distances[offset:]
        )
        is_candidate &= (blocking_keys[offset:] == blocking_keys[:-offset]) & (
            passes[offset:] == passes[:-offset]
        )
        pairs.append([ids[offset:][is_candidate], ids[:-offset][is_candidate]])
    return pa.table(list(np.sort(np.hstack(pairs), axis=0)), ["low", "high"])


def _find_cross_cluster_tile_links(
    threshold: float, tile: pa.RecordBatch
) -> pa.RecordBatch:
    ids, copies, cluster_ids = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "crowd")
    )
    probes, targets = (
        np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
        for role in ("as_probe", "as_target")
    )
    unit_vectors = _l2_normalize(tile["embedding"])
    is_linked = (unit_vectors[probes] @ unit_vectors[targets].T >= threshold) & (
        cluster_ids[probes, None] != cluster_ids[targets]
    )
    probe_indices, target_indices = np.nonzero(is_linked)
    endpoints = np.stack([probes[probe_indices], targets[target_indices]])
    src = endpoints.ravel()
    dst = endpoints[::-1].ravel()
    return pa.record_batch(
        {"vec_id": ids[src], "links": copies[dst], "joins": ids[dst]}
    )


def _find_tile_links(threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _l2_normalize(tile["embedding"])
    probes, targets = (
        np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
        for role in ("as_probe", "as_target")
    )
    is_linked = (unit_vectors[probes] @ unit_vectors[targets].T >= threshold) & (
        probes[:, None] != targets
    )
    # Avoid double counting: a target that is also a probe counts the link in its own probe tile.
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[targets] = np.where(
        tile["probe"].to_numpy(zero_copy_only=False)[targets],
        0,
        copies[probes] @ is_linked,
    )
    link_counts[probes] = is_linked @ copies[targets]
    probe_indices, target_indices = np.nonzero(is_linked)
    component_ids = ids[
        label_local_components(
            probes[probe_indices], targets[target_indices], len(tile)
        )
    ]
    return pa.record_batch(
        {"vec_id": ids, "links": link_counts, "joins": component_ids}
    )
