"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Only the minimum of each sliding window of k-gram hashes is kept as a fingerprint. Two texts that share
a full window select the same fingerprint, so no shared span of that length is missed, while two thirds
of the k-grams are dropped before the join. Everything runs in built-in Spark functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import or_zero
from tablewright.llm.corpus import read_corpus_table, prepare_texts, exclude_documents
from tablewright.llm.expressions import let, merge_spans, sliding_reduce
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.runtime import checkpoint

# ASCII letters and digits, plus all non-ASCII characters.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# A packed fingerprint (``mark``) is a k-gram's hash with its position in the low bits, so the minimum yields both.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def benchmark_overlap_report(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Report, for every document, how many of its words match benchmark passages and which items they match.

    ``items_sha256`` is the SHA-256 of the item ids, sorted as strings and joined by commas.
    """
    docs = read_corpus_table(spark, data_dir)
    overlaps = find_benchmark_overlaps(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window
    )
    word_counts = prepare_texts(docs).select(
        "doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return word_counts.join(overlaps, "doc_id", "left").select(
        "doc_id",
        "n_words",
        or_zero("n_hit").alias("n_hit"),
        or_zero(F.array_size(item_ids)).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_overlaps`, preserving all columns."""
    return exclude_documents(docs, find_benchmark_overlaps(docs, benchmark, window))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find documents that contain ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Matching ignores punctuation, whitespace and ASCII case. Each matching ``doc_id`` is returned with its
    maximal ``spans`` of word positions (zero-based, end-exclusive), their word count ``n_hit`` and the
    distinct ``item_ids``. Every match is verified against the actual words, so the result is exact.

    A text that is null or has no words never matches, on either side. An item without an id still matches
    but is not listed. Document ids are handled as in :func:`ensure_unique_ids`; other columns are ignored.
    Texts are never truncated. An empty benchmark or an empty corpus yields no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = prepare_texts(docs)
    passages = checkpoint(_build_benchmark_passages(benchmark, window))
    candidate_spans = _find_fingerprint_matches(texts, passages, window)
    passage_items = passages.groupBy("passage").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    # Aggregate first, so a passage repeated within a document is joined to its items only once.
    candidates = (
        _extract_candidate_passages(texts, candidate_spans)
        .groupBy("doc_id", "passage")
        .agg(F.collect_list("span").alias("spans"))
    )
    doc_matches = (
        join_lookup(candidates, passage_items, ["passage"], "inner")
        .groupBy("doc_id")
        .agg(
            *[
                F.flatten(F.collect_set(name)).alias(name)
                for name in ("spans", "item_ids")
            ]
        )
    )
    merged = doc_matches.select(
        "doc_id",
        merge_spans(F.col("spans")).alias("spans"),
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return merged.withColumn("n_hit", n_hit)


def winnow(words: Column, guarantee_threshold: int) -> Column:
    """Return the distinct minimum packed hashes over all windows of ``guarantee_threshold`` words; empty if there are fewer words."""
    gram_size = guarantee_threshold // 2 + 1
    packed_hashes = F.transform(
        sliding_reduce(words, gram_size, F.xxhash64),
        lambda value, position: F.shiftleft(
            F.xxhash64(value), _POSITION_BITS
        ).bitwiseOR(position),
    )
    fingerprints = F.array_distinct(
        sliding_reduce(packed_hashes, guarantee_threshold - gram_size + 1, F.least)
    )
    return F.when(F.size(words) >= guarantee_threshold, fingerprints).otherwise(
        F.array()
    )


def _split_words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD),
        0,
    )


def _extract_passage(words: Column, start: Column, end: Column) -> Column:
    # Index each element, because inside a loop ``slice`` copies the whole array on every iteration.
    return F.array_join(
        F.transform(F.sequence(start, end - 1), lambda i: F.get(words, i)), " "
    )


def _build_benchmark_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Explode each benchmark item into one row per ``passage`` to search for, with its ``item_id``."""

    def extract_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window))
        starts = F.when(length > 0, F.sequence(F.lit(0), F.size(words) - length))
        return F.transform(
            starts, lambda start: _extract_passage(words, start, start + length)
        )

    return benchmark.select(
        "item_id",
        F.explode(let(_split_words("text"), extract_windows)).alias("passage"),
    )


def _find_fingerprint_matches(
    texts: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Return each ``doc_id`` with the candidate spans (``places``) where it shares a fingerprint with a passage.

    A passage is anchored by the fingerprint of its first words. Items shorter than the window need a lower
    guarantee threshold; these are rounded down to powers of two to limit the number of distinct thresholds.
    """
    words = F.split("passage", " ")
    lengths = [
        length for (length,) in passages.select(F.size(words)).distinct().collect()
    ]
    guarantee_thresholds = sorted(
        {n if n == window else 1 << (n.bit_length() - 1) for n in lengths} or {window},
        reverse=True,
    )
    anchor = F.coalesce(
        *[
            F.get(winnow(F.slice(words, 1, length), length), 0)
            for length in guarantee_thresholds
        ]
    )
    anchors = passages.select(anchor.alias("mark"), F.size(words).alias("length"))
    fingerprints = texts.select(
        "doc_id", F.explode(_packed_fingerprints(guarantee_thresholds)).alias("mark")
    )

    matches = join_lookup(
        _unpack_fingerprints(fingerprints, "position"),
        _unpack_fingerprints(anchors, "lead").distinct(),
        ["fingerprint"],
        "inner",
    )
    start = F.col("position") - F.col("lead")
    span = F.struct(start.alias("start"), (start + F.col("length")).alias("end"))
    return (
        matches.filter(start >= 0)
        .groupBy("doc_id")
        .agg(F.collect_set(span).alias("places"))
    )


def _packed_fingerprints(guarantee_thresholds: Sequence[int]) -> Column:
    return let(
        _split_words("text"),
        lambda words: F.concat(
            *[winnow(words, length) for length in guarantee_thresholds]
        ),
    )


def _unpack_fingerprints(df: DataFrame, position_col: str) -> DataFrame:
    columns = {
        "fingerprint": F.shiftright("mark", _POSITION_BITS),
        position_col: F.col("mark").bitwiseAND(_POSITION_MASK).cast("int"),
    }
    return df.withColumns(columns).drop("mark")


def _extract_candidate_passages(
    texts: DataFrame, candidate_spans: DataFrame
) -> DataFrame:
    """Extract the ``passage`` at each candidate ``span``. Only documents with candidates are tokenized again."""

    def extract_passages(words: Column) -> Column:
        return F.transform(
            F.filter("places", lambda span: span["end"] <= F.size(words)),
            lambda span: F.struct(
                span.alias("span"),
                _extract_passage(words, span["start"], span["end"]).alias("passage"),
            ),
        )

    return texts.join(broadcast_if_small(candidate_spans), "doc_id").select(
        "doc_id", F.inline(let(_split_words("text"), extract_passages))
    )
