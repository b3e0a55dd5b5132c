"""Mix corpus sources to target weights by downsampling or upsampling whole documents.

A source's sampling rate (target / size) is the expected number of copies of each of its documents. Every document
gets the integer part, and the fractional part is rounded by pivotal sampling so the word count meets the target.
Texts are scanned once to compute their sizes. No Python runs on executors, and the number of sources is unlimited.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column, flag, map_values
from tablewright.functions.numbers import DEFAULT_SEED, or_zero, safe_divide
from tablewright.llm.corpus import wrap_records, ensure_unique_ids, read_corpus_table
from tablewright.llm.pivotal import FAN_IN, pivotal_sample
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.operators.ranking import with_row_number, with_running_totals
from tablewright.runtime import checkpoint, spread
from tablewright.sources.tables import require_schema

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are order-independent, so reruns produce identical targets.
_WEIGHT_DECIMAL_TYPE = "decimal(28, 12)"


def source_mix_report(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] | Mapping[str, float] = (1, 2, 3),
    share: float = 1.0,
    most_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report how many copies and words each document contributes to a weighted mix of the sources.

    ``weights`` is either a mapping by source, or a list assigned round-robin to the sources in name order.
    """
    docs = require_schema(
        read_corpus_table(spark, data_dir), "source string", "documents"
    )
    weighting = (
        named_weights(weights)
        if isinstance(weights, Mapping)
        else cyclic_weights(weights)
    )
    return plan_mix(docs, weighting, share=share, most_copies=most_copies, seed=seed)


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Look up weights by source name. Unlisted and null sources get ``default``."""
    weight_by_source = {name: float(weight) for name, weight in weights.items()}
    return lambda sources_df: sources_df.withColumn(
        "weight", map_values("source", weight_by_source, float(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        numbered_df = with_row_number(sources_df, [F.asc_nulls_last("source")])
        return numbered_df.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


def temperature_weights(exponent: float) -> Weighting:
    """Weight each source by ``source_size ** exponent``: 1 keeps the original proportions, and 0 is uniform."""
    return lambda sources_df: sources_df.withColumn(
        "weight", F.pow("source_size", float(exponent))
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    source: ColumnLike = "source",
    share: float = 1.0,
    most_copies: int = 3,
    seed: int = DEFAULT_SEED,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each ``doc_id`` with its ``size`` in words, its integer number of ``copies`` and the words ``taken``.

    A budget of ``share`` times the total word count is allocated to the sources by weight. Each ``target`` is capped
    at ``most_copies`` times the ``source_size``, and the excess is redistributed by weight. A source's sampled word
    count is within half a document of its target. The result depends on the seed and rows, not on partitioning.

    A text that is null or has no words gets size 0 and no copies; texts are never truncated. A null ``source`` is its
    own group, and sources with a null or non-positive weight are not sampled. Identical texts are not deduplicated,
    but ids follow :func:`ensure_unique_ids`. Other columns are ignored, and empty input returns no rows.
    """
    if share < 0 or most_copies < 1:
        raise ValueError("A mix needs a share of 0 or more, and room for one copy.")
    unique_df = ensure_unique_ids(
        docs.select("doc_id", "text", as_column(source).cast("string").alias("source"))
    )
    size = (
        or_zero(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long").alias("size")
    )
    sizes_df = checkpoint(spread(unique_df, "doc_id").select("doc_id", "source", size))
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_items")
    )
    targets_df = with_target_sizes(weighting(sources_df), share, most_copies)

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("group")
    source_stats_df = targets_df.select(join_key, "source_size", "n_items", "target")
    rate = F.least(safe_divide("target", "source_size"), F.lit(most_copies))
    rates_df = join_lookup(sizes_df.select("*", join_key), source_stats_df, ["group"])
    rates_df = rates_df.withColumn(
        "rate", F.when(F.col("size") > 0, rate).otherwise(0.0)
    )

    fractions_df = rates_df.withColumns(
        {"id": F.col("doc_id"), "chance": F.col("rate") % 1}
    )
    rounded_up_df = pivotal_sample(
        fractions_df.filter(F.col("chance") > 0), seed, fan_in
    )
    copies = F.floor("rate") + flag(F.col("id").isNotNull())
    words_taken = (copies * F.col("size")).alias("taken")
    joined_df = rates_df.join(rounded_up_df, F.col("doc_id") == F.col("id"), "left")
    return joined_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken,
        copies.alias("copies"),
        "source",
    )


def with_target_sizes(
    sources_df: DataFrame, share: float, most_copies: int
) -> DataFrame:
    """Add each source's ``target``: ``weight`` times a common scale factor, capped at ``most_copies`` times its size.

    Uses water-filling: as the scale grows, sources reach their caps in order of size per weight. Each source gives a
    candidate scale by assuming all earlier ones are capped and splitting the remaining budget. The maximum is correct.
    """
    weighted_df = sources_df.withColumn(
        "weight", F.greatest(F.col("weight").cast(_WEIGHT_DECIMAL_TYPE), F.lit(0))
    )
    order = [safe_divide("source_size", "weight").asc_nulls_last(), "source"]
    cumulative_df = with_running_totals(weighted_df, order, ["source_size", "weight"])
    remaining_budget = share * F.col("total_source_size") - most_copies * (
        F.col("running_source_size") - F.col("source_size")
    )
    remaining_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    scale = cumulative_df.agg(
        or_zero(F.max(safe_divide(remaining_budget, remaining_weight)))
    ).first()[0]
    return weighted_df.withColumn(
        "target",
        F.least(F.col("weight") * scale, F.col("source_size") * float(most_copies)),
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` in a :func:`plan_mix` result, keeping only its original columns."""
    copies_df = broadcast_if_small(
        plan.filter(F.col("copies") > 0).select("doc_id", "copies")
    )
    selected_df = wrap_records(ensure_unique_ids(docs)).join(copies_df, "doc_id")
    return selected_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("record.*")
