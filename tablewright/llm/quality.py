"""Document quality scoring that combines text classifiers with hierarchical empirical Bayes site priors.

A text is suitable for training if it is well formed and not toxic, and a classifier predicts the probability
of each. The mean prediction for a host, and for a path within it, is the prior for documents from that site.
Each mean is shrunk toward its parent level by a beta prior whose strength is estimated from the variance
between the sites at that level. A site with few documents therefore falls back to its parent, and a level
that explains no variance has no effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column
from tablewright.llm.corpus import (
    ensure_unique_ids,
    read_corpus_table,
    exclude_documents,
)
from tablewright.llm.cue_words import NUM_CUE_FEATURES, NUM_FOLDS, learn_cues
from tablewright.llm.near_dedup import find_near_duplicate_groups
from tablewright.llm.text_classifier import STATISTICS, fit_classifier, with_features
from tablewright.operators.joins import join_lookup
from tablewright.operators.splits import bounded_sample, random_fold
from tablewright.runtime import checkpoint, spread

# For tables without URLs, the source is a proxy for the host and the language for the path.
SITE_LEVELS = ("source", "lang")

# Prior strength is a pseudo-count of documents. The upper bound represents no variance between sites.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e15
_MIN_PROBABILITY = 1e-6


def quality_report(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Return each document's probabilities of being well formed and of being toxic, and whether it is kept."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return score_quality(docs, labels, threshold=threshold)


def extract_url_levels(url: ColumnLike) -> list[Column]:
    """Return a URL's host and first path segment for use as ``levels``; both are null if the URL is malformed."""
    host, path = (
        F.try_parse_url(as_column(url), F.lit(part)) for part in ("HOST", "PATH")
    )
    return [
        F.regexp_replace(F.lower(host), r"^(www|m)\.", ""),
        F.regexp_extract(path, "^/?([^/]*)", 1),
    ]


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[ColumnLike] = SITE_LEVELS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that :func:`score_quality` keeps, with all their columns."""
    return exclude_documents(
        docs, score_quality(docs, labels, levels, threshold).filter(~F.col("kept"))
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[ColumnLike] = SITE_LEVELS,
    threshold: float = 0.5,
    most_examples: int = 30_000,
) -> DataFrame:
    """Return each ``doc_id`` with its ``quality_score``, ``toxic_score`` and ``kept`` flag.

    A document is kept if its probabilities of being well formed and non-toxic are both at least ``threshold``.
    The quality score combines ``text_score`` with ``site_prior``; ``levels`` define the site hierarchy from coarsest
    to finest. ``labels`` give some documents a ``quality`` and, optionally, a ``toxic`` flag, both 0 or 1. The
    classifiers and their cue words are fitted on at most ``most_examples`` labelled documents; the site
    statistics use all documents.

    A text that is null or has no words is never kept. Null is treated as an ordinary site value. Null labels are
    ignored and conflicting labels resolve to the worst; without labels, all texts that have words are kept.
    Texts are never truncated, and empty input produces empty output. Ids are handled as in :func:`ensure_unique_ids`.
    Default levels missing from the table are skipped; other columns are ignored.
    """
    if levels is SITE_LEVELS:
        levels = [level for level in levels if level in docs.columns]
    level_columns = [as_column(level).cast("string") for level in levels]
    site_keys = {
        f"site_{depth}": F.xxhash64(F.to_json(F.array(*level_columns[: depth + 1])))
        for depth in range(len(level_columns))
    }
    rows = ensure_unique_ids(
        docs.select(
            "doc_id", "text", *[site.alias(name) for name, site in site_keys.items()]
        )
    )
    derived_columns = {
        "has_words": F.col("text").rlike(r"\S"),
        "fold": random_fold("doc_id", NUM_FOLDS),
    }
    rows = spread(rows.fillna({"text": ""}), "doc_id").withColumns(derived_columns)
    training_labels = F.broadcast(sample_training_labels(rows, labels, most_examples))
    featurized = checkpoint(
        with_features(rows, learn_cues(rows.join(training_labels, "doc_id"), "toxic"))
    )

    examples = featurized.join(training_labels, "doc_id").toArrow().sort_by("doc_id")
    quality_model = fit_classifier(examples, "statistics", len(STATISTICS), "quality")
    toxicity_model = fit_classifier(examples, "cues", NUM_CUE_FEATURES, "toxic")
    log_odds_columns = {
        "quality_score": quality_model.log_odds("statistics"),
        "toxic_score": toxicity_model.log_odds("cues"),
    }
    scored = checkpoint(
        featurized.withColumns(log_odds_columns).drop("statistics", "cues")
    )
    scored = _apply_site_priors(
        scored, "toxic_score", toxicity_model.base_log_odds, list(site_keys)
    )
    scored = _apply_site_priors(
        scored, "quality_score", quality_model.base_log_odds, list(site_keys)
    )

    is_kept = F.col("has_words") & (
        F.least("quality_score", 1 - F.col("toxic_score")) >= threshold
    )
    return scored.select(
        "doc_id",
        "text_score",
        "site_prior",
        "quality_score",
        "toxic_score",
        is_kept.alias("kept"),
    )


def with_site_priors(
    rows: DataFrame, probability_column: str, site_keys: Sequence[str]
) -> DataFrame:
    """Add ``site_prior``, the posterior mean of ``probability_column`` for each row's finest-grained site.

    ``site_keys`` are non-null key columns, coarsest first, each of which functionally determines those before it.
    Site means are leave-one-out, so that a row's own probability is not counted twice.
    """
    value = F.col(probability_column)
    aggregates = [
        F.count("*").alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    ]
    leaf_stats = checkpoint(rows.groupBy(*site_keys).agg(*aggregates))
    global_mean = leaf_stats.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]
    rows = rows.withColumn("site_prior", F.lit(global_mean).cast("double"))
    for depth, site in enumerate(site_keys):
        level_stats = leaf_stats.groupBy(*site_keys[: depth + 1]).agg(
            *[F.sum(x).alias(x) for x in ("n", "total", "squares")]
        )
        strength = _estimate_prior_strength(level_stats, site_keys[:depth])
        posterior = (F.col("_total") - value + strength * F.col("site_prior")) / (
            F.col("_n") - 1 + strength
        )
        with_sums = join_lookup(
            rows,
            level_stats.select(site, "n", "total").toDF(site, "_n", "_total"),
            [site],
        )
        rows = with_sums.withColumn("site_prior", posterior).drop("_n", "_total")
    return rows


def sample_training_labels(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return the ``doc_id`` and the ``quality`` and ``toxic`` labels of at most ``size`` documents.

    Verified near duplicates with the same labels are deduplicated, since every word of a heavily duplicated text
    would otherwise be learned as a cue. All other sampled documents are used.
    """
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(0)
    worst_labels = [
        F.min(F.col("quality").cast("int") > 0).alias("quality"),
        F.max(toxic.cast("int") > 0).alias("toxic"),
    ]
    labelled = checkpoint(
        labels.groupBy("doc_id").agg(*worst_labels).join(docs, "doc_id", "left_semi")
    )
    sampled = F.broadcast(checkpoint(bounded_sample(labelled, "doc_id", size)))
    groups = find_near_duplicate_groups(docs.join(sampled, "doc_id", "left_semi")).join(
        sampled, "doc_id"
    )
    deduplicated = groups.groupBy("quality", "toxic", "component_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    return checkpoint(deduplicated.drop("component_id"))


def _apply_site_priors(
    rows: DataFrame, score_column: str, base_log_odds: float, site_keys: Sequence[str]
) -> DataFrame:
    """Convert log-odds to a probability, replacing the training base rate with the row's site prior."""
    with_priors = with_site_priors(
        rows.withColumn("text_score", _sigmoid(F.col(score_column))),
        "text_score",
        site_keys,
    )
    prior = F.least(
        F.greatest("site_prior", F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return with_priors.withColumn(
        score_column,
        _sigmoid(F.col(score_column) - base_log_odds + F.log(prior / (1 - prior))),
    )


def _estimate_prior_strength(
    level_stats: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the ratio of within-site variance to the variance between sibling sites, by the method of moments."""
    n = F.col("n").cast("double")
    total = F.col("total")
    by_parent = level_stats.groupBy(*parent_keys).agg(
        (F.sum("squares") - F.sum(total * total / n)).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(total * total / n) - F.sum(total) ** 2 / F.sum(n)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
    )
    ss_within, dof_within, ss_between, dof_between, weight = (
        by_parent.drop(*parent_keys).groupBy().sum().first()
    )
    if not dof_within or not dof_between:
        return _STRONGEST_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        min(max(var_within / var_between, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if var_between > 0
        else _STRONGEST_PRIOR
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
