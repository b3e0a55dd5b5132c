"""Test quality scores against held-out labels, and the effect of hierarchical site priors."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.llm.corpus import read_corpus_table
from tablewright.llm.quality import (
    quality_report,
    score_quality,
    sample_training_labels,
    extract_url_levels,
    with_site_priors,
)
from tablewright.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    random_text,
    words_of,
)
from tests.support import assert_rows_equal, read_pandas, local

LABELS_SCHEMA = "doc_id long, quality int"


def score_held_out(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return local(
        score_quality(docs_df, labels_df.where("doc_id % 3 > 0")).join(
            labels_df.where("doc_id % 3 = 0"), "doc_id"
        )
    )


def test_held_out_accuracy(spark, sample_dir):
    scores = score_held_out(spark, sample_dir)
    assert (scores.quality_score[scores.quality == 1] >= 0.5).mean() > 0.97
    assert scores.query("quality == 1 and toxic == 0").kept.mean() > 0.97
    assert scores.kept[scores.quality == 0].mean() < 0.1


@pytest.fixture(scope="module")
def larger_scores(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    return score_held_out(spark, data_dir).merge(
        read_pandas(data_dir, "documents")[["doc_id", "lang"]]
    )


def test_filters_held_out_toxic_documents_in_language_with_most_labels(larger_scores):
    assert larger_scores.query("quality == 1 and toxic == 0").kept.mean() > 0.99
    assert larger_scores.query("toxic == 1 and lang == 'en'").kept.mean() < 0.03


def test_filters_held_out_toxic_documents_in_all_languages(larger_scores):
    assert larger_scores.query("toxic == 1").kept.mean() < 0.03


def test_report_scores_every_document(spark, tiny_dir):
    scores = local(quality_report(spark, tiny_dir), "doc_id")
    labels = read_pandas(tiny_dir, "labels").set_index("doc_id")
    assert scores.index.tolist() == sorted(read_pandas(tiny_dir, "documents").doc_id)
    assert scores.quality_score.between(0, 1).all()
    assert ((scores.quality_score[labels.index] >= 0.5) == labels.quality).mean() > 0.95


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_toxic(spark):
    # The insult and the texts are synthetic test data.
    duplicated_text = random_text(0, 300)
    texts = [
        *[f"{duplicated_text} dunderhead"] * 300,
        *[f"{random_text(n, 80)} Dunderhead" for n in range(1, 61)],
    ]
    texts += [random_text(n, 80) for n in range(100, 340)]
    texts += [
        f"{random_text(1000, 3000)} dunderhead",
        f"{random_text(1001, 60)} {duplicated_text[:200]}",
    ]
    labels_df = create_local_df(
        spark, [(n, 1, int(n < 360)) for n in range(600)], f"{LABELS_SCHEMA}, toxic int"
    )
    held_out_df = score_quality(corpus(spark, texts), labels_df, levels=[]).where(
        "doc_id >= 600"
    )
    assert_rows_equal(held_out_df.select("doc_id", "kept"), [(600, False), (601, True)])


def test_only_verified_duplicates_are_excluded_from_training(spark):
    footer = random_text(9999, 25)
    distinct = [
        random_text(n, 60).replace(" ", separator)
        for n, separator in enumerate([" ", "\n", ""] * 800)
    ]
    distinct += [f"{random_text(5000 + n, 60)} {footer}" for n in range(800)] + [
        random_text(9000, 300)
    ]
    duplicates = [distinct[2]] * 20 + [
        replace_random_words(distinct[-1], n, 2) for n in range(20)
    ]
    labels_df = create_local_df(
        spark, [(n, 1) for n in range(len(distinct + duplicates))], LABELS_SCHEMA
    )
    training_df = sample_training_labels(
        corpus(spark, distinct + duplicates), labels_df, 30_000
    )
    assert sorted(local(training_df).doc_id) == list(range(len(distinct)))


def test_filters_toxic_texts_with_line_breaks_shared_footer_and_no_sites(spark):
    # The insult and the texts are synthetic test data.
    sizes = [60] * 1198 + [150_000] * 2
    texts = [
        f"{random_text(n, size)} {'dunderhead' * (n % 4 == 0)} {random_text(9999, 25)}"
        for n, size in enumerate(sizes)
    ]
    labels_df = create_local_df(
        spark,
        [(n, 1, int(n % 4 == 0)) for n in range(800)],
        f"{LABELS_SCHEMA}, toxic int",
    )
    held_out_df = score_quality(
        corpus(spark, [text.replace(" ", "\n") for text in texts]), labels_df
    ).where("doc_id >= 800")
    assert_rows_equal(
        held_out_df.select("doc_id", "kept"), [(n, n % 4 > 0) for n in range(800, 1200)]
    )


def test_unseen_inflection_is_matched_by_stem(spark):
    # The insult, its suffixes and the texts are synthetic test data.
    texts = [
        f"{random_text(n, 80)} dunderhead{random_text(n, 1)}" for n in range(60)
    ] + [random_text(n, 80) for n in range(100, 340)]
    texts += [
        f"{random_text(1000, 80)} Dunderheadedly!",
        f"{random_text(1001, 80)} dune",
    ]
    labels_df = create_local_df(
        spark, [(n, 1, int(n < 60)) for n in range(300)], f"{LABELS_SCHEMA}, toxic int"
    )
    held_out_df = score_quality(corpus(spark, texts), labels_df, levels=[]).where(
        "doc_id >= 300"
    )
    assert_rows_equal(held_out_df.select("doc_id", "kept"), [(300, False), (301, True)])


def test_learns_toxic_terms_of_low_resource_language_despite_label_imbalance(spark):
    # Both languages, their insults and the texts are synthetic test data.
    def generate_texts(alphabet, insults, seeds):
        return [
            f"{random_text(n, 20, alphabet)} {insults[n % len(insults)]}" for n in seeds
        ]

    common_insults = random_text(0, 150, "abcdef").split()
    rare_insults = ["zuzzwort", "yaxxquat", "wuvvrust"]
    toxic = generate_texts("ghijklmnop", common_insults, range(4500)) + generate_texts(
        "qrstuvwxyz", rare_insults, range(5000, 5039)
    )
    clean = generate_texts("ghijklmnop", [""], range(10_000, 28_000)) + generate_texts(
        "qrstuvwxyz", [""], range(30_000, 30_160)
    )
    texts = (
        toxic
        + clean
        + generate_texts(
            "qrstuvwxyz", [*rare_insults, "", "", ""], range(60_000, 60_030)
        )
    )
    n_labels = len(toxic) + len(clean)
    labels_df = create_local_df(
        spark,
        [(n, 1, int(n < len(toxic))) for n in range(n_labels)],
        f"{LABELS_SCHEMA}, toxic int",
    )
    held_out_df = score_quality(corpus(spark, texts), labels_df, levels=[]).where(
        F.col("doc_id") >= n_labels
    )
    assert_rows_equal(
        held_out_df.select("doc_id", "kept"),
        [(n_labels + n, n % 6 >= 3) for n in range(30)],
    )


def test_site_priors_classify_documents_with_ambiguous_text(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(3000):
        host = rng.randrange(12)
        path = rng.choice(["news", "blog", "wiki", "forum"])
        is_good = rng.random() < (0.95 if host % 3 and path != "forum" else 0.05)
        # Synthetic pages: half have a quality signal in the text, and the rest have none.
        text = random_text(doc_id, 40) + (
            " - menu" if doc_id % 2 else "." if is_good else " $$$ !!!" * 10
        )
        rows.append(
            (doc_id, text, f"https://www.host{host}.test/{path}/{doc_id}", int(is_good))
        )
    docs_df = create_local_df(
        spark, rows, "doc_id long, text string, url string, quality int"
    )
    scores_df = score_quality(
        docs_df,
        docs_df.where("doc_id < 1000"),
        extract_url_levels("url"),
        most_examples=800,
    )
    ambiguous = local(
        scores_df.join(docs_df, "doc_id").where("doc_id >= 1000 AND doc_id % 2 = 1")
    )
    assert ((ambiguous.text_score >= 0.5) == ambiguous.quality).mean() < 0.6
    assert (ambiguous.kept == ambiguous.quality).mean() > 0.85


def test_sparse_site_shrinkage_matches_method_of_moments_estimate(spark):
    scores_by_site = {
        1: [0.9, 0.3] * 20,
        2: [0.9, 0.7],
        3: [0.1, 0.9, 0.2, 0.4] * 10,
        4: [0.0],
    }
    df = create_local_df(
        spark,
        [(site, x) for site, scores in scores_by_site.items() for x in scores],
        "site long, chance double",
    )
    all_scores = np.concatenate(list(scores_by_site.values()))
    sizes = np.array([len(scores) for scores in scores_by_site.values()])
    within_variance = sum(
        len(scores) * np.var(scores) for scores in scores_by_site.values()
    ) / (len(all_scores) - 4)
    between_sum_squares = sum(
        len(scores) * (np.mean(scores) - all_scores.mean()) ** 2
        for scores in scores_by_site.values()
    )
    prior_strength = (
        within_variance
        * (len(all_scores) - (sizes**2).sum() / len(all_scores))
        / (between_sum_squares - 3 * within_variance)
    )
    expected = [
        (
            site,
            x,
            (sum(scores) - x + prior_strength * all_scores.mean())
            / (len(scores) - 1 + prior_strength),
        )
        for site, scores in scores_by_site.items()
        for x in scores
    ]
    assert_rows_equal(with_site_priors(df, "chance", ["site"]), expected)


def test_paths_shrink_toward_host_prior_and_hosts_toward_global_mean(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"path": rng.zipf(1.3, 400) % 24}).assign(
        host=lambda df: df.path // 4, everywhere=0
    )
    pdf["chance"] = (
        rng.random(6)[pdf.host] + rng.random(24)[pdf.path] + rng.random(400)
    ) / 3
    prior = pdf.chance.mean()
    for parent_col, site_col in (("everywhere", "host"), ("host", "path")):
        by_site = pdf.groupby(site_col).chance
        by_parent = pdf.groupby(parent_col).chance
        within_variance = ((pdf.chance - by_site.transform("mean")) ** 2).sum() / (
            len(pdf) - by_site.ngroups
        )
        between_sum_squares = (
            (by_site.transform("mean") - by_parent.transform("mean")) ** 2
        ).sum()
        weight = (1 - by_site.transform("size") / by_parent.transform("size")).sum()
        prior_strength = max(
            within_variance
            * weight
            / (
                between_sum_squares
                - (by_site.ngroups - by_parent.ngroups) * within_variance
            ),
            1,
        )
        prior = (by_site.transform("sum") - pdf.chance + prior_strength * prior) / (
            by_site.transform("size") - 1 + prior_strength
        )
    result_df = with_site_priors(spark.createDataFrame(pdf), "chance", ["host", "path"])
    assert_rows_equal(
        result_df.select("chance", "site_prior"), zip(pdf.chance, prior, strict=True)
    )


def test_prior_equals_global_mean_when_sites_do_not_differ(spark):
    df = spark.range(400).select(
        (F.col("id") % 5).alias("site"), (F.col("id") % 2 * 0.8).alias("chance")
    )
    assert local(
        with_site_priors(df, "chance", ["site"])
    ).site_prior.tolist() == pytest.approx([0.4] * 400)


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 1), (3, 1), (4, None), (None, 0), (999, 0)]],
    ids=["none", "one class"],
)
def test_keeps_every_text_with_words_when_there_are_no_negative_examples(spark, labels):
    scores_df = score_quality(
        corpus(spark, EDGE_CASE_TEXTS),
        create_local_df(spark, labels, LABELS_SCHEMA),
        extract_url_levels("text"),
    )
    assert_rows_equal(
        scores_df.select("doc_id", "kept"),
        [(n, bool(words_of(text))) for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
