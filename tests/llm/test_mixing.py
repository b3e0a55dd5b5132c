"""Tests for per-source targets against an iterative reference allocation, and for pivotal sampling invariants."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import mixing
from tablewright.llm.mixing import (
    apply_mix_plan,
    named_weights,
    plan_mix,
    cyclic_weights,
    temperature_weights,
)
from tablewright.llm.pivotal import pivotal_sample
from tablewright.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, with_colliding_columns, words_of
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    executed_plans,
    local,
    read_rows,
    settings,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_allocation(sizes, weights, budget, most_copies=3):
    """Allocate the budget by weight, repeatedly capping sources at their limit and redistributing the remainder."""
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        name for name in sizes if weights[name] > 0
    }
    while uncapped:
        scale = (budget - sum(targets[name] for name in sizes.keys() - uncapped)) / sum(
            map(weights.get, uncapped)
        )
        targets |= {
            name: min(scale * weights[name], most_copies * sizes[name])
            for name in uncapped
        }
        over_limit = {
            name
            for name in uncapped
            if scale * weights[name] > most_copies * sizes[name]
        }
        uncapped = uncapped - over_limit if over_limit else set()
    return targets


def assert_valid_mix(plan, documents, weight_fn, share=1.0, most_copies=3):
    rows = plan.collect()
    assert_rows_equal(
        [(r.doc_id, r.size, r.source) for r in rows],
        [(i, len(words_of(t)), s) for i, t, s in documents],
    )
    names = sorted({row.source for row in rows}, key=lambda name: (name is None, name))
    sizes = {
        name: sum(row.size for row in rows if row.source == name) for name in names
    }
    weights = {
        name: weight_fn(index, name, sizes[name]) for index, name in enumerate(names)
    }
    for name, target in reference_allocation(
        sizes, weights, share * sum(sizes.values()), most_copies
    ).items():
        source_rows = [row for row in rows if row.source == name]
        assert all(
            row.source_size == sizes[name] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= most_copies
            for row in source_rows
        )
        assert all(
            abs(row.copies - target / sizes[name]) < 1 if row.size else row.copies == 0
            for row in source_rows
        )


def make_skewed_documents():
    rng = random.Random(2)
    sources = (
        ["hot"] * 400
        + [None, "", "Z", "a", "é", "\uffff", "😀"] * 40
        + [f"rare {n}" for n in range(120)]
    )
    rows = [("w " * rng.randrange(60), source) for source in sources]
    rows += [
        *[(text, "odd") for text in EDGE_CASE_TEXTS],
        (None, "blank"),
        ("long " * 300_000, "hot"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_report_meets_targets_without_python_udfs(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    with executed_plans(spark) as plans:
        assert_valid_mix(
            mixing.source_mix_report(spark, sample_dir),
            documents,
            lambda index, *_: index % 3 + 1,
        )
    assert not [plan for plan in plans if re.search("Python|Arrow|Pandas", plan)]


def test_deep_tree_mix_is_independent_of_row_order_duplicates_and_partitioning(spark):
    documents = make_skewed_documents()
    plan = plan_mix(
        create_local_df(spark, documents, DOCUMENTS_SCHEMA),
        cyclic_weights((1, 2, 3)),
        share=0.1,
        fan_in=5,
    )
    assert_valid_mix(plan, documents, lambda index, *_: index % 3 + 1, share=0.1)
    with settings(spark, LARGE_DATA_SETTINGS):
        duplicated_df = with_colliding_columns(
            create_local_df(spark, documents[::-1] * 2, DOCUMENTS_SCHEMA).repartition(5)
        )
        rerun_plan = plan_mix(
            duplicated_df, cyclic_weights((1, 2, 3)), share=0.1, fan_in=5
        )
        assert sorted(rerun_plan.collect()) == sorted(plan.collect())


@pytest.mark.parametrize(
    ("weighting", "weight_of", "share"),
    [
        (
            named_weights({"hot": 0.2, "a": 0.7, "Z": -1}),
            lambda _, name, __: {"hot": 0.2, "a": 0.7}.get(name, 0),
            1.0,
        ),
        (temperature_weights(0.5), lambda _, __, size: size**0.5, 1.5),
        (temperature_weights(0), lambda *_: 1, 5.0),
    ],
    ids=["named", "tempered", "more than there is"],
)
def test_named_and_temperature_weights(spark, weighting, weight_of, share):
    documents = make_skewed_documents()
    plan = plan_mix(
        create_local_df(spark, documents, DOCUMENTS_SCHEMA),
        weighting,
        share=share,
        most_copies=2,
    )
    assert_valid_mix(plan, documents, weight_of, share, most_copies=2)


def test_pivotal_sampling_preserves_inclusion_probabilities_and_group_totals(spark):
    sizes = np.tile([1, 2, 3, 4], 10)
    probs = np.repeat([0.1, 0.3, 0.5, 0.8, 0.95], 8)
    index = (F.col("id") % 40).cast("int")
    item_cols = {
        "size": F.lit(sizes.tolist())[index],
        "chance": F.lit(probs.tolist())[index],
        "n_items": F.lit(40),
    }
    items_df = spark.range(40 * 3000).withColumns(
        {"group": F.floor(F.col("id") / 40), **item_cols}
    )
    selected = np.bincount(
        local(pivotal_sample(items_df, fan_in=4)).id, minlength=40 * 3000
    ).reshape(3000, 40)
    assert selected.max() == 1 and np.abs(selected.mean(axis=0) - probs).max() < 0.035
    assert np.abs(selected @ sizes - probs @ sizes).max() <= 2


def test_apply_mix_plan_upsamples_documents_and_preserves_columns(spark):
    documents = [(1, "a b", "small"), (2, "c d e f", "left out"), (3, None, "small")]
    docs = with_colliding_columns(
        create_local_df(spark, documents, DOCUMENTS_SCHEMA).withColumn(
            "copies", F.lit("many")
        )
    )
    plan = plan_mix(docs, named_weights({"small": 1}))
    assert (
        apply_mix_plan(docs, plan).collect() == docs.where("doc_id = 1").collect() * 3
    )
    assert (
        apply_mix_plan(
            docs.limit(0), plan_mix(docs.limit(0), temperature_weights(1))
        ).collect()
        == []
    )
