"""Tests that fill-in-the-middle examples match a plain Python reference and round-trip exactly."""

import hashlib
import random
import re

import pytest

from tablewright.llm.infilling import Sentinels, fill_in_middle, restore_text
from tablewright.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, executed_plans

UNIT_PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}
EDGE_CASE_FRAGMENTS = ["\n", "\r\n", "<", "P>", "<S", "M", ">", "é", "😀", "word "]


def reference_infill(
    doc_id,
    text,
    unit="line",
    percent=100,
    spm_percent=50,
    seed=7,
    markers=("<P>", "<M>", "<S>"),
):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in markers)
        or hash_values[2] % 100 >= percent
    ):
        return doc_id, text, "plain", len(units), None, None
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    parts = ["".join(units[:low]), "".join(units[low:high]), "".join(units[high:])]
    marked_parts = dict(zip("pms", map(str.__add__, markers, parts), strict=True))
    form = "spm" if hash_values[3] % 100 < spm_percent else "psm"
    return (
        doc_id,
        "".join(map(marked_parts.get, form)),
        form,
        len(units),
        len(parts[0]),
        len(parts[1]),
    )


def make_edge_case_texts():
    rng = random.Random(0)
    generated = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(600)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n\n\n",
        "holds <M> itself",
        "ends in <",
        "S> begins",
        *["same\ntext\n"] * 5,
        *generated,
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"unit": "character", "percent": 60, "spm_percent": 20, "seed": 1},
        {"markers": Sentinels("«pre»", "<fim_middle>", "§")},
    ],
    ids=["lines", "characters", "markers"],
)
def test_examples_match_reference_and_round_trip(spark, as_if_large, options):
    texts = dict(enumerate(make_edge_case_texts(), start=-3))
    examples_df = fill_in_middle(corpus(spark, texts), **options)
    assert_rows_equal(
        examples_df,
        [reference_infill(doc_id, text, **options) for doc_id, text in texts.items()],
    )
    restored_df = examples_df.select(
        "doc_id", restore_text("text", "form", options.get("markers", Sentinels()))
    )
    assert_rows_equal(
        restored_df, [(doc_id, text or "") for doc_id, text in texts.items()]
    )


def test_long_text_is_transformed_without_truncation(spark):
    texts = [
        "short\ntext",
        f"{random_text(1, 12)} é\n" * 60_000,
        "x" * 3_000_000,
        "last",
    ]
    examples_df = fill_in_middle(corpus(spark, texts))
    assert sorted(examples_df.collect()) == [
        reference_infill(*row) for row in enumerate(texts)
    ]
    assert sorted(
        examples_df.select("doc_id", restore_text("text", "form")).collect()
    ) == list(enumerate(texts))


def test_malformed_example_restores_to_null_without_affecting_other_rows(spark):
    # The malformed examples are synthetic.
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<P>a<S>c", "psm", None),
        ("<P>a<S>c<M>b<M>", "psm", None),
        ("<P>a<S>c<M>b", "spm", None),
        ("x<P>a<S>c<M>b", "psm", None),
        ("<P>a<S>c<M>b", "other", None),
        ("<P>a<S>c<M>b", None, None),
        (None, "plain", None),
        ("", "psm", None),
        ("<S>c<P>a<M>b<", "spm", "ab<c"),
        ("M> and <S>", "plain", "M> and <S>"),
    ]
    df = create_local_df(
        spark, cases, "example string, form string, expected string"
    ).coalesce(1)
    assert_rows_equal(
        df.select("example", "form", restore_text("example", "form")), cases
    )


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = create_local_df(
        spark,
        [(1, "a\nb\n", "mine", 9)] * 3,
        "doc_id long, text string, form string, n_units int",
    )
    assert_rows_equal(
        fill_in_middle(with_colliding_columns(docs)), [reference_infill(1, "a\nb\n")]
    )
    assert (
        fill_in_middle(docs.limit(0)).select(restore_text("text", "form")).collect()
        == []
    )


def test_avoids_shuffle_when_input_has_enough_files(spark, tmp_path):
    n_files = 2 * spark.sparkContext.defaultParallelism
    corpus(spark, make_edge_case_texts()).repartition(n_files).write.parquet(
        str(tmp_path / "docs")
    )
    examples_df = fill_in_middle(spark.read.parquet(str(tmp_path / "docs")))
    with executed_plans(spark) as plans:
        examples_df.select(restore_text("text", "form")).collect()
    assert "Exchange" not in plans[0]


@pytest.mark.parametrize(
    "markers", [("a", "a", "b"), ("", "a", "b"), ("|p|", "a", "b"), ("ab", "bc", "d")]
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError, match="marker"):
        Sentinels(*markers)
