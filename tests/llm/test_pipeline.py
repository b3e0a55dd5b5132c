"""Test the pipeline end to end on a corpus seeded with one case for each stage."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.runtime import create_local_df
from tests.llm.support import corpus, replace_random_words, random_text, token_ids


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {n: random_text(n, 200) for n in range(60)} | {60: random_text(60, 100_000)}
    # Synthetic test data: low-quality text, duplicates, a leaked benchmark question and a fake password.
    low_quality = {
        100 + n: random_text(100 + n, 200).replace(" ", "$$$ ") for n in range(20)
    }
    duplicates = {
        200: clean[0],
        201: replace_random_words(clean[1], 0, 3),
        202: low_quality[100],
    }
    question = random_text(500, 14)
    contaminated = {300: f"{random_text(300, 100)} {question} {random_text(301, 90)}"}
    secrets = {400: f"{random_text(400, 200)} password=madeupvalue"}
    docs_df = corpus(spark, clean | low_quality | duplicates | contaminated | secrets)
    tables = {
        "documents": docs_df.withColumns(
            {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.length("text")}
        ),
        "labels": create_local_df(
            spark,
            [(n, int(n in clean)) for n in clean | low_quality if n % 2],
            "doc_id long, quality int",
        ),
        "benchmark": create_local_df(
            spark, [(1, question)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [
        {row.doc_id for row in stage_df.collect()} for stage_df in stage_dfs
    ]
    assert [ids ^ set(clean) for ids in ids_by_stage] == [
        {200, 201, 300, 400},
        {300, 400},
        {400},
        {400},
        {400},
    ]
    unpacked = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        unpacked[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = clean | {400: f"{random_text(400, 200)} password=[REDACTED]"}
    assert unpacked == {doc_id: token_ids(text, 1) for doc_id, text in expected.items()}
