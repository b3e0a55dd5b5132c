"""Test every corpus job and pipeline stage on empty tables, null ids, duplicate rows and column name collisions."""

from concurrent.futures import wait

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright import llm
from tablewright.llm.corpus import read_corpus_table
from tablewright.runtime import parallel_map, create_local_df
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    random_text,
    with_colliding_columns,
)
from tests.support import started_together

JOBS = [getattr(llm, name) for name in llm.__all__]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]

# These rows deduplicate to five documents: 1, 2, 3, 4 and one with a null id.
IDS = [1, 1, 2, 2, None, None, 3, 4]
TEXTS = [
    random_text(1, 50),
    random_text(1, 50),
    None,
    random_text(2, 50),
    random_text(3, 50),
    random_text(3, 50),
    None,
    "",
]
NULLS = [None] * len(IDS)
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        [IDS, TEXTS, *[NULLS] * 3],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>, label int",
        [IDS, [[1.0]] * 6 + [None, []], [1] * 7 + [None]],
    ),
    "labels": ("doc_id long, quality int", [IDS, [1] * 7 + [None]]),
    "benchmark": (
        "item_id long, text string",
        [[1, 1, None], [random_text(9, 20), random_text(9, 20), None]],
    ),
}


@pytest.fixture(scope="module", params=["empty", "odd"])
def folder(request, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp(request.param, numbered=True)

    def write_table(table_name):
        schema, columns = TABLES[table_name]
        df = create_local_df(spark, zip(*columns, strict=True), schema).filter(
            F.lit(request.param == "odd")
        )
        with_colliding_columns(df).write.parquet(str(path / f"{table_name}.parquet"))

    parallel_map(spark, write_table, TABLES)
    return path


@pytest.fixture(scope="module")
def outcomes(request, spark, folder):
    def run_job(job):
        stage_inputs = [read_corpus_table(spark, str(folder))] if job in STAGES else []
        result_df = job(spark, *stage_inputs, str(folder))
        return result_df.dtypes, result_df.collect()

    with started_together(request, run_job) as futures:
        wait(futures.values())
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_jobs_return_one_row_per_document(outcomes, folder, job):
    ids = sorted(row[0] for row in outcomes[job].result()[1])
    assert [max(doc_id, -1) for doc_id in ids] == (
        [] if folder.name.startswith("empty") else [-1, 1, 2, 3, 4]
    )


@pytest.mark.parametrize("job", STAGES)
def test_stages_preserve_clean_documents_and_input_columns(
    spark, outcomes, folder, job
):
    dtypes, rows = outcomes[job].result()
    expected_ids = (
        [-1, 1, 2] if job is corpus_pipeline.filter_quality else [-1, 1, 2, 3, 4]
    )
    assert sorted(max(row.doc_id, -1) for row in rows) == (
        [] if folder.name.startswith("empty") else expected_ids
    )
    if job is not STAGES[-1]:
        assert dtypes == read_corpus_table(spark, str(folder)).dtypes
        assert all(
            row[name] == "theirs" for row in rows for name in COLLIDING_COLUMN_NAMES
        )
