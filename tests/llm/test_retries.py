"""Test that results are unchanged when a task fails midway and its retry reads rows in a different order."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tablewright.llm.infilling import fill_in_middle
from tablewright.llm.mixing import named_weights, plan_mix
from tablewright.llm.resampling import rank_by_importance
from tablewright.llm.sharding import assign_shards
from tablewright.llm.substring_dedup import remove_repeated_passages
from tablewright.runtime import parallel_map
from tests.llm.support import corpus, random_text

OPERATORS = {
    "infilling": fill_in_middle,
    "mixing": lambda docs_df: plan_mix(docs_df, named_weights({"0": 1, "1": 2})),
    "resampling": lambda docs_df: rank_by_importance(
        docs_df, corpus(docs_df.sparkSession, [random_text(1, 50)])
    ),
    "sharding": lambda docs_df: assign_shards(docs_df, 4),
    "substring_dedup": remove_repeated_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_result(spark, tmp_path, name):
    texts_df = corpus(spark, [random_text(n % 50, 40) for n in range(60)])
    docs_df = texts_df.withColumn(
        "source", (F.col("doc_id") % 2).cast("string")
    ).coalesce(2)
    failure_marker = tmp_path / "failed"

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if task_context.partitionId() == 0 and task_context.attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                failure_marker.touch()
                raise ConnectionError("A failure made up for the test.")
            yield batch[::-1]

    input_dfs = [docs_df, docs_df.mapInArrow(fail_first_attempt, docs_df.schema)]
    baseline, retried = parallel_map(
        spark, lambda df: sorted(OPERATORS[name](df).collect()), input_dfs
    )
    assert failure_marker.exists() and retried == baseline
