"""Tests for the two code paths PreprocessorModel uses to assemble feature vectors."""

from tablewright.operators.learning import preparation
from tablewright.operators.learning.preparation import FittedFeature, PreprocessorModel
from tablewright.runtime import checkpoint, create_local_df


def test_short_vectors_skip_json_and_match_long_vector_path(spark, monkeypatch):
    rows = [
        (0, 0.1, "b", "y"),
        (1, None, "unseen", None),
        (2, float("inf"), None, "x"),
        (3, 1.0, "a", "unseen"),
    ]
    df = checkpoint(
        create_local_df(spark, rows, "id int, x double, kind string, grade string")
    )
    preprocessor = PreprocessorModel(
        [
            FittedFeature("kind", "indicators", n_levels=2, listed=("a", "b")),
            FittedFeature("x", fill=7.0, centre=1.0, spread=3.0),
            FittedFeature("grade", "ordinal", n_levels=2, listed=("x", "y")),
        ]
    )
    short_vector_df = preprocessor.transform(preprocessor.transform(df))
    assert (
        "json"
        not in short_vector_df._jdf.queryExecution().optimizedPlan().toString().lower()
    )
    monkeypatch.setattr(preparation, "_ENTRIES_IN_PLAN", 3)
    for transformed_df in (short_vector_df, preprocessor.transform(df)):
        actual = [
            row.features.toArray().tolist()
            for row in transformed_df.orderBy("id").collect()
        ]
        assert actual == [
            [0, 1, (0.1 - 1) / 3, 1],
            [0, 0, 2, -1],
            [0, 0, 2, 0],
            [1, 0, 0, -1],
        ]
        assert transformed_df.columns == [*df.columns, "features"]
        assert transformed_df.schema["features"].metadata == {
            "ml_attr": {"num_attrs": 4}
        }
