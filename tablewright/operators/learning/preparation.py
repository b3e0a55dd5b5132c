"""A pipeline stage that turns raw columns into a feature vector, using one preprocessing step per column.

The stage is fitted on training rows, and is saved and loaded with its model. Category levels stay in a DataFrame
from fitting through scoring, and one-hot vectors are sparse, so the query plan, row size and fitted object do not
grow with cardinality.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import as_column, flag, map_values
from tablewright.functions.numbers import finite_or_null
from tablewright.operators.cleaning import count_levels
from tablewright.operators.encoding import (
    label_encode,
    assign_level_codes,
    write_one_hot_tables,
)
from tablewright.operators.learning.examples import FEATURES_COL
from tablewright.operators.learning.selection import select_features
from tablewright.operators.learning.steps import (
    BinningStep,
    OneHotStep,
    NumericStep,
    OrdinalStep,
    Step,
    Steps,
    resolve_steps,
)
from tablewright.operators.matrices import compute_column_stats
from tablewright.operators.quantiles import QUARTILES, exact_quantiles, unpivot_numeric
from tablewright.runtime import collect_bounded, create_local_df, run_concurrently
from tablewright.shortage import require_rows
from tablewright.sources.outputs import OutputStore

UNSEEN_CODE = -1

# Up to this many levels, a lookup inlined in the query plan is faster than a join.
_MAX_INLINE_LEVELS = 16
# Up to this vector size, one expression per entry is faster than building a sparse vector through JSON.
_ENTRIES_IN_PLAN = 64
_MAX_LISTED_NAMES = 10_000


@dataclass(frozen=True)
class FittedFeature:
    """Fitted preprocessing state for one column, whose ``kind`` is ``number``, ``ordinal`` or ``indicators``.

    A categorical column has ``n_levels`` levels, which are also stored in ``listed`` if cardinality is low. A binned
    column stores the upper ``edges`` of all bins except the last.
    """

    column: str
    kind: str = "number"
    fill: float = 0.0
    centre: float = 0.0
    spread: float = 1.0
    edges: tuple[float, ...] = ()
    n_levels: int = 0
    listed: tuple[str, ...] = ()

    @property
    def width(self) -> int:
        """The number of entries this feature occupies in the vector."""
        return self.n_levels if self.kind == "indicators" else 1

    @property
    def output(self) -> str:
        """The name of the output column holding the scaled value or category code."""
        return f"{self.column}_{'scaled' if self.kind == 'number' else 'code'}"

    def value(self) -> Column:
        """Return a numeric feature's imputed and scaled value, or its bin index. The result is never null."""
        imputed = F.coalesce(finite_or_null(self.column), F.lit(self.fill))
        if self.edges:
            return F.size(
                F.filter(F.lit(list(self.edges)), lambda edge: edge < imputed)
            ).cast("double")
        return (
            imputed
            if (self.centre, self.spread) == (0, 1)
            else (imputed - self.centre) / self.spread
        )


class PreprocessorModel(Transformer, MLReadable, MLWritable):
    """Builds the ``features`` vector column from the fitted ``features``, in order, and the ``levels`` lookup table."""

    def __init__(
        self, features: Sequence[FittedFeature], levels: DataFrame | None = None
    ) -> None:
        super().__init__()
        self.features = list(features)
        self.levels = levels
        *self._starts, self.width = accumulate(
            (feature.width for feature in features), initial=0
        )
        # Cache the expressions: they are slow to build, and recursive forecasts apply one preprocessor many times.
        self._value_of = functools.cache(FittedFeature.value)

    @classmethod
    def plain(cls, columns: Sequence[str]) -> PreprocessorModel:
        """Create a preprocessor that passes numeric columns through unscaled and fills missing values with 0."""
        return cls([FittedFeature(column) for column in columns])

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return each vector index (``place``) with its ``feature`` name: the column, or ``<column>_<level>``."""
        offsets = {
            feature.column: offset
            for feature, offset in zip(self.features, self._starts, strict=True)
        }
        one_hot_offsets = {column: offsets.pop(column) for column in self._indicated()}
        scalar_df = create_local_df(
            spark,
            zip(offsets.values(), offsets, strict=True),
            "place int, feature string",
        )
        if not one_hot_offsets:
            return scalar_df
        index = map_values("column_name", one_hot_offsets) + F.col("code")
        levels = self.levels.filter(F.col("column_name").isin(*one_hot_offsets))
        return scalar_df.union(
            levels.select(index, F.concat_ws("_", "column_name", "level"))
        )

    def names(self) -> list[str]:
        """Return the feature names in vector order, provided there are few enough to collect."""
        entries = collect_bounded(
            self.entries(SparkSession.active()), _MAX_LISTED_NAMES, "features"
        )
        return [name for _, name in sorted(entries)]

    def as_columns(self, dataset: DataFrame) -> DataFrame:
        """Add ``<column>_scaled`` for each numeric feature and ``<column>_code`` for each categorical feature.

        The ``indicators`` column lists the names of each row's active one-hot features.
        """
        encoded_df = self._with_outputs(
            dataset, [feature.output for feature in self.features]
        )
        names = [
            F.when(
                as_column(f"{column}_code") != UNSEEN_CODE,
                F.concat(F.lit(f"{column}_"), as_column(column)),
            )
            for column in self._indicated()
        ]
        return encoded_df.withColumn(
            "indicators", F.array_compact(F.array(*names).cast("array<string>"))
        )

    def write_columns(
        self, dataset: DataFrame, key: str, outputs: OutputStore, name: str
    ) -> None:
        """Write the preprocessed rows with one column per vector entry, using :func:`write_one_hot_tables`."""
        scalar_cols = [
            feature.output for feature in self.features if feature.kind != "indicators"
        ]
        write_one_hot_tables(
            outputs,
            name,
            self.as_columns(dataset),
            [key, *scalar_cols],
            self.levels,
            self._indicated(),
        )

    def write(self) -> MLWriter:
        return _PreprocessorModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PreprocessorModelReader()

    def _indicated(self) -> list[str]:
        return [
            feature.column for feature in self.features if feature.kind == "indicators"
        ]

    def _with_outputs(self, dataset: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add each feature's scaled value or category code, using the given column names."""
        lookup_cols, output_exprs = {}, {}
        for feature, name in zip(self.features, names, strict=True):
            if feature.kind == "number":
                output_exprs[name] = self._value_of(feature)
                continue
            if len(feature.listed) < feature.n_levels:
                lookup_cols[feature.column] = code = f"_code{len(lookup_cols)}"
            else:
                codes = {level: code for code, level in enumerate(feature.listed)}
                code = map_values(as_column(feature.column).cast("string"), codes)
            output_exprs[name] = F.coalesce(code, F.lit(UNSEEN_CODE)).cast("long")
        encoded_df = (
            label_encode(dataset, self.levels, lookup_cols) if lookup_cols else dataset
        )
        return encoded_df.withColumns(output_exprs).drop(*lookup_cols.values())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if all(feature.kind == "number" for feature in self.features):
            return dataset.withColumn(
                FEATURES_COL,
                array_to_vector(F.array(*map(self._value_of, self.features))),
            )
        names = [f"_entry{index}" for index in range(len(self.features))]
        with_vector = (
            self._with_short_vector
            if self.width <= _ENTRIES_IN_PLAN
            else self._with_long_vector
        )
        features_df = with_vector(self._with_outputs(dataset, names), names).drop(
            *names
        )
        return features_df.withMetadata(
            FEATURES_COL, {"ml_attr": {"num_attrs": self.width}}
        )

    def _with_short_vector(
        self, encoded_df: DataFrame, names: Sequence[str]
    ) -> DataFrame:
        entries = {
            f"_at{offset + code}": (
                f"double({name} = {code})"
                if feature.kind == "indicators"
                else f"double({name})"
            )
            for feature, name, offset in zip(
                self.features, names, self._starts, strict=True
            )
            for code in range(feature.width)
        }
        assembler = VectorAssembler(
            inputCols=list(entries), outputCol="_vector", handleInvalid="keep"
        )
        assembled_df = assembler.transform(
            encoded_df.selectExpr(
                "*", *[f"{entries[name]} AS {name}" for name in entries]
            )
        )
        return assembled_df.withColumn(FEATURES_COL, F.col("_vector")).drop(
            "_vector", *entries
        )

    def _with_long_vector(
        self, encoded_df: DataFrame, names: Sequence[str]
    ) -> DataFrame:
        def build_entry(feature: FittedFeature, name: str, offset: int) -> Column:
            if feature.kind == "indicators":
                return F.when(
                    F.col(name) != UNSEEN_CODE,
                    _vector_entry(offset + F.col(name), F.lit(1)),
                )
            return _vector_entry(F.lit(offset), F.col(name))

        entries = list(map(build_entry, self.features, names, self._starts))
        return encoded_df.withColumn(FEATURES_COL, _sparse_vector(entries, self.width))


class _PreprocessorModelWriter(MLWriter):
    def __init__(self, preprocessor: PreprocessorModel) -> None:
        super().__init__()
        self.preparation = preprocessor

    def saveImpl(self, path: str) -> None:
        levels = self.preparation.levels
        if levels is not None:
            levels.write.parquet(f"{path}/levels")
        metadata = {
            "features": list(map(asdict, self.preparation.features)),
            "has_levels": levels is not None,
        }
        DefaultParamsWriter.saveMetadata(
            self.preparation, path, self.sparkSession, extraMetadata=metadata
        )


class _PreprocessorModelReader(MLReader):
    def load(self, path: str) -> PreprocessorModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        features = [
            FittedFeature(
                **fields | {name: tuple(fields[name]) for name in ("edges", "listed")}
            )
            for fields in metadata["features"]
        ]
        levels = (
            self.sparkSession.read.parquet(f"{path}/levels")
            if metadata["has_levels"]
            else None
        )
        return PreprocessorModel(features, levels)


class PreprocessingEstimator(Estimator):
    """Fits a preprocessor with the given :func:`fit_preparation` options, then an estimator on its output.

    Cross-validation refits both in every fold. The fitted pipeline consists of these two stages.
    """

    def __init__(self, estimator: Estimator, **options: object) -> None:
        super().__init__()
        self.estimator, self.options = estimator, options

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        preprocessor = fit_preparation(dataset, **self.options)
        return PipelineModel(
            [preprocessor, self.estimator.copy().fit(preprocessor.transform(dataset))]
        )


def fit_preparation(
    train: DataFrame,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    scaling: str | None = None,
    keep_best: int | None = None,
    collinear_above: float | None = None,
    fill: str = "median",
    centred: bool = True,
    steps: Steps | None = None,
) -> PreprocessorModel:
    """Fit a preprocessor. ``steps`` sets the step for individual columns, such as ``{"region": "ordinal"}``.

    Other ``numeric`` columns share a :class:`NumericStep` configured by ``scaling``, ``fill`` and ``centred``, and
    other ``categorical`` columns are one-hot encoded. Columns appear in the vector in the order first specified.

    ``collinear_above`` drops the later of two numeric or one-hot features whose correlation exceeds that threshold.
    ``keep_best`` selects that many by univariate F-statistic against ``label``. Ordinal features are always kept.
    """
    default_steps = dict.fromkeys(
        numeric, NumericStep(scaling, fill, centred)
    ) | dict.fromkeys(categorical, OneHotStep())
    steps = resolve_steps({**default_steps, **(steps or {})})
    numeric_steps = {
        column: step for column, step in steps.items() if isinstance(step, NumericStep)
    }
    bin_counts = {
        column: step.bins
        for column, step in steps.items()
        if isinstance(step, BinningStep)
    }
    categorical_steps = {
        column: step
        for column, step in steps.items()
        if isinstance(step, OrdinalStep | OneHotStep)
    }
    use_selection = keep_best or collinear_above
    _, fitted, (categorical_features, levels) = run_concurrently(
        train.sparkSession,
        lambda: require_rows(train),
        lambda: _fit_numeric_features(train, numeric_steps)
        | _fit_binned_features(train, bin_counts),
        lambda: _fit_categorical_features(
            train, {} if use_selection else categorical_steps
        ),
    )
    if use_selection:
        one_hot_cols = [
            column
            for column, step in categorical_steps.items()
            if isinstance(step, OneHotStep)
        ]
        numeric_exprs = {column: feature.value() for column, feature in fitted.items()}
        selected_cols, selected_levels = select_features(
            train, numeric_exprs, one_hot_cols, keep_best, collinear_above
        )
        fitted = {column: fitted[column] for column in selected_cols}
        categorical_features, levels = _fit_categorical_features(
            train, categorical_steps, selected_levels
        )
    fitted |= categorical_features
    return PreprocessorModel(
        [
            fitted[column]
            for column in steps
            if column in fitted and fitted[column].width
        ],
        levels,
    )


def _fit_numeric_features(
    train: DataFrame, steps: Mapping[str, NumericStep]
) -> dict[str, FittedFeature]:
    """Fit all numeric steps from one quartile computation and one column statistics computation."""
    quartiles = dict.fromkeys(steps, (0.0, 0.0, 0.0))
    if quartile_cols := [
        column
        for column, step in steps.items()
        if step.fill == "median" or step.scaling == "robust"
    ]:
        quartiles_df = exact_quantiles(
            unpivot_numeric(train, quartile_cols), "value", QUARTILES, ["feature"]
        )
        quartiles |= {row.feature: row[1:] for row in quartiles_df.collect()}
    features = {
        column: FittedFeature(
            column, fill=quartiles[column][1] if step.fill == "median" else 0.0
        )
        for column, step in steps.items()
    }

    scaling_params = {
        (column, "robust"): (median, q3 - q1)
        for column, (q1, median, q3) in quartiles.items()
    }
    if stats_cols := [
        column
        for column, step in steps.items()
        if step.scaling in ("standard", "minmax")
    ]:
        stats = compute_column_stats(
            train, [features[column].value() for column in stats_cols]
        )
        for index, column in enumerate(stats_cols):
            scaling_params[column, "standard"] = stats.mean[index], stats.std[index]
            scaling_params[column, "minmax"] = (
                stats.lowest[index],
                stats.highest[index] - stats.lowest[index],
            )
    for column, step in steps.items():
        centre, spread = map(float, scaling_params.get((column, step.scaling), (0, 1)))
        features[column] = replace(
            features[column],
            centre=centre if step.centred else 0.0,
            spread=spread or 1.0,
        )
    return features


def _fit_binned_features(
    train: DataFrame, bin_counts: Mapping[str, int]
) -> dict[str, FittedFeature]:
    """Compute each column's bin edges from its exact quantiles, removing duplicate edges."""
    features = {column: FittedFeature(column, edges=(0.0,)) for column in bin_counts}
    for n_bins in set(bin_counts.values()):
        unpivoted_df = unpivot_numeric(
            train, [column for column in bin_counts if bin_counts[column] == n_bins]
        )
        probabilities = {"median": 0.5} | {
            f"edge{index}": index / n_bins for index in range(1, n_bins)
        }
        for column, median, *edges in exact_quantiles(
            unpivoted_df, "value", probabilities, ["feature"]
        ).collect():
            features[column] = FittedFeature(
                column, fill=median, edges=tuple(sorted(set(edges)))
            )
    return features


def _fit_categorical_features(
    train: DataFrame,
    steps: Mapping[str, Step],
    selected_levels: DataFrame | None = None,
) -> tuple[dict[str, FittedFeature], DataFrame | None]:
    """Assign codes to all category levels in one lookup table. One-hot columns use only ``selected_levels``, if given."""
    if not steps:
        return {}, None
    ordinal_cols = [
        column for column, step in steps.items() if isinstance(step, OrdinalStep)
    ]
    if selected_levels is None:
        distinct_levels = count_levels(train, list(steps))
    else:
        distinct_levels = (
            selected_levels.union(count_levels(train, ordinal_cols).drop("n"))
            if ordinal_cols
            else selected_levels
        )
    drops_first = F.col("column_name").isin(
        [column for column, step in steps.items() if step == OneHotStep(True)]
    )
    levels = (
        assign_level_codes(distinct_levels, train)
        .withColumn("code", F.col("code") - flag(drops_first))
        .filter("code >= 0")
    )

    first_levels = F.sort_array(
        F.collect_list(
            F.when(F.col("code") < _MAX_INLINE_LEVELS, F.struct("code", "level"))
        )
    )
    summary_df = levels.groupBy("column_name").agg(
        F.count("*"), F.when(F.count("*") <= _MAX_INLINE_LEVELS, first_levels["level"])
    )
    features = {
        column: FittedFeature(
            column, "ordinal" if column in ordinal_cols else "indicators"
        )
        for column in steps
    }
    for column, n_levels, inline_levels in summary_df.collect():
        features[column] = replace(
            features[column], n_levels=n_levels, listed=tuple(inline_levels or ())
        )
    return features, levels


def _vector_entry(place: Column, value: Column) -> Column:
    return F.struct(
        place.cast("int").alias("place"), value.cast("double").alias("value")
    )


def _sparse_vector(entries: Sequence[Column], size: int) -> Column:
    """Build an MLlib sparse vector from the non-null entries.

    MLlib's encoder and assembler would add metadata for every vector index to the query plan. A JSON round trip is
    the only way to build a sparse vector in SQL, and it preserves doubles exactly.
    """
    non_null = F.array_compact(F.array(*entries))
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": non_null["place"],
        "values": non_null["value"],
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]
