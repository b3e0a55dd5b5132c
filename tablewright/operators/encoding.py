"""Label and one-hot encoding of categorical columns.

Fitting produces a levels table of ``column_name``, ``level`` and ``code``. It can be saved and
applied to other data, and may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnLike,
    as_column,
    label_ordinal,
    numeric_columns,
)
from tablewright.operators.cleaning import count_levels
from tablewright.operators.joins import fits_broadcast, join_lookup
from tablewright.operators.ranking import top_rows_per_group, with_row_number
from tablewright.runtime import checkpoint
from tablewright.sources.outputs import OutputStore

MAX_ONE_HOT_COLUMNS_PER_TABLE = 1000


def fit_category_levels(
    df: DataFrame, columns: Sequence[str], null_is_level: bool = False
) -> DataFrame:
    """Assign zero-based codes to each column's distinct values in ascending order, with null last if ``null_is_level``."""
    return assign_level_codes(count_levels(df, columns, null_is_level), df)


def assign_level_codes(levels: DataFrame, source_df: DataFrame) -> DataFrame:
    """Assign each column's level codes: by value if the column is numeric in ``source_df``, else by code point."""
    numeric_level = F.when(
        F.col("column_name").isin(numeric_columns(source_df)), F.col("level")
    )
    # The cast to long breaks ties between large integers that are equal as doubles.
    sort_keys = [
        key.asc_nulls_last()
        for key in (
            numeric_level.try_cast("double"),
            numeric_level.try_cast("long"),
            F.col("level"),
        )
    ]
    numbered_df = with_row_number(levels, sort_keys, ["column_name"])
    return checkpoint(
        numbered_df.select(
            "column_name", "level", (F.col("position") - 1).cast("int").alias("code")
        )
    )


def label_encode(
    df: DataFrame, levels: DataFrame, output_columns: Mapping[str, str]
) -> DataFrame:
    """Add a code column for each input-to-output name pair in ``output_columns``. Unseen values encode as null."""
    can_broadcast = fits_broadcast(levels)
    for column, code_column in output_columns.items():
        # Wrapping the join key in a struct makes the join null-safe.
        lookup = levels.filter(F.col("column_name") == column)
        lookup = lookup.select(
            F.struct("level").alias("_level"), F.col("code").alias(code_column)
        )
        keyed_df = df.withColumn(
            "_level", F.struct(as_column(column).cast("string").alias("level"))
        )
        encoded_df = (
            keyed_df.join(F.broadcast(lookup), "_level", "left")
            if can_broadcast
            else join_lookup(keyed_df, lookup, ["_level"])
        )
        df = encoded_df.drop("_level")
    return df


def write_one_hot_tables(
    outputs: OutputStore,
    name: str,
    encoded_df: DataFrame,
    passthrough_columns: Sequence[str],
    levels: DataFrame | None,
    columns: Sequence[str],
) -> None:
    """Write ``passthrough_columns``, the first of which is the key, and a 0/1 indicator per level of ``columns``.

    Indicators beyond the first thousand overflow into ``<name>_1``, ``<name>_2`` and so on, each with the key. The rows
    are materialized once, in ``<name>_codes``, with a code in place of each column's indicators. The wide tables are
    derived from that narrow table without a join. Prefer the narrow table for high-cardinality columns.
    """
    code_columns = [as_column(f"{column}_code") for column in columns]
    key, *other_columns = map(as_column, passthrough_columns)
    codes_df = outputs.write(
        f"{name}_codes", encoded_df.select(key, *other_columns, *code_columns)
    )
    for index, indicators in enumerate(
        one_hot_column_groups(levels, columns, passthrough_columns) if columns else [[]]
    ):
        table_name, leading_columns = (
            (f"{name}_{index}", [key]) if index else (name, [key, *other_columns])
        )
        outputs.write(table_name, codes_df.select(*leading_columns, *indicators))


def one_hot_column_groups(
    levels: DataFrame, columns: Sequence[str], reserved_names: Sequence[str] = ()
) -> Iterator[list[Column]]:
    """Yield one 0/1 indicator per level, named ``<column>_<level>``, in groups within the per-table column limit.

    Indicators read the ``<column>_code`` columns from :func:`label_encode`, so null and unseen values give all zeros.
    Spark column names are case-insensitive, so the level's code is appended to a name that collides, ignoring case,
    with ``reserved_names`` or another name in its group.
    At least one group is always yielded, and only one is held in memory at a time.
    """
    sorted_levels = levels.filter(F.col("column_name").isin(*columns)).orderBy(
        label_ordinal("column_name", columns), "code"
    )
    level_rows = sorted_levels.select("column_name", "level", "code").toLocalIterator()
    yield _one_hot_columns(
        islice(level_rows, MAX_ONE_HOT_COLUMNS_PER_TABLE), reserved_names
    )
    while group := _one_hot_columns(
        islice(level_rows, MAX_ONE_HOT_COLUMNS_PER_TABLE), reserved_names
    ):
        yield group


def get_top_levels(
    df: DataFrame, columns: Sequence[str], top_k: int
) -> dict[str, list[str]]:
    """Return each column's ``top_k`` non-null values as strings, most frequent first, with ties in code-point order."""
    top_levels = top_rows_per_group(
        count_levels(df, columns), ["column_name"], [F.desc("n"), "level"], top_k
    )
    ranked_rows = sorted(top_levels.collect(), key=lambda row: row["rank"])
    return {
        name: [row.level for row in ranked_rows if row.column_name == name]
        for name in columns
    }


def collapse_rare(
    value: ColumnLike, frequent_levels: Sequence[str], other: str = "Other"
) -> Column:
    """Replace nulls and values not in ``frequent_levels`` with ``other``."""
    return F.when(
        as_column(value).isin(list(frequent_levels)), as_column(value)
    ).otherwise(other)


def _one_hot_columns(
    levels: Iterable[Row], reserved_names: Sequence[str]
) -> list[Column]:
    indicators, reserved_names = [], {name.lower() for name in reserved_names}
    for column, level, code in levels:
        name = f"{column}_{level}"
        while name.lower() in reserved_names:
            name = f"{name}_{code}"
        reserved_names.add(name.lower())
        indicators.append(
            F.expr(f"int(`{column.replace('`', '``')}_code` <=> {code})").alias(name)
        )
    return indicators
