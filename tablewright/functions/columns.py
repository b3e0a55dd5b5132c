"""Helpers for aliasing, selecting and combining columns and mapping their values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, quoting it so that dots, spaces and backticks are treated literally."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def named(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def columns_of_type(
    df: DataFrame,
    dtype: type[DataType] | tuple[type[DataType], ...],
    without: Sequence[str] = (),
) -> list[str]:
    """Return the names of the columns of the given data type, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, dtype) and field.name not in without
    ]


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return columns_of_type(df, NumericType, without)


def text_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return columns_of_type(df, StringType, without)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def map_values(value: ColumnLike, mapping: Mapping, default: object = None) -> Column:
    """Map values using a small dict; null and unmapped values return ``default``, a literal or Column."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup_map, as_column(value)), F.lit(default))


def label_ordinal(value: ColumnLike, labels: Sequence[str]) -> Column:
    """Return the 1-based position of the value in ``labels``, or null if it is not listed."""
    return map_values(
        value, {label: position for position, label in enumerate(labels, start=1)}
    )
