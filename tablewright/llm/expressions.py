"""Array column expressions whose run time is linear in the array length, even for very long documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``. Spark would otherwise re-evaluate it for each element of a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements by recursive doubling. The array must hold at least one window."""
    if width == 1:
        return values
    step = width // 2

    def combine_halves(halves: Column) -> Column:
        n_windows = F.size(halves) - step
        return F.zip_with(
            F.slice(halves, 1, n_windows),
            F.slice(halves, step + 1, n_windows),
            lambda a, b: combine(a, b),
        )

    return let(sliding_reduce(values, width - step, combine), combine_halves)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans (structs of ``start`` and exclusive ``end``) and return them sorted.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])),
        merge_sorted_bounds,
    )
