"""Column expressions for dates, seasons and trading calendars."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column, flag

SEASONS = ("spring", "summer", "autumn", "winter")
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

CalendarRule = tuple[int, int, int, float]


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_month_first_date(text: ColumnLike) -> Column:
    """Parse a date in ``M/D/YYYY`` format, returning null if it is invalid."""
    text = as_column(text)
    pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$1-$2").try_cast("date"),
    )


def season_number(day: ColumnLike) -> Column:
    """Return the season index: 0 for March-May, 1 for June-August, 2 for September-November and 3 for winter."""
    return (F.pmod(F.month(as_column(day)) - 3, 12) / 3).cast("int")


def season_of(day: ColumnLike, labels: Sequence[str] = SEASONS) -> Column:
    """Return the season name for a date, given four labels starting with spring."""
    return F.get(F.lit(list(labels)), season_number(day))


def iso_weekday(day: ColumnLike) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(as_column(day)) + 1


def is_weekend(day: ColumnLike) -> Column:
    """Check whether a date falls on a Saturday or Sunday."""
    return F.weekday(as_column(day)) >= 5


def is_in_dates(moment: ColumnLike, dates: Iterable[str | date]) -> Column:
    """Check whether a date or timestamp falls on one of ``dates``, which may contain duplicates."""
    return (
        as_column(moment)
        .cast("date")
        .isin([date.fromisoformat(str(day)) for day in dates])
    )


def hour_start(moment: ColumnLike) -> Column:
    """Truncate a local timestamp to the hour.

    Avoids ``date_trunc``, which converts through the session time zone and shifts timestamps in a DST gap.
    """
    moment = as_column(moment)
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def calendar_features(day: ColumnLike, prefix: str = "") -> dict[str, Column]:
    """Build month, day of week (Monday = 0), day of year, quarter, weekend flag and season index features."""
    day = as_column(day)
    return {
        f"{prefix}month": F.month(day),
        "day_of_week": F.weekday(day),
        "day_of_year": F.dayofyear(day),
        f"{prefix}quarter": F.quarter(day),
        "is_weekend": flag(is_weekend(day)),
        "season_num": season_number(day),
    }


def calendar_multiplier(day: ColumnLike, rules: Sequence[CalendarRule]) -> Column:
    """Return the multiplier of the first matching ``(month, start_day, end_day, multiplier)`` rule, or 1 if none."""
    month = F.month(as_column(day))
    day_of_month = F.dayofmonth(as_column(day))
    matches = [
        F.when(
            (month == rule_month) & day_of_month.between(start_day, end_day),
            float(multiplier),
        )
        for rule_month, start_day, end_day, multiplier in rules
    ]
    return F.coalesce(*matches, F.lit(1.0))
