"""What happens when there are too few rows to fit anything: operators raise, and jobs return no rows."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import create_local_df

log = logging.getLogger(__name__)


class TooFewRows(ValueError):
    """The rows do not determine a model."""


def require_rows(rows: DataFrame) -> None:
    """Raise :class:`TooFewRows` if there are none."""
    if rows.isEmpty():
        raise TooFewRows("there are no usable rows")


def empty_on_insufficient_data(
    schema: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Make a job log a warning and return no rows, with this schema, when it has nothing to learn from."""

    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def run(spark: SparkSession, *args: object, **options: object) -> DataFrame:
            try:
                return job(spark, *args, **options)
            except TooFewRows as shortage:
                log.warning("%s fitted nothing: %s", job.__name__, shortage)
                return create_local_df(spark, [], schema)

        return run

    return decorate
