"""Job discovery and reference SQL lookup."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tablewright import plans, streaming

Job = Callable[..., DataFrame]


def get_jobs_by_subject() -> dict[str, dict[str, Job]]:
    """Return the exported jobs, grouped by subject package."""
    packages = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        package.__name__.rpartition(".")[2]: {
            name: getattr(package, name) for name in package.__all__
        }
        for package in [*packages, streaming]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for jobs in get_jobs_by_subject().values()
        for name, job in jobs.items()
    }


def load_reference_sql(job: Job) -> str | None:
    """Load the equivalent single-node DuckDB query from the job's package, or None if it has no SQL equivalent."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
