"""Registry of runnable jobs."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
JobFunction = TypeVar("JobFunction", bound=Job)

_JOBS: dict[str, Job] = {}

_PACKAGES_WITH_JOBS = (
    "engagement",
    "learning",
    "maintenance",
    "models",
    "monitoring",
    "plans",
    "quality",
    "revenue",
    "sources",
    "streaming",
)


def job(function: JobFunction) -> JobFunction:
    """Register a function with signature `(spark, data_dir, ...)` as a CLI job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover and return all jobs on the subscription tables, keyed by name."""
    for package in _PACKAGES_WITH_JOBS:
        for module in pkgutil.iter_modules(
            [str(Path(__file__).parent / package)], prefix=f"millrace.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
