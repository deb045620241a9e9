"""The job registry, used to build the CLI."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with the signature `(spark, data_dir, ...)` as a job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in ("txlake.plans", "txlake.streaming"):
        for module in pkgutil.iter_modules(import_module(package).__path__):
            import_module(f"{package}.{module.name}")
    return dict(sorted(_JOBS.items()))
