"""Discover standalone jobs: the package's ``run_<name>(spark, data_dir)`` functions.

Each job reads its input tables from one data directory, writes any intermediate data to a scratch
warehouse, and returns its result.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "quality",
    "maintenance",
    "matching",
    "analytics",
    "streaming",
    "models",
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs in ``module``, keyed by name."""
    members = vars(module).items()
    return {
        name.removeprefix("run_"): job
        for name, job in members
        if name.startswith("run_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all warehouse jobs, keyed by name."""
    jobs = {}
    for name in _PACKAGES:
        package = importlib.import_module(f"playmart.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs
