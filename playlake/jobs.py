"""Registry of jobs by name. Each job takes a SparkSession and a dataset directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "streaming",
    "staging",
    "plans",
    "reports",
    "quality",
    "discovery",
    "learning",
)


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]


def discover_jobs(
    module: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return a module's public job functions, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if _is_job(job) and not name.startswith("_")
    }


JOBS = {
    name: job
    for package in _PACKAGES
    for name, job in discover_jobs(import_module(f"playlake.{package}.queries")).items()
}
