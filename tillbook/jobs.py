"""Discover the jobs that the CLI can run, by area and name.

A batch job is a public function that takes `(spark, source_dir, ...)` and returns a DataFrame. A
streaming job takes `(sources, target_dir, pace, ...)` and returns a `StreamingTable`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

AREAS = (
    "plans",
    "ingest",
    "audits",
    "finance",
    "reports",
    "risk",
    "sketches",
    "learning",
    "streaming",
    "steps",
)

_BATCH = ["spark", "source_dir"]
_STREAMING = ["sources", "target_dir"]


def discover_jobs(area: str) -> dict[str, Callable]:
    """Return the jobs defined in one package, keyed by name."""
    package = import_module(f"tillbook.{area}")
    jobs = {}
    for module_info in pkgutil.iter_modules(package.__path__):
        module = import_module(f"{package.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and _leading_parameters(function) in (
                _BATCH,
                _STREAMING,
            ):
                jobs[name] = function
    return jobs


def all_jobs() -> dict[str, Callable]:
    """Return the jobs of all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in discover_jobs(area).items()}


def is_streaming(job: Callable) -> bool:
    """Return whether the job starts streaming queries."""
    return _leading_parameters(job) == _STREAMING


def _leading_parameters(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)[:2]
