"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from transitloom.plans import (
    archives,
    backfills,
    corrections,
    count_datasets,
    count_merges,
    counts,
    downloads,
    folders,
    learning,
    listings,
    network,
    refresh,
    steps,
    timelines,
    timetables,
    weather,
)

_MODULES = (
    refresh,
    archives,
    timelines,
    timetables,
    listings,
    downloads,
    folders,
    weather,
    count_datasets,
    counts,
    count_merges,
    corrections,
    network,
    learning,
    backfills,
    steps,
)


def _is_job(name: str, func: Callable) -> bool:
    """Check for a public function taking ``spark`` and ``tables`` first. ``load_*`` input loaders are excluded."""
    has_job_signature = list(inspect.signature(func).parameters)[:2] == [
        "spark",
        "tables",
    ]
    return has_job_signature and not name.startswith(("_", "load_"))


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(name, member)
    }


JOBS = discover_jobs(*_MODULES)
