"""Registry of the built-in jobs in `swipewatch.plans`, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from swipewatch.plans import (
    alerts,
    cards,
    customers,
    lake,
    learning,
    live,
    messages,
    migrations,
    operations,
    reports,
    rings,
    rules,
    stateful,
)

Job = Callable[..., DataFrame]

GROUPS = (
    live,
    stateful,
    messages,
    migrations,
    lake,
    alerts,
    cards,
    customers,
    rules,
    reports,
    operations,
    rings,
    learning,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first parameters are `(spark, data_dir)`."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {name: job for module in GROUPS for name, job in discover_jobs(module).items()}
