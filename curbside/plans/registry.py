"""Discovery of jobs and their reference SQL definitions."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from curbside import plans


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module` with a `spark` parameter, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs from all modules in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def sql_definition(job: Callable) -> str | None:
    """Return the DuckDB SQL in `<job name>.sql` next to the job's module, or None if missing."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
