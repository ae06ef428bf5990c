"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job modules that require only ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: obj
        for name, obj in vars(module).items()
        if _is_job(obj)
        and obj.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(obj: object) -> bool:
    params = (
        inspect.signature(obj).parameters.values() if inspect.isfunction(obj) else []
    )
    return [p.name for p in params if p.default is p.empty] == ["spark", "data_dir"]
