"""Job discovery, used by the CLI and by tests that cover every job."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ebbline import plans, streaming

Job = Callable[..., DataFrame]

_JOB_ARGUMENTS = (["spark", "data_dir"], ["spark", "data_dir", "out_dir"])


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` that take a Spark session and a data directory."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if inspect.getfullargspec(function).args in _JOB_ARGUMENTS
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs
