"""Discovery of the jobs and reports that can be run by name against a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("forecasting", "marts", "plans", "quality", "reports", "sources")
_JOB_ARGUMENTS = (["spark", "data_dir"], ["spark", "data_dir", "role"])


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require ``(spark, data_dir)`` or ``(spark, data_dir, role)``, keyed by name."""
    jobs = {}
    for package in (importlib.import_module(f"revmart.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    not name.startswith("_")
                    and required_arguments(function) in _JOB_ARGUMENTS
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def required_arguments(function: Callable) -> list[str]:
    """Return the names of the parameters of ``function`` that have no default."""
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
