"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from panelspark import plans

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    leading_params = list(signature.parameters)[:2]
    has_job_params = leading_params in (["spark", "data_dir"], ["spark", "model_store"])
    returns_dataframe = signature.return_annotation is DataFrame
    return (
        has_job_params
        and returns_dataframe
        and not function.__name__.startswith(("_", "load"))
    )


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find a module's public functions that take ``spark`` and a directory and return a DataFrame.

    The directory is ``data_dir``, or ``model_store`` for jobs that only read training artifacts.
    Table loaders, whose names start with ``load``, are excluded.
    """
    functions = inspect.getmembers(module, inspect.isfunction)
    module_functions = {
        name: job for name, job in functions if job.__module__ == module.__name__
    }
    return {name: job for name, job in module_functions.items() if _is_job(job)}


def discover_all_jobs() -> dict[str, Job]:
    """Find the jobs in every module under :mod:`panelspark.plans`."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }
