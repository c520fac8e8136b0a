"""Discover batch jobs by name: the functions in this package's modules that take a `data_dir` parameter."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from scoreloom import plans

Job = Callable[..., DataFrame]


def discover_batch_jobs() -> dict[str, Job]:
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and "data_dir" in inspect.signature(job).parameters
    }
