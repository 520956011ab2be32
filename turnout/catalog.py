"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from turnout import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module_info.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = function
    return jobs_by_name


def writes_tables(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job accepts an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(job).parameters
