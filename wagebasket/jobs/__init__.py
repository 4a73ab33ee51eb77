"""Runnable jobs.

A job takes a Spark session and a source directory and returns its result with decimals cast to
doubles. A job that writes tables also takes an `output_dir`, which defaults to a new folder under
`spark.checkpoint.dir` that is deleted on application exit.

A job that needs only the marts also accepts `marts:FOLDER` as its source and reads the marts that
a study wrote there.

Each `*_sql` module defines DuckDB reference queries for the corresponding job module, which the
tests use to cross-check the results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    ]
    return find_jobs_in_modules(
        *(
            importlib.import_module(name)
            for name in module_names
            if not name.endswith("_sql")
        )
    )


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions in `modules` whose first parameters are `spark` and `source_dir`."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "source_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs
