"""Built-in jobs: functions that take ``(spark, folder)`` and read a folder of Parquet tables.

The input folder is never modified. Jobs that write data use a new temporary warehouse; to
work with persistent tables, call the functions in ``quayside.workflows`` with your own warehouse.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return every public function defined in this package's modules, keyed by name."""
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not info.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
