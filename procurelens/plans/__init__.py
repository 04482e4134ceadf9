"""Built-in reports. Each takes a SparkSession and a folder, and returns a DataFrame.

The folder holds either raw Parquet exports, which are cleaned on the fly, or processed tables.
Reports on raw rows, uploads or change feeds require the exports. Amounts are returned as doubles.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def catalogue() -> dict[str, Callable]:
    """Return all report functions in this package, keyed by name and ordered by module."""
    reports = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, obj in vars(importlib.import_module(module_info.name)).items():
            is_public_func = (
                inspect.isfunction(obj)
                and obj.__module__ == module_info.name
                and not name.startswith("_")
            )
            if is_public_func and list(inspect.signature(obj).parameters)[:2] == [
                "spark",
                "folder",
            ]:
                reports[name] = obj
    return reports
