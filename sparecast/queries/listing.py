"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from sparecast import queries


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query subpackages, keyed by name."""
    packages = [
        module_info.name
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.ispkg
    ]
    modules = [import_module(f"{queries.__name__}.{package}") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
