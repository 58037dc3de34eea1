"""The library's jobs as named queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` is a directory of input tables, treated as read-only. Queries that write output take
``out_dir``, which defaults to a new directory in the shared folder. Any table that a query modifies
is first copied there from ``data_dir``. Reusing an ``out_dir`` resumes a stream from its
checkpoint; passing ``data_dir`` as ``out_dir`` runs the query in place.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in this package, keyed by name."""
    modules = [f"{__name__}.{module.name}" for module in pkgutil.iter_modules(__path__)]
    return {
        name: function
        for module in map(importlib.import_module, modules)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
