"""Pipeline entry points: each public function runs one report or job over a folder of records.

A plan takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame. Plans that write output
take ``out_dir``; if it is omitted, they do a trial run in a new folder under ``spark.checkpoint.dir``.
The CLI exposes every plan under its function name.

``sql/<plan>.sql`` contains the equivalent DuckDB query for a plan with its default options.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Discover all plan functions and return them keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Load the DuckDB query for each plan that has a SQL equivalent, keyed by plan name."""
    scripts = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda script: script.name
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }
