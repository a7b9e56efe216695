"""Discovers the library's jobs and loads their reference SQL definitions.

A job is a public function whose first parameters are ``spark`` and ``source``. If its result can
be expressed in SQL, the reference query is stored in ``sql/<job>.sql`` next to its module. These
queries target DuckDB, are not tuned for scale, and provide the expected results for the tests.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE = Path(__file__).parent
_JOB_PACKAGES = (
    "analytics",
    "feed",
    "integrity",
    "maintenance",
    "models",
    "plans",
    "reports",
    "streaming",
    "transfers",
)


def find_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    jobs = {}
    modules = (
        import_module(f"{__package__}.{package}.{module_info.name}")
        for package in _JOB_PACKAGES
        for module_info in pkgutil.iter_modules([str(_PACKAGE / package)])
    )
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            return_type = function.__annotations__.get("return")
            if (
                parameters[:2] == ["spark", "source"]
                and return_type == "DataFrame"
                and name[0] != "_"
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, expanding each ``{{other}}`` placeholder as a subquery."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_sql_definition(match[1])})", sql
    )
