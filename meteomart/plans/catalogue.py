"""Discover the predefined queries and load the reference SQL that accompanies most of them."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

AREAS = ("places", "collection", "history", "buckets", "mart", "quality")

_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find all public functions that are defined in an area's ``queries`` module and return a DataFrame."""
    modules = [
        importlib.import_module(f"{__package__}.{area}.queries") for area in AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def has_statement(name: str) -> bool:
    return any(_FOLDER.glob(f"*/{name}.sql"))


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{other}}`` include into a parenthesized subquery."""
    (path,) = _FOLDER.glob(f"*/{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
