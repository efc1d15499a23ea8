"""Discover reports, dry runs and replays: public functions that take `spark` and `data_dir`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from starcheck import learning, plans, reports, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for package in (reports, learning, plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), _is_query
            )
            queries.update(
                {name: query for name, query in members if not name.startswith("_")}
            )
    return queries


def get_query_options(query: Callable) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters) == [
        "spark",
        "data_dir",
        *get_query_options(member),
    ]
