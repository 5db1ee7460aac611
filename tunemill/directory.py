"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_DOMAINS = (
    "catalogue",
    "warehouse",
    "audience",
    "subscriptions",
    "matching",
    "networks",
    "models",
    "streaming",
)


def get_domain_queries(domain: str) -> dict[str, Query]:
    """Return the public functions defined in a domain's ``queries`` module, keyed by name."""
    module = import_module(f"tunemill.{domain}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and a directory of input tables."""
    return {
        name: query
        for domain in QUERY_DOMAINS
        for name, query in get_domain_queries(domain).items()
    }
