"""Registry of the built-in queries, keyed by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "colophon.plans.queries",
    "colophon.analyses.queries",
    "colophon.analyses.listings",
    "colophon.graph.queries",
    "colophon.learning.queries",
    "colophon.streaming.queries",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name.

    Each takes a SparkSession and a data directory, and returns a DataFrame.
    """
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
