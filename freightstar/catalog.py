"""Discovery of the built-in queries that the CLI runs by name."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "freightstar.cleaning.queries",
    "freightstar.quality.queries",
    "freightstar.warehouse.queries",
    "freightstar.plans.queries",
    "freightstar.reports.overview",
    "freightstar.reports.sales.queries",
    "freightstar.reports.stock.queries",
    "freightstar.reports.logistics.queries",
    "freightstar.reports.sourcing.queries",
    "freightstar.models.queries",
    "freightstar.synthetic.queries",
)


def discover_queries(modules: Iterable[str] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` with the ``Query`` signature, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
        and list(member.__annotations__.values()) == [SparkSession, str, DataFrame]
    }
