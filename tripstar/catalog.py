"""Query registry. Each query takes a SparkSession and a table directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripstar.graph import queries as graph
from tripstar.models import queries as models
from tripstar.plans import load_queries as loads
from tripstar.plans import step_queries as steps
from tripstar.publishing import queries as publishing
from tripstar.quality import queries as quality
from tripstar.reports import queries as reports
from tripstar.sources import queries as sources
from tripstar.streaming import queries as streams

_QUERY_MODULES = (
    sources,
    steps,
    loads,
    streams,
    quality,
    publishing,
    reports,
    graph,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
