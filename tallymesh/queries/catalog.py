"""Registry of the standard queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymesh.queries import (
    accuracy,
    changes,
    cohesion,
    edges,
    estimates,
    frequencies,
    models,
    reports,
    sketches,
    streams,
    triangles,
)

Query = Callable[[SparkSession, str], DataFrame]

_GRAPH_MODULES = (edges, triangles, estimates, cohesion, changes, models)
_ITEM_MODULES = (frequencies, sketches, accuracy, streams)


def standard_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules by name, in definition order."""
    return {
        name: query
        for module in (*_GRAPH_MODULES, *_ITEM_MODULES, reports)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }
