"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stakegraph.queries import (
    control,
    deliveries,
    estimates,
    filings,
    groups,
    models,
    network,
    reduction,
    register,
    sites,
    streams,
)

QUERY_MODULES = (
    deliveries,
    register,
    reduction,
    control,
    groups,
    network,
    sites,
    filings,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
