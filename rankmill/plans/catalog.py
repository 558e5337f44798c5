"""Registry of the named queries exposed on the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rankmill.plans import (
    corpus,
    graph,
    index,
    models,
    ranking,
    request_log,
    run_checks,
    search,
    streams,
    updates,
    whatif,
)

_QUERY_MODULES = (
    corpus,
    graph,
    ranking,
    index,
    search,
    request_log,
    whatif,
    run_checks,
    updates,
    streams,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
