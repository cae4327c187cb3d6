"""Everything that can be run by name.

A *query* is a function of a session and a source that returns a DataFrame. Each module lists its
own in ``__all__``.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from gavelpost import jobs, models, reports, steps, streaming

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """The jobs, reports, streams, models and steps by name."""
    queries = {}
    for package in (jobs, reports, streaming, models, steps):
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(found.name)
            queries.update(
                {name: getattr(module, name) for name in getattr(module, "__all__", ())}
            )
    return queries


def summary(query: Query) -> str:
    """The first line of what a query says about itself."""
    return query.__doc__.strip().splitlines()[0]
