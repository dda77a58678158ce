"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlight.plans import (
    cycles,
    feed,
    history,
    intake,
    models,
    streams,
    training,
    ward,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (feed, intake, history, ward, training, models, streams, cycles)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def is_stateful(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query takes a ``work_dir`` to persist state between runs."""
    return "work_dir" in inspect.signature(query).parameters
