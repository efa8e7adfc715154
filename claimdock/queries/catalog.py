"""Registry of all queries, keyed by name."""

import inspect

from claimdock.queries import (
    administration,
    batch,
    feed,
    groups,
    loads,
    predictions,
    recovery,
    runs,
    steps,
    streams,
    warehouse,
)

_MODULES = (
    *(groups, loads, recovery, administration, steps),
    *(feed, batch, warehouse, runs, streams, predictions),
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
