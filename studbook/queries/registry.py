"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from studbook.queries import (
    catalogue,
    history,
    ingestion,
    learning,
    marts,
    profiling,
    quality,
    staging,
    streams,
    traits,
)

QUERY_MODULES = [ingestion, staging, marts, quality, profiling]
QUERY_MODULES += [history, traits, catalogue, learning, streams]

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
