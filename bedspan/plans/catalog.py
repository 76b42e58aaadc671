"""Registry of all predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bedspan.plans import (
    evaluation,
    exports,
    followup,
    incremental,
    preparation,
    profiling,
    scoring,
    training,
)

MODULES = (
    exports,
    preparation,
    profiling,
    training,
    scoring,
    evaluation,
    followup,
    incremental,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def format_query_overview() -> str:
    """Format each query's name with the first line of its docstring below it."""
    summaries = {name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()}
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())
