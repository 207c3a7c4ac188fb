"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanstream.plans import (
    archive,
    loan_files,
    models,
    portfolio,
    steps,
    streams,
    topic,
)

QueryFunction = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, QueryFunction]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (streams, loan_files, topic, archive, portfolio, models, steps)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
