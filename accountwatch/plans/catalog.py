"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from accountwatch.plans import (
    drift,
    evaluation,
    exploration,
    features,
    intake,
    portfolio,
    scoring,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        intake,
        exploration,
        features,
        training,
        evaluation,
        scoring,
        portfolio,
        drift,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
