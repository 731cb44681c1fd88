"""Registry for looking up and running the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerline.queries import (
    credit,
    customers,
    dimensions,
    facts,
    fraud,
    governance,
    models,
    monitoring,
    quality,
    reports,
    risk,
    storage,
)

MODULES = (
    storage,
    customers,
    credit,
    dimensions,
    facts,
    risk,
    fraud,
    models,
    quality,
    governance,
    monitoring,
    reports,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, **settings: object
) -> DataFrame:
    """Run the named query, passing only the `settings` (such as `as_of`) that its signature accepts."""
    query = QUERIES[name]
    accepted_params = inspect.signature(query).parameters
    return query(
        spark,
        data_dir,
        **{key: value for key, value in settings.items() if key in accepted_params}
    )
