"""Registry of all queries, keyed by name. Each takes a SparkSession and a folder of feeds."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetwright.alerting import queries as alerting
from fleetwright.health import queries as health
from fleetwright.inventory import queries as inventory
from fleetwright.monitoring import queries as monitoring
from fleetwright.plans import queries as plans
from fleetwright.roles import queries as roles
from fleetwright.sources import queries as sources
from fleetwright.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        sources,
        inventory,
        health,
        plans,
        monitoring,
        alerting,
        roles,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
