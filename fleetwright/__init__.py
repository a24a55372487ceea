"""Fleet-wide health checks, maintenance plans and monitors for database clusters, on Spark."""

from fleetwright.session import get_session
from fleetwright.sinks.tables import Store
from fleetwright.sources.feeds import Feeds

__all__ = ["Feeds", "Store", "get_session"]
