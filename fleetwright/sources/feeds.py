"""Readers for a fleet's landed feeds: one Parquet file or directory per feed, named ``<feed>.parquet``."""

from copy import copy
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetwright.folders import Folder
from fleetwright.sources.schemas import FEED_SCHEMAS

AS_OF_SETTING = "spark.fleetwright.asOf"
DEFAULT_AS_OF = "2025-03-14 12:00:00"
SCOPE_COLUMNS = (
    "cluster_tag",
    "deployment_env",
    "region",
    "account_name",
    "bucket_name",
)


def _feed_property(name: str) -> cached_property:
    return cached_property(lambda feeds: feeds.read(name))


class Feeds:
    """Reads the feeds under ``data_dir`` with their declared schemas.

    A feed's files are listed on first attribute access, so all steps of a job see the same data.

    ``as_of`` is the snapshot timestamp. Jobs use it instead of the current time so that reruns are
    deterministic. It defaults to the session setting ``spark.fleetwright.asOf``.

    ``scope`` filters the fleet, e.g. ``region="eu-west-1"`` or ``cluster_tag="ledger_prod"``.
    Each filter is pushed down to the scan of every feed that has that column.
    """

    clusters = _feed_property("clusters")
    instances = _feed_property("instances")
    nodes = _feed_property("nodes")
    metric_samples = _feed_property("metric_samples")
    job_polls = _feed_property("job_polls")
    operations = _feed_property("operations")
    check_attempts = _feed_property("check_attempts")
    alerts = _feed_property("alerts")
    mute_rules = _feed_property("mute_rules")
    role_files = _feed_property("role_files")
    db_roles = _feed_property("db_roles")
    api_pages = _feed_property("api_pages")

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: datetime | None = None,
        **scope: str | None,
    ):
        if unknown_cols := set(scope) - set(SCOPE_COLUMNS):
            raise ValueError(
                f"cannot narrow the fleet by {sorted(unknown_cols)}; choose from {', '.join(SCOPE_COLUMNS)}"
            )
        as_of = as_of or datetime.fromisoformat(
            spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF)
        )
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.as_of = (
            as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
        )
        self.scope = {
            column: value for column, value in scope.items() if value is not None
        }
        self._stand_ins: dict[str, DataFrame] = {}

    @property
    def clusters_in_scope(self) -> DataFrame | None:
        """Tags of the clusters whose stored rows a job may overwrite, or None for the whole fleet."""
        return self.clusters.select("cluster_tag") if self.scope else None

    def whole_fleet(self) -> "Feeds":
        """Return feeds with the same ``data_dir`` and ``as_of`` but no scope filters."""
        return Feeds(self.spark, self.data_dir, self.as_of)

    def with_tables(self, **tables: DataFrame) -> "Feeds":
        """Return a copy with the named feeds overridden by the given DataFrames."""
        feeds = copy(self)
        vars(feeds).update(tables, _stand_ins=self._stand_ins | tables)
        return feeds

    def refreshed(self) -> "Feeds":
        """Return a copy with fresh file listings, for jobs that span multiple snapshots. Overrides are preserved."""
        return Feeds(self.spark, self.data_dir, self.as_of, **self.scope).with_tables(
            **self._stand_ins
        )

    def read(self, name: str) -> DataFrame:
        """Read a feed as a batch DataFrame."""
        return self._scoped(
            self.spark.read.schema(FEED_SCHEMAS[name]).parquet(
                f"{self.data_dir}/{name}.parquet"
            )
        )

    def stream(self, name: str, max_files_per_batch: int = 1000) -> DataFrame:
        """Read a feed as a streaming DataFrame that picks up files as they arrive."""
        path = f"{self.data_dir}/{name}.parquet"
        if not Folder(self.spark, path).exists():
            # The streaming file source accepts a directory or glob pattern, but not a single file path.
            path = f"{self.data_dir}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(FEED_SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return self._scoped(reader.parquet(path))

    def _scoped(self, df: DataFrame) -> DataFrame:
        for column, value in self.scope.items():
            if column in df.columns:
                df = df.filter(col(column) == value)
        return df
