"""Keyed result tables backed by plain files.

Each write goes to a new subdirectory of the table and is committed only when a new numbered version
file lists it. Files are never overwritten or deleted, so an interrupted write leaves the table
unchanged and previously read DataFrames stay valid.
Only one application should write to a table at a time.
"""

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.types import StructType

from fleetwright.folders import Folder
from fleetwright.functions.columns import ColumnOrName, as_column
from fleetwright.operators.latest import latest_by_key
from fleetwright.session import new_scratch_path

# Upserts write only deltas; once a partition exceeds this many writes, its latest writes are compacted.
MAX_PENDING_UPSERTS = 16
MAX_RETAINED_LABELS = 16
# Up to this many lookup keys are pushed down as an IN filter; larger sets use a min/max range filter.
MAX_PUSHED_KEYS = 500
KEY_BUCKETS = 16

_WRITE_NUMBER_PATTERN = r"/(\d{8})-\w+-\w+(/part=[^/]+)?/[^/]+$"
_commit_lock = threading.Lock()
_log = logging.getLogger(__name__)


def by_bucket(column: str) -> str:
    """Return a hash partitioning expression on ``column``, for tables whose keys have no time component."""
    return f"pmod(xxhash64({column}), {KEY_BUCKETS})"


@dataclass(frozen=True)
class TableSpec:
    """A table's location in a store, non-nullable key and file format.

    ``partition`` is a SQL expression whose value must never change for a given key. Each partition has its
    own directory of files sorted by key, and is read and compacted independently.
    Legacy tables whose version files do not record a partition expression keep using ``former_partition``.
    """

    name: str
    key: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    former_partition: str | None = None


class Table:
    """A versioned table in a store. Keys must be unique within each write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.key = list(spec.key)
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._folder.has(_version_file_path(1))

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        If ``touching`` is given, read only the partitions that its rows map to.
        """
        version_number, version = self._latest()
        if not version_number:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        parts = version["parts"]
        if touching is not None and self.spec.partition:
            parts = [
                f"part={row[0]}"
                for row in touching.select(self._partition()).distinct().collect()
            ]
        return self._merge(version, parts)

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows that match ``df`` on partition and leading key column.

        Files are sorted by that column, so predicate pushdown can skip files and pages with no matching keys.
        """
        leading_key = col(self.key[0])
        lookup_keys = df.select(self._partition().alias("part"), leading_key).distinct()
        if len(key_rows := lookup_keys.take(MAX_PUSHED_KEYS + 1)) <= MAX_PUSHED_KEYS:
            key_filter = leading_key.isin([key for _, key in key_rows])
        else:
            key_rows = (
                lookup_keys.groupBy("part")
                .agg(F.min(leading_key), F.max(leading_key))
                .collect()
            )
            key_filter = leading_key.between(
                min(row[1] for row in key_rows), max(row[2] for row in key_rows)
            )
        return self._merge(
            self._latest()[1], {f"part={row.part}" for row in key_rows}
        ).filter(key_filter)

    def read_between(
        self, spans: DataFrame, first: ColumnOrName, last: ColumnOrName | None = None
    ) -> DataFrame:
        """Read the hourly or daily partitions that overlap any time range in ``spans``.

        ``first`` and ``last`` are each range's start and end timestamps; omit ``last`` for open-ended ranges.
        """
        bounds = [
            lit("z") if bound is None else as_column(bound).cast("string").substr(1, 13)
            for bound in (first, last)
        ]
        ranges = (
            spans.select(
                *[concat(lit("part="), _safe_partition_name(bound)) for bound in bounds]
            )
            .distinct()
            .collect()
        )
        _, version = self._latest()
        return self._merge(
            version,
            [
                part
                for part in version["parts"]
                if any(low[: len(part)] <= part <= high for low, high in ranges)
            ],
        )

    def replace(self, df: DataFrame, within: DataFrame | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        If ``within`` is given, upsert ``df`` and delete only the other stored rows that match a row of ``within``.
        """
        if within is None or not self.exists():
            return self._write(df, "whole")
        stale = (
            self.read()
            .join(within, within.columns, "left_semi")
            .join(df, self.key, "left_anti")
        )
        return self.upsert(df, delete=stale)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows whose keys are known to be new, and return the written rows.

        ``label`` is an idempotency key: if a recent append used it, skip the write and return that append's rows.
        """
        version = self._latest()[1] if label else None
        if label and label in version["labels"]:
            return self._load(
                StructType.fromJson(version["schema"]), version["labels"][label]
            )
        return self._write(df, "append", label)

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert rows whose keys are not already in the table, and return only the written rows."""
        return self.append(self.not_stored(df))

    def not_stored(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table."""
        if not self.exists():
            return df
        return df.join(
            self.read(touching=df).hint("merge"), self.key, "left_anti"
        ).select(*df.columns)

    def upsert(self, df: DataFrame, delete: DataFrame | None = None) -> DataFrame:
        """Upsert ``df`` by key and return the written rows.

        Keys in ``delete`` are removed in the same commit and must not overlap with those in ``df``.
        """
        if not self.exists():
            return self.replace(df)
        changes = df.withColumn("_deleted", lit(None).cast("boolean"))
        if delete is not None:
            tombstones = delete.select(
                *set(delete.columns) & set(df.columns), lit(True).alias("_deleted")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        written = self._write(changes, "upsert")
        self.compact(MAX_PENDING_UPSERTS)
        return written.filter(col("_deleted").isNull()).drop("_deleted")

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys; unknown keys are ignored."""
        self.upsert(self.read().filter(lit(False)), delete=keys)

    def compact(self, max_writes: int) -> None:
        """Compact the latest writes of partitions that exceed ``max_writes``. Must not run during another write.

        An old write is skipped while it is larger than all later writes combined, so the bytes rewritten
        scale with the data added rather than with the table size.
        """
        _, version = self._latest()
        compactions = defaultdict(dict)
        for part, writes in version["parts"].items():
            if len(writes) > max_writes:
                sizes = [self._folder.size(f"{write}/{part}") for write in writes]
                start = next(
                    (
                        i
                        for i, size in enumerate(sizes[:-1])
                        if size <= sum(sizes[i + 1 :])
                    ),
                    len(writes) - 2,
                )
                kind = (
                    "upsert"
                    if any("-upsert-" in write for write in writes[start:])
                    else "append"
                )
                compactions[kind if start else "whole"][part] = writes[start:]
        for kind, parts in compactions.items():
            self._write(
                self._merge(version | {"parts": parts}, parts, kind == "upsert"),
                kind,
                folded=parts,
            )

    def _partition(self) -> Column:
        partition_expr = self.spec.partition
        if self.spec.former_partition and self.exists():
            partition_expr = self._latest()[1].get(
                "partition", self.spec.former_partition
            )
        return _safe_partition_name(expr(partition_expr).cast("string"))

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version number (0 if none) and its metadata, without listing the version files."""

        def is_missing(version_number: int) -> bool:
            return not self._folder.has(_version_file_path(version_number))

        if is_missing(1):
            return 0, {"parts": {}, "labels": {}}
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        version_number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return version_number, json.loads(
            self._folder.read_bytes(_version_file_path(version_number))
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None = None,
        folded: Mapping[str, Sequence[str]] | None = None,
    ) -> DataFrame:
        write_dir = f"{self._latest()[0] + 1:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if self.spec.partition:
            rebalanced = df.withColumn("part", self._partition()).hint(
                "rebalance", "part"
            )
            writer = rebalanced.sortWithinPartitions(
                "part", *self.key
            ).write.partitionBy("part")
        writer.format(self.spec.file_format).options(**self.spec.options).save(
            f"{self.path}/{write_dir}"
        )
        parts = (
            Folder(self.spark, f"{self.path}/{write_dir}").names("part=*")
            if self.spec.partition
            else [""]
        )
        with _commit_lock:
            version_number, version = self._latest()
            if not version_number:
                version["partition"] = self.spec.partition
            if not version_number or (kind == "whole" and not folded):
                version.update(schema=df.schema.jsonValue(), parts={})
            for part, writes in (folded or {}).items():
                if retained_writes := version["parts"].pop(part)[: -len(writes)]:
                    version["parts"][part] = retained_writes
            for part in parts:
                version["parts"].setdefault(part, []).append(write_dir)
            if label:
                version["labels"] = dict(
                    [*version["labels"].items(), (label, [write_dir])][
                        -MAX_RETAINED_LABELS:
                    ]
                )
            self._folder.create_text(
                _version_file_path(version_number + 1), [json.dumps(version)]
            )
        _log.info("wrote %s/%s", self.path, write_dir)
        return self._load(df.schema, [write_dir])

    def _merge(
        self, version: dict, parts: Iterable[str], keep_tombstones: bool = False
    ) -> DataFrame:
        """Merge the given partitions on read, applying each one's writes in order from its first upsert onward."""
        base_dirs, delta_dirs = [], []
        for part in parts:
            writes = version["parts"].get(part, [])
            first_upsert = next(
                (i for i, write in enumerate(writes) if "-upsert-" in write),
                len(writes),
            )
            base_dirs += [f"{write}/{part}" for write in writes[:first_upsert]]
            delta_dirs += [f"{write}/{part}" for write in writes[first_upsert:]]
        base = self._load(StructType.fromJson(version["schema"]), base_dirs)
        if not delta_dirs:
            return base
        changes = self._load(
            StructType.fromJson(version["schema"]).add("_deleted", "boolean"),
            delta_dirs,
        )
        if len({folder.partition("/")[0] for folder in delta_dirs}) > 1:
            versioned = changes.withColumn(
                "_write",
                regexp_extract("_metadata.file_path", _WRITE_NUMBER_PATTERN, 1),
            )
            changes = latest_by_key(versioned, self.key, "_write")
        unchanged = base.join(changes, self.key, "left_anti").select(*base.columns)
        if keep_tombstones:
            return unchanged.unionByName(
                changes.drop("_write"), allowMissingColumns=True
            )
        return unchanged.union(
            changes.filter(col("_deleted").isNull()).select(*base.columns)
        )

    def _load(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.format(self.spec.file_format)
            .options(**self.spec.options)
            .schema(schema)
        )
        return reader.option("recursiveFileLookup", True).load(
            [f"{self.path}/{folder}" for folder in folders]
        )


def _safe_partition_name(text: Column) -> Column:
    """Sanitize a partition value for use in a path."""
    return regexp_replace(
        left(coalesce(nullif(text, lit("")), lit("_")), lit(100)), r"[^\w.-]", "_"
    )


def _version_file_path(version_number: int) -> str:
    return f"_versions/{version_number:08d}.json"


@dataclass(frozen=True)
class Store:
    """The root directory for job tables, outboxes and streaming checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store under the session's shared directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the store."""
        return f"{self.root.rstrip('/')}/{name}"

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(spec.name), spec)
