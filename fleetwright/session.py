"""Spark session setup, shared storage, and helpers for jobs that run multiple actions."""

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Performance and housekeeping settings; none of them affects results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A table can span hundreds of small directories, so one listing task per directory is wasteful.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A job submits hundreds of small plans, so reuse generated code across them, cache it longer,
    # and avoid rendering the full plan on every adaptive query execution (AQE) update.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Each sort, aggregate and broadcast allocates at least one page of up to 64 MB. 2 MB pages still allow 16 GB per task.
    "spark.buffer.pageSize": "2m",
}

# Active ``with_setting`` overrides: (session ID, setting name) -> (original value, reference count).
_active_overrides: dict[tuple[int, str], tuple[str | None, int]] = {}
_overrides_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("fleetwright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Concurrent use is safe if all threads set the same value."""
    key = id(spark), name
    with _overrides_lock:
        original_value, ref_count = _active_overrides.get(
            key, (spark.conf.get(name, None), 0)
        )
        _active_overrides[key] = original_value, ref_count + 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            original_value, ref_count = _active_overrides.pop(key)
            if ref_count > 1:
                _active_overrides[key] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/fleetwright-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so Spark has accurate size statistics.

    A checkpoint (see ``materialize``) keeps its plan's size estimate, which is squared on each iteration of a self-join loop.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    return [future.result() for future in futures]
