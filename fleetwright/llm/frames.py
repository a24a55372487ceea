"""DataFrame utilities shared by the corpus operators."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar
from functools import wraps
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwright.session import (
    add_package_to_worker_path,
    new_scratch_path,
    with_setting,
)

# Bytes of text that Python processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 4 << 20
_ROW_BATCH_SIZE = 256
# ``skew_join`` broadcasts the lookup rows for this many keys, so no shuffled key has over 1 / HOT_KEYS of the rows.
HOT_KEYS = 4096

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_interim_tables: ContextVar[list[str]] = ContextVar("interim_tables")

Batches = Iterator[pa.RecordBatch]


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    """Read a column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside lambdas Spark re-evaluates it at every reference."""
    return transform(array(value), body)[0]


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, where it survives executor loss, and read it back.

    Upstream shuffle files are not needed after the write, so Spark is configured to delete them immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    _interim_tables.get([]).append(path)
    with with_setting(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeps_only_its_result(
    function: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate ``function`` to stage its result and then delete the intermediate tables it staged."""

    @wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        staged_paths: list[str] = []
        token = _interim_tables.set(staged_paths)
        try:
            df = function(*args, **kwargs)
        finally:
            _interim_tables.reset(token)
        result = stage(df)
        sc = df.sparkSession.sparkContext
        for path in map(sc._jvm.org.apache.hadoop.fs.Path, staged_paths):
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
        return result

    return wrapper


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame that grows with the corpus is never broadcast.

    Spark estimates size from the compressed files, which is a poor predictor of memory usage.
    """
    return df.hint("merge")


def skew_join(
    df: DataFrame, lookup: DataFrame, key: list[str], weight_col: str
) -> DataFrame:
    """Inner join a skewed ``df`` to a lookup table with one fixed-width row per join key.

    ``weight_col`` estimates each key's row count. The hottest keys use a broadcast join to avoid shuffling
    their rows. Both sides are read more than once, so they should be staged or cheap to recompute.
    """
    hot_keys = broadcast(lookup.orderBy(desc(weight_col), *key).limit(HOT_KEYS))
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "left_anti").join(no_broadcast(lookup), key)
    )


def extend(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct to ``df`` as columns, replacing any with the same name."""
    return _with_fields(df, df.columns, fields)


def extend_from(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: dict[str, Column],
    fields: Callable[[Column], Column],
) -> DataFrame:
    """Like ``extend``, but compute the struct from each row's match in ``lookup`` (null if unmatched).

    ``join_keys`` maps each key column of ``lookup`` to an expression on ``df``. Column names cannot collide.
    """
    struct_col = f"fact_{uuid.uuid4().hex}"
    conditions = [col(struct_col)[key] == value for key, value in join_keys.items()]
    joined = df.join(
        no_broadcast(lookup.select(struct("*").alias(struct_col))), conditions, "left"
    )
    return _with_fields(joined, df.columns, fields(col(struct_col)))


def make_text_udf(
    spark: SparkSession, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on slices of its inputs, sized by the text in the first column."""
    add_package_to_worker_path(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(values[row_slice] for values in columns))
            for row_slice in split_by_bytes(columns[0])
        ]
        release_unused_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, returns)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function defined in this package."""
    add_package_to_worker_path(df.sparkSession)

    def run_task(batches: Batches) -> Batches:
        yield from function(batches)
        release_unused_memory()

    return df.mapInArrow(run_task, schema)


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``function`` as tuples, materializing only a small chunk at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        results = function(iter_rows(batches))
        while chunk := list(islice(results, _ROW_BATCH_SIZE)):
            yield pa.record_batch(list(map(list, zip(*chunk))), arrow_schema)

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with a function defined in this package. The caller must bound the group size."""
    add_package_to_worker_path(df.sparkSession)
    return df.groupBy(keys).applyInArrow(function, schema)


def split_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``size`` bytes of text each. Individual texts are never split."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def rebatch_by_text_size(batches: Batches, size: int = SLICE_BYTES) -> Batches:
    """Split batches so that each has about ``size`` bytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        if batch.num_rows
        for row_slice in split_by_bytes(batch["text"], size)
    )


def iter_rows(batches: Batches, batch_size: int = _ROW_BATCH_SIZE) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples, materializing at most ``batch_size`` at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, batch_size):
            yield from zip(
                *(
                    values.to_pylist()
                    for values in batch.slice(offset, batch_size).columns
                )
            )


def to_long_batches(
    rows: Iterable[tuple[int, ...]], names: list[str], batch_size: int = 10_000
) -> Batches:
    """Convert tuples of integers to Arrow batches of long columns."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch(
            [pa.array(values, pa.int64()) for values in zip(*chunk)], names=names
        )


def release_unused_memory() -> None:
    """Return freed memory to the OS. Long-lived workers and the driver would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _with_fields(df: DataFrame, names: list[str], fields: Column) -> DataFrame:
    field_names = {name.lower() for name in df.select(fields).schema[0].dataType.names}
    passthrough_cols = [
        column(name) for name in names if name.lower() not in field_names
    ]
    # A generator expression evaluates the struct once, even if a downstream filter reads one of its fields.
    return df.select(*passthrough_cols, inline(array(fields)))
