"""Partition vectors for inner product search, pruning query/region pairs before any vectors are shuffled.

The upper nodes of a cover tree built on a bounded sample partition the space into regions. Each data vector is
assigned to the nearest one, and a region's covering radius is computed over all of its vectors. A query's k-th
score in the sample is a lower bound on its k-th score in the full dataset, so regions whose upper bound falls
below it are pruned. The sample affects only pruning efficiency, never the results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from fleetwright.llm.cover_tree import (
    CoverTree,
    DualTreeSearch,
    inner_product_upper_bounds,
)
from fleetwright.llm.frames import Batches, map_batches, stage
from fleetwright.llm.words import counts_to_offsets, run_indices_and_positions

TILE_KEY = ["region", "row", "col"]

# These two limits cap everything that is collected or broadcast, regardless of input size.
_MAX_REGIONS = 1024
_SAMPLE_VALUES = 1 << 20

_SAMPLE_ROWS_PER_REGION = 16
_VALUES_PER_BATCH = 1 << 20
_NARROW_TYPES = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31}


def partition_into_tiles(
    queries: DataFrame, data: DataFrame, k: int, block_values: int
) -> DataFrame:
    """Union the (id, vector) rows of both inputs, flagged with ``is_query`` and replicated to each of their tiles.

    A query and a data vector share at most one tile, and exactly one if the vector may be in the query's
    top ``k``. Large regions are split into a grid of tiles, so each side of a tile holds at most about
    ``block_values`` values. Vectors are downcast to the narrowest type that fits all their components for the
    shuffle. Both inputs are read several times, so they should be staged.
    """
    n_queries, query_values, query_dim, query_max_abs = _collect_vector_stats(queries)
    n_data, data_values, data_dim, data_max_abs = _collect_vector_stats(data)
    if not n_queries or not n_data:
        return data.limit(0).withColumns(
            {**dict.fromkeys(TILE_KEY, lit(0)), "is_query": lit(False)}
        )
    queries, data = (
        _downcast_vectors(df, max(query_max_abs, data_max_abs))
        for df in (queries, data)
    )
    dim = max(query_dim, data_dim, 1)
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(data_values / block_values),
        math.ceil(parallelism / math.ceil(query_values / block_values)),
    )
    n_regions = min(n_blocks, _MAX_REGIONS)
    sample_size = min(
        n_regions * max(_SAMPLE_ROWS_PER_REGION, 2 * k), max(_SAMPLE_VALUES // dim, 1)
    )
    sample = as_matrix(_sample_vectors(data, n_data, sample_size), dim)
    centres = CoverTree(
        sample[1], leaf_size=_SAMPLE_ROWS_PER_REGION // 4
    ).upper_centres(n_regions)

    assigned_data = stage(_assign_regions(data, centres))
    radii, data_sizes = _aggregate_by_region(
        assigned_data, len(centres), F.max("distance"), _total_value_count()
    )
    routed_queries = stage(
        _route_queries(queries, sample, centres, radii, data_sizes > 0, k)
    )
    routed_queries = routed_queries.select(
        "id", "vector", explode("regions").alias("region")
    )
    (query_sizes,) = _aggregate_by_region(
        routed_queries, len(centres), _total_value_count()
    )

    n_rows, n_cols = np.ceil(query_sizes / block_values), np.maximum(
        np.round(data_sizes * n_blocks / data_values), 1
    )
    n_rows, n_cols = (
        lit(counts.astype(int).tolist())[col("region")].cast("long")
        for counts in (n_rows, n_cols)
    )

    def hash_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64("id", "vector"), n_buckets)

    def explode_buckets(n_buckets: Column) -> Column:
        return explode(sequence(lit(0).cast("long"), n_buckets - 1))

    candidates = assigned_data.drop("distance").filter(n_rows > 0)
    return routed_queries.withColumns(
        {
            "row": hash_bucket(n_rows),
            "col": explode_buckets(n_cols),
            "is_query": lit(True),
        }
    ).unionByName(
        candidates.withColumns(
            {
                "row": explode_buckets(n_rows),
                "col": hash_bucket(n_cols),
                "is_query": lit(False),
            }
        )
    )


def as_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Convert (id, vector) rows to an id array and a matrix of vectors zero-padded to ``dim`` columns."""
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    if len(values) == len(table) * dim:
        return table["id"].to_numpy(), values.reshape(len(table), dim)
    matrix = np.zeros((len(table), dim), values.dtype)
    matrix[run_indices_and_positions(pc.list_value_length(vectors).to_numpy())] = values
    return table["id"].to_numpy(), matrix


def _total_value_count() -> Column:
    return F.sum(size("vector") + 1)


def _collect_vector_stats(df: DataFrame) -> tuple[int, int, int, float]:
    """Return the row count, total value count, maximum dimension and maximum absolute component value."""
    abs_extrema = [
        F.abs(array_fn("vector").cast("double")) for array_fn in (array_min, array_max)
    ]
    return df.agg(
        count("*"),
        _total_value_count(),
        F.max(size("vector")),
        F.max(greatest(*abs_extrema, lit(0.0))),
    ).first()


def _downcast_vectors(df: DataFrame, max_abs: float) -> DataFrame:
    safe_types = [name for name, limit in _NARROW_TYPES.items() if max_abs < limit]
    return (
        df.withColumn("vector", col("vector").cast(f"array<{safe_types[0]}>"))
        if safe_types
        else df
    )


def _aggregate_by_region(
    df: DataFrame, n_regions: int, *aggregates: Column
) -> np.ndarray:
    """Collect one array per aggregate, indexed by region, with zeros for empty regions."""
    region_stats = np.zeros((n_regions, len(aggregates)))
    for region, *values in df.groupBy("region").agg(*aggregates).collect():
        region_stats[region] = values
    return region_stats.T


def _sample_vectors(data: DataFrame, n_data: int, sample_size: int) -> pa.Table:
    """Collect a hash-based sample of at least one and at most ``sample_size`` rows."""
    sample = (
        data.filter(pmod(xxhash64("vector", "id"), lit(n_data)) < sample_size)
        .limit(sample_size)
        .toArrow()
    )
    return sample if len(sample) else data.limit(1).toArrow()


def _iter_matrix_chunks(
    batches: Batches, centres: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with their ids and matrix, sized to keep the product with all centres small."""
    chunk_size = max(_VALUES_PER_BATCH // max(centres.shape), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, *as_matrix(pa.table(chunk), centres.shape[1])


def _assign_regions(data: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the ``region`` of each vector's nearest centre and the ``distance`` to that centre."""
    centres_bc = data.sparkSession.sparkContext.broadcast(centres)

    def assign_batches(batches: Batches) -> Batches:
        centres = centres_bc.value
        squared_norms = (centres**2).sum(axis=1)
        for chunk, _, vectors in _iter_matrix_chunks(batches, centres):
            regions = (squared_norms - 2 * (vectors @ centres.T)).argmin(axis=1)
            distances = np.linalg.norm(vectors - centres[regions], axis=1)
            chunk = chunk.append_column("region", pa.array(regions, pa.int32()))
            yield chunk.append_column("distance", pa.array(distances))

    return map_batches(
        data, assign_batches, f"{data.schema.toDDL()}, region int, distance double"
    )


def _route_queries(
    queries: DataFrame,
    sample: tuple[np.ndarray, np.ndarray],
    centres: np.ndarray,
    radii: np.ndarray,
    has_data: np.ndarray,
    k: int,
) -> DataFrame:
    """Add each query's candidate ``regions``: those that may match or exceed its k-th score in the sample."""
    routing_bc = queries.sparkSession.sparkContext.broadcast((sample, centres))

    def route_batches(batches: Batches) -> Batches:
        sample, centres = routing_bc.value
        for chunk, ids, vectors in _iter_matrix_chunks(batches, centres):
            lower_bounds = DualTreeSearch(ids, vectors, *sample, k).kth_scores()
            is_pruned = (
                inner_product_upper_bounds(
                    vectors.astype(np.float64), 0.0, centres, radii
                )
                < lower_bounds[:, None]
            )
            is_candidate = has_data & ~is_pruned
            offsets = counts_to_offsets(is_candidate.sum(axis=1))
            regions = np.nonzero(is_candidate)[1]
            regions = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(regions, pa.int32())
            )
            yield chunk.append_column("regions", regions)

    return map_batches(
        queries, route_batches, f"{queries.schema.toDDL()}, regions array<int>"
    )
