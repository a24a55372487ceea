"""Exact top-k maximum inner product search using cover trees over blocks of query and data vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    format_string,
    raise_error,
    row_number,
    transform,
    when,
)

from fleetwright.llm.cover_tree import SCORE_LIMIT, DualTreeSearch
from fleetwright.llm.frames import column, map_groups, stage
from fleetwright.llm.vector_regions import TILE_KEY, as_matrix, partition_into_tiles


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x), as a double to avoid overflow. Non-finite results become null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled)).when(
            F.abs(scaled) < math.inf, scaled
        )

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = 1 << 23,
) -> DataFrame:
    """Return each query's top ``k`` inner products with ``data`` as ``query_id``, ``rank``, the id and ``score``.

    Both inputs must have integer ids and integer-valued vectors, stored as integers or doubles; other columns are
    ignored. A query never matches its own id, ties go to the smaller id, and a query with fewer than ``k``
    candidates returns all of them. Shorter vectors are zero-padded and rows are deduplicated. Distinct vectors
    with the same id are separate candidates, but share one ranking as queries. Rows with a null id, vector or
    component are dropped, and the result is empty if either input is empty.

    Scores are exact regardless of vector magnitude. Overflow raises an error only if a returned score does not
    fit in a long.

    The data is partitioned into regions, and each query is routed only to regions that may contain one of its
    results (see ``vector_regions``). Within a region, blocks of about ``block_values`` values from each side are
    paired into tiles. Results are merged within each tile, so it emits up to ``k`` rows per query to the shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = (
        stage(_distinct_valid_vectors(df, id_col, vector_col)) for df in (queries, data)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        dim = max(pc.max(pc.list_value_length(tile["vector"])).as_py(), 1)
        query_rows, data_rows = (
            tile.filter(pc.field("is_query") == is_query) for is_query in (True, False)
        )
        results = [np.zeros(0, np.int64)] * 3
        if len(query_rows) and len(data_rows):
            results = DualTreeSearch(
                *as_matrix(query_rows, dim), *as_matrix(data_rows, dim), k
            ).results()
        return pa.table(list(results), names=["query_id", "id", "score"])

    tiles = partition_into_tiles(queries, data, k, block_values)
    candidates = map_groups(
        tiles, TILE_KEY, search_tile, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    overflow = raise_error(
        format_string(
            "the score of %d for query %d does not fit a long", "id", "query_id"
        )
    )
    score = when(
        (F.abs("score") == SCORE_LIMIT) & (col("rank") <= k), overflow
    ).otherwise(col("score"))
    top_k_df = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k_df.select(
        "query_id", "rank", col("id").alias(id_col), score.alias("score")
    )


def _distinct_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    return df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    ).distinct()
