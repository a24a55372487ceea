"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from fleetwright.llm.frames import stage

_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node. Component roots are omitted.

    ``edges`` has two node columns. Each iteration reconnects a node's other smaller neighbours to its parent
    (its smallest neighbour), and the node itself to its grandparent. Paths shrink geometrically and the edge
    count never grows. The algorithm converges when every component is a star, and never collects adjacency lists.
    """
    edges = stage(
        edges.select(*_orient_edge(*map(col, edges.columns)))
        .filter("node != component")
        .distinct()
    )
    # There are far fewer edges than documents; coalesce to avoid writing a file per shuffle partition each iteration.
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    while True:
        parents = stage(
            edges.groupBy("node")
            .agg(F.min("component").alias("parent"))
            .coalesce(num_partitions)
        )
        neighbour_parents = parents.select(
            col("node").alias("component"), col("parent").alias("above")
        )
        is_parent = col("component") == col("parent")
        new_edge = _orient_edge(
            when(is_parent, col("node")).otherwise(col("parent")),
            coalesce("above", "component"),
        )
        edges = stage(
            edges.join(parents, "node")
            .join(neighbour_parents, "component", "left")
            .groupBy(*new_edge)
            .agg(bool_or(~is_parent | col("above").isNotNull()).alias("changed"))
            .coalesce(num_partitions)
        )
        if edges.filter("changed").isEmpty():
            return edges.drop("changed")
        edges = edges.filter("node != component")


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return greatest(src, dst).alias("node"), least(src, dst).alias("component")
