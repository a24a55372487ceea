"""Point-in-time (as-of) joins against the history of a group's entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, greatest, lit, sequence

from fleetwright.functions.columns import floor_div
from fleetwright.operators.joins import salted_join
from fleetwright.operators.latest import latest_rows
from fleetwright.operators.sequences import with_offset_values


def as_of_join(
    requests: DataFrame,
    history: DataFrame,
    group: str,
    entity: str,
    as_of: str,
    seen_at: str,
    predicate: Column,
) -> DataFrame:
    """Join each request to the latest row, at or before ``as_of``, of every entity in its group.

    Entities whose latest row fails ``predicate`` are excluded. The history is first converted to validity
    intervals, so a request matches each entity once instead of once per history row. The time range of a
    group's requests is split into as many cells as there are requests, and an interval is compared only with
    requests in the cells it overlaps. Rows with the same group, entity and ``seen_at`` must be exact duplicates.
    """
    request_bounds = requests.groupBy(group).agg(
        F.min(as_of).alias("_first_asked"),
        F.max(as_of).alias("_last_asked"),
        count("*").alias("_cells"),
    )

    def cell_index(ts: Column) -> Column:
        width = (
            floor_div(
                (col("_last_asked") - col("_first_asked")).cast("bigint"), col("_cells")
            )
            + 1
        )
        return floor_div((ts - col("_first_asked")).cast("bigint"), width)

    relevant = salted_join(
        history,
        request_bounds,
        [group],
        [entity, seen_at],
        where=col(seen_at) <= col("_last_asked"),
    )
    # Only an entity's latest row before the group's first request can match, so drop the earlier ones.
    versions = latest_rows(
        relevant.withColumn("_valid_from", greatest(seen_at, "_first_asked")),
        [entity, group, "_valid_from"],
        seen_at,
    )
    intervals = with_offset_values(
        versions, [entity, group], [seen_at], seen_at, {"_valid_until": 1}
    ).filter(predicate)
    interval_cells = sequence(
        cell_index(col("_valid_from")),
        cell_index(coalesce("_valid_until", "_last_asked")),
    )
    binned_requests = requests.join(request_bounds, group).select(
        *requests.columns, cell_index(col(as_of)).alias("_cell")
    )
    is_valid = (col(seen_at) <= col(as_of)) & coalesce(
        col(as_of) < col("_valid_until"), lit(True)
    )
    binned_intervals = intervals.select(
        *history.columns, "_valid_until", explode(interval_cells).alias("_cell")
    )
    return salted_join(
        binned_intervals, binned_requests, [group, "_cell"], [entity], where=is_valid
    ).drop("_cell", "_valid_until")
