"""Range joins and aggregations between points in time and the intervals that cover them.

Intervals have the columns ``starts_at`` (inclusive) and ``ends_at`` (exclusive). ``interval_join``
returns the matching pairs. The two ``summarize`` functions compute aggregates with a sweep line and
never build the pairs, so their cost stays linear regardless of how many intervals overlap.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    concat,
    desc,
    explode,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from fleetwright.functions.times import (
    epoch_micros,
    from_epoch_micros,
    time_bucket_index,
)
from fleetwright.operators.joins import salt_count, salted_join
from fleetwright.operators.sequences import Aggregate, rows_before, time_slice

JOIN_CELL_SECONDS = 300
JOIN_CELLS = 512

# The widest (top-level) sweep cell is 2**33 microseconds, about 2.4 hours.
MAX_CELL_LEVEL = 33


def interval_join(
    points: DataFrame, intervals: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Join each point to the intervals with the same key that cover its ``time_col`` timestamp.

    Time cells are part of the join key, which spreads a hot key and avoids comparing rows far apart in time.
    Cell indices wrap around, so even an unbounded interval is replicated only ``JOIN_CELLS`` times.
    """
    return (
        _with_join_cell(points, time_col)
        .join(_explode_join_cells(intervals), [*key, "_cell"])
        .filter((col("starts_at") <= col(time_col)) & (col(time_col) < col("ends_at")))
        .drop("_cell")
    )


def prefilter_points(
    points: DataFrame, intervals: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Cheaply filter to points that share a key and time cell with an interval, without duplicating rows.

    The overall time range of the intervals is computed first and pushed down to the scan of the points.
    """
    first, last = intervals.agg(
        epoch_micros(F.min("starts_at")), epoch_micros(F.max("ends_at"))
    ).first()
    in_range = _with_join_cell(
        points.filter(Timeline(time_col, first or 0, last or 0).spans()), time_col
    )
    return in_range.join(
        _explode_join_cells(intervals), [*key, "_cell"], "left_semi"
    ).select(*points.columns)


def find_coverage_gaps(
    intervals: DataFrame, key: Sequence[str], since: Column, tie: Sequence[str]
) -> DataFrame:
    """Return the interval that ends each gap in a key's coverage after ``since``, with the gap start in ``gap_from``.

    Among intervals with the same start, the first by ``tie`` is chosen. Each time slice is swept independently
    and needs only the maximum end time of earlier slices, so a hot key is never sorted in a single task.
    """
    slice_key = [*key, "_slice"]
    by_start = intervals.groupBy(*key, "starts_at").agg(
        F.max("ends_at").alias("ends_at"), F.min(struct(*tie)).alias("_first")
    )
    sliced = by_start.withColumn("_slice", time_slice("starts_at"))
    preceding_slices = rows_before(Window.partitionBy(*key).orderBy("_slice"))
    carryover = sliced.groupBy(*slice_key).agg(
        F.max(F.max("ends_at")).over(preceding_slices).alias("ends_at")
    )
    covered_until = F.max("ends_at").over(
        rows_before(Window.partitionBy(*slice_key).orderBy("starts_at"))
    )
    return (
        sliced.unionByName(carryover, allowMissingColumns=True)
        .select(
            *key,
            greatest(covered_until, since).alias("gap_from"),
            "starts_at",
            "_first.*",
        )
        .filter(col("gap_from") < col("starts_at"))
    )


class Timeline(NamedTuple):
    """The points' timestamp column, with its minimum and maximum in epoch microseconds."""

    column: str
    first: int
    last: int

    @classmethod
    def of(cls, points: DataFrame, column: str) -> "Timeline":
        """Compute the time bounds of ``points`` with one scan of ``column``."""
        first, last = points.agg(
            epoch_micros(F.min(column)), epoch_micros(F.max(column))
        ).first()
        return cls(column, first or 0, last or 0)

    def spans(self) -> Column:
        """Check that a row's timestamp is within the timeline's bounds, inclusive."""
        first, last = (
            from_epoch_micros(lit(micros)) for micros in (self.first, self.last)
        )
        return col(self.column).between(first, last)


def summarize_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    labels: Sequence[str],
    timeline: Timeline,
    id_cols: Sequence[str],
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """For each point, aggregate columns of the intervals that cover it and match its labels.

    A null interval label is a wildcard; the most selective label should come first.
    ``measures`` maps columns of ``intervals`` to ``F.sum``, ``F.min`` or ``F.max``; the results are null
    for uncovered points. Points with the same ``id_cols`` values are duplicates and count once.
    """
    label_mask = sum(
        col(label).isNotNull().cast("int") * 2**bit for bit, label in enumerate(labels)
    )
    labeled = intervals.withColumns({"_tested": label_mask, "_labels": struct(*labels)})
    edges = _split_into_edges(
        labeled.select("starts_at", "ends_at", "_tested", "_labels", *measures),
        timeline,
    )
    probes = _label_probes(
        _assign_point_cells(points.distinct(), timeline), edges, labels
    )
    probes = probes.select(*id_cols, "_at", "_level", "_tested", "_labels")
    preceding, following = _sweep_windows(["_tested", "_labels"])
    is_start = col("_opens")

    def aggregate_side(covers: Column, window: WindowSpec) -> Column:
        return struct(
            *[
                agg_fn(when(covers, col(name))).over(window).alias(name)
                for name, agg_fn in measures.items()
            ]
        )

    partials = (
        _salted(edges, probes, id_cols)
        .withColumn(
            "_sides",
            array(
                aggregate_side(is_start, preceding),
                aggregate_side(~is_start, following),
            ),
        )
        .filter(is_start.isNull())
        .select(*id_cols, inline("_sides"))
    )
    return _merge_sweep_results(points, partials, id_cols, measures)


def summarize_covered_points(
    intervals: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    timeline: Timeline,
    id_cols: Sequence[str],
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """For each interval, identified by ``id_cols``, aggregate the covered points that have the same key.

    ``measures`` maps columns of ``points`` to ``F.sum``, ``F.min`` or ``F.max``; the results are null for
    intervals that cover no points.
    """
    edges = _split_into_edges(intervals, timeline)
    levels = edges.select(*key, "_wide_cell", "_level").distinct()
    probes = salted_join(
        _assign_point_cells(points, timeline),
        levels,
        ["_wide_cell", *key],
        points.columns,
    )
    preceding, following = _sweep_windows(key)
    is_start = col("_opens")
    aggregates = {
        name: when(is_start, agg_fn(name).over(following)).otherwise(
            agg_fn(name).over(preceding)
        )
        for name, agg_fn in measures.items()
    }
    swept = _salted(edges, probes, points.columns).withColumns(aggregates)
    return _merge_sweep_results(
        intervals, swept.filter(is_start.isNotNull()), id_cols, measures
    )


def _explode_join_cells(intervals: DataFrame) -> DataFrame:
    first_cell = time_bucket_index("starts_at", JOIN_CELL_SECONDS)
    last_cell = least(
        time_bucket_index("ends_at", JOIN_CELL_SECONDS), first_cell + JOIN_CELLS - 1
    )
    return (
        intervals.filter(col("starts_at") < col("ends_at"))
        .withColumn("_cell", explode(sequence(first_cell, last_cell)))
        .withColumn("_cell", pmod("_cell", lit(JOIN_CELLS)))
    )


def _with_join_cell(points: DataFrame, time_col: str) -> DataFrame:
    return points.withColumn(
        "_cell", pmod(time_bucket_index(time_col, JOIN_CELL_SECONDS), lit(JOIN_CELLS))
    )


def _salted(edges: DataFrame, probes: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Build the sweep input: salt the points to split hot cells, and replicate every edge to each salt."""
    num_salts = salt_count(edges)
    replicated_edges = edges.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted_probes = probes.withColumn("_salt", pmod(F.hash(*spread_by), lit(num_salts)))
    return replicated_edges.unionByName(salted_probes, allowMissingColumns=True)


def _label_probes(
    points: DataFrame, edges: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Replicate each point per label mask and level of its candidate intervals, with masked labels in ``_labels``.

    Candidates are in the same top-level cell, and their first label is null or equals the point's. A 64-bit
    Bloom filter of their label values discards most of the probes that cannot match.
    Intervals with a null first label are candidates for every point, so their ``_anchor`` join key is salted.
    """
    num_salts = salt_count(points)
    wildcard_keys = array(*[lit(f"*{salt}") for salt in range(num_salts)])
    wildcard_key = wildcard_keys[pmod(F.hash(*points.columns), lit(num_salts))]
    exact_key = concat(lit("="), col("_labels")[labels[0]])
    signature = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash("_labels"), lit(64))
    )
    patterns = edges.groupBy(
        "_wide_cell", exact_key.alias("_anchor"), "_tested", "_level"
    ).agg(bit_or(signature).alias("_signatures"))
    join_keys = when(col("_anchor").isNull(), wildcard_keys).otherwise(array("_anchor"))
    patterns = patterns.withColumn("_anchor", explode(join_keys))
    masked_labels = [
        when(getbit("_tested", lit(bit)) == 1, col(name)).alias(name)
        for bit, name in enumerate(labels)
    ]
    return (
        points.withColumn(
            "_anchor", explode(array(concat(lit("="), labels[0]), wildcard_key))
        )
        .join(patterns, ["_wide_cell", "_anchor"])
        .withColumn("_labels", struct(*masked_labels))
        .filter(col("_signatures").bitwiseAND(signature) != 0)
    )


def _split_into_edges(intervals: DataFrame, timeline: Timeline) -> DataFrame:
    """Split intervals at cell boundaries, so that every segment touches the start or the end of its cell.

    A single edge then represents each segment: it covers everything in its cell after ``_at`` if ``_opens``
    is true, and everything before otherwise. A cell of ``_level`` n is 2**n microseconds wide. An interval
    that fits inside a top-level cell uses the highest level at which it still reaches a cell boundary.
    """
    width = 2**MAX_CELL_LEVEL
    start = col("_start")
    end = col("_end")
    level = col("_level")
    cell = col("_cell")
    clipped = intervals.withColumns(
        {
            "_start": greatest(
                epoch_micros("starts_at"), lit(timeline.first // width * width)
            ),
            "_end": least(
                epoch_micros("ends_at"), lit((timeline.last // width + 1) * width)
            ),
        }
    )
    highest_differing_bit = length(F.bin(start.bitwiseXOR(end))) - 1
    cell_start = call_function("shiftleft", cell, level)
    is_start = _cell_index(end) > cell
    return (
        clipped.filter(start < end)
        .withColumn("_level", least(highest_differing_bit, lit(MAX_CELL_LEVEL)))
        .withColumn(
            "_cell", explode(sequence(_cell_index(start), _cell_index(end - 1)))
        )
        .select(
            *intervals.columns,
            level,
            shiftright(cell_start, MAX_CELL_LEVEL).alias("_wide_cell"),
            is_start.alias("_opens"),
            when(is_start, greatest(start, cell_start)).otherwise(end).alias("_at"),
        )
    )


def _assign_point_cells(points: DataFrame, timeline: Timeline) -> DataFrame:
    with_micros = points.withColumn("_at", epoch_micros(timeline.column))
    return with_micros.withColumn("_wide_cell", shiftright("_at", MAX_CELL_LEVEL))


def _cell_index(micros: Column) -> Column:
    return call_function("shiftright", micros, col("_level"))


def _sweep_windows(key: Sequence[str]) -> tuple[WindowSpec, WindowSpec]:
    """Return windows over the preceding and following rows in a cell; edges precede points at equal timestamps."""
    cell_window = Window.partitionBy(_cell_index(col("_at")), "_level", "_salt", *key)
    is_point = col("_opens").isNull()
    return rows_before(cell_window.orderBy("_at", is_point)), rows_before(
        cell_window.orderBy(desc("_at"), is_point.desc())
    )


def _merge_sweep_results(
    df: DataFrame,
    partials: DataFrame,
    id_cols: Sequence[str],
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge the sweeps' partial aggregates into one row per distinct ``id_cols`` value in ``df``."""
    non_null_partials = partials.select(*id_cols, *measures).dropna(
        how="all", subset=list(measures)
    )
    combined = df.select(*id_cols).unionByName(
        non_null_partials, allowMissingColumns=True
    )
    return combined.groupBy(*id_cols).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    )
