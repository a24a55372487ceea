"""Pack ordered lines into pages of limited length.

The ``cursor`` is a character offset across all pages that counts both used and skipped space.
A line's position depends on all preceding lines, but a group need not be processed in a single task.
Its lines are split into blocks, and a block depends on earlier ones only through how many of its leading
lines fit on the current page. Each block is therefore packed for every such case, in parallel, and only
these small summaries are then scanned in order to find each block's actual start cursor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from fleetwright.functions.columns import floor_div
from fleetwright.operators.ranking import sort_into_slices
from fleetwright.operators.skew import transform_by_key_size
from fleetwright.session import materialize

# A block has at most 2**14 lines.
BLOCK_BITS = 14


def pack_lines(
    lines: DataFrame, group: str, order: Sequence[str], block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Greedily pack each group's ``line`` values into pages, sorted by ``order``.

    ``room`` is the page capacity in characters and must be constant within a group. Lines must not
    be empty; a line longer than a page gets its own page. The result has one row per page:
    ``group``, the 1-based ``page_no``, ``line_count`` and the concatenated ``text``.
    """
    materialized = materialize(
        lines.select(group, *order, "line", greatest("room", lit(1)).alias("room"))
    )
    return transform_by_key_size(
        materialized,
        [group],
        usual=lambda small_groups: _pack_as_one_block(small_groups, group, order),
        hot=lambda large_groups: _pack_in_blocks(
            large_groups, group, order, block_bits
        ),
        max_rows=2**block_bits,
    )


def _pack_as_one_block(lines: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    blocks = lines.groupBy(group, "room").agg(
        _collect_sorted("line", *order).alias("lines")
    )
    pages = _split_blocks_by_page(
        blocks.withColumns({"sizes": _line_sizes(), "cursor": lit(0).cast("bigint")})
    )
    return pages.select(group, "page_no", "line_count", "text")


def _pack_in_blocks(
    lines: DataFrame, group: str, order: Sequence[str], block_bits: int
) -> DataFrame:
    blocks = (
        sort_into_slices(lines, [group, *order])
        .groupBy(group, "room", shiftright("position", block_bits).alias("block_no"))
        .agg(
            _collect_sorted("line", "position").alias("lines"),
            F.min("position").alias("first_position"),
        )
        .withColumn("sizes", _line_sizes())
    )
    # A block that is not aligned to a block boundary is the first of its group.
    may_continue = (col("first_position") > 0) & (
        col("first_position") == shiftleft("block_no", block_bits)
    )
    start_cursors = _start_cursors(
        blocks.withColumn("outcomes", _block_packing_options(may_continue)), group
    )
    return (
        _split_blocks_by_page(blocks.join(start_cursors, [group, "block_no"]))
        .groupBy(group, "page_no")
        .agg(
            F.sum("line_count").alias("line_count"),
            array_join(_collect_sorted("text", "block_no"), "").alias("text"),
        )
    )


def _collect_sorted(value_col: str, *order: str) -> Column:
    return sort_array(collect_list(struct(*order, value_col)))[value_col]


def _line_sizes() -> Column:
    return transform("lines", lambda line: least(length(line), "room"))


def _remaining_page_capacity(cursor: Column) -> Column:
    return pmod(-cursor, "room")


def _advance_cursor(cursor: Column, size: Column) -> Column:
    """Advance the cursor past a line, skipping to the next page first if the line does not fit."""
    remaining = _remaining_page_capacity(cursor)
    return cursor + size + when(size > remaining, remaining).otherwise(0)


def _block_packing_options(may_continue: Column) -> Column:
    """For each prefix that may fit on the current page, return its size (``need``) and the space the rest ``take``."""

    def append_prefix_sum(acc: Column, size: Column) -> Column:
        total = element_at(acc, -1)
        return when(
            may_continue & (total < col("room")), array_append(acc, total + size)
        ).otherwise(acc)

    def make_option(prefix_size: Column) -> Column:
        return struct(
            prefix_size.alias("need"),
            aggregate("sizes", -prefix_size, _advance_cursor).alias("take"),
        )

    return transform(
        aggregate("sizes", array(lit(0).cast("bigint")), append_prefix_sum), make_option
    )


def _start_cursors(blocks: DataFrame, group: str) -> DataFrame:
    def append_next_cursor(cursors: Column, options: Column) -> Column:
        cursor = element_at(cursors, -1)
        remaining = _remaining_page_capacity(cursor)
        best = array_max(F.filter(options, lambda option: option["need"] <= remaining))
        return array_append(
            cursors,
            cursor
            + when(best["take"] > 0, remaining + best["take"]).otherwise(best["need"]),
        )

    cursors = aggregate(
        _collect_sorted("outcomes", "block_no"),
        array(lit(0).cast("bigint")),
        append_next_cursor,
    )
    group_cursors = blocks.groupBy(group, "room").agg(
        sort_array(collect_list("block_no")).alias("block_no"), cursors.alias("cursor")
    )
    return group_cursors.select(group, inline(arrays_zip("block_no", "cursor")))


def _split_blocks_by_page(blocks: DataFrame) -> DataFrame:
    """Split each block at page breaks. Part 0 continues the last page of the previous block."""

    def make_state(cursor: Column, index: Column, page_breaks: Column) -> Column:
        return struct(
            cursor.alias("cursor"), index.alias("index"), page_breaks.alias("cuts")
        )

    def add_line(state: Column, size: Column) -> Column:
        starts_page = size > _remaining_page_capacity(state["cursor"])
        page_breaks = when(
            starts_page, array_append(state["cuts"], state["index"])
        ).otherwise(state["cuts"])
        return make_state(
            _advance_cursor(state["cursor"], size), state["index"] + 1, page_breaks
        )

    def make_parts(state: Column) -> Column:
        def make_part(start: Column, part_no: Column) -> Column:
            count = coalesce(get(state["cuts"], part_no + 1), state["index"]) - start
            text = array_join(F.slice("lines", start + 1, count), "")
            return struct(count.cast("bigint").alias("line_count"), text.alias("text"))

        return transform(state["cuts"], make_part)

    initial_state = make_state(col("cursor"), lit(0), array(lit(0)).cast("array<int>"))
    pages_before = floor_div(col("cursor") + col("room") - 1, col("room"))
    return (
        blocks.select(
            "*",
            posexplode(aggregate("sizes", initial_state, add_line, make_parts)).alias(
                "part_no", "part"
            ),
        )
        .select(
            "*", "part.*", (pages_before + col("part_no")).cast("int").alias("page_no")
        )
        .filter(col("line_count") > 0)
    )
