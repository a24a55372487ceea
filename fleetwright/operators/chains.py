"""Traverse linked chains of arbitrary length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    size,
    struct,
    when,
)

from fleetwright.functions.columns import ColumnOrName
from fleetwright.operators.skew import transform_by_key_size
from fleetwright.session import materialize, materialize_as_table

MAX_SHORT_CHAIN_LINKS = 256


def traverse_chains(
    links: DataFrame,
    chain: str,
    start: str,
    max_short_links: int = MAX_SHORT_CHAIN_LINKS,
) -> DataFrame:
    """Traverse each chain from the link named ``start`` until reaching its end, a missing link or a cycle.

    ``links`` has one row per ``chain`` and ``link``, with a nullable ``next_link``. The result has
    one row per chain: ``link_count``; ``visited_count``; ``ended``, true if a visited link has no
    successor; and ``missing_link``, the link that was referenced but not found, which may be ``start``.

    Chains of up to ``max_short_links`` links are collected and traversed within a single row. Longer chains
    are never collected: they use pointer doubling, with a number of joins logarithmic in their length.
    """
    return transform_by_key_size(
        materialize(links.select(chain, "link", "next_link")),
        [chain],
        usual=lambda short_chains: _traverse_with_successor_map(
            short_chains, chain, start
        ),
        hot=lambda long_chains: _traverse_by_pointer_doubling(
            long_chains, chain, start
        ),
        max_rows=max_short_links,
    )


def _traverse_with_successor_map(links: DataFrame, chain: str, start: str) -> DataFrame:
    successors = col("successors")

    def make_state(next_link: Column, visited: Column) -> Column:
        return struct(next_link.alias("wanted"), visited.alias("visited"))

    def advance(state: Column, _: Column) -> Column:
        next_link = state["wanted"]
        visited = state["visited"]
        can_visit = map_contains_key(successors, next_link) & ~array_contains(
            visited, next_link
        )
        return when(
            can_visit,
            make_state(successors[next_link], array_append(visited, next_link)),
        ).otherwise(state)

    initial_state = make_state(lit(start), array()).cast(
        "struct<wanted: string, visited: array<string>>"
    )
    final_state = aggregate(map_keys(successors), initial_state, advance)
    next_link = col("walk.wanted")
    return (
        links.groupBy(chain)
        .agg(
            map_from_entries(collect_list(struct("link", "next_link"))).alias(
                "successors"
            )
        )
        .withColumn("walk", final_state)
        .select(
            chain,
            size(successors).cast("bigint").alias("link_count"),
            size("walk.visited").cast("bigint").alias("visited_count"),
            next_link.isNull().alias("ended"),
            when(~map_contains_key(successors, next_link), next_link).alias(
                "missing_link"
            ),
        )
    )


def _traverse_by_pointer_doubling(
    links: DataFrame, chain: str, start: str
) -> DataFrame:
    """Traverse iteratively: after n passes ``jump`` points 2**n links ahead and the first 2**n are ``visited``."""
    visited, null = col("visited"), lit(None)

    def make_message(
        link: ColumnOrName, jump: ColumnOrName, is_visited: Column
    ) -> Column:
        return struct(link, jump, is_visited).cast(
            "struct<link: string, jump: string, visited: boolean>"
        )

    state = links.withColumns(
        {"jump": col("next_link"), "visited": col("link") == start}
    )
    previous_count, visited_count = -1, 0
    while visited_count > previous_count:
        hops = state.join(
            state.select(chain, "link", "jump").toDF(chain, "jump", "onward"),
            [chain, "jump"],
        )
        # Each hop sends the new jump pointer to its source and propagates the visited flag to its target.
        messages = hops.select(
            chain,
            inline(
                array(
                    make_message("link", "onward", null),
                    make_message("jump", null, visited),
                )
            ),
        )
        state = materialize_as_table(
            state.drop("jump")
            .unionByName(messages, allowMissingColumns=True)
            .groupBy(chain, "link")
            .agg(
                *[F.max(name).alias(name) for name in ("next_link", "jump", "visited")]
            )
        )
        previous_count = visited_count
        visited_count = state.filter(visited).count()

    terminal_links = state.filter(visited).join(
        state.select(chain, "link").toDF(chain, "next_link"),
        [chain, "next_link"],
        "left_anti",
    )
    totals = state.groupBy(chain).agg(
        count("*").alias("link_count"),
        count_if(visited).alias("visited_count"),
        bool_or(visited & col("next_link").isNull()).alias("ended"),
    )
    missing_link = when(col("visited_count") == 0, start).otherwise(col("next_link"))
    return totals.join(terminal_links, chain, "left").select(
        *totals.columns, missing_link.alias("missing_link")
    )
