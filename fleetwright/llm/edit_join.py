"""Find lines within a small edit distance of an earlier line, using a segment-partition join that runs in the JVM.

If a line is split into ``edits + 1`` segments, any line within ``edits`` edits contains one of them unchanged, at
nearly the same offset (Li, Deng, Wang and Feng, "Pass-Join"). The lines that contain a segment form its bucket.

A line needs only one earlier match, so the full set of pairs is never enumerated. A line is *open* until it
matches, and then stays in its buckets only as a candidate for other lines. In an oversized bucket (a ``crowd``),
open lines are first compared with the earliest member. If many remain open, the text common to all members is
stripped and the remainder (the ``core``) is split again, for as long as that reduces the cost. Finally, open
lines are compared with their buckets' members in a growing number of blocks per pass.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    bit_count,
    bool_or,
    call_function,
    ceil,
    col,
    concat,
    count,
    count_if,
    elt,
    explode,
    floor,
    least,
    left,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from fleetwright.llm.edit_distance import banded_edit_distance, common_prefix_length
from fleetwright.llm.frames import no_broadcast, skew_join, stage

# Split an oversized bucket only if at most this fraction of its comparisons remains, which guarantees termination.
_SPLIT_COST_THRESHOLD = 0.75
_BLOCK_GROWTH = 4
_MEMBERS_PER_SHARD = 10_000

_PROFILE_COLUMNS = ["place", "length", "parity"]


def segment_keys(text: Column, length: Column, edits: int) -> list[Column]:
    """Return the bucket keys of a text's own ``edits + 1`` segments, followed by its probe keys, which may be null."""
    return [probe.key(lit(0), text) for probe in _build_probes(length, edits)]


def find_near_duplicate_lines(
    lines: DataFrame, edits: int, bucket_size: int
) -> DataFrame:
    """Return the ``place`` of every ``line`` within ``edits`` edits of an earlier one. ``place`` must be unique."""
    line = col("line")
    lines = stage(
        lines.select(
            "place",
            line,
            F.length(line).alias("length"),
            _character_parity(line).alias("parity"),
        )
    )
    cores = lines.withColumns({"crowd": lit(0), "core": line, "open": lit(True)})
    members = _deal(cores, edits, bucket_size, [_split_by_segments])
    needs_split = (col("open_lines") > bucket_size) & ~col("is_whole")
    matched = [lines.select("place").limit(0)]
    leaf_members = [members.filter(~needs_split)]
    while not (oversized := members.filter(needs_split)).isEmpty():
        cores = _match_against_earliest(
            _shard_oversized_buckets(
                _mark_matched_members(oversized, matched), cores, edits
            ),
            edits,
        )
        members = _deal(cores, edits, bucket_size, _SPLIT_STRATEGIES)
        matched.append(cores.filter(~col("open")).select("place"))
        leaf_members.append(members.filter(~needs_split))
    return _match_in_blocks(
        reduce(DataFrame.unionByName, leaf_members), lines, matched, edits, bucket_size
    )


class _Probe(NamedTuple):
    """A substring that may equal segment number ``segment`` of a line of the same or a slightly smaller length."""

    segment: int
    start: Column
    width: Column
    possible: Column
    is_own_segment: bool

    def key(self, scope: Column, text: Column) -> Column:
        """Return the bucket key to probe, or null. The key includes the width to separate lines by length."""
        substring = F.substring(text, self.start + 1, self.width)
        return when(
            self.possible, xxhash64(scope, lit(self.segment), self.width, substring)
        )


def _build_probes(length: Column, edits: int) -> list[_Probe]:
    """Build all probes for a text of ``length`` characters, with its own ``edits + 1`` segments first.

    Segments have equal width, and the last is aligned to the end of the text. Some segment i is unchanged with
    at most i edits before it and ``edits - i`` after it, which bounds its shift from both sides.
    """
    base_width = floor(length / (edits + 1)).cast("int")
    remainder = length % (edits + 1)
    probes = []
    for width_delta, min_gap, max_gap in (
        (0, lit(0), remainder),
        (1, remainder + 1, lit(edits)),
    ):
        width = base_width - width_delta
        is_valid_width = (min_gap <= max_gap) & (width >= 0)
        for segment in range(edits):
            for shift in range(-segment, segment + 1):
                start = width * segment + shift
                slack = edits - segment
                possible = (
                    is_valid_width
                    & (start >= 0)
                    & (min_gap <= shift + slack)
                    & (max_gap >= shift - slack)
                )
                probes.append(
                    _Probe(
                        segment, start, width, possible, not width_delta and not shift
                    )
                )
        probes.append(
            _Probe(edits, length - width, width, is_valid_width, not width_delta)
        )
    return sorted(probes, key=lambda probe: not probe.is_own_segment)


class _BucketSplit(NamedTuple):
    """A bucket key for a ``core``, and the remaining text that may differ. Buckets with no owner row are dropped."""

    key: Column
    rest: Column
    is_owner: bool = True


def _split_by_segments(edits: int) -> list[_BucketSplit]:
    """Split by position, which separates lines that differ over a contiguous range."""
    core = col("core")
    return [
        _BucketSplit(
            probe.key(col("crowd"), core),
            concat(
                left(core, probe.start), substr(core, probe.start + probe.width + 1)
            ),
            probe.is_own_segment,
        )
        for probe in _build_probes(col("core_length"), edits)
    ]


def _split_by_characters(edits: int) -> list[_BucketSplit]:
    """Split by character class, which separates lines that deviate from a template at different positions.

    An edit affects at most two classes, so near duplicates are identical in one of ``2 * edits + 1`` classes.
    """
    n_classes = 2 * edits + 1

    def filter_chars(class_id: int, in_class: bool) -> Column:
        def is_selected(char: Column) -> Column:
            # Adjacent code points map to different classes, with a rotation seeded by the parent bucket.
            rotation = F.hash(floor(F.ascii(char) / n_classes), "crowd").cast("long")
            return (
                pmod(F.ascii(char) + rotation, lit(n_classes)) == class_id
            ) == in_class

        return array_join(F.filter(F.split("core", ""), is_selected), "")

    return [
        _BucketSplit(
            xxhash64("crowd", lit(~n), filter_chars(n, True)), filter_chars(n, False)
        )
        for n in range(n_classes)
    ]


def _no_split(edits: int) -> list[_BucketSplit]:
    return [_BucketSplit(xxhash64("crowd"), col("core"))]


_SPLIT_STRATEGIES = [_split_by_segments, _split_by_characters, _no_split]


def _character_parity(line: Column) -> Column:
    """Return a bitmask of which of 64 character classes have an odd count. One edit flips at most two bits."""
    one = lit(1).cast("long")
    return aggregate(
        F.split(line, ""),
        lit(0).cast("long"),
        lambda bits, char: bits.bitwiseXOR(
            call_function("shiftleft", one, F.ascii(char) % 64)
        ),
    )


def _may_match(candidate: Column, edits: int) -> Column:
    """Check that the ``candidate`` profile precedes the current row and passes the length and parity filters."""
    return (
        (candidate["place"] < col("place"))
        & (F.abs(candidate["length"] - col("length")) <= edits)
        & (bit_count(candidate["parity"].bitwiseXOR(col("parity"))) <= 2 * edits)
    )


def _with_core_metadata(cores: DataFrame) -> DataFrame:
    return cores.withColumns(
        {"core_length": F.length("core"), "core_id": xxhash64("place", "core")}
    )


def _deal(
    cores: DataFrame,
    edits: int,
    bucket_size: int,
    ways: list[Callable[[int], list[_BucketSplit]]],
) -> DataFrame:
    """Split each parent bucket with the cheapest strategy in ``ways`` and return the new buckets' members.

    Only buckets with an open line after their earliest member are kept. No text is shuffled.
    """
    strategy_ids, splits = zip(
        *[(i, split) for i, strategy in enumerate(ways) for split in strategy(edits)]
    )
    slot, strategy = col("slot"), col("way")
    keys = posexplode(array(*[split.key for split in splits])).alias("slot", "key")
    entries = _with_core_metadata(cores).select(
        "crowd", "core_id", *_PROFILE_COLUMNS, "open", keys
    )
    entries = stage(entries.filter(col("key").isNotNull()))
    buckets = entries.groupBy(
        "key", "crowd", lit(list(strategy_ids))[slot].alias("way")
    ).agg(
        count("*").alias("size"),
        count_if("open").alias("open_lines"),
        F.min("place").alias("first"),
        F.max(when(col("open"), col("place"))).alias("last_open"),
        bool_or(lit([split.is_owner for split in splits])[slot]).alias("has_owner"),
        F.sum(col("core_id").cast("decimal(38)")).alias("content"),
    )
    buckets = stage(
        buckets.filter("has_owner and first < last_open").withColumn(
            "is_whole", strategy == _SPLIT_STRATEGIES.index(_no_split)
        )
    )
    if len(ways) > 1:
        buckets = stage(_select_cheapest_split(buckets, bucket_size))
    members = skew_join(entries, buckets, ["key", "crowd"], "size").filter(
        "place <= last_open"
    )
    return stage(
        members.select(
            "key",
            "crowd",
            "core_id",
            slot,
            *_PROFILE_COLUMNS,
            "open",
            "size",
            "open_lines",
            "is_whole",
        )
    )


def _select_cheapest_split(buckets: DataFrame, bucket_size: int) -> DataFrame:
    """Keep the buckets from each parent's cheapest strategy, deduplicating parents with identical cores."""
    open_lines = col("open_lines")
    is_unsplit = col("is_whole")
    cost = col("size") * when(is_unsplit, open_lines * _SPLIT_COST_THRESHOLD).otherwise(
        open_lines + bucket_size
    )
    strategy_costs = array(
        *[
            F.sum(when(col("way") == i, cost).otherwise(0))
            for i in range(len(_SPLIT_STRATEGIES))
        ]
    )
    choices = buckets.groupBy("crowd").agg(
        (array_position(strategy_costs, array_min(strategy_costs)) - 1).alias("best"),
        count("*").alias("buckets"),
        F.max(when(is_unsplit, col("content"))).alias("cores"),
    )
    deduplicated = (
        choices.groupBy("cores")
        .agg(F.min(struct("crowd", "best", "buckets")).alias("one"))
        .select("one.*")
    )
    return skew_join(buckets, deduplicated, ["crowd"], "buckets").filter("way = best")


def _mark_matched_members(members: DataFrame, matched: list[DataFrame]) -> DataFrame:
    """Set ``open`` to false for members whose line has already matched in any bucket."""
    matched_lines = (
        reduce(DataFrame.union, matched).distinct().withColumn("closed", lit(True))
    )
    return members.join(no_broadcast(matched_lines), "place", "left").withColumn(
        "open", col("closed").isNull()
    )


def _shard_oversized_buckets(
    members: DataFrame, cores: DataFrame, edits: int
) -> DataFrame:
    """Join the members of oversized buckets to their text and assign each to a shard of bounded size."""
    remainder = elt(
        col("slot") + 1,
        *[split.rest for strategy in _SPLIT_STRATEGIES for split in strategy(edits)],
    )
    shard = pmod(xxhash64("place"), ceil(col("size") / _MEMBERS_PER_SHARD))
    texts = _with_core_metadata(cores).select(
        "core_id", "place", "crowd", "core", "core_length", "line"
    )
    joined = members.join(no_broadcast(texts), ["core_id", "place", "crowd"])
    return stage(
        joined.select(
            "key",
            shard.alias("share"),
            *_PROFILE_COLUMNS,
            "open",
            "line",
            remainder.alias("rest"),
        ).distinct()
    )


def _match_against_earliest(members: DataFrame, edits: int) -> DataFrame:
    """Compare open lines with their bucket's earliest line, and strip the common prefix and suffix to get ``core``."""
    remainder = col("rest")
    earliest = col("first")
    bucket_stats = members.groupBy("key").agg(
        F.min(struct(*_PROFILE_COLUMNS, "line")).alias("first"),
        common_prefix_length(F.min(remainder), F.max(remainder)).alias("prefix"),
        common_prefix_length(
            F.min(reverse(remainder)), F.max(reverse(remainder))
        ).alias("suffix"),
        F.min(F.length(remainder)).alias("shortest"),
        F.max("share").alias("share"),
    )
    replicated_stats = bucket_stats.withColumn(
        "share", explode(sequence(lit(0), "share"))
    )
    common_length = least(col("prefix") + col("suffix"), "shortest")
    exceeds_limit = banded_edit_distance(earliest["line"], col("line"), edits) > edits
    return stage(
        members.join(no_broadcast(replicated_stats), ["key", "share"]).select(
            col("key").alias("crowd"),
            *_PROFILE_COLUMNS,
            "line",
            F.substring(
                remainder, col("prefix") + 1, F.length(remainder) - common_length
            ).alias("core"),
            when(col("open") & _may_match(earliest, edits), exceeds_limit)
            .otherwise(col("open"))
            .alias("open"),
        )
    )


def _match_in_blocks(
    members: DataFrame,
    lines: DataFrame,
    matched: list[DataFrame],
    edits: int,
    bucket_size: int,
) -> DataFrame:
    """Compare open lines with more of their buckets' blocks on each pass, until they match or no blocks remain.

    Each line starts at its own block, which balances the load within a large bucket. The fewer open lines a
    bucket has, the more blocks each one probes per pass.
    """
    n_blocks = ceil(col("size") / bucket_size)
    stride = ceil(col("size") / col("open_lines"))
    block_id = pmod(xxhash64("place"), n_blocks)
    index = members.select(
        "key", block_id.alias("block"), struct(*_PROFILE_COLUMNS).alias("earlier")
    )
    earlier_lines = lines.select(
        col("place").alias("earlier"), col("line").alias("earlier_line")
    )
    pending = _mark_matched_members(members, matched).filter("open").drop("closed")
    scan_start = 0
    scan_end = 1
    while True:
        offsets = sequence(stride * scan_start, least(stride * scan_end, n_blocks) - 1)
        probes = pending.withColumn(
            "block",
            explode(transform(offsets, lambda offset: (block_id + offset) % n_blocks)),
        )
        candidates = _candidates(probes, index, edits)
        pairs = candidates.join(no_broadcast(earlier_lines), "earlier").join(
            no_broadcast(lines), "place"
        )
        is_match = (
            banded_edit_distance(col("earlier_line"), col("line"), edits) <= edits
        )
        new_matches = stage(pairs.filter(is_match).select("place").distinct())
        matched = [*matched, new_matches]
        pending = stage(
            pending.filter(stride * scan_end < n_blocks).join(
                no_broadcast(new_matches), "place", "left_anti"
            )
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, matched).distinct()
        scan_start = scan_end
        scan_end = scan_end * _BLOCK_GROWTH


def _candidates(probes: DataFrame, index: DataFrame, edits: int) -> DataFrame:
    pairs = probes.join(no_broadcast(index), ["key", "block"]).filter(
        _may_match(col("earlier"), edits)
    )
    return pairs.select("place", col("earlier.place").alias("earlier")).distinct()
