"""Detect periodic runs (consecutively repeated word sequences) in text and collapse each to its first period.

Every word of a run occurs at least once per repetition. A word with fewer occurrences than that in a segment
cannot be part of a run, so the segment is split there, which can make other words rare in the subsegments.
A few such passes prune ordinary prose, and only the remaining segments are compared with themselves at every lag.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, struct

from fleetwright.llm.frames import column, extend, let, make_text_udf, text_of
from fleetwright.llm.words import (
    WORD_PATTERN,
    Words,
    merge_ranges,
    mix,
    run_indices_and_positions,
)

_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed string"

# Adversarial text may lose only one word per pass. After this limit, fall back to the lag scan, which is exact on any segment.
_MAX_PASSES = 100
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    """A span of words in which any two words ``period`` positions apart are equal. ``start`` is zero-based."""

    start: int
    length: int
    period: int


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_turns: int = 3, text_col: str = "text"
) -> DataFrame:
    """Collapse each periodic run to its first period, and add ``n_words``, ``runs`` and ``n_dropped``.

    A run has at least ``min_words`` words, repeats its smallest period at least ``min_turns`` times, and cannot
    be extended in either direction. Words are split on ASCII whitespace and compared exactly. ``runs`` lists
    every run, including nested and overlapping ones, sorted by start and then period. Dropped words are removed
    together with their leading whitespace; the rest of the text is unchanged.

    Null text stays null; null and blank texts have no words and no runs. Texts are never truncated.
    Rows are processed independently, so duplicates are preserved and there is no shuffle. Existing columns with
    the output names are overwritten, and empty input produces empty output.
    """
    if min_turns < 2:
        raise ValueError("a run has at least two turns")

    def collapse_batch(texts: pa.Array) -> pa.Array:
        words = Words.split(texts)
        runs = find_runs(words, min_words, min_turns)
        dropped = [
            merge_ranges(
                (run.start + run.period, run.start + run.length) for run in text_runs
            )
            for text_runs in runs
        ]
        collapsed = [
            _remove_word_ranges(texts[row].as_py(), ranges) if ranges else None
            for row, ranges in enumerate(dropped)
        ]
        columns = {
            "n_words": pa.array(words.counts),
            "runs": pa.array(runs, pa.list_(_RUN_TYPE)),
            "n_dropped": pa.array(
                [sum(end - start for start, end in ranges) for ranges in dropped],
                pa.int64(),
            ),
            "collapsed": pa.array(collapsed, pa.string()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def build_output(result: Column) -> Column:
        text = coalesce(result["collapsed"], column(text_col)).alias(text_col)
        return struct(
            text,
            *[result[name].alias(name) for name in ("n_words", "runs", "n_dropped")]
        )

    return extend(
        docs,
        let(
            make_text_udf(docs.sparkSession, collapse_batch, _RESULT_SCHEMA)(
                text_of(text_col)
            ),
            build_output,
        ),
    )


def find_runs(words: Words, min_words: int, min_turns: int) -> list[list[Run]]:
    """Return the periodic runs of each text, sorted by start and then period."""
    runs: list[list[Run]] = [[] for _ in words.counts]
    for start, end in find_candidate_segments(words, min_words, min_turns):
        text_idx = int(np.searchsorted(words.offsets, start, "right")) - 1
        offset = start - int(words.offsets[text_idx])
        segment_runs = _find_segment_runs(words.ids[start:end], min_words, min_turns)
        runs[text_idx] += [
            run._replace(start=run.start + offset) for run in segment_runs
        ]
    return [
        sorted(text_runs, key=lambda run: (run.start, run.period)) for text_runs in runs
    ]


def find_candidate_segments(
    words: Words, min_words: int, min_turns: int
) -> Iterator[tuple[int, int]]:
    """Yield the ranges of ``words.ids`` that remain after splitting at rare words. Vectorized across all texts."""
    starts, lengths = words.offsets[:-1], words.counts
    for _ in range(_MAX_PASSES):
        starts = starts[lengths >= min_words]
        lengths = lengths[lengths >= min_words]
        segment_ids, positions = run_indices_and_positions(lengths)
        if not len(positions):
            return
        positions += starts[segment_ids]
        keys = segment_ids * len(words.vocabulary) + words.ids[positions]
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_rare = counts[inverse] < min_turns
        is_stable = np.bincount(segment_ids[is_rare], minlength=len(starts)) == 0
        yield from zip(
            starts[is_stable].tolist(), (starts + lengths)[is_stable].tolist()
        )
        is_active = ~is_rare & ~is_stable[segment_ids]
        range_starts, range_ends = _consecutive_ranges(
            positions[is_active] + segment_ids[is_active]
        )
        starts = positions[is_active][range_starts]
        lengths = range_ends - range_starts
    yield from zip(starts.tolist(), (starts + lengths).tolist())


def _consecutive_ranges(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each sequence of consecutive integers."""
    starts = np.flatnonzero(np.diff(values, prepend=values[:1]) != 1)
    return starts, np.append(starts, len(values))[1:]


def _find_segment_runs(
    ids: np.ndarray, min_words: int, min_turns: int
) -> Iterator[Run]:
    """Yield all runs in one segment, in roughly O(n log n) time.

    For each lag, the segment is split into blocks short enough that any run contains a full block. Rolling hashes
    identify the blocks that repeat at that lag, and words are compared only around those blocks. Lags are scanned
    in ascending order, so a run is first found with its smallest period and multiples of that period are skipped.
    """
    size = len(ids)
    powers = np.cumprod(np.full(size + 1, _HASH_BASE))
    prefix = np.cumsum(
        np.append(np.uint64(0), mix(ids.astype(np.uint64)) * powers[:-1])
    )
    # For each word, track the end and period of the known run that covers it and ends last.
    known_end = np.zeros(size, np.int64)
    known_period = np.ones(size, np.int64)
    seen = set()
    for exponent in range((size // min_turns).bit_length()):
        lags = np.arange(1 << exponent, min(2 << exponent, size // min_turns + 1))
        widths = (np.maximum(min_words, min_turns * lags) - lags + 1) // 2
        lag_indices, block_indices = run_indices_and_positions((size - lags) // widths)
        lag = lags[lag_indices]
        width = widths[lag_indices]
        pos = block_indices * width
        is_match = (prefix[pos + width] - prefix[pos]) * powers[lag - 1] == prefix[
            pos + lag + width
        ] - prefix[pos + lag]
        blocks = np.flatnonzero(
            is_match
            & ((known_end[pos] < pos + lag + width) | (lag % known_period[pos] != 0))
        )
        range_starts, range_ends = _consecutive_ranges(blocks + lag_indices[blocks])
        for first, last in zip(blocks[range_starts], blocks[range_ends - 1]):
            period = int(lag[first])
            low = max(pos[first] - width[first], 0)
            high = min(pos[last] + 2 * width[first], size - period)
            for start, end in _maximal_periodic_ranges(
                ids, period, int(low), int(high)
            ):
                if (
                    end - start >= max(min_words, min_turns * period)
                    and (start, end) not in seen
                ):
                    seen.add((start, end))
                    to_update = start + np.flatnonzero(known_end[start:end] < end)
                    known_end[to_update], known_period[to_update] = end, period
                    yield Run(start, end - start, period)


def _maximal_periodic_ranges(
    ids: np.ndarray, period: int, low: int, high: int
) -> Iterator[tuple[int, int]]:
    """Yield the maximal ranges with the given period whose matching positions lie within ``[low, high)``."""
    matches = low + np.flatnonzero(ids[low:high] == ids[low + period : high + period])
    starts, ends = _consecutive_ranges(matches)
    has_full_repeat = ends - starts >= period
    for start, end in zip(
        matches[starts[has_full_repeat]].tolist(),
        (matches[ends[has_full_repeat] - 1] + 1 + period).tolist(),
    ):
        extends_left = start > 0 and ids[start - 1] == ids[start - 1 + period]
        if not extends_left and (end == len(ids) or ids[end] != ids[end - period]):
            yield start, end


def _remove_word_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """Remove the given word ranges from ``text``. No range may include the first word."""
    word_ends = [word.end() for word in re.finditer(WORD_PATTERN, text)]
    boundaries = [
        0,
        *(word_ends[word_idx - 1] for word_range in ranges for word_idx in word_range),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
