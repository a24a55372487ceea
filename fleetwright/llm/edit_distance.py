"""Bounded edit distance as a column expression, using Myers' bit-vector algorithm with Hyyrö's diagonal band."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    bitwise_not,
    call_function,
    get,
    least,
    lit,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from fleetwright.llm.frames import let

MAX_LIMIT = 30


def banded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two strings, capped at ``limit + 1``.

    The common prefix and suffix are stripped first, which does not change the distance.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"the limit must lie between 0 and {MAX_LIMIT}, so that the band fits one machine word"
        )

    def compute_distance(trimmed_pair: Column) -> Column:
        char_arrays = transform(
            trimmed_pair,
            lambda text: F.filter(split(text, ""), lambda char: char != ""),
        )
        return let(
            char_arrays, lambda pair: _bit_parallel_distance(pair[0], pair[1], limit)
        )

    reversed_pair = transform(
        let(array(left, right), _strip_common_prefix), lambda text: reverse(text)
    )
    similar_length = F.abs(F.length(left) - F.length(right)) <= limit
    over_limit = when(left.isNotNull() & right.isNotNull(), limit + 1)
    return when(
        similar_length, let(let(reversed_pair, _strip_common_prefix), compute_distance)
    ).otherwise(over_limit)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""
    min_length = least(F.length(left), F.length(right))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        next_length = prefix_length + call_function("shiftleft", lit(1), exponent)
        return when(
            F.left(left, next_length) == F.left(right, next_length), next_length
        ).otherwise(prefix_length)

    exponents = sequence(F.length(F.bin(min_length)) - 1, lit(0), lit(-1))
    return least(aggregate(exponents, lit(0), extend_prefix), min_length)


def _strip_common_prefix(pair: Column) -> Column:
    prefix_length = common_prefix_length(pair[0], pair[1])
    return let(
        prefix_length,
        lambda length: transform(pair, lambda text: substr(text, length + 1)),
    )


def _bit_parallel_distance(left: Column, right: Column, limit: int) -> Column:
    """Compute the distance matrix column by column, storing the band's vertical deltas in two bit vectors.

    In column j, bit k represents row j - limit + k. The score tracks the diagonal that ends in the last
    cell. It never decreases, so the remaining steps are no-ops once it exceeds the limit.
    """
    band_mask = (1 << 2 * limit + 1) - 1
    above_first_row = (1 << limit) - 1
    length_diff = size(left) - size(right)

    def make_state(vp: Column, vn: Column, score: Column) -> Column:
        return struct(
            vp.cast("long").alias("up"),
            vn.cast("long").alias("down"),
            score.cast("int").alias("score"),
        )

    def process_column(state: Column, j: Column) -> Column:
        vp, vn = state["up"], state["down"]
        bits = [
            when(get(left, j - limit + k) == right[j], 1 << k).otherwise(0)
            for k in range(2 * limit + 1)
        ]

        def find_zero_diagonals(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            shifted_d0 = shiftright(d0, 1)
            next_vp = (
                vp.bitwiseAND(d0)
                .bitwiseOR(bitwise_not(shifted_d0.bitwiseOR(hp)))
                .bitwiseAND(band_mask)
            )
            return make_state(
                next_vp,
                shifted_d0.bitwiseAND(hp),
                state["score"] + 1 - bit_get(d0, length_diff + limit),
            )

        match_mask = sum(bit.cast("long") for bit in bits)
        return when(state["score"] > limit, state).otherwise(
            let(let(match_mask, find_zero_diagonals), update_state)
        )

    initial_state = make_state(
        lit(band_mask ^ above_first_row), lit(above_first_row), F.abs(length_diff)
    )
    return aggregate(
        transform(right, lambda _, j: j),
        initial_state,
        process_column,
        lambda state: state["score"],
    )
