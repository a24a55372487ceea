"""Repair conversation structure with minimum-cost edits, found by the streaming decoder in ``viterbi``.

Conversations are partitioned into blocks by turn number, and each block is repaired independently. Almost all
conversations fit in one block. For longer ones, each block's transition costs are first computed from every possible
entry state. A second Viterbi pass over those few costs then determines each block's entry and exit states.
"""

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    length,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    struct,
    when,
)

from fleetwright.llm import turn_order
from fleetwright.llm.frames import column, no_broadcast, map_rows, stage, text_of
from fleetwright.llm.turn_order import (
    BLANK,
    DELETE,
    EXPECTED_NEXT_ROLES,
    DUPLICATE,
    END,
    INSERT,
    KEEP,
    COST_MARGIN,
    START,
    TRUNCATED,
)
from fleetwright.llm.viterbi import Transition, SurvivorTree
from fleetwright.llm.words import WORD_PATTERN

_BLOCK_KEY = ["conv_id", "block"]
_WHITE_SPACE = " \t\n\v\f\r"
_EDIT_SCHEMA = "step long, turn long, role string, text string, fault string, edit string, new_role string, cost long"
_COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


class _Turn(NamedTuple):
    turn: int | None
    role: str | None
    text: str
    fault: str | None


_INSERTED_TURN = _Turn(None, None, "", None)


def repair_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_turns: int = 4096,
) -> DataFrame:
    """Return the edits that make each conversation valid, one per row, sequenced by ``block`` and ``step``.

    Every input row is returned as ``conv_id``, ``turn``, ``role`` and ``text``, with its first ``fault``: blank,
    duplicate (same role and text as an earlier turn), or truncated (does not end in one of ``.!?``). Its ``edit``
    is K (keep), R (change the role) or D (delete, mandatory for blanks and duplicates). Rows with I insert an
    empty turn. Costs are defined in ``turn_order``. Rows with a non-null ``new_role`` form the repaired
    conversation. Cost ties are broken by the lexicographically smallest edit sequence.

    Turns are ordered by number (nulls first), role and text, so a repeated row is a duplicate. A null role or
    text is treated as an empty string, and rows with a null id form one conversation. Text is never truncated,
    no other columns are read, and empty input produces empty output. ``block_turns`` limits the range of turn
    numbers in each block of a conversation and does not affect the repair.
    """
    turn_number = column(turn_col).cast("long")
    rows = turns.select(
        column(id_col).alias("conv_id"),
        floor(turn_number / block_turns).alias("block"),
        turn_number.alias("turn"),
        text_of(role_col).alias("role"),
        text_of(text_col).alias("text"),
    )
    rows = rows.withColumn(
        "said", sha2(concat_ws(":", length("role"), "role", "text"), 256)
    )
    # Only multi-block conversations need context from other blocks, which is passed in as extra marker rows.
    multi_block_rows = _filter_multi_block_conversations(rows)
    if multi_block_rows is None:
        rows = rows.withColumn("borders", lit(None).cast("string"))
    else:
        duplicate_markers = stage(_find_cross_block_duplicates(multi_block_rows))
        boundary_states = stage(
            _compute_boundary_states(_union(multi_block_rows, duplicate_markers))
        )
        rows = _union(rows, duplicate_markers, boundary_states)
    return _map_groups(
        _sort_and_flag_faults(rows, "borders"), _BLOCK_KEY, _repair_block, _EDIT_SCHEMA
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Summarize the faults and edits of each conversation in the output of ``repair_conversations``.

    ``gaps`` counts missing turn numbers between the minimum and maximum; ``blank``, ``duplicate`` and
    ``truncated`` count faults; and ``illegal`` counts invalid role transitions between adjacent turns. ``audit``
    is the sequence of edit codes, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    The digest must be computed sequentially, so each conversation streams through a single task, which buffers
    only one character per turn.
    """
    sorted_edits = (
        edits.repartition("conv_id")
        .sortWithinPartitions(*_BLOCK_KEY, "step")
        .drop("block", "step")
    )
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            "audit string",
            "repaired_sha256 string",
        ]
    )
    return _map_groups(sorted_edits, ["conv_id"], _summarize_edits, schema)


def _union(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _map_groups(
    sorted_df: DataFrame,
    key: list[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group of consecutive rows through ``func``, omitting the leading ``key`` columns."""
    num_key_cols = len(key)

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, group in groupby(rows, key=itemgetter(slice(num_key_cols))):
            yield from (
                group_key + result
                for result in func(row[num_key_cols:] for row in group)
            )

    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in sorted_df.dtypes[:num_key_cols]
    )
    return map_rows(sorted_df, process_partition, f"{key_schema}, {schema}")


def _filter_multi_block_conversations(rows: DataFrame) -> DataFrame | None:
    """Return the rows of conversations that span multiple blocks, or ``None`` if there are none."""
    blocks = (
        rows.select(*_BLOCK_KEY)
        .distinct()
        .withColumn("blocks", count("*").over(Window.partitionBy("conv_id")))
    )
    block_keys = stage(
        blocks.filter("blocks > 1").select(struct(*_BLOCK_KEY).alias("shared"))
    )
    return (
        None
        if block_keys.isEmpty()
        else rows.join(
            no_broadcast(block_keys), struct(*_BLOCK_KEY) == col("shared"), "left_semi"
        )
    )


def _find_cross_block_duplicates(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "said").orderBy("block")) > 1
    )
    return (
        rows.select(*_BLOCK_KEY, "said")
        .distinct()
        .withColumn("earlier", is_duplicate)
        .filter("earlier")
        .drop("earlier")
    )


def _sort_and_flag_faults(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Partition and sort rows by block, and flag their faults.

    A row with null text marks its content hash (``said``) as already seen in an earlier block.
    """
    text = col("text")
    is_duplicate = (
        row_number().over(
            Window.partitionBy(*_BLOCK_KEY, "said").orderBy(text.isNotNull(), "turn")
        )
        > 1
    )
    last_character = right(rtrim(text, lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(~text.rlike(WORD_PATTERN), BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_character.isin(*".!?"), TRUNCATED)
    )
    return (
        rows.repartition(*_BLOCK_KEY)
        .withColumn("fault", fault)
        .filter(text.isNotNull() | col("said").isNull())
        .sortWithinPartitions(*_BLOCK_KEY, "turn", "role", "text")
        .select(*_BLOCK_KEY, *_Turn._fields, *extra_cols)
    )


def _moves(turn: _Turn) -> Callable[[str], Iterable[Transition]]:
    return partial(turn_order.turn_moves, turn.role[:1], turn.fault)


def _compute_boundary_states(rows: DataFrame) -> DataFrame:
    """Return each block's entry and exit states on the optimal repair path, as a two-character string."""
    transitions = _map_groups(
        _sort_and_flag_faults(rows),
        _BLOCK_KEY,
        _compute_block_transitions,
        "entry string, rank long, cost long, exit string",
    )
    sorted_transitions = transitions.repartition("conv_id").sortWithinPartitions(
        *_BLOCK_KEY, "entry", "rank"
    )
    return _map_groups(
        sorted_transitions, ["conv_id"], _chain_blocks, "block long, borders string"
    )


def _compute_block_transitions(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the best path's cost for each entry and exit state, with its lexicographic rank per entry state."""
    trees = {
        entry_state: SurvivorTree(entry_state, COST_MARGIN)
        for entry_state in EXPECTED_NEXT_ROLES
    }
    for get_transitions in map(_moves, map(_Turn._make, rows)):
        for tree in trees.values():
            tree.advance(get_transitions)
    for entry_state, tree in trees.items():
        yield from (
            (entry_state, rank, path.cost, state)
            for rank, (state, path) in enumerate(tree.survivors.items())
        )


def _chain_blocks(crossings: Iterator[tuple]) -> Iterator[tuple]:
    tree, blocks, path = SurvivorTree(START, COST_MARGIN), [], []
    for block, block_rows in groupby(crossings, key=itemgetter(0)):
        transitions = {
            entry_state: [Transition(*row[2:]) for row in rows]
            for entry_state, rows in groupby(block_rows, key=itemgetter(1))
        }
        blocks.append(block)
        path += tree.advance(transitions.get)
    path += tree.advance(partial(turn_order.final_moves, END))
    states = [START, *(transition.target for transition in path[:-2]), END]
    return (
        (block, entry_state + exit_state)
        for block, entry_state, exit_state in zip(blocks, states, states[1:])
    )


def _repair_block(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a block's edits. In multi-block conversations, the first row holds the block's boundary states."""
    first_row = next(rows)
    state, exit_state = first_row[-1] or (START, END)
    turns = (
        _Turn(*row[:-1])
        for row in (rows if first_row[-1] else chain([first_row], rows))
    )
    for step, (edit, turn) in enumerate(_decode(turns, state, exit_state)):
        new_role = {KEEP: turn.role, DELETE: None}.get(edit, EXPECTED_NEXT_ROLES[state])
        state = new_role[0] if new_role else state
        yield step, *turn, edit, new_role, turn_order.edit_cost(edit, turn.fault)


def _decode(
    turns: Iterable[_Turn], entry_state: str, exit_state: str
) -> Iterator[tuple[str, _Turn]]:
    """Yield each ``(edit, turn)`` pair as soon as it is final, buffering only the pending turns."""
    tree = SurvivorTree(entry_state, COST_MARGIN)
    pending = deque()

    def emit_edits(path: list[Transition]) -> Iterator[tuple[str, _Turn]]:
        return (
            (edit, _INSERTED_TURN if edit == INSERT else pending.popleft())
            for transition in path
            for edit in transition.label
        )

    for turn in turns:
        pending.append(turn)
        yield from emit_edits(tree.advance(_moves(turn)))
    yield from emit_edits(tree.advance(partial(turn_order.final_moves, exit_state)))


def _summarize_edits(edits: Iterator[tuple]) -> Iterator[tuple]:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_initial = None
    separator = ""
    for turn, role, text, fault, edit, new_role, cost in edits:
        audit += edit.encode()
        counts["cost"] += cost
        if new_role:
            digest.update(f"{separator}{new_role}:{text}".encode())
            separator = "\n"
        if edit != INSERT:
            counts[fault] += 1
            counts["illegal"] += (
                prev_initial is not None
                and (prev_initial, role[:1]) not in turn_order.VALID_TRANSITIONS
            )
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            prev_turn, prev_initial = turn, role[:1]
    yield *(counts[name] for name in _COUNT_COLUMNS), audit.decode(), digest.hexdigest()
