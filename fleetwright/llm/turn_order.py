"""State machine for valid role order in a conversation, and the edits that repair invalid turns.

Roles are encoded by their initials. A valid conversation is either empty or consists of an optional system turn
followed by user/assistant turn pairs. The state is the role initial of the most recent turn.
"""

from functools import lru_cache

from fleetwright.llm.viterbi import Transition

START, END = "^", "$"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
VALID_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

# Role assigned to a relabelled or inserted turn in each state.
EXPECTED_NEXT_ROLES = {START: "user", "s": "user", "u": "assistant", "a": "user"}

# Any state can follow another state's continuation with at most two inserts and one system turn deletion.
COST_MARGIN = 2 * EDIT_COSTS[INSERT] + EDIT_COSTS[DELETE]


def edit_cost(edit: str, fault: str | None) -> int:
    """Return the cost of applying ``edit`` to a turn with the given fault."""
    return EDIT_COSTS[edit] + TRUNCATION_COST * (
        fault == TRUNCATED and edit in (KEEP, REROLE)
    )


@lru_cache(maxsize=1024)
def turn_moves(initial: str, fault: str | None, state: str) -> tuple[Transition, ...]:
    """Return the transitions that consume one turn, labelled with any preceding inserts and then the turn's edit.

    Labels are prefix-free, so label sequences sort in the same order as their concatenated strings.
    """
    transitions = []
    for n_inserts in range(3):
        expected_initial = EXPECTED_NEXT_ROLES[state][0]
        targets = {DELETE: state}
        if fault not in (BLANK, DUPLICATE):
            targets[REROLE] = expected_initial
            if initial == expected_initial or (state, initial) == (START, "s"):
                targets[KEEP] = initial
        for edit, target in targets.items():
            transitions.append(
                Transition(
                    INSERT * n_inserts + edit,
                    n_inserts * EDIT_COSTS[INSERT] + edit_cost(edit, fault),
                    target,
                )
            )
        state = expected_initial
    return tuple(sorted(transitions))


def final_moves(goal: str, state: str) -> list[Transition]:
    """Return the transition, if any, from ``state`` to ``goal`` after the last turn. Only ``END`` allows inserts."""
    if goal != END:
        return [Transition("", 0, goal)] if state == goal else []
    n_inserts = {"s": 2, "u": 1}.get(state, 0)
    return [Transition(INSERT * n_inserts, n_inserts * EDIT_COSTS[INSERT], END)]
