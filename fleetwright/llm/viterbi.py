"""Online Viterbi decoding: incrementally find the minimum-cost path through a trellis of any length."""

from collections import deque
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A weighted edge to the next state. Transitions from the same state must have distinct, sortable labels."""

    label: Any
    cost: int
    target: Hashable


@dataclass(slots=True, eq=False)
class _Node:
    """A transition on a survivor path. ``references`` is the number of children, or 1 for a leaf."""

    move: Transition | None
    parent: "_Node | None"
    references: int = 1


class Survivor(NamedTuple):
    """The lowest-cost path to a state so far."""

    cost: int
    node: _Node


class SurvivorTree:
    """Viterbi decoder that stores the survivor paths' backpointers in a shared tree.

    A branch is freed when no survivor references it. Once the oldest pending step has only one node left,
    all survivors descend from it, so its transition is finalized and emitted. Only pending steps use memory.

    Cost ties go to the lexicographically smallest label sequence. ``survivors`` is ordered by each path's full
    pending suffix, so ties are broken at the first differing label, however far back it is.

    ``margin`` is an upper bound on the cost one state can recover relative to another over any future input.
    Survivors that trail the best by more are pruned, as they would prevent the others from ever coalescing.
    """

    def __init__(self, start: Hashable, margin: int):
        self.survivors = {start: Survivor(0, _Node(None, None))}
        self._margin = margin
        self._open_steps: deque[list[_Node]] = deque()

    @property
    def undecided(self) -> int:
        """Number of steps consumed but not yet emitted."""
        return len(self._open_steps)

    def advance(
        self, get_transitions: Callable[[Hashable], Iterable[Transition]]
    ) -> list[Transition]:
        """Advance one step and return newly finalized transitions. ``get_transitions`` must yield in label order."""
        best: dict[Hashable, tuple[int, int, Transition, _Node]] = {}
        candidates = (
            (survivor, transition)
            for state, survivor in self.survivors.items()
            for transition in get_transitions(state)
        )
        for order, ((cost, node), transition) in enumerate(candidates):
            if (
                transition.target not in best
                or cost + transition.cost < best[transition.target][0]
            ):
                best[transition.target] = (
                    cost + transition.cost,
                    order,
                    transition,
                    node,
                )
        max_cost = min(cost for cost, *_ in best.values()) + self._margin
        prev_survivors, self.survivors = self.survivors, {}
        for cost, _, transition, parent in sorted(
            best.values(), key=lambda candidate: candidate[1]
        ):
            if cost <= max_cost:
                parent.references += 1
                self.survivors[transition.target] = Survivor(
                    cost, _Node(transition, parent)
                )
        for survivor in prev_survivors.values():
            _release(survivor.node)
        self._open_steps.append([survivor.node for survivor in self.survivors.values()])
        return self._coalesce()

    def _coalesce(self) -> list[Transition]:
        finalized = []
        while self._open_steps:
            ancestor, *other_nodes = [
                node for node in self._open_steps[0] if node.references
            ]
            if other_nodes:
                break
            self._open_steps.popleft()
            ancestor.parent = None
            finalized.append(ancestor.move)
        return finalized


def _release(node: _Node | None) -> None:
    while node:
        node.references -= 1
        node = None if node.references else node.parent
