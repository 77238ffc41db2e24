"""Online Viterbi decoding by survivor coalescence (Šrámek, Brejová and Vinař, 2007).

The minimum-cost path into each state is its survivor path. Survivors form a tree of backpointers whose
nodes are reference-counted and removed when no longer referenced. The prefix shared by all survivors
can no longer change, so it is emitted and freed. Memory use therefore scales with the undecided
suffix rather than the length of the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition that consumes one input item. Labels must be prefix-free for a given item and source state."""

    source: int
    target: int
    cost: int
    label: str


class _PathNode:
    __slots__ = ("children", "move", "parent", "references")

    def __init__(self, parent: _PathNode | None, transition: Transition | None) -> None:
        self.parent = parent
        self.move = transition
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1

    def release(self) -> None:
        node = self
        node.references -= 1
        while not node.references and node.parent:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


class SurvivorPaths:
    """Tracks the minimum-cost paths from a start state, breaking ties lexicographically by concatenated labels.

    Args:
        pruning_bounds: Maps a state to a reference state and a margin, the most that any continuation
            can save by starting from the state instead of the reference. A survivor that trails by more
            than the margin cannot be optimal and is pruned, as it would otherwise delay output.
    """

    def __init__(
        self, start: int, pruning_bounds: Mapping[int, tuple[int, int]]
    ) -> None:
        self._advantages = pruning_bounds
        self._root = _PathNode(None, None)
        self._tips = {start: (0, self._root)}
        self._compared: dict[tuple[_PathNode, _PathNode], bool] = {}

    def advance(self, transitions: Iterable[Transition]) -> list[Transition]:
        """Consume one item and return the newly finalized transitions, in order."""
        best: dict[int, tuple[int, _PathNode, Transition]] = {}
        for transition in transitions:
            if transition.source in self._tips:
                cost, leaf = self._tips[transition.source]
                candidate = (cost + transition.cost, leaf, transition)
                if transition.target not in best or self._beats(
                    candidate, best[transition.target]
                ):
                    best[transition.target] = candidate
        for state, (reference_state, margin) in self._advantages.items():
            if (
                state in best
                and reference_state in best
                and best[state][0] > best[reference_state][0] + margin
            ):
                del best[state]

        previous_leaves = self._tips
        self._tips = {
            state: (cost, _PathNode(leaf, transition))
            for state, (cost, leaf, transition) in best.items()
        }
        for _, leaf in previous_leaves.values():
            leaf.release()
        finalized = []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children[0]
            self._root.parent = None
            finalized.append(self._root.move)
            self._compared.clear()
        return finalized

    def undecided(self) -> dict[int, list[Transition]]:
        """Return the transitions not yet emitted on each survivor path, keyed by end state."""
        suffixes = {}
        for state, (_, node) in self._tips.items():
            transitions = []
            while node is not self._root:
                transitions.append(node.move)
                node = node.parent
            suffixes[state] = transitions[::-1]
        return suffixes

    def _beats(
        self,
        candidate: tuple[int, _PathNode, Transition],
        best: tuple[int, _PathNode, Transition],
    ) -> bool:
        (cost, leaf, transition), (best_cost, best_leaf, best_transition) = (
            candidate,
            best,
        )
        if cost != best_cost:
            return cost < best_cost
        return (
            transition.label < best_transition.label
            if leaf is best_leaf
            else self._precedes(leaf, best_leaf)
        )

    def _precedes(self, leaf: _PathNode, other_leaf: _PathNode) -> bool:
        """Compare two suffixes lexicographically, tracing back to where they diverge or to a cached comparison."""
        node, other_node = leaf, other_leaf
        while (
            node.parent is not other_node.parent
            and (node, other_node) not in self._compared
        ):
            node, other_node = node.parent, other_node.parent
        precedes = self._compared.get(
            (node, other_node), node.move.label < other_node.move.label
        )
        self._compared[leaf, other_leaf], self._compared[other_leaf, leaf] = (
            precedes,
            not precedes,
        )
        return precedes
