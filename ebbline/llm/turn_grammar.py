"""The grammar of a valid conversation, and the edits that repair an invalid one.

The sequence of role initials must match `(s?(ua)+)?`: either empty, or an optional system turn followed
by complete user/assistant exchanges. An edit script has one letter per edit: Keep, Rerole or Delete a row,
or Insert an empty turn. Each row is encoded for the decoder as a one-character symbol: `s`, `u` or `a`,
`o` for any other role, uppercased if the text is truncated, or `-` if the row must be deleted.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property

from ebbline.llm.viterbi import Transition, SurvivorPaths

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
FORCED_DELETE = "-"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, but a `truncated` row incurs a penalty unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and that of an insert must be positive"
            )


def expected(state: int) -> tuple[str, int]:
    """Return the role an edit assigns to the next turn, and the state after that turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


@dataclass(frozen=True)
class ConversationRepairer:
    """Finds the minimum-cost edit script, breaking ties by ASCII order."""

    costs: EditCosts

    def crossings(self, symbols: str) -> list[Transition]:
        """Return the best script between each pair of states for a chunk of rows, so it can be decoded as one item."""
        scripts = []
        for source in range(END):
            survivors = self._survivors(source)
            finalized = [
                transition
                for symbol in symbols
                for transition in survivors.advance(self._moves[symbol])
            ]
            scripts += [
                _joined(finalized + suffix) for suffix in survivors.undecided().values()
            ]
        return scripts

    def decode(self, items: Iterable[Iterable[Transition]]) -> Iterator[Transition]:
        """Yield the chosen transition for each conversation item once it is final. The last includes trailing inserts."""
        survivors, finalized = self._survivors(START), []
        for transitions in items:
            finalized += survivors.advance(transitions)
            yield from finalized[:-1]
            del finalized[:-1]
        missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
        finalized += survivors.advance(
            Transition(state, END, n * self.costs.insert, n * "I")
            for state, n in missing_turns.items()
        )
        yield from finalized[:-2]
        yield _joined(finalized[-2:])

    def repair(self, symbols: str) -> Transition:
        """Return the edit script for a complete conversation."""
        return _joined(list(self.decode(self._moves[symbol] for symbol in symbols)))

    def _survivors(self, start: int) -> SurvivorPaths:
        """Create a decoder that prunes START and AFTER_SYSTEM paths against AFTER_ASSISTANT.

        Any continuation from those states is also valid after an exchange, except for one system row.
        """
        return SurvivorPaths(
            start,
            {
                START: (AFTER_ASSISTANT, self.costs.delete),
                AFTER_SYSTEM: (AFTER_ASSISTANT, 0),
            },
        )

    @cached_property
    def _moves(self) -> dict[str, list[Transition]]:
        symbols = f"suaoSUAO{FORCED_DELETE}"
        return {
            symbol: [
                transition
                for state in range(END)
                for transition in self._row_moves(symbol, state)
            ]
            for symbol in symbols
        }

    def _row_moves(self, symbol: str, source: int) -> Iterator[Transition]:
        """Yield the possible transitions for one row from the `source` state.

        An insert is attached to the next retained row: deletes sort first, and consecutive inserts are never optimal.
        """
        yield Transition(source, source, self.costs.delete, "D")
        if symbol == FORCED_DELETE:
            return
        truncation_cost = self.costs.truncated if symbol.isupper() else 0
        if source == START and symbol.lower() == "s":
            yield Transition(source, AFTER_SYSTEM, truncation_cost, "K")
        for inserts, state in (("", source), ("I", expected(source)[1])):
            role, target = expected(state)
            edit, cost = (
                ("K", 0) if symbol.lower() == role[0] else ("R", self.costs.rerole)
            )
            yield Transition(
                source,
                target,
                len(inserts) * self.costs.insert + cost + truncation_cost,
                inserts + edit,
            )


def parse_edit_script(script: Transition) -> list[tuple[int | None, str | None]]:
    """Return the source row index (None if inserted) and new role (None if unchanged) of each output turn."""
    turns, row_index = [], 0
    for edit in script.label:
        if edit != "D":
            turns.append((None if edit == "I" else row_index, edit != "K"))
        row_index += edit != "I"
    # Roles alternate, so they can be derived from the final state. A system turn only ever comes from a Keep edit.
    roles = (
        ("user", "assistant") if script.target == AFTER_USER else ("assistant", "user")
    )
    return [
        (row_index, roles[(len(turns) - position) % 2] if has_new_role else None)
        for position, (row_index, has_new_role) in enumerate(turns, 1)
    ]


def _joined(transitions: list[Transition]) -> Transition:
    labels = "".join(transition.label for transition in transitions)
    return Transition(
        transitions[0].source,
        transitions[-1].target,
        sum(transition.cost for transition in transitions),
        labels,
    )
