"""Find the minimum-cost edits that normalise a conversation to an optional system turn and then user/assistant pairs.

A four-state automaton reads the conversation, matching roles by their first letter. An audit is an edit script that
encodes each edit as its initial. Cost ties are broken by choosing the lexicographically smallest audit.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from keyloom.llm.trails import Transition, Trail, advance

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DELETE, INSERT, KEEP, REROLE = b"DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

# Maps each state to its expected role and next state.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)
_ROLE_INITIALS = ("s", "u", "a")

# A turn's role and optional fault, the only properties that affect the edits.
TurnShape = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free; ``truncated`` is added for each truncated turn not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no edit less than nothing"
            )

    def cheapest(
        self, turns: Iterable[TurnShape], source: int = START, target: int | None = None
    ) -> tuple[int, bytes]:
        """Return the minimum cost and its audit from state ``source`` to ``target`` (default: any accepting state)."""
        best = self._through(turns, source)
        cost, trail = self._ended(best) if target is None else best[target]
        return cost, bytes(trail.symbols())

    def crossings(self, turns: list[TurnShape]) -> Iterator[Transition]:
        """Yield a segment's minimum-cost transition for each reachable state pair, so segments can be combined.

        Every audit ends with the last turn's edit, so none is a prefix of another and each can be encoded by its rank.
        """
        for source in STATES:
            best = self._through(turns, source)
            for rank, target in enumerate(
                sorted(best, key=lambda state: best[state][1])
            ):
                yield Transition(
                    source, target, best[target][0], rank * len(STATES) + target
                )

    def route(self, segments: Iterable[Iterable[Transition]]) -> list[int]:
        """Return each segment's exit state on the minimum-cost path through the whole conversation."""
        best, count = {START: (0, Trail())}, 0
        for count, transitions in enumerate(segments, 1):
            best = advance(best, transitions, {})
        return [
            symbol % len(STATES)
            for symbol in self._ended(best)[1].beginning(count).symbols()
        ]

    @cached_property
    def _insertions(self) -> list[Transition]:
        # An inserted assistant turn may follow an inserted user turn, so it is tried last.
        order = (START, AFTER_SYSTEM, AFTER_ASSISTANT, AFTER_USER)
        return [
            Transition(state, _EXPECTED_TRANSITIONS[state][1], self.insert, INSERT)
            for state in order
        ]

    @cached_property
    def _moves(self) -> dict[TurnShape, list[Transition]]:
        edges_by_shape = defaultdict(list)
        for initial, fault, state in product(
            (*_ROLE_INITIALS, ""), (None, *FAULTS), STATES
        ):
            edges, (expected_role, target) = (
                edges_by_shape[initial, fault],
                _EXPECTED_TRANSITIONS[state],
            )
            if fault not in (BLANK, DUPLICATE):
                penalty = self.truncated if fault else 0
                valid = initial == expected_role[0]
                edges.append(
                    Transition(
                        state,
                        target,
                        penalty + (0 if valid else self.rerole),
                        KEEP if valid else REROLE,
                    )
                )
                if (state, initial) == (START, "s"):
                    edges.append(Transition(START, AFTER_SYSTEM, penalty, KEEP))
            edges.append(Transition(state, state, self.delete, DELETE))
        return {
            shape: sorted(edges, key=lambda edge: edge.cost)
            for shape, edges in edges_by_shape.items()
        }

    def _through(
        self, turns: Iterable[TurnShape], source: int
    ) -> dict[int, tuple[int, Trail]]:
        best = {source: (0, Trail())}
        for role, fault in turns:
            transitions = self._moves[
                role[:1] if role.startswith(_ROLE_INITIALS) else "", fault
            ]
            best = advance(advance(best, self._insertions, best), transitions, {})
        return best

    def _ended(self, best: dict[int, tuple[int, Trail]]) -> tuple[int, Trail]:
        advance(best, self._insertions, best)
        return min(best[state] for state in _ACCEPTING_STATES if state in best)


def apply_audit(
    audit: bytes, turns: Iterable[tuple], state: int = START
) -> Iterator[tuple]:
    """Apply the edits and yield each turn's number, role and text. Inserted turns have no number and empty text."""
    turns = iter(turns)
    for edit in audit:
        turn_no, role, text = (None, "", "") if edit == INSERT else next(turns)
        if edit != DELETE:
            expected_role, state = _EXPECTED_TRANSITIONS[state]
            if edit == KEEP and role.startswith("s"):
                state = AFTER_SYSTEM
            yield turn_no, role if edit == KEEP else expected_role, text
