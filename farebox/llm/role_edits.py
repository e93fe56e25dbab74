"""Find the minimum-cost edits that make a conversation's roles alternate, using min-plus matrices.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
A four-state automaton recognises this pattern. A segment of turns is represented by a *transition*
matrix of minimum costs between states. Each row lists its exit states in lexicographic order of
their edits, so matrix products also break ties consistently, regardless of how they are grouped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import accumulate, groupby
from operator import itemgetter

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the expected role, the next state, and the insertions that end a conversation.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
CLOSING_EDITS = ("", "II", "I", "")

# A turn's symbol is VOID if it must be deleted. Otherwise it is the role's initial (s, u, a, or ?
# for any other), plus CUT_OFF if truncated. END follows the last turn and resets the state to START.
VOID, CUT_OFF, END = "void", "-", "end"

# Maps each exit state to (cost, backpointer). The backpointer is an edit string or a previous state.
TransitionRow = dict[int, tuple[int, str | int]]
Transition = Sequence[TransitionRow]
Runs = Iterable[tuple[str, int]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free; retaining a truncated one adds `truncated`."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every cost must be positive")


def _select_min_cost_paths(ways: Iterable[tuple[int, int, str | int]]) -> TransitionRow:
    """Keep the first minimum-cost (state, cost, backpointer) path per exit state, in input order."""
    row: TransitionRow = {}
    for state, cost, backpointer in ways:
        if state not in row or cost < row[state][0]:
            row.pop(state, None)
            row[state] = cost, backpointer
    return row


def _apply_transition(row: TransitionRow, transition: Transition) -> TransitionRow:
    return _select_min_cost_paths(
        (state, cost + step_cost, prev_state)
        for prev_state, (cost, _) in row.items()
        for state, (step_cost, _) in transition[prev_state].items()
    )


def product(transitions: Sequence[Transition]) -> Transition:
    """Return the min-plus product of the transitions of consecutive segments."""
    return [reduce(_apply_transition, transitions[1:], row) for row in transitions[0]]


def waypoints(transitions: Sequence[Transition], entry: int, leaving: int) -> list[int]:
    """Return the state at each segment boundary on the minimum-cost path, including both ends."""
    rows = list(accumulate(transitions, _apply_transition, initial={entry: (0, entry)}))
    states = [leaving]
    for row in reversed(rows[1:]):
        states.append(row[states[-1]][1])
    return states[::-1]


class EditPlanner:
    """Plans edits over runs of equal symbols using memoized exponentiation by squaring."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._powers: dict[tuple[str, int], Transition] = {}
        self._unrolled: dict[tuple[str, int, int, int], str] = {}

    def transition(self, runs: Runs) -> Transition:
        """Compute the transition matrix of a segment, which must have at least one symbol."""
        return product([self._power(*factor) for factor in _decompose_runs(runs)])

    def edits(self, runs: Runs, entry: int, leaving: int) -> tuple[str, int]:
        """Return the edit codes and total cost of the minimum-cost path between two states."""
        factors = _decompose_runs(runs)
        powers = [self._power(*factor) for factor in factors]
        states = waypoints(powers, entry, leaving)
        state_pairs = list(zip(states, states[1:]))
        audit = "".join(
            self._unroll(*factor, *pair) for factor, pair in zip(factors, state_pairs)
        )
        return audit, sum(
            power[start][end][0] for power, (start, end) in zip(powers, state_pairs)
        )

    def _power(self, symbol: str, exponent: int) -> Transition:
        """Return the transition matrix for 2 ** exponent repetitions of `symbol`."""
        if (symbol, exponent) not in self._powers:
            if exponent:
                power = product([self._power(symbol, exponent - 1)] * 2)
            else:
                paths = (
                    sorted(self._ways(symbol, state), key=itemgetter(2))
                    for state in STATES
                )
                power = list(map(_select_min_cost_paths, paths))
            self._powers[symbol, exponent] = power
        return self._powers[symbol, exponent]

    def _unroll(self, symbol: str, exponent: int, entry: int, leaving: int) -> str:
        _, backpointer = self._power(symbol, exponent)[entry][leaving]
        if not exponent:
            return backpointer
        key = symbol, exponent, entry, leaving
        if key not in self._unrolled:
            halves = ((entry, backpointer), (backpointer, leaving))
            self._unrolled[key] = "".join(
                self._unroll(symbol, exponent - 1, *h) for h in halves
            )
        return self._unrolled[key]

    def _ways(self, symbol: str, entry: int) -> Iterable[tuple[int, int, str]]:
        """Yield each (exit state, cost, edits) for a symbol. Inserting twice before a turn is never optimal."""
        costs = self._costs
        if symbol == END:
            yield START, costs.insert * len(CLOSING_EDITS[entry]), CLOSING_EDITS[entry]
            return
        yield entry, costs.delete, "D"
        if symbol == VOID:
            return
        for state, inserted in ((entry, ""), (STATE_AFTER_EXPECTED_ROLE[entry], "I")):
            cost = costs.insert * len(inserted) + costs.truncated * symbol.endswith(
                CUT_OFF
            )
            if symbol[0] == EXPECTED_ROLE[state][0]:
                yield STATE_AFTER_EXPECTED_ROLE[state], cost, inserted + "K"
            else:
                yield STATE_AFTER_EXPECTED_ROLE[
                    state
                ], cost + costs.rerole, inserted + "R"
            if symbol[0] == "s" and state == START:
                yield AFTER_SYSTEM, cost, "K"


def _decompose_runs(runs: Runs) -> list[tuple[str, int]]:
    """Decompose each maximal run's length into powers of two, as (symbol, exponent) pairs."""
    factors = []
    for symbol, group in groupby((run for run in runs if run[1]), itemgetter(0)):
        length = sum(count for _, count in group)
        factors += [
            (symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1
        ]
    return factors
