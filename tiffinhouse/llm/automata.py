"""Compile multiple regular expressions into one minimal DFA over bytes.

Patterns may use ASCII literals and classes, groups, alternation, greedy repeats, `(?i:...)` and
`^`. Texts are concatenated for scanning, each prefixed with `TEXT_START`. That byte never occurs
in UTF-8 and only `^` matches it, so no match crosses a text boundary.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

TEXT_START = b"\xff"

_TEXT_BYTES = frozenset(range(256)) - set(TEXT_START)
_CATEGORY_PATTERNS = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_WORD": rb"\w",
}
_LANE_BYTES = 509


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, where `transitions[state, byte]` is the next state.

    Bit `i` of `accepts[state]` is set if the state accepts pattern `i`. No match is reachable from
    the `dead` state, if there is one. `alphabet` holds the bytes that can occur in a match.
    """

    transitions: np.ndarray
    accepts: np.ndarray
    dead: int | None
    alphabet: frozenset[int]

    def run(self, data: bytes) -> np.ndarray:
        """Return the state after each byte of `data`.

        The data is split into lanes scanned in lockstep, each speculatively from state 0. Each lane
        is then rescanned from the previous lane's end state until it converges, usually at once.
        """
        padded = np.frombuffer(data + TEXT_START * (-len(data) % _LANE_BYTES), np.uint8)
        bytes_by_step = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        states_by_step = np.empty(bytes_by_step.shape, table.dtype)
        current = np.zeros(bytes_by_step.shape[1], table.dtype)
        for step, step_bytes in enumerate(bytes_by_step):
            states_by_step[step] = current = table.take(
                current.astype(np.intp) << 8 | step_bytes
            )

        states = states_by_step.T.flatten()[: len(data)]
        states_view = memoryview(states)
        table_view = memoryview(table)
        for position in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while position < len(data):
                state = table_view[states_view[position - 1] << 8 | data[position]]
                if state == states_view[position]:
                    break
                states_view[position] = state
                position += 1
        return states


def compile_patterns(
    patterns: Sequence[str], search: bool, backward: bool = False
) -> Automaton:
    """Compile a DFA that matches anywhere if `search`, or is anchored at the first byte otherwise.

    A `backward` automaton reads a match from its last byte to its first.
    """
    if len(patterns) > 64:
        raise ValueError("one automaton takes at most 64 patterns")
    nfa = _GlushkovNfa(backward)
    final_states = [nfa.add_pattern(pattern) for pattern in patterns]
    if search:
        nfa.restart_everywhere()
    subsets, transitions, byte_classes = nfa.determinise()
    accepts = [
        sum(1 << i for i, ends in enumerate(final_states) if ends & state)
        for state in subsets
    ]
    accepts = np.array(accepts, np.min_scalar_type((1 << len(patterns)) - 1))
    transitions, accepts = _minimise_dfa(transitions, accepts)

    is_dead = (transitions == np.arange(len(accepts))[:, None]).all(axis=1) & (
        accepts == 0
    )
    byte_table = transitions[:, byte_classes].astype(
        np.min_scalar_type(len(accepts)), order="C"
    )
    dead_state = int(is_dead.argmax()) if is_dead.any() else None
    return Automaton(byte_table, accepts, dead_state, frozenset().union(*nfa.reads[1:]))


class _GlushkovNfa:
    """A Glushkov NFA, with one state for each literal or byte class in the patterns."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.reads: list[frozenset[int]] = [frozenset()]
        self.follows: list[set[int]] = [set()]

    def add_pattern(self, pattern: str) -> set[int]:
        """Add a pattern starting from state 0 and return its accepting states."""
        parsed = syntax.parse(pattern.encode("ascii"))
        return self._sequence(parsed, {0}, parsed.state.flags)

    def restart_everywhere(self) -> None:
        self.reads[0] = frozenset(range(256))
        self.follows[0].add(0)

    def determinise(self) -> tuple[list[frozenset[int]], np.ndarray, list[int]]:
        """Convert to a DFA by subset construction over byte equivalence classes."""
        class_ids: dict[frozenset[int], int] = {}
        byte_classes = []
        for byte in range(256):
            states = frozenset(
                state for state, byte_set in enumerate(self.reads) if byte in byte_set
            )
            byte_classes.append(class_ids.setdefault(states, len(class_ids)))

        subsets, transitions = [frozenset({0})], []
        state_ids = {subsets[0]: 0}
        for subset in subsets:
            reachable = frozenset().union(*(self.follows[state] for state in subset))
            targets = [reachable & states for states in class_ids]
            for target in targets:
                if target not in state_ids:
                    state_ids[target] = len(subsets)
                    subsets.append(target)
            transitions.append([state_ids[target] for target in targets])
        return subsets, np.array(transitions), byte_classes

    def _sequence(self, items, end_states: set[int], flags: int) -> set[int]:
        for operator, argument in reversed(items) if self.backward else items:
            end_states = self._item(operator.name, argument, end_states, flags)
        return end_states

    def _item(
        self, operator: str, argument, end_states: set[int], flags: int
    ) -> set[int]:
        if operator == "SUBPATTERN":
            _, add_flags, del_flags, items = argument
            return self._sequence(items, end_states, (flags | add_flags) & ~del_flags)
        if operator == "BRANCH":
            return set().union(
                *(self._sequence(items, end_states, flags) for items in argument[1])
            )
        if operator == "MAX_REPEAT":
            return self._repeat(*argument, end_states, flags)
        state = self._new_state(_matching_bytes(operator, argument, flags))
        for end_state in end_states:
            self.follows[end_state].add(state)
        return {state}

    def _repeat(
        self, min_count: int, max_count: int, items, end_states: set[int], flags: int
    ) -> set[int]:
        for _ in range(min_count):
            end_states = self._sequence(items, end_states, flags)
        if max_count == syntax.MAXREPEAT:
            entry = self._new_state(frozenset())
            end_states = end_states | self._sequence(items, {entry}, flags)
            for end_state in end_states:
                self.follows[end_state] |= self.follows[entry]
            return end_states
        frontier = end_states
        for _ in range(max_count - min_count):
            frontier = self._sequence(items, frontier, flags)
            end_states = end_states | frontier
        return end_states

    def _new_state(self, byte_set: frozenset[int]) -> int:
        self.reads.append(byte_set)
        self.follows.append(set())
        return len(self.reads) - 1


def _matching_bytes(operator: str, argument, flags: int) -> frozenset[int]:
    """Return the bytes matched by one element of a parsed pattern."""
    if operator in ("LITERAL", "RANGE"):
        low, high = argument if operator == "RANGE" else (argument, argument)
        matched = bytes(range(low, high + 1))
        return _TEXT_BYTES & set(
            matched + matched.swapcase() if flags & re.IGNORECASE else matched
        )
    if operator == "NOT_LITERAL":
        return _TEXT_BYTES - _matching_bytes("LITERAL", argument, flags)
    if operator == "ANY":
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - set(b"\n")
    if operator == "IN":
        negated = argument[0][0].name == "NEGATE"
        members = (
            _matching_bytes(kind.name, value, flags)
            for kind, value in argument[negated:]
        )
        return (
            _TEXT_BYTES.difference(*members) if negated else frozenset().union(*members)
        )
    if operator == "CATEGORY":
        members = re.findall(
            _CATEGORY_PATTERNS[argument.name.replace("NOT_", "")], bytes(range(128))
        )
        matched = frozenset(b"".join(members))
        return _TEXT_BYTES - matched if "NOT_" in argument.name else matched
    if (
        operator == "AT"
        and argument.name == "AT_BEGINNING"
        and not flags & re.MULTILINE
    ):
        return frozenset(TEXT_START)
    raise ValueError(f"an automaton cannot express {operator} {argument}")


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    group_ids = _factorize_rows(accepts[:, None])
    n_groups = 0
    while n_groups <= group_ids.max():
        n_groups = group_ids.max() + 1
        group_ids = _factorize_rows(
            np.column_stack((group_ids, group_ids[transitions]))
        )
    _, representatives = np.unique(group_ids, return_index=True)
    return group_ids[transitions[representatives]], accepts[representatives]


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct row, in order of first occurrence."""
    row_ids: dict[bytes, int] = {}
    return np.array([row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows])
