"""Fuzzy matching of words against lexicon terms.

The terms are stored in a trie. Intersecting it with a Levenshtein automaton gives states that are sets of (trie
node, edit count) pairs. The DFA is built lazily as words reach its states, so each transition is computed once and
cached. After that, a whole batch of words advances by one character with a single vectorized table lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.functions.arrays import lengths_to_offsets, from_binary

# A term with this suffix is a stem: it matches every word with that prefix.
WILDCARD = "*"

_DEAD, _START, _UNKNOWN = 0, 1, -1

State = frozenset[tuple[int, int]]


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance. Short terms and stems must match exactly, as most edits give another word."""
    return 0 if len(term) < 5 or term.endswith(WILDCARD) else 1 if len(term) < 9 else 2


class TermMatcher:
    """Matches words against all ``terms`` at once, each within its ``allowed_edits``."""

    def __init__(self, terms: Sequence[str]):
        alphabet = sorted({char for term in terms for char in term})
        self._symbol_of = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        self._symbol_of[[ord(char) for char in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )

        self._children: list[dict[int, int]] = [{}]
        self._slack = [max(map(allowed_edits, terms), default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        self._open_ends: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)

        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._outcomes: list[tuple[int, int]] = []
        self._table = np.full((2, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._number(frozenset())
        self._number(self._with_deletions([(0, 0)]))

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none matches) and edit distance. Ties go to the first term."""
        code_points = np.frombuffer(
            from_binary(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = self._symbol_of.take(code_points, mode="clip")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START, np.int32)
        active, pos = np.arange(len(words)), 0
        while len(
            active := active[
                (states[active] != _DEAD)
                & (offsets[active] + pos < offsets[active + 1])
            ]
        ):
            states[active] = self._advance(
                states[active], symbols[offsets[active] + pos]
            )
            pos += 1
        edits, term_ids = np.array(self._outcomes)[states].T
        return term_ids, edits

    def _insert(self, term_id: int, term: str) -> None:
        node = 0
        for char in term.removesuffix(WILDCARD):
            symbol = int(self._symbol_of[ord(char)])
            if symbol not in self._children[node]:
                self._children[node][symbol] = self._new_node()
            node = self._children[node][symbol]
            self._slack[node] = max(self._slack[node], allowed_edits(term))
        self._ends.setdefault(node, (term_id, allowed_edits(term)))
        if term.endswith(WILDCARD):
            wildcard_node = self._new_node()
            self._open_ends |= {node: wildcard_node, wildcard_node: wildcard_node}
            self._ends[wildcard_node] = (term_id, 0)

    def _new_node(self) -> int:
        self._children.append({})
        self._slack.append(0)
        return len(self._children) - 1

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        uncached = self._table[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist())
        ):
            next_state = self._number(self._after(self._states[state], symbol))
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def _after(self, state: State, symbol: int) -> State:
        """Return the next state after consuming ``symbol`` as an insertion, match, substitution or stem suffix."""
        successors = []
        for node, edits in state:
            successors.append((node, edits + 1))
            successors += [
                (child, edits + (expected != symbol))
                for expected, child in self._children[node].items()
            ]
            if node in self._open_ends:
                successors.append((self._open_ends[node], edits))
        return self._with_deletions(successors)

    def _with_deletions(self, nfa_states: Iterable[tuple[int, int]]) -> State:
        min_edits: dict[int, int] = {}
        stack = list(nfa_states)
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._slack[node] + 1):
                min_edits[node] = edits
                stack += [(child, edits + 1) for child in self._children[node].values()]
        return frozenset(min_edits.items())

    def _number(self, state: State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = [
                (edits, *self._ends[node])
                for node, edits in state
                if node in self._ends
            ]
            self._outcomes.append(
                min(
                    [(edits, i) for edits, i, limit in terminals if edits <= limit],
                    default=(0, -1),
                )
            )
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]
