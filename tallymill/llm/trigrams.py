"""A trigram index for prefiltering the texts that a regular expression could match.

The trigrams that every match must contain are expressed as an AND/OR query (Cox, "Regular Expression
Matching with a Trigram Index", 2012). Trigrams are three ASCII bytes with A-Z lowercased, so one index supports
both case-sensitive and case-insensitive patterns. Queries may return false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from tallymill.functions.arrays import from_binary

_MAX_EXACT_STRINGS = 15


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR over ``parts``, which are trigrams or subqueries. An empty query matches every text."""

    needs_all: bool
    parts: frozenset[bytes | TrigramQuery]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, bytes) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that a text must satisfy to contain a match of ``pattern``, compiled with ``re.ASCII``."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index from each of ``trigrams`` to the sorted indices of the ``texts`` that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        data, offsets = from_binary(texts)
        lowercased = data.tobytes().lower() + bytes(3)
        codes = np.ndarray(len(data), "<u4", lowercased, strides=(1,)) & 0xFFFFFF
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram, "little") for trigram in trigrams]] = True

        positions = np.flatnonzero(is_indexed[codes])
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        postings = (codes[positions].astype(np.int64) << 32 | text_ids)[
            positions + 3 <= offsets[text_ids + 1]
        ]
        self._codes, self._holders = np.divmod(np.unique(postings), 1 << 32)
        self._n_texts = len(texts)

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``, using posting list intersections and unions."""
        if isinstance(query, bytes):
            code = int.from_bytes(query, "little")
            return self._holders[slice(*np.searchsorted(self._codes, [code, code + 1]))]
        if not query.parts:
            return np.arange(self._n_texts)
        postings = sorted(map(self.candidates, query.parts), key=len)
        if query.needs_all:
            return reduce(np.intersect1d, postings) if len(postings[0]) else postings[0]
        return np.unique(np.concatenate(postings))


def _analyze_sequence(items) -> set[bytes] | TrigramQuery:
    """Return the exact strings a sequence of regex items can match or, if there are too many, a query they satisfy."""
    required, exact = [], {b""}
    for match_info in (part for item in items for part in _analyze_item(*item)):
        if isinstance(match_info, TrigramQuery):
            required += [_as_query(exact), match_info]
            exact = {b""}
        elif len(exact) * len(match_info) <= _MAX_EXACT_STRINGS:
            exact = {prefix + suffix for prefix in exact for suffix in match_info}
        else:
            required.append(_as_query(exact))
            exact = match_info
    return _all_of([*required, _as_query(exact)]) if required else exact


def _analyze_item(opcode, value) -> list[set[bytes] | TrigramQuery]:
    """Return an exact string set or a query for each consecutive segment matched by one regex item."""
    if opcode is syntax.LITERAL:
        return [_analyze_char_class([(opcode, value)])]
    if opcode is syntax.IN:
        return [_analyze_char_class(value)]
    if opcode is syntax.SUBPATTERN:
        return [_analyze_sequence(value[-1])]
    if opcode is syntax.BRANCH:
        return [
            _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
        ]
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_reps = value[0]
        max_reps = value[1]
        body = _analyze_sequence(value[2])
        if (min_reps, max_reps) == (0, 1):
            return [_analyze_alternation([body, {b""}])]
        return (
            [body] * min_reps
            if min_reps == max_reps <= 3
            else [body] * min(min_reps, 3) + [MATCH_ALL]
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return []
    return [MATCH_ALL]


def _analyze_char_class(members) -> set[bytes] | TrigramQuery:
    chars = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = (value, value) if opcode is syntax.LITERAL else value
        if high >= 0x80:
            return MATCH_ALL
        chars.update(bytes([code]).lower() for code in range(low, high + 1))
    return chars if len(chars) <= _MAX_EXACT_STRINGS else MATCH_ALL


def _analyze_alternation(
    branches: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of([_as_query(branch) for branch in branches])


def _as_query(match_info: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(match_info, TrigramQuery):
        return match_info
    return _any_of(
        [
            TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in match_info
        ]
    )


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.parts if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(queries) == 1 else TrigramQuery(False, frozenset(queries))
