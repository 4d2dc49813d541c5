"""Prefilter regex searches with a trigram index, as described by Cox (2012).

The index and queries use ASCII-lowercased UTF-8 bytes, so they can produce false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.words import utf8_buffers

# A subpattern is expanded into its exact set of matching strings only if there are at most this many.
MAX_SPELLINGS = 16

# Letters that also match non-ASCII characters under Unicode case folding, e.g. k matches the Kelvin sign.
_FOLD_BEYOND_ASCII = {b"i", b"k", b"s"}


class Query(NamedTuple):
    """A boolean AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    unicode_fold = bool(pattern.flags & re.IGNORECASE and not pattern.flags & re.ASCII)
    return _as_query(
        _analyze_sequence(
            regex_syntax.parse(pattern.pattern, pattern.flags), unicode_fold
        )
    )


def trigrams_in(query: Query | bytes) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


class TrigramIndexer:
    """Builds inverted indexes over slices of texts, for a fixed set of trigrams."""

    def __init__(self, trigrams: Iterable[bytes]):
        self.trigrams = sorted(trigrams)
        self.codes = np.array(
            [int.from_bytes(trigram, "big") for trigram in self.trigrams], np.int64
        )
        self.is_wanted = np.zeros(1 << 24, bool)
        self.is_wanted[self.codes] = True

    def postings(self, texts: pa.LargeStringArray) -> dict[bytes, np.ndarray]:
        """Return each trigram's posting list: the sorted indices of the rows that contain it."""
        data, offsets = utf8_buffers(pc.ascii_lower(texts))
        data_int32 = data.astype(np.int32)
        codes = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
        positions = np.flatnonzero(self.is_wanted.take(codes))
        rows = np.searchsorted(offsets, positions, "right") - 1
        within_row = positions + 3 <= offsets[rows + 1]
        has_trigram = np.zeros((len(self.trigrams), len(texts)), bool)
        has_trigram[
            np.searchsorted(self.codes, codes[positions[within_row]]), rows[within_row]
        ] = True
        return dict(zip(self.trigrams, map(np.flatnonzero, has_trigram)))


def candidates(
    query: Query | bytes, postings: dict[bytes, np.ndarray], n_rows: int
) -> np.ndarray:
    """Return the row indices that satisfy a query, using intersections and unions of posting lists."""
    if isinstance(query, bytes):
        return postings[query]
    posting_lists = sorted(
        (candidates(subquery, postings, n_rows) for subquery in query.parts), key=len
    )
    if not posting_lists:
        return np.arange(n_rows)
    if query.needs_all and not len(posting_lists[0]):
        return posting_lists[0]
    return reduce(np.intersect1d if query.needs_all else np.union1d, posting_lists)


# Analysis result for a subpattern: either the exact set of strings it matches, or a query that they all satisfy.
_MatchInfo = set[bytes] | Query


def _analyze_sequence(items: Iterable[tuple], unicode_fold: bool) -> _MatchInfo:
    required, exact_strings = [], {b""}
    for operator, argument in items:
        match_info = _analyze_item(operator.name, argument, unicode_fold)
        if isinstance(match_info, Query):
            required += [_as_query(exact_strings), match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) > MAX_SPELLINGS:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_item(operator: str, argument, unicode_fold: bool) -> _MatchInfo:
    match operator:
        case "LITERAL":
            literal = chr(argument).encode(errors="surrogatepass").lower()
            return (
                MATCH_ALL
                if unicode_fold and (argument > 127 or literal in _FOLD_BEYOND_ASCII)
                else {literal}
            )
        case "RANGE" if argument[1] - argument[0] < MAX_SPELLINGS:
            return _merge_alternatives(
                [
                    _analyze_item("LITERAL", code, unicode_fold)
                    for code in range(argument[0], argument[1] + 1)
                ]
            )
        case "IN":
            return _merge_alternatives(
                [
                    _analyze_item(member.name, value, unicode_fold)
                    for member, value in argument
                ]
            )
        case "BRANCH":
            return _merge_alternatives(
                [_analyze_sequence(branch, unicode_fold) for branch in argument[1]]
            )
        case "SUBPATTERN":
            _, added_flags, _, subpattern = argument
            return _analyze_sequence(
                subpattern,
                unicode_fold or bool(added_flags & (re.IGNORECASE | re.UNICODE)),
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, subpattern = argument
            if max_count == 1:
                return _merge_alternatives(
                    [
                        _analyze_sequence(subpattern, unicode_fold),
                        *([] if min_count else [{b""}]),
                    ]
                )
            match_info = _analyze_sequence(
                [*subpattern] * min(min_count, 3), unicode_fold
            )
            return match_info if min_count == max_count <= 3 else _as_query(match_info)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if (
        not any(isinstance(alt, Query) for alt in alternatives)
        and len(set().union(*alternatives)) <= MAX_SPELLINGS
    ):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in known
    )


def _all_of(operands: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(operands) - {MATCH_ALL})


def _any_of(operands: Iterable[Query]) -> Query:
    operands = frozenset(operands)
    return MATCH_ALL if MATCH_ALL in operands else Query(False, operands)
