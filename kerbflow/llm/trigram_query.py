"""Build a Boolean trigram query that every match of a regular expression satisfies.

Based on Cox, "Regular expression matching with a trigram index" (2012). Subpatterns that match
only a few strings are tracked as exact sets, so trigrams can span subpatterns. Where exact tracking
stops, the text must contain all trigrams of one string in the set. Trigrams are lowercase ASCII,
so a query is valid for both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _parser as regex_syntax
from typing import NamedTuple

_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    """A conjunction of subqueries. An empty conjunction matches any text."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


class _RegexInfo(NamedTuple):
    """The exact set of ``strings`` a subpattern matches if it is small, otherwise a ``query``."""

    strings: frozenset[str] | None = None
    query: Query = MATCH_ALL

    def as_query(self) -> Query:
        if self.strings is None:
            return self.query
        return any_of(
            all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in self.strings
        )


_EMPTY_MATCH = _RegexInfo(frozenset([""]))


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or ``MATCH_ALL`` if no trigram is required.

    Spark regex syntax that Python lacks or interprets differently also falls back to ``MATCH_ALL``.
    """
    if re.search(r"\\v|\[[^\]]*(\[|&&)|\(\?\w*x", pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(
            map(_analyze_node, regex_syntax.parse(pattern))
        ).as_query()
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def all_of(queries: Iterable[Query]) -> Query:
    """Return the flattened conjunction of the queries."""
    return _combine_queries(AllOf, queries)


def any_of(queries: Iterable[Query]) -> Query:
    """Return the flattened disjunction of one or more queries."""
    queries = set(queries)
    return MATCH_ALL if MATCH_ALL in queries else _combine_queries(AnyOf, queries)


def _combine_queries(
    query_type: type[AllOf | AnyOf], queries: Iterable[Query]
) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, query_type) else [q] for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)


def _analyze_sequence(parts: Iterable[_RegexInfo]) -> _RegexInfo:
    completed, current = [], _EMPTY_MATCH
    for part in parts:
        if part.strings is None:
            completed += [current, part]
            current = _EMPTY_MATCH
        elif len(current.strings) * len(part.strings) > _MAX_EXACT_STRINGS:
            completed.append(current)
            current = part
        else:
            current = _RegexInfo(
                frozenset(map("".join, product(current.strings, part.strings)))
            )
    return (
        _RegexInfo(query=all_of(map(_RegexInfo.as_query, [*completed, current])))
        if completed
        else current
    )


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(branch.strings for branch in branches):
        strings = frozenset().union(*(branch.strings for branch in branches))
        if len(strings) <= _MAX_EXACT_STRINGS:
            return _RegexInfo(strings)
    return _RegexInfo(query=any_of(map(_RegexInfo.as_query, branches)))


def _analyze_repeat(min_count: int, max_count: int, body: _RegexInfo) -> _RegexInfo:
    if (min_count, max_count) == (0, 1):
        return _analyze_alternation([_EMPTY_MATCH, body])
    # Unroll at most three repetitions, since more would add no new trigrams.
    unroll_count = min(min_count, 3)
    return _analyze_sequence(
        [body] * unroll_count + ([] if unroll_count == max_count else [_RegexInfo()])
    )


def _analyze_node(part: tuple) -> _RegexInfo:
    match part:
        case regex_syntax.LITERAL, code if chr(code).isascii():
            return _RegexInfo(frozenset([chr(code).lower()]))
        case regex_syntax.RANGE, (low, high) if high - low < 4:
            codes = range(low, high + 1)
            return _analyze_alternation(
                [_analyze_node((regex_syntax.LITERAL, code)) for code in codes]
            )
        case regex_syntax.IN, members:
            return _analyze_alternation([_analyze_node(member) for member in members])
        case regex_syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(map(_analyze_node, branch)) for branch in branches]
            )
        case (regex_syntax.SUBPATTERN, (*_, body)) | (regex_syntax.ATOMIC_GROUP, body):
            return _analyze_sequence(map(_analyze_node, body))
        case (
            regex_syntax.MAX_REPEAT
            | regex_syntax.MIN_REPEAT
            | regex_syntax.POSSESSIVE_REPEAT,
            (min_count, max_count, body),
        ):
            return _analyze_repeat(
                min_count, max_count, _analyze_sequence(map(_analyze_node, body))
            )
        case regex_syntax.AT | regex_syntax.ASSERT | regex_syntax.ASSERT_NOT, _:
            return _EMPTY_MATCH
    return _RegexInfo()
