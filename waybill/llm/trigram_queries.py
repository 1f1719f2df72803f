"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A query is a trigram, an :class:`All` or :class:`Any` of subqueries, or ``None`` for no constraint. Trigrams are
three UTF-8 bytes with A-Z lowercased, so one index supports patterns with and without ``(?i)``.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser
from typing import NamedTuple

# Maximum number of exact strings to enumerate for a subpattern before falling back to a trigram query.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class All:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class Any:
    parts: frozenset["Query"]


Query = bytes | All | Any | None


class _MatchInfo(NamedTuple):
    """The exact ``strings`` a subpattern can match or, if there are too many, a ``query`` every match satisfies."""

    strings: set[bytes] | None = None
    query: Query = None

    def as_query(self) -> Query:
        if self.strings is None:
            return self.query
        return _or_queries(
            _and_queries(text[start : start + 3] for start in range(len(text) - 2))
            for text in self.strings
        )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for ``pattern``, compiled with ``re.ASCII``."""
    return _analyze_sequence(parser.parse(pattern, re.ASCII)).as_query()


def _and_queries(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {None}
    return All(parts) if len(parts) > 1 else next(iter(parts), None)


def _or_queries(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if None in parts:
        return None
    return Any(parts) if len(parts) > 1 else next(iter(parts), None)


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    strings, required = {b""}, []
    for node in nodes:
        info = _analyze_node(*node)
        if (
            info.strings is not None
            and len(strings) * len(info.strings) <= _MAX_EXACT_STRINGS
        ):
            strings = {prefix + suffix for prefix in strings for suffix in info.strings}
        else:
            required += [_MatchInfo(strings).as_query(), info.query]
            strings = info.strings or {b""}
    return (
        _MatchInfo(query=_and_queries([*required, _MatchInfo(strings).as_query()]))
        if required
        else _MatchInfo(strings)
    )


def _analyze_node(opcode, argument) -> _MatchInfo:
    match opcode:
        case codes.LITERAL:
            return _MatchInfo({chr(argument).encode(errors="surrogatepass").lower()})
        case codes.RANGE if argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(codes.LITERAL, code_point)
                    for code_point in range(argument[0], argument[1] + 1)
                ]
            )
        case codes.IN:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case codes.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case codes.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case codes.MAX_REPEAT | codes.MIN_REPEAT | codes.POSSESSIVE_REPEAT:
            return _analyze_repeat(*argument)
        case codes.AT | codes.ASSERT | codes.ASSERT_NOT:
            return _MatchInfo({b""})
    return _MatchInfo()


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(branch.strings is not None for branch in branches):
        strings = set().union(*(branch.strings for branch in branches))
        if len(strings) <= _MAX_EXACT_STRINGS:
            return _MatchInfo(strings)
    return _MatchInfo(query=_or_queries(branch.as_query() for branch in branches))


def _analyze_repeat(min_count: int, max_count: int, body) -> _MatchInfo:
    if min_count == 0:
        return (
            _analyze_alternation([_analyze_sequence(body), _MatchInfo({b""})])
            if max_count == 1
            else _MatchInfo()
        )
    # Repetitions beyond the third produce no new trigrams.
    info = _analyze_sequence(list(body) * min(min_count, 3))
    return info if min_count == max_count <= 3 else _MatchInfo(query=info.as_query())
