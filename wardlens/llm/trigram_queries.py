"""Compile a regular expression into a Boolean trigram query that every matching text satisfies.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce
false positives, but never false negatives. Trigrams are lowercase.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from wardlens.errors import InvalidSettingError

# A subpattern that matches more distinct strings than this is treated as unknown text.
_MAX_EXACT_STRINGS = 16

_REPEATS = (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (ops.AT, ops.ASSERT, ops.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of terms. Each term is a trigram or a nested query."""

    terms: frozenset


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of terms."""

    terms: frozenset


Query = str | AllOf | AnyOf
ALWAYS = AllOf(frozenset())

# Result of analyzing a subpattern: the exact set of strings it matches if known, otherwise a query.
_Part = frozenset | Query


def trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or `ALWAYS` if no trigram is required.

    The pattern must use syntax common to Python and Java, and must not match the empty string.
    """
    try:
        parsed = _parser.parse(pattern)
    except re.error as error:
        raise InvalidSettingError(
            f"Cannot read the pattern {pattern}: {error}"
        ) from error
    if not parsed.getwidth()[0]:
        raise InvalidSettingError(f"The pattern {pattern} matches empty text")
    return _as_query(_analyze_sequence(parsed))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _all_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms) - {ALWAYS}
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return (
        ALWAYS
        if ALWAYS in terms
        else next(iter(terms)) if len(terms) == 1 else AnyOf(terms)
    )


def _as_query(part: _Part) -> Query:
    if not isinstance(part, frozenset):
        return part
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _Part:
    """Concatenate adjacent exact string sets up to the size limit, and AND the results together."""
    exact_strings, required = frozenset([""]), []
    for part in (part for node in nodes for part in _parts(*node)):
        is_exact = isinstance(part, frozenset)
        if is_exact and len(exact_strings) * len(part) <= _MAX_EXACT_STRINGS:
            exact_strings = frozenset(
                left + right for left in exact_strings for right in part
            )
        else:
            required += [_as_query(exact_strings), _as_query(part)]
            exact_strings = part if is_exact else frozenset([""])
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _parts(opcode, argument) -> Iterator[_Part]:
    if opcode is ops.LITERAL:
        yield _expand_character_class([(opcode, argument)])
    elif opcode is ops.IN:
        yield _expand_character_class(argument)
    elif opcode is ops.SUBPATTERN:
        yield from (part for node in argument[-1] for part in _parts(*node))
    elif opcode is ops.BRANCH:
        yield _merge_alternatives([_analyze_sequence(branch) for branch in argument[1]])
    elif opcode in _REPEATS:
        min_count, max_count, body = argument
        if (min_count, max_count) == (0, 1):
            yield _merge_alternatives([frozenset([""]), _analyze_sequence(body)])
        else:
            yield from [_analyze_sequence(body)] * min(min_count, 3) + [ALWAYS] * (
                max_count > min(min_count, 3)
            )
    elif opcode not in _ZERO_WIDTH:
        yield ALWAYS


def _merge_alternatives(parts: list[_Part]) -> _Part:
    if all(isinstance(part, frozenset) for part in parts):
        return frozenset().union(*parts)
    return _any_of(map(_as_query, parts))


def _expand_character_class(members: list[tuple]) -> _Part:
    """Expand a small, ASCII-only character class to lowercase characters, or return `ALWAYS`."""
    code_points = set()
    for opcode, argument in members:
        if opcode not in (ops.LITERAL, ops.RANGE):
            return ALWAYS
        first, last = argument if opcode is ops.RANGE else (argument, argument)
        if last > 0x7F:
            return ALWAYS
        code_points.update(range(first, last + 1))
    chars = frozenset(chr(code_point).lower() for code_point in code_points)
    return chars if len(chars) <= _MAX_EXACT_STRINGS // 2 else ALWAYS
