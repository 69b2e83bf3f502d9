"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). It works on
lower-case ASCII and treats unsupported constructs as matching anything, so a query may produce
false positives but never false negatives.
"""

import re
import warnings
from dataclasses import dataclass
from re import _parser as regex_syntax

_MAX_EXACT_STRINGS = 16

# Java parses these differently from Python: nested or intersected classes, \v, octal escapes and the flags u and x.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z-]*[ux]")


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches a text if every term matches."""

    terms: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches a text if any term matches."""

    terms: tuple["Query", ...]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Build a Boolean trigram query satisfied by the lower-cased form of any text that matches ``pattern``.

    Returns :data:`MATCH_ALL` if the pattern has no required trigram or uses Java-specific syntax.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            parsed = regex_syntax.parse(pattern)
    except re.error:
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _analyze_sequence(nodes) -> set[str] | Query:
    """Return the exact set of strings that a node sequence can match if it is small, otherwise a query."""
    required_terms, exact_strings = [], {""}
    for node_result in (
        _analyze_node(opcode.name, argument) for opcode, argument in nodes
    ):
        if not isinstance(node_result, set):
            required_terms, exact_strings = [
                *required_terms,
                _as_query(exact_strings),
                node_result,
            ], {""}
        elif len(exact_strings) * len(node_result) > _MAX_EXACT_STRINGS:
            required_terms, exact_strings = [
                *required_terms,
                _as_query(exact_strings),
            ], node_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_result
            }
    return (
        _all_of([*required_terms, _as_query(exact_strings)])
        if required_terms
        else exact_strings
    )


def _analyze_node(opcode: str, argument) -> set[str] | Query:
    match opcode:
        case "LITERAL":
            return _analyze_char_class([(argument, argument)])
        case "IN" if all(member.name in ("LITERAL", "RANGE") for member, _ in argument):
            return _analyze_char_class(
                [
                    value if member.name == "RANGE" else (value, value)
                    for member, value in argument
                ]
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "BRANCH":
            alternatives = [_analyze_sequence(branch) for branch in argument[1]]
            if all(isinstance(alternative, set) for alternative in alternatives):
                return set().union(*alternatives)
            return _any_of([_as_query(alternative) for alternative in alternatives])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            return _analyze_repeat(*argument)
    return MATCH_ALL


def _analyze_repeat(min_repeats: int, max_repeats: int, body) -> set[str] | Query:
    if (min_repeats, max_repeats) == (0, 1) and isinstance(
        body_result := _analyze_sequence(body), set
    ):
        return body_result | {""}
    required = _analyze_sequence(list(body) * min(min_repeats, 3))
    return required if min_repeats == max_repeats <= 3 else _as_query(required)


def _analyze_char_class(char_ranges: list[tuple[int, int]]) -> set[str] | Query:
    if any(last > 127 for _, last in char_ranges):
        return MATCH_ALL
    characters = {
        chr(code).lower()
        for first, last in char_ranges
        for code in range(first, last + 1)
    }
    return characters if len(characters) <= 4 else MATCH_ALL


def _as_query(analysis: set[str] | Query) -> Query:
    if not isinstance(analysis, set):
        return analysis
    return _any_of(
        [
            _all_of([text[i : i + 3] for i in range(len(text) - 2)])
            for text in sorted(analysis)
        ]
    )


def _all_of(terms: list[Query]) -> Query:
    flat = tuple(
        dict.fromkeys(
            subterm
            for term in terms
            for subterm in (term.terms if isinstance(term, AllOf) else [term])
        )
    )
    return flat[0] if len(flat) == 1 else AllOf(flat)


def _any_of(terms: list[Query]) -> Query:
    if MATCH_ALL in terms:
        return MATCH_ALL
    distinct = tuple(dict.fromkeys(terms))
    return distinct[0] if len(distinct) == 1 else AnyOf(distinct)
