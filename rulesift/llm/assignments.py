"""Parser for assignments in source code and configuration, with constant propagation.

Supports ``name = value`` and its variants (``:``, ``:=``, ``=>``, ``<-``, ``+=``, with a type
annotation, a quoted key or a subscript), ``#define``, ``ENV``, ``define("name", value)``, XML
elements and ``key="name" value="..."`` attributes. A value is either the default argument of a
lookup call or a concatenation of string literals, unquoted tokens and previously assigned names,
including names interpolated as ``$name`` or ``${name}``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT = re.compile(
    rf"""
      \b(?:key|name)=["'](?P<attribute>{_NAME})["']\s++value=
    | <(?P<element>{_NAME})>(?=[^<>\s]++</)
    | (?:\#define|\bENV)[ \t]++(?P<macro>{_NAME})[ \t]++(?!=)
    | \b(?:define|set\w*+|put)\(\s*+["'](?P<argument>{_NAME})["']\s*+,\s*+
    | (?<![\w.-])-{{0,2}}(?P<variable>{_NAME})["']?\]?[ \t]*+
      (?::[ \t]*+[A-Za-z_&][\w.\[\]?]*+[ \t]++(?==))?
      (?:\+=|:=|=>|<-|=(?!=)|:(?![:/]))[ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    (?:[\w.]++\(\s*+["'][\w.-]++["']\s*+,\s*+ | \(\s*+)?
    (?:
      [bfru]{0,2}
      (?: \"{3}(?P<long>(?s:.*?))\"{3}
        | "(?P<double>(?:[^"\\\n]|\\.)*+)"
        | '(?P<single>(?:[^'\\\n]|\\.)*+)'
        | `(?P<template>[^`\n]*+)` )
    | (?P<bare>(?:\$\{[\w.-]++\}|[^\s"'`,;&<>()\[\]{}])++)(?![(\[])
    )
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]*+["'$]))\s*+|[ \t]++(?=["'])"""
)
_REFERENCE = re.compile(rf"\$?\{{({_NAME})\}}|\$([A-Za-z_]\w*+)")


@dataclass(frozen=True, eq=False)
class Literal:
    """A literal's character span from ``start`` to ``end``, excluding any surrounding quotes."""

    start: int
    end: int
    quoted: bool


@dataclass(frozen=True, eq=False)
class Value:
    """The value assigned to a name: its inline literals and the earlier values it references."""

    name: str
    literals: tuple[Literal, ...]
    uses: tuple[Value, ...]


def _parse_term(
    text: str, term: re.Match, symbol_table: dict[str, Value]
) -> Iterator[Literal | Value]:
    start, end = term.span(term.lastgroup)
    quoted = term.lastgroup != "bare"
    names = [] if quoted else term["bare"].split("+")
    if names and all(name in symbol_table for name in names):
        yield from (symbol_table[name] for name in names)
        return
    for reference in _REFERENCE.finditer(text, start, end):
        value = symbol_table.get(reference[1] or reference[2])
        # An unresolved $name in the middle of a value is more likely part of a password.
        if value or reference[1] or reference.span() == term.span(term.lastgroup):
            if reference.start() > start:
                yield Literal(start, reference.start(), quoted)
            if value:
                yield value
            start = reference.end()
    if end > start:
        yield Literal(start, end, quoted)


def parse_assignments(text: str) -> Iterator[Value]:
    """Yield every assignment in ``text`` in order, resolving each name to its latest value."""
    symbol_table: dict[str, Value] = {}
    position = 0
    while assignment := _ASSIGNMENT.search(text, position):
        name = assignment[assignment.lastgroup]
        position = assignment.end()
        is_append = assignment[0].rstrip().endswith("+=") and name in symbol_table
        parts: list[Literal | Value] = [symbol_table[name]] if is_append else []
        cursor = position
        while term := _TERM.match(text, cursor):
            parts.extend(_parse_term(text, term, symbol_table))
            # Quoted strings are rescanned because they may contain nested assignments.
            if term.lastgroup == "bare":
                position = term.end()
            if not (concat_match := _CONCAT_OPERATOR.match(text, term.end())):
                break
            cursor = concat_match.end()
        symbol_table[name] = Value(
            name,
            tuple(part for part in parts if isinstance(part, Literal)),
            tuple(part for part in parts if isinstance(part, Value)),
        )
        yield symbol_table[name]
