"""Credential detection in documents, using regex patterns and assignments to sensitive names.

Three patterns produce the *base* findings. Assignments are then parsed, and literals that flow into
a sensitive name are added: ``literal`` if assigned directly, ``propagated`` if assigned through
other variables. Offsets are in code points with exclusive ends, and findings may overlap.

A null or empty text has no findings. Rows are scanned independently, regardless of their ids.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulesift.functions.text import quoted
from rulesift.llm.assignments import Literal, Value, parse_assignments
from rulesift.llm.corpus import make_text_udf, text_column

MIN_SCORE = 0.5

_BASE_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_MIN_VALUE_LENGTH = 6

BASE_KINDS = tuple(_BASE_PATTERNS)
KINDS = (*BASE_KINDS, "literal", "propagated")

# Confidence that a name holds a secret, based on its suffix after removing separators and digits.
_SENSITIVE_SUFFIX_WEIGHTS = {
    "password|passwd|passphrase|secret|(api|access|private|secret|signing|encryption)key": 1.0,
    "token|credentials?|pwd|authorization": 0.9,
    "(db|admin|user|smtp)pass|(auth|client|master|license|session)key": 0.8,
}
_SENSITIVE_NAME_PATTERNS = [
    (re.compile(f"({suffix})(value|hash|b)?$"), weight)
    for suffix, weight in _SENSITIVE_SUFFIX_WEIGHTS.items()
]
_PLACEHOLDER_PATTERN = re.compile(
    r"none|null|nil|true|false|string|required|optional|undefined|redacted|change_?me|example"
    r"|your[_ -].*|<.*>|%.*[%s]|\.+|(\w+\.)+[A-Za-z_]+",
    re.IGNORECASE,
)

# Every text with a finding matches this regex, so all other texts can skip the per-row scan.
_PREFILTER_REGEX = (
    r"(?i:pass|pwd|secret|token|key|credential|authorization)|AKIA|[0-9a-f]{24}"
)

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, name: string, score: double>>"
)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
    }
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float


def _score_name_sensitivity(name: str) -> float:
    letters = re.sub(r"[^a-z]", "", name.lower())
    return next(
        (
            weight
            for pattern, weight in _SENSITIVE_NAME_PATTERNS
            if pattern.search(letters)
        ),
        0.0,
    )


def _score_secret_likelihood(value: str, is_quoted: bool) -> float:
    """Score from 0 to 1 how likely ``value`` is to be a secret, not a word or placeholder."""
    if len(value) < _MIN_VALUE_LENGTH or _PLACEHOLDER_PATTERN.fullmatch(value):
        return 0.0
    entropy_bits = -sum(n * math.log2(n / len(value)) for n in Counter(value).values())
    is_wordlike = re.fullmatch(r"(?:[^\W\d]|[ .,!?-])++", value) is not None
    format_weight = 1.0 if not is_wordlike else 0.8 if is_quoted else 0.3
    return format_weight * min(1.0, entropy_bits / 24)


def _find_source_literals(value: Value, visited: set[Value]) -> list[Literal]:
    """Return the literals that flow into ``value``, skipping values visited for another secret."""
    literals, stack = [], [value]
    while stack:
        if (current := stack.pop()) not in visited:
            visited.add(current)
            literals.extend(current.literals)
            stack.extend(current.uses)
    return sorted(literals, key=lambda literal: literal.start)


def _scan_assignments(text: str, min_score: float) -> Iterator[Finding]:
    visited: set[Value] = set()
    for value in reversed(list(parse_assignments(text))):
        if sensitivity := _score_name_sensitivity(value.name):
            literals, direct_literals = _find_source_literals(value, visited), set(
                value.literals
            )
            joined = "".join(text[literal.start : literal.end] for literal in literals)
            score = sensitivity * _score_secret_likelihood(
                joined, any(lit.quoted for lit in literals)
            )
            for literal in literals if score >= min_score else []:
                kind = "literal" if literal in direct_literals else "propagated"
                yield Finding(kind, literal.start, literal.end, value.name, score)


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the findings in ``text``, sorted by start offset and then in ``KINDS`` order."""
    findings = [
        Finding(kind, *match.span(), match[1] if kind == "assign" else None, 1.0)
        for kind, pattern in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if kind != "assign" or len(match[2]) >= _MIN_VALUE_LENGTH
    ]
    findings.extend(_scan_assignments(text, min_score))
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, _PREFILTER_REGEX))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True)


def find_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``secrets`` column, holding an array of findings."""

    def scan(texts: pa.Array) -> pa.Array:
        findings_by_row = {
            row: scan_text(text, min_score) for row, text in _prefilter_texts(texts)
        }
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_FINDING_TYPE),
        )

    scan_udf = make_text_udf(docs.sparkSession, scan, _FINDINGS_SCHEMA)
    return docs.withColumn("secrets", scan_udf(text_column(text_col)))


def _redact_text(text: str, mask: str, min_score: float) -> str:
    parts, cursor = [], 0
    for finding in scan_text(text, min_score):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Replace findings with ``mask``, merging overlapping spans. Null texts stay null."""

    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = texts.to_pylist()
        for row, text in _prefilter_texts(texts):
            redacted_texts[row] = _redact_text(text, mask, min_score)
        return pa.array(redacted_texts, pa.string())

    redacted = make_text_udf(docs.sparkSession, redact, "string")(text_column(text_col))
    return docs.withColumn(
        text_col, F.when(F.col(quoted(text_col)).isNotNull(), redacted)
    )
