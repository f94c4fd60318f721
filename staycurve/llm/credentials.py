"""Detect and redact credentials, including multi-part credentials.

Strong pattern matches are always reported. Weak ones, such as a username, an endpoint or a
high-entropy string, are common in harmless text. They are reported only if an interval join finds a
complementary match nearby in the same scope (a paragraph). Scopes never span documents, so the join
runs inside the scan and needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type


class Rule(NamedTuple):
    """A detection rule. The pattern's capture group is a candidate if it passes ``accepts``."""

    kind: str
    pattern: str
    accepts: Callable[[str], bool] = bool


class Span(NamedTuple):
    """A half-open range of code point offsets."""

    kind: str
    start: int
    end: int


def _has_high_entropy(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    is_mixed = all(
        any(map(check, value)) for check in (str.islower, str.isupper, str.isdigit)
    )
    return is_mixed and -sum(p * math.log2(p) for p in probabilities) >= 3.5


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_URL_PART = r"""[^\s:/@"'\[\]<>]+"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"

STRONG_RULES = (
    Rule(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})"),
    Rule("hex", r"([0-9a-f]{24,})"),
)
WEAK_RULES = (
    Rule(
        "identifier",
        rf"(?i:user(?:_?name|_?id)?|login|(?:client|key|app)_?id|account_?(?:sid|name))"
        rf"{_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]*[A-Za-z0-9])",
    ),
    Rule("identifier", r"\b(ASIA[A-Z0-9]{16})\b"),
    Rule("identifier", rf"://({_URL_PART}):{_URL_PART}@"),
    Rule(
        "password",
        rf"(?i:password|passwd|passphrase|pwd|secret|(?:\b|_)pass|(?:access|account|secret)_?key)"
        rf"""{_ASSIGNMENT_PATTERN}([^\s"',;\[\]<>]{{3,}})""",
    ),
    Rule("password", rf"://{_URL_PART}:({_URL_PART})@"),
    Rule("key", r"([A-Za-z0-9+/_-]{20,}={0,2})", _has_high_entropy),
    Rule("endpoint", rf"""://(?:[^\s/@]+@)?({_HOST}(?:/[A-Za-z0-9/_.~%-]*)?)"""),
    Rule(
        "endpoint",
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?:[a-z]+://)?({_HOST})",
    ),
)
STRONG_KINDS = [rule.kind for rule in STRONG_RULES]

# Maps each weak kind to the kinds that confirm it. Order matters: secrets come first so that an
# endpoint is only reported next to a secret that is also reported.
COMPLEMENTS = {
    "password": ("access", "identifier", "endpoint"),
    "key": ("access", "identifier", "endpoint"),
    "identifier": ("assign", "hex", "password", "key"),
    "endpoint": ("assign", "access", "hex", "password", "key"),
}

_RULES = (*STRONG_RULES, *WEAK_RULES)
_KINDS = [rule.kind for rule in _RULES]
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_secrets(
    docs: DataFrame, max_gap: int = 256, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of findings in ``text``.

    Offsets are in code points. Findings are sorted by start, then by kind in rule order. Two parts
    of a credential are linked if they are at most ``max_gap`` code points apart with no blank line
    between them. Null or empty text has no findings. Rows are scanned independently, so every row
    is returned regardless of its other columns.

    An ``assign`` finding spans the assigned value, plus the name if ``whole_matches`` is set.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_secrets(texts: pa.Array) -> pa.Array:
        findings = {
            row: spans
            for row, _, spans in _iter_findings(texts, max_gap, whole_matches)
        }
        return pa.array(
            [findings.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return docs.withColumn("secrets", find_secrets("text"))


def redact_secrets(
    docs: DataFrame, max_gap: int = 256, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each :func:`scan_secrets` finding in ``text`` with ``mask``.

    Overlapping or adjacent findings share one mask. All other text, including null, is unchanged.
    """

    @arrow_udf("string")
    def mask_secrets(texts: pa.Array) -> pa.Array:
        indices, masked = np.arange(len(texts)), []
        for row, text, spans in _iter_findings(texts, max_gap):
            indices[row] = len(texts) + len(masked)
            masked.append(mask.join(_text_outside_spans(text, spans)))
        return pa.concat_arrays([texts, pa.array(masked, texts.type)]).take(indices)

    return docs.withColumn("text", mask_secrets("text"))


def _iter_findings(
    texts: pa.Array, max_gap: int, whole_matches: bool = False
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and findings for each text that matches a rule's pattern."""
    # Prefilter with Arrow's fast regex so Python only extracts spans for the rules that match.
    matches = np.column_stack(
        [
            pc.match_substring_regex(texts, rule.pattern).fill_null(False)
            for rule in _RULES
        ]
    )
    for row in np.flatnonzero(matches.any(axis=1)).tolist():
        text = texts[row].as_py()
        candidates = {
            Span(rule.kind, *match.span(1)): Span(rule.kind, *match.span())
            for rule, has_match in zip(_RULES, matches[row])
            if has_match
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if rule.accepts(match[1])
        }
        scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
        scopes = defaultdict(list)
        for span in candidates:
            scopes[bisect_right(scope_breaks, span.start)].append(span)
        spans = [span for scope in scopes.values() for span in _linked(scope, max_gap)]
        if whole_matches:
            spans = [
                candidates[span] if span.kind in STRONG_KINDS else span
                for span in spans
            ]
        yield row, text, sorted(
            spans, key=lambda s: (s.start, _KINDS.index(s.kind), s.end)
        )


def _linked(spans: list[Span], max_gap: int) -> list[Span]:
    """Return a scope's strong spans, plus the weak spans that have a complement nearby.

    A weak span with the same range as a strong span is dropped as a duplicate.
    """
    for kind, complements in COMPLEMENTS.items():
        starts = sorted(span.start for span in spans if span.kind in complements)
        ends = sorted(span.end for span in spans if span.kind in complements)
        spans = [
            span
            for span in spans
            if span.kind != kind
            or _any_between(ends, span.start - max_gap, span.start)
            or _any_between(starts, span.end, span.end + max_gap)
        ]
    strong_ranges = {
        (span.start, span.end) for span in spans if span.kind in STRONG_KINDS
    }
    return [
        s
        for s in spans
        if s.kind in STRONG_KINDS or (s.start, s.end) not in strong_ranges
    ]


def _any_between(positions: Sequence[int], low: int, high: int) -> bool:
    return bisect_left(positions, low) < bisect_right(positions, high)


def _text_outside_spans(text: str, spans: Sequence[Span]) -> Iterator[str]:
    """Yield the segments of ``text`` before, between and after the sorted spans."""
    offset = 0
    for i, span in enumerate(spans):
        if i == 0 or span.start > offset:
            yield text[offset : span.start]
        offset = max(offset, span.end)
    yield text[offset:]
