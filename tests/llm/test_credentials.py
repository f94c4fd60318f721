"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from staycurve.llm.credentials import redact_secrets, scan_secrets
from staycurve.llm.queries import secret_findings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "q7Zk2VbN9xLw4RtY8mPc3HsD6fGj1AeU"
HEX = "0a1b2c3d" * 3

CASES = {
    f"🍕 Token = '{HEX}' x": [("assign", HEX), ("hex", HEX)],
    f"{ACCESS} and {KEY}": [("access", ACCESS), ("key", KEY)],
    "host=db.example.com:5432\nuser=maria\npwd=a!b": [
        ("endpoint", "db.example.com:5432"),
        ("identifier", "maria"),
        ("password", "a!b"),
    ],
    "postgres://app:n0t-real@db.example.com/shop": [
        ("identifier", "app"),
        ("password", "n0t-real"),
        ("endpoint", "db.example.com/shop"),
    ],
    "client_id: shop1 client_secret: madeup": [
        ("identifier", "shop1"),
        ("assign", "madeup"),
    ],
    f"the build {KEY} is done": [],
    f"https://example.com/watch/{KEY}": [],
    "user=maria visits https://example.com": [],
    "pwd=a!b": [],
    f"{ACCESS}\n\n{KEY}": [("access", ACCESS)],
    f"{ACCESS}{' ' * 256}{KEY}": [("access", ACCESS), ("key", KEY)],
    f"{KEY}{' ' * 257}{ACCESS}": [("access", ACCESS)],
    "toKen=abcdefg ſecret=abcdefg token=short": [],
}


@pytest.fixture(scope="module")
def findings(spark):
    scanned = scan_secrets(with_conflicting_columns(documents(spark, enumerate(CASES))))
    return {row.text: row.secrets for row in scanned.collect()}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_weak_matches_require_co_occurrence(findings, text):
    assert [(kind, text[start:end]) for kind, start, end in findings[text]] == CASES[
        text
    ]


def strong_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            f"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_findings_match_reference_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "API_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é𝄞",
        "AKIA",
        "A1B2C3D4",
        HEX[:12],
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, f"{make_prose(0, 50_000)} {HEX}"]),
        (None, HEX),
        (None, HEX),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = strong_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(secret_findings(spark, str(tmp_path)).drop("spans"), expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    documents(spark, [(1, f"🍕 Token = '{HEX}' x")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    serialized_spans = "assign:2:35,hex:11:35"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )
    assert_rows_equal(secret_findings(spark, str(tmp_path)), [expected])


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    redacted = redact_secrets(documents(spark, enumerate([*CASES, *EDGE_CASE_TEXTS])))
    rows = sorted(scan_secrets(redacted).collect())
    assert rows[0].text == "🍕 Token = '[REDACTED]' x"
    assert rows[1].text == "[REDACTED] and [REDACTED]"
    assert [row.text for row in rows[len(CASES) :]] == EDGE_CASE_TEXTS
    assert not any(row.secrets for row in rows)


def test_handles_empty_input(spark):
    assert scan_secrets(redact_secrets(documents(spark, []))).collect() == []
