"""Synthetic documents for the tests."""

import random

from pyspark.sql.functions import lit

from staycurve.llm.tables import TABLES
from staycurve.runtime import create_local_frame
from staycurve.schemas import to_ddl

SYLLABLES = "ba ko mi tur sel an vé ro li nu".split()
FUNCTION_WORDS = "the of and to a in is".split()

# Edge cases for word splitting and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\n",
    "É é x   𝄞🍕 中文 \x00 a\x00",
    "x" * 5000,
    "x" * 4999 + "y",
    "la " * 700,
    "a\r\na\r\n\n \n \na\r",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row size digest tokens score kept part block scope x0 start a.b".split()
)


def make_prose(seed, n_words):
    """Generate sentences of synthetic words with occasional line breaks."""
    rng, words = random.Random(seed), []
    while len(words) < n_words:
        sentence = [
            (
                rng.choice(FUNCTION_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(rng.randint(4, 16))
        ]
        words += " ".join(sentence).capitalize().split()
        words[-1] += rng.choice([".", ".", ".", ".\n"])
    return " ".join(words[:n_words]).replace("\n ", "\n")


def replace_random_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_corrupted_text(seed, n_words):
    """Generate prose corrupted with symbols, upper case or pipe separators, depending on ``seed``."""
    words = make_prose(seed, n_words).split()
    variants = [
        [f"{word}$$$" for word in words],
        map(str.upper, words),
        [" | ".join(words)],
    ]
    return " ".join(variants[seed % 3])


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    full_rows = [
        (*(*row, "en", "web")[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return create_local_frame(
        spark, full_rows, to_ddl(TABLES["documents"])
    ).repartition(n_partitions)


def with_conflicting_columns(df):
    """Add string columns to ``df`` whose names may collide with those the operators use."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
