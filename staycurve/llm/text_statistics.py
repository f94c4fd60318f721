"""Counts that describe a text, computed within its row by built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from staycurve.llm.rows import with_fields

_WHITESPACE = r"[\x20\x09-\x0D]"
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]"


def split_words(text: Column) -> Column:
    """The array of a text's words, which are parted by ASCII white space."""
    return array_remove(split(text, _WHITESPACE), "")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add these counts of ``text``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols`` and ``n_capitals``, such
    characters; ``n_lines``, the lines with a word; ``n_dup_lines``, those equal to an earlier line;
    ``n_repeat_words``, the words in a run of three that occurs twice or more.

    All are 0 for a null or empty text. Every row comes back, whatever its other columns hold.
    """
    text = coalesce(col("text"), lit(""))
    words = split_words(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE))

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOLS)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    return with_fields(
        docs,
        _evaluate_once(
            words, lambda w: _evaluate_once(lines, lambda rows: counts(w, rows))
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Sorting the triples of words, each followed by its place, puts equal ones side by side."""

    def entry(place: Column) -> Column:
        triple = (get(words, place + step) for step in range(3))
        return concat_ws(" ", *triple, place.cast("string"))

    def repeated_places(entries: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            triple = concat(substring_index(entry, " ", 3), lit(" "))
            before = get(entries, at - 1)
            after = get(entries, at + 1)
            return before.startswith(triple) | after.startswith(triple)

        twins = F.filter(entries, has_twin)
        return sort_array(
            transform(twins, lambda e: substring_index(e, " ", -1).cast("int"))
        )

    def covered(places: Column) -> Column:
        gains = transform(
            places, lambda own, at: least(own - get(places, at - 1), lit(3))
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    entries = sort_array(transform(sequence(lit(0), size(words) - 3), entry))
    return when(
        size(words) > 3,
        _evaluate_once(_evaluate_once(entries, repeated_places), covered),
    ).otherwise(0)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even if ``use`` reads it for every element."""
    return transform(array(value), lambda bound: use(bound))[0]
