"""Signals for detecting low-quality text, computed over the full text with built-in expressions.

Words are delimited by ASCII whitespace. The cost per text is that of sorting its words, and no
shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 5


def text_signals(text: Column) -> Column:
    """Return a struct of quality counts, all zero for a null, empty or blank text.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """
    text = coalesce(text.cast("string"), lit(""))
    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    The sort is skipped when all n-gram hashes are distinct, which is the case for most texts.
    """
    n_ngrams = size(words) - (_NGRAM_SIZE - 1)
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram_words(start: Column) -> list[Column]:
        # Avoid slice: inside a lambda it would copy the whole word array for every n-gram.
        return [get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram_words(start)).alias("wording"),
            start.alias("start"),
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram_words(start)))
    repeated_starts = _evaluate_once(
        sort_array(transform(starts, build_ngram)), _find_repeated_ngram_starts
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(_evaluate_once(repeated_starts, _count_covered_words))
    )


def _find_repeated_ngram_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = get(ordered, index - 1)
        next_ngram = get(ordered, index + 1)
        return (ngram["wording"] == prev_ngram["wording"]) | (
            ngram["wording"] == next_ngram["wording"]
        )

    return sort_array(F.filter(ordered, is_duplicate).getField("start"))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(_NGRAM_SIZE)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise recompute it for every reference inside a lambda.
    """
    return transform(array(value), lambda x: func(x))[0]
