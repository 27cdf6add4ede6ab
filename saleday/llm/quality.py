"""Threshold-based quality rules, compiled into a single projection of built-in functions.

The rules use no shuffles or UDFs, so they require only one scan at any scale.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from saleday.llm.text import WORD, let, text_or_empty, words

SYMBOLS = "[#*$%&|<>]"

# The most frequent function words of each language.
STOP_WORDS_BY_LANGUAGE = {
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
STOP_WORDS = tuple(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())


class QualityRule(NamedTuple):
    """Bounds on the `count` metric, optionally divided by the `per` metric.

    Bounds are inclusive. A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", at_least=3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the counts below, `failed_rules` and `kept` for each (doc_id, text) row.

    - `n_words`, `word_chars`: words and their total length in code points.
    - `n_symbols`: characters matching `SYMBOLS`.
    - `n_stop_words`: lowercase or capitalised stop words.
    - `n_lines`, `n_dup_lines`: lines containing a word, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once in the text.

    Null text is treated as empty, so all its counts are 0. Each row is evaluated independently on
    its full text, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    quality_columns = inline(array(evaluate_text(text_or_empty(), rules, stop_words)))
    return docs.select("doc_id", quality_columns).withColumn(
        "kept", size("failed_rules") == 0
    )


def filter_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    return docs.filter(
        size(evaluate_text(text_or_empty(), rules, stop_words)["failed_rules"]) == 0
    )


def evaluate_text(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """Return a struct of the text's counts and `failed_rules`, with names in `rules` order."""

    def add_failed_rules(counts: Column) -> Column:
        failures = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
        )
        return counts.withField(
            "failed_rules", array_compact(failures.cast("array<string>"))
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    parts = struct(words(text).alias("words"), lines.alias("lines"))
    return let(
        let(parts, lambda text_parts: _counts(text, text_parts, stop_words)),
        add_failed_rules,
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    limits = [(operator.lt, rule.at_least), (operator.gt, rule.at_most)]
    violations = [
        compare(value, limit) for compare, limit in limits if limit is not None
    ]
    return reduce(operator.or_, violations, lit(False))


def _counts(text: Column, parts: Column, stop_words: Sequence[str]) -> Column:
    all_words, lines = parts["words"], parts["lines"]
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(all_words),
        "word_chars": length(concat_ws("", all_words)),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_stop_words": size(
            F.filter(all_words, lambda word: word.isin(stop_word_forms))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_repeated_window_starts(all_words), _count_covered_words),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _repeated_window_starts(all_words: Column) -> Column:
    """Return the start indices of all repeated word trigrams in ascending order.

    Sorting makes duplicates adjacent and takes O(n log n) time even if all trigrams are equal.
    """

    def build_trigram(word: Column, start: Column) -> Column:
        phrase = concat_ws(" ", word, all_words[start + 1], all_words[start + 2])
        return struct(phrase.alias("phrase"), start.alias("start"))

    def keep_duplicates(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                get(trigrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (trigram["phrase"] == prev_phrase) | (
                trigram["phrase"] == next_phrase
            )

        return F.filter(trigrams, is_duplicate)

    first_words = F.slice(all_words, 1, greatest(size(all_words) - 2, lit(0)))
    return sort_array(
        let(sort_array(transform(first_words, build_trigram)), keep_duplicates)["start"]
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at `starts`, counting overlaps only once."""
    word_counts = transform(
        starts, lambda start, i: least(lit(3), get(starts, i + 1) - start)
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)
