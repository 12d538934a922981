"""Quality rules: a table of thresholds, compiled into a projection of built-in functions.

Nothing is shuffled and no Python runs. The measures follow Rae et al., "Scaling language models"
(2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from kerbline.llm.frames import WORD_PATTERN, boxed, let, unnest_row, extract_words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Frequent function words of English, German, French and Spanish, one language to a line.
STOP_WORDS = """
    the of and to in a is that it for was on with as be by at this from are or an have not
    der die das und den ein eine zu mit nicht ist im von auf für sich des dem
    le la les de du et un une en que qui dans pour est au sur par avec
    el los las y del se por con para una su al lo no es
""".split()


class Rule(NamedTuple):
    """A document passes if `low <= measure <= high`. A bound of None is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


DEFAULT_RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_passages", "repeat_word_ratio", high=0.3),
    Rule("odd_word_length", "mean_word_length", low=3, high=12),
    Rule("many_symbols", "symbol_word_ratio", high=0.1),
    Rule("few_stop_words", "stop_word_ratio", low=0.02),
    Rule("few_distinct_words", "distinct_word_ratio", low=0.02),
    Rule("shouting", "upper_case_ratio", high=0.5),
    Rule("few_letters", "letter_ratio", low=0.6),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
    Rule("mostly_bullets", "bullet_line_ratio", high=0.9),
    Rule("many_ellipses", "ellipsis_line_ratio", high=0.3),
)

# Each ratio as the counts above and below its line.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "symbol_word_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "upper_case_ratio": ("n_upper_case", "n_letters"),
    "letter_ratio": ("n_letters", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts of each `text`, the names of its `failed_rules`, and `kept` if there are none.

    A rule's measure is one of the counts or of `RATIOS`. Lines count only if they hold a word. A
    null text is empty, and a ratio over nothing is 0. Every row is judged by itself, so repeated
    rows stay; input columns named like a result are replaced. A long text is measured whole, by
    one task, and an empty table gives no rows.
    """
    text = coalesce(col("text"), lit(""))
    counted = boxed(docs, _counts(text, stop_words).alias("counts"))
    counts = {
        name: col("counts")[name] for name in counted.schema["counts"].dataType.names
    }
    measures = counts | {
        name: coalesce(try_divide(counts[above], counts[below]), lit(0.0))
        for name, (above, below) in RATIOS.items()
    }
    if unknown := [rule.measure for rule in rules if rule.measure not in measures]:
        raise ValueError(f"Unknown measures {unknown}; choose from {sorted(measures)}.")
    failures = [
        when(_fails_rule(rule, measures[rule.measure]), rule.name) for rule in rules
    ]
    failed = array_compact(array(*failures).cast("array<string>"))
    return unnest_row(counted, **counts, failed_rules=failed, kept=size(failed) == 0)


def _fails_rule(rule: Rule, measure: Column) -> Column:
    too_low = lit(False) if rule.low is None else measure < rule.low
    return too_low if rule.high is None else too_low | (measure > rule.high)


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def characters(dropping: str) -> Column:
        return length(regexp_replace(text, dropping, ""))

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(text) - characters(dropping=SYMBOL_PATTERN),
            "n_letters": characters(dropping=r"[^\p{L}\p{M}]+"),
            "n_upper_case": characters(dropping=r"\P{Lu}+"),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(worded_lines, lambda lines: count(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window that the text holds more than once."""

    def window_at(start: Column) -> Column:
        return concat_ws(" ", *(words[start + step] for step in range(REPEAT_WINDOW)))

    def covered(windows: Column) -> Column:
        placed = transform(
            windows, lambda w, at: struct(w.alias("window"), at.alias("start"))
        )
        starts = let(sort_array(placed), _find_repeat_starts)
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(has_repeats, let(starts, _union_length)).otherwise(0)

    last_start = size(words) - REPEAT_WINDOW
    windows = transform(sequence(lit(0), last_start), window_at)
    return when(last_start > 0, let(windows, covered)).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    """In rising order, the starts of those sorted windows that equal a neighbour."""

    def has_twin(entry: Column, at: Column) -> Column:
        return entry["window"].isin(
            *(get(ordered, at + step)["window"] for step in (-1, 1))
        )

    return sort_array(F.filter(ordered, has_twin)["start"])


def _union_length(starts: Column) -> Column:
    def newly_covered(start: Column, at: Column) -> Column:
        return least(start - get(starts, at - 1), lit(REPEAT_WINDOW))

    return aggregate(transform(starts, newly_covered), lit(0), lambda a, b: a + b)
