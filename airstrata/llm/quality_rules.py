"""Rule-based quality filtering: a table of thresholds compiled into one projection.

The metrics follow Rae et al., "Scaling Language Models" (2021). They are built-in expressions
over each document's text, so the job is a scan with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from airstrata.llm.columns import WORD_PATTERN, let, null_to_empty, record, split_words
from airstrata.llm.frames import unique_column_name
from airstrata.operators.projection import evaluate_once

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from
    der die das und in den von zu mit ist des sich nicht auf für ein eine dem im
    le la les de des du et un une en que qui dans pour est au sur par pas
    el la los las de del y en que un una se es por con para al su no
    """.split())

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a ratio from ``RATIOS`` or a count from ``text_counts``."""

    measure: str
    minimum: float = 0.0
    maximum: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        if self.measure in RATIOS:
            numerator, denominator = RATIOS[self.measure]
            value = counts[numerator] / greatest(counts[denominator], lit(1))
        else:
            value = counts[self.measure]
        return ~value.between(self.minimum, self.maximum)


PROSE_RULES = (
    Rule("n_words", minimum=50),
    Rule("mean_word_length", minimum=2, maximum=12),
    Rule("symbols_per_word", maximum=0.1),
    Rule("letter_ratio", minimum=0.6),
    Rule("capital_ratio", maximum=0.4),
    Rule("stop_word_ratio", minimum=0.02),
    Rule("repeat_word_ratio", maximum=0.5),
    Rule("dup_line_ratio", maximum=0.5),
    Rule("bullet_line_ratio", maximum=0.9),
    Rule("ellipsis_line_ratio", maximum=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add ``counts`` (see ``text_counts``), ``failed_rules`` (failed metric names) and ``kept``.

    Rows are evaluated independently, including duplicates. Null text is treated as empty, and a
    ratio with a zero denominator is 0. Existing columns with these three names are replaced; all
    others pass through.
    """
    counts_col = unique_column_name(documents, "measured")
    counts = col(counts_col)
    violations = [when(rule.is_broken(counts), rule.measure) for rule in rules]
    failed = array_compact(array(*violations).cast("array<string>"))
    return (
        evaluate_once(
            documents, {counts_col: text_counts(null_to_empty(text), stop_words)}
        )
        .withColumns(
            {"counts": counts, "failed_rules": failed, "kept": size(failed) == 0}
        )
        .drop(counts_col)
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of word, character and line counts for the full text.

    Characters are counted as code points. Lines with no words are ignored, and a line is a
    duplicate if it equals an earlier line.
    """

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars(r"#*$%&|<>"),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_words_in_duplicate_trigrams(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return record(**{name: value.cast("long") for name, value in counts.items()})

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    line = rtrim(line, lit(" \t\r"))
    return line.endswith("...") | line.endswith("…")


def _count_words_in_duplicate_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Duplicates are found by sorting. For speed, trigrams are first sorted as packed integers, with
    the hash in the high bits and the position in the low bits. Only trigrams that share a hash are
    then sorted by their text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return record(run=concat_ws(" ", *get_trigram(start)), start=start)

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _items_with_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _items_with_duplicate_keys(
        transform(candidates, unpack_trigram), lambda trigram: trigram["run"]
    )
    positions = transform(
        duplicates, lambda trigram: sequence(trigram["start"], trigram["start"] + 2)
    )
    return when(size(words) > 3, size(array_distinct(flatten(positions)))).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The key must be their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_item = get(sorted_items, i - 1)
            next_item = get(sorted_items, i + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
