"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    floor,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression referenced inside a ``transform`` or ``filter`` lambda is otherwise re-evaluated
    for each element, which takes quadratic time on long texts.
    """
    return transform(array(value), body)[0]


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty integer array.

    Uses a Hillis-Steele scan, which takes O(n log n) operations instead of O(n^2).
    """

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        shifted = F.slice(concat(array_repeat(lit(0), offset), sums), 1, size(sums))
        return zip_with(sums, shifted, lambda x, y: x + y)

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(values))))
        return aggregate(steps, values, add_shifted)

    return let(numbers, scan)


def uniform_hash(*values: Column | str) -> Column:
    """Hash the values to a uniform number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)
