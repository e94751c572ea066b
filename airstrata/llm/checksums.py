"""Validators that tell real identifiers from look-alikes, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    when,
)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """The check of payment cards: with every second digit doubled, the digit sum ends in 0."""

    def contribution(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    from_right = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    terms = transform(from_right, contribution)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """The check of IBANs: with the first four signs moved last and A as 10, the remainder is 1."""

    def append(remainder: Column, sign: Column) -> Column:
        number = conv(sign, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), append) == 1
    )


def has_octets(value: Column) -> Column:
    """Whether every dot-separated part is a number up to 255."""
    parts = split(value, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def is_issued_ssn(value: Column) -> Column:
    """Whether a social security number avoids the groups that are never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")
