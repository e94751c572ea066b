"""Scalar conversions and validation checks used by the warehouse."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    rint,
    rtrim,
    when,
)

INT_RANGE = (-(2**31), 2**31 - 1)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def round_half_even(value: Column) -> Column:
    """Round a float to an int, half to even: 2.5 becomes 2 and 3.5 becomes 4.

    Values matching ``overflows_int`` become null instead of raising an error, since Spark may
    evaluate this expression before the filter that drops them.
    """
    return rint(value).try_cast("int")


def coerce(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a value on insert, rounding fractions that a plain cast would truncate.

    As in SQL databases, floats round half to even and decimals round half away from zero.
    """
    if target_type in ("int", "bigint"):
        if source_type in ("float", "double"):
            value = rint(value)
        elif source_type.startswith("decimal"):
            value = F.round(value)
    return value if source_type == target_type else value.cast(target_type)


def overflows_int(value: Column) -> Column:
    """Return whether a float is NaN or outside the int range after rounding."""
    return ~rint(value).between(*INT_RANGE)


def flag_to_boolean(flag: Column) -> Column:
    """Return false for 0 and true for any other value, including null."""
    return ~flag.eqNullSafe(0)


def decode(code: Column, labels: Mapping[str, str], default: str) -> Column:
    """Map a code to its label, using ``default`` for null and unmapped codes."""
    cases = (when(code == key, label) for key, label in labels.items())
    return coalesce(*cases, lit(default))


def text_length(text: Column) -> Column:
    """Return the length used for column limit checks: code points, excluding trailing spaces."""
    return length(rtrim(text))


def any_exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Return whether any of the given columns exceeds its maximum length.

    Byte length is checked first because it is much cheaper than counting code points.
    """
    return any_of(
        (octet_length(name) > max_length) & (text_length(col(name)) > max_length)
        for name, max_length in max_lengths.items()
    )
