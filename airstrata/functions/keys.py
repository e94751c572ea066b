"""Expressions for hash keys and sort keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    overlay,
    replace,
    struct,
    xxhash64,
)


def row_hash(*values: Column) -> Column:
    """Return a deterministic MD5 hash of the values as 32 lowercase hexadecimal digits.

    The hash input is a CSV line with every non-null value quoted. This distinguishes null from
    the empty string and keeps the boundaries between adjacent values unambiguous.
    """
    quote = lit('"')
    escaped_quote = lit('""')
    empty = lit("")
    escaped = (replace(value.cast("string"), quote, escaped_quote) for value in values)
    fields = (coalesce(concat(quote, text, quote), empty) for text in escaped)
    return md5(concat_ws(",", *fields))


def content_uuid(*values: Column) -> Column:
    """Return a deterministic UUID (RFC 9562 version 8) containing a 120-bit hash of the values.

    The values are hashed directly with two seeds, which is far cheaper than casting them to
    strings. ``xxhash64`` skips nulls, so a null mask is included in the hash input.
    """
    null_mask = array(*(value.isNull() for value in values))
    hashes = (xxhash64(lit(seed), null_mask, *values).cast("string") for seed in (1, 2))
    uuid = md5(concat_ws(",", *hashes))
    # Insert the dashes and set the variant and version digits, working from right to left.
    for position, replacement in ((21, "-"), (17, "-8"), (13, "-8"), (9, "-")):
        uuid = overlay(uuid, lit(replacement), position, len(replacement) - 1)
    return uuid


def nulls_last_sort_key(*column_names: str) -> Column:
    """Build a struct that sorts by the given columns in ascending order with nulls last.

    It lets ``min_by`` and ``max_by`` select a row by several columns before any shuffle.
    """
    fields = []
    for name in column_names:
        fields += [col(name).isNull().alias(f"{name}_is_null"), col(name)]
    return struct(*fields)
