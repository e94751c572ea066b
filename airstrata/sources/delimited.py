"""Parse delimited text into typed records and report field-level parse errors.

Spark's CSV reader is too permissive to validate a load: it reads the decimal ``1,5`` as 15, skips
blank lines, repairs stray quotes, ends a line at U+FFFF and does not check columns that a query
prunes. Instead, a single regex validates and splits each line, and all numbers are parsed strictly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    get,
    inline,
    lit,
    regexp_extract_all,
    replace,
    struct,
    when,
)

from airstrata.functions.parsing import parse_field
from airstrata.functions.values import any_of
from airstrata.operators.projection import evaluate_once

QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


@dataclass(frozen=True)
class DelimitedFormat:
    """A delimited file format with a positional schema. Fields may be double-quoted."""

    fields: Mapping[str, str]
    separator: str = ","

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Replace ``line_text`` with the typed fields and ``is_bad``. Empty fields become null."""
        passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
        return self._split(lines_df).select(
            *passthrough_columns, *self.fields, self._is_bad.alias("is_bad")
        )

    def faults(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per parse error, with ``field_no`` and ``field_text`` replacing the line.

        A line with the wrong field count or a misplaced quote has one error, reported as field 0.
        Other lines have one error per field (1-based) that cannot be parsed as its data type.
        """

        def build_error(field_no: int, text: Column) -> Column:
            return struct(lit(field_no).alias("field_no"), text.alias("field_text"))

        field_numbers = {
            name: field_no for field_no, name in enumerate(self.fields, start=1)
        }
        field_errors = [
            when(
                is_invalid,
                build_error(field_numbers[name], _unescape_quotes(self._texts[name])),
            )
            for name, is_invalid in self._misfits.items()
        ]
        line_error = when(
            col("_texts").isNull(), build_error(0, lit(None).cast("string"))
        )
        passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
        return (
            self._split(lines_df)
            .filter(self._is_bad)
            .select(
                *passthrough_columns,
                inline(array_compact(array(line_error, *field_errors))),
            )
        )

    def is_quoted_soundly(self, line: Column) -> Column:
        """Return whether a line has valid quoting, regardless of its field count."""
        return line.rlike(
            rf"\A{self._field}(?:{re.escape(self.separator)}{self._field})*+\z"
        )

    def _split(self, lines_df: DataFrame) -> DataFrame:
        """Add the typed fields and ``_texts``, the unquoted field strings (null if malformed).

        Each line is scanned once. Every match is anchored to the end of the previous one, so
        matching stops at the first error. A lone quote, which is never a valid field, is appended
        as a sentinel: it appears after the last field only if all fields were well-formed. The
        regex strips the enclosing quotes itself, because a higher-order function over the array
        would not use code generation.
        """
        separator = re.escape(self.separator)
        quoted_pattern = f'(?<="){QUOTED_CONTENT_PATTERN}(?="{separator})'
        unquoted_pattern = f'(?<!")[^"{separator}]*+(?={separator})'
        field_pattern = (
            rf'\G(?:"(?!\z))?+({unquoted_pattern}|{quoted_pattern}|"\z)"?+{separator}?+'
        )
        line_with_sentinel = concat("line_text", lit(f'{self.separator}"'))
        matched_df = lines_df.withColumn(
            "_matches", regexp_extract_all(line_with_sentinel, lit(field_pattern))
        )
        field_texts = when(get("_matches", len(self.fields)) == '"', col("_matches"))
        return evaluate_once(matched_df, {"_texts": field_texts}).withColumns(
            self._values
        )

    @property
    def _field(self) -> str:
        return rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^"{re.escape(self.separator)}]*+)'

    @cached_property
    def _texts(self) -> dict[str, Column]:
        return {name: col("_texts")[index] for index, name in enumerate(self.fields)}

    @cached_property
    def _values(self) -> dict[str, Column]:
        return {
            name: (
                _unescape_quotes(text)
                if data_type == "string"
                else parse_field(text, data_type)
            )
            for (name, data_type), text in zip(
                self.fields.items(), self._texts.values()
            )
        }

    @cached_property
    def _misfits(self) -> dict[str, Column]:
        return {
            name: (self._texts[name] != "") & col(name).isNull()
            for name, data_type in self.fields.items()
            if data_type != "string"
        }

    @cached_property
    def _is_bad(self) -> Column:
        return col("_texts").isNull() | any_of(self._misfits.values())


def _unescape_quotes(text: Column) -> Column:
    return when(text != "", replace(text, lit('""'), lit('"')))
