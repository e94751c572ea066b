"""Finding and redacting personal data with built-in expressions: no shuffle and no Python.

A pattern proposes spans, a validator confirms them, and the words around a span move its score.
Distinctive kinds are reported in any context. Ambiguous ones, such as a phone number without a
country code, need a cue nearby or can be vetoed by a contrary one.

The patterns never backtrack across a run, and no step searches the text anew for each span, so
work stays close to linear even for a text that is one long number or a list of addresses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    substring,
    transform,
    upper,
    when,
)

from airstrata.llm import checksums
from airstrata.llm.columns import let, null_to_empty, record, prefix_sums

MIN_SCORE = 0.5
NEGATIVE_CUE_PENALTY = 0.3
CONTRARY_CUE_PENALTY = 0.2
CONTEXT_CHARACTERS = 40
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. Cues are regular alternatives, matched as whole words in any case.

    A text in which the cheap pattern ``needs`` is not found is not searched any further.
    """

    kind: str
    pattern: str
    score: float
    cues: str
    confirm: Callable[[Column], Column] = isnotnull
    needs: str = "[0-9]"


def _digit_count_validator(fewest: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.length(checksums.extract_digits(match)).between(fewest, most)


def _card_number_validator(fewest: int, most: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(fewest, most)(
        match
    ) & checksums.passes_luhn(match)


# The countries of the European payment area by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DIGIT_RUN = "[0-9](?:[ -]?[0-9])++"
_CARD_CUES = "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
_PHONE_CUES = (
    "phone|telephone|tel|mobile|call|fax|telefon|handy|téléphone|teléfono|móvil"
)
NEGATIVE_CUES = "version|release|build|order|invoice|serial|isbn|ean|sku|tracking"

HIGH_PRECISION_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        cues="mail|email|contact|kontakt|courriel|correo",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.75,
        cues="ip|address|host|server|client|adresse|dirección",
        confirm=checksums.has_octets,
    ),
    Recognizer(
        "card",
        _DIGIT_RUN,
        score=0.8,
        cues=_CARD_CUES,
        confirm=_card_number_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        cues=_PHONE_CUES,
        confirm=_digit_count_validator(8, 15),
    ),
)
RECOGNIZERS = (
    *HIGH_PRECISION_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        score=0.9,
        cues="iban|account|bank|konto|compte|cuenta",
        confirm=checksums.passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.55,
        cues="ssn|social security",
        confirm=checksums.is_issued_ssn,
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        score=0.35,
        cues=_CARD_CUES,
        confirm=_card_number_validator(13, 15),
    ),
    Recognizer(
        "local_phone",
        r"\+?\(?[0-9][ ().0-9-]+[0-9]",
        score=0.3,
        cues=_PHONE_CUES,
        confirm=lambda match: ~match.startswith("+")
        & _digit_count_validator(7, 12)(match),
    ),
)


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add ``pii_spans``: each find's ``kind``, ``start``, ``end`` and ``score``.

    Offsets count code points from 0, and the end is exclusive. Spans are ordered by recognizer,
    then by start; those of different kinds may overlap. A null or empty text has none. Every row is
    searched on its own, and an input column named ``pii_spans`` is replaced.
    """
    return documents.withColumn(
        "pii_spans", _find_spans(null_to_empty(text), recognizers, min_score)
    )


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Replace each find in the text by a marker such as ``[EMAIL]``, and change nothing else.

    Overlapping spans become one marker, that of the first. A null text stays null.
    """
    original = col(text)

    def redacted(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(original, spans)).otherwise(original)

    return documents.withColumn(
        text, let(_find_spans(original, recognizers, min_score), redacted)
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    needs = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def search(present: Column) -> Column:
        by_kind = [
            when(
                present[needs.index(recognizer.needs)],
                _find_validated_spans(text, recognizer),
            )
            for recognizer in recognizers
        ]
        spans = flatten(array_compact(array(*by_kind).cast(f"array<{SPANS_TYPE}>")))
        return F.filter(spans, lambda span: span["score"] >= min_score)

    return let(array(*(text.rlike(pattern) for pattern in needs)), search)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """A span per match, or null where the validator refuses it.

    The gaps between the matches give both the offsets, as running sums of lengths, and the context.
    """

    def locate(matches: Column, gaps: Column) -> Column:
        def span(match: Column, place: Column, end: Column) -> Column:
            reach = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ", right(gaps[place], reach), left(gaps[place + 1], reach)
            )
            found = record(
                kind=lit(recognizer.kind),
                start=end - F.length(match),
                end=end,
                score=_score_match(recognizer, context),
            )
            return when(recognizer.confirm(match), found)

        steps = transform(
            matches, lambda match, place: F.length(gaps[place]) + F.length(match)
        )
        return let(
            prefix_sums(steps),
            lambda ends: transform(
                matches, lambda match, place: span(match, place, ends[place])
            ),
        )

    def spans(matches: Column) -> Column:
        located = let(
            split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)
        )
        return when(size(matches) > 0, located)

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), spans)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def mentions(cues: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{cues})\b").cast("int")

    shift = NEGATIVE_CUE_PENALTY * mentions(
        recognizer.cues
    ) - CONTRARY_CUE_PENALTY * mentions(NEGATIVE_CUES)
    return least(F.round(recognizer.score + shift, 2), lit(1.0))


def _redact_spans(text: Column, spans: Column) -> Column:
    """The text with markers for the spans. As UTF-32 it can be cut anywhere without a scan."""

    def rebuild(wide: Column, borders: Column) -> Column:
        def piece(border: Column, place: Column) -> Column:
            following = coalesce(get(borders, place + 1)["at"] * 4, F.length(wide))
            kept = _from_utf32(wide, border["at"] * 4, following)
            marker = concat(lit("["), upper(border["kind"]), lit("]"))
            return when(border["step"] > 0, marker).otherwise(kept)

        head = _from_utf32(wide, lit(0), borders[0]["at"] * 4)
        return concat(head, array_join(transform(borders, piece), ""))

    return let(
        encode(text, "UTF-32"),
        lambda wide: let(
            _merged_span_boundaries(spans), lambda borders: rebuild(wide, borders)
        ),
    )


def _from_utf32(wide: Column, start: Column, end: Column) -> Column:
    # The decoder swallows a leading byte order mark, so it is given one that is not the text's own.
    marked = concat(lit(b"\x00\x00\xfe\xff"), substring(wide, start + 1, end - start))
    return decode(marked, "UTF-32")


def _merged_span_boundaries(spans: Column) -> Column:
    """Where the text enters (``step`` 1) and leaves (-1) the union of the spans, in order."""

    def both_ends(span: Column) -> Column:
        tie = {"longest_first": -span["end"], "kind": span["kind"]}
        return array(
            record(at=span["start"], step=lit(1), **tie),
            record(at=span["end"], step=lit(-1), **tie),
        )

    def outermost(borders: Column) -> Column:
        def at_ground(depths: Column) -> Column:
            return F.filter(
                borders,
                lambda border, place: depths[place] == (border["step"] > 0).cast("int"),
            )

        return let(prefix_sums(borders["step"]), at_ground)

    return let(sort_array(flatten(transform(spans, both_ends))), outermost)
