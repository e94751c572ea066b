"""All addresses, numbers and accounts in these tests are synthetic or published examples."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from airstrata.llm import queries
from airstrata.llm.corpus import read_table
from airstrata.llm.pii import HIGH_PRECISION_RECOGNIZERS, detect_pii, redact_pii
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_text_df


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = (
        digit * (i % 2 + 1) for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return (
        16 <= len(extract_digits(match)) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, validator) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if validator(match[0])
    ]


def reference_redaction(text, spans):
    parts, offset = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= offset:
            parts += text[offset:start], f"[{kind.upper()}]"
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


@pytest.fixture(scope="module")
def jumbles(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@.+- \n(0129😀é\ufeff",
        *("jo@ex.org", "10.0.0.255", "256", "00000000000007"),
        *("4111 1111 1111 1111", "+49 30 901820"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    return make_text_df(
        spark, [*texts, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "1.2.3.99999999999"]
    )


def test_spans_match_reference_regexes(jumbles):
    seen_kinds = set()
    for row in detect_pii(jumbles).collect():
        actual = [span[:3] for span in row.pii_spans if span.kind in REFERENCE_RULES]
        assert actual == reference_spans(row.text), repr(row.text)
        seen_kinds |= {kind for kind, _, _ in actual}
    assert seen_kinds == REFERENCE_RULES.keys()


def test_redaction_replaces_exact_union_of_spans(jumbles):
    redacted_df = redact_pii(
        jumbles.selectExpr("text", "text AS given"), HIGH_PRECISION_RECOGNIZERS
    )
    for text, original in redacted_df.collect():
        assert text == reference_redaction(original, reference_spans(original)), repr(
            original
        )


def test_remaining_recognizers_validate_checksums_and_context(spark):
    cases = {
        "to DE89 3704 0044 0532 0130 00 BIC X": "to [IBAN] BIC X",
        "to GB82WEST12345698765432.": "to [IBAN].",
        "to GB82WEST12345698765433.": None,
        "SSN 219-09-9999": "SSN [SSN]",
        "SSN 000-09-9999": None,
        "order 219-09-9999": None,
        "my Amex 3782 822463 10005": "my Amex [SHORT_CARD]",
        "my Amex 3782 822463 10006": None,
        "lot 3782 822463 10005": None,
        "TÉLÉPHONE: (202) 555-0143": "TÉLÉPHONE: [LOCAL_PHONE]",
        "between 1914-1918 and later": None,
        "phone" + " far" * 20 + " (202) 555-0143": None,
    }
    rows = redact_pii(make_text_df(spark, list(cases))).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        redacted or original for original, redacted in cases.items()
    ]


def test_context_adjusts_score_without_dropping_high_precision_matches(spark):
    texts = ["version 10.1.2.3", "see 10.1.2.3", "10.1.2.3 is the server"]
    rows = detect_pii(make_text_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.pii_spans[0].score for row in rows] == [0.55, 0.75, 1.0]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "x@" + "a." * 100_000 + "b",
        "é a@b.cc" * 20_000,
    ]
    rows = redact_pii(make_text_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [*texts[:2], "[EMAIL]", "é [EMAIL]" * 20_000]


def test_handles_edge_cases_and_conflicting_columns(odd_documents, no_documents):
    rows = detect_pii(odd_documents).collect()
    assert [row.pii_spans for row in rows] == [[]] * len(EDGE_CASE_DOCUMENTS)
    assert redact_pii(odd_documents).exceptAll(odd_documents).collect() == []
    assert detect_pii(redact_pii(no_documents)).collect() == []


def test_query_hashes_spans_without_python_udfs_or_shuffle(spark, corpus_folder):
    result = queries.personal_data_spans(spark, corpus_folder)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    for row in result.join(
        read_table(spark, corpus_folder, "documents"), "doc_id"
    ).collect():
        spans = reference_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.spans.startswith(serialized_spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
