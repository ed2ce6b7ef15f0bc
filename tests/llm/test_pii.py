"""Tests for PII spans against reference regexes. All personal data is synthetic or a published test number."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from millrace.llm.pii import (
    BASE_RECOGNIZERS,
    find_personal_data,
    personal_data_report,
    redact_personal_data,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, uses_python_udf
from tests.support import (
    assert_same_result,
    get_physical_plan,
    collect_rows,
    collect_values,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]


def find_embedded_card_numbers(text: str) -> list[tuple]:
    """Find valid 16-digit card numbers inside longer digit sequences that the reference regex treats as one match."""
    runs = [
        run
        for run in re.finditer(REFERENCE_DETECTORS["card"][0], text)
        if len(run[0]) > 16
    ]
    matches = (
        match
        for run in runs
        for match in re.compile("[0-9]+").finditer(text, *run.span())
    )
    return [
        ("listed_card", *match.span())
        for match in matches
        if len(match[0]) == 16 and is_card(match[0])
    ]


def format_spans(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


@pytest.fixture
def spans_of(spark):
    """Return a function that lists the PII spans in each text as (kind, start, end, score) tuples."""

    def find_spans(*texts: str, **options) -> list[list[tuple]]:
        rows = collect_rows(
            find_personal_data(documents(spark, enumerate(texts)), **options)
        )
        return [[tuple(span.values()) for span in spans] for _, spans in rows]

    return find_spans


def test_spans_match_reference_regexes_on_random_texts(spans_of):
    fragments = [
        *"@@...  --++_(a😀٣0",
        "ab.c",
        "x@y.z",
        "12",
        "255",
        "256",
        "1.2.3",
        "0000000000007",
    ]
    fragments += ["4111 1111 1111 1111", " version ", " order "]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    expected = [reference_spans(text) for text in texts]
    assert [
        [span[:3] for span in spans]
        for spans in spans_of(*texts, recognizers=BASE_RECOGNIZERS)
    ] == expected
    assert {
        span[0] for spans in expected for span in spans
    } == REFERENCE_DETECTORS.keys()


def test_sample_report_matches_reference_without_python_udf_or_shuffle(
    spark, sample_dir, sample
):
    report = personal_data_report(spark, sample_dir)
    texts = sample("documents", "text")
    assert not uses_python_udf(report) and "Exchange" not in get_physical_plan(report)
    for (doc_id, *fields), expected_id in zip(
        collect_rows(report), sorted(texts), strict=True
    ):
        spans = reference_spans(texts[expected_id])
        all_spans = format_spans(
            [*spans, *find_embedded_card_numbers(texts[expected_id])]
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert [doc_id, *fields] == [
            expected_id,
            *counts,
            sha256(format_spans(spans).encode()).hexdigest(),
            all_spans,
        ]


def test_validates_iban_ipv6_and_ssn_matches(spans_of):
    expected_kinds = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "BE68 5390 0754 7034 FROM HERE": ["iban"],
        "DE89370400440532013000": ["iban"],
        "DE89370400440532013001": [],
        "2001:db8::8a2e:370:7334": ["ipv6"],
        "at 12:30:45, std::abc::def": [],
        "SSN 078-05-1120": ["ssn"],
        "SSN 666-05-1120": [],
    }
    assert [[span[0] for span in spans] for spans in spans_of(*expected_kinds)] == list(
        expected_kinds.values()
    )


def test_fully_redacts_alternate_formats_and_values_adjacent_to_numbers(spark):
    expected = {
        "4111 1111 1111 1111 12/26": "<CARD> 12/26",
        "amex 2024 3782 822463 10005 1234": "amex 2024 <CARD> 1234",
        "4111111111111111 5500005555555559": "<CARD> <CARD>",
        "card 4111.1111.1111.1111.": "card <CARD>.",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "<IBAN>",
        "pay BE68 5390 0754 7034 2024 now": "pay <IBAN> 2024 now",
        "de89 3704 0044 0532 0130 00, DE89-3704-0044-0532-0130-00": "<IBAN>, <IBAN>",
        "call +1 202 555 0143 2024-01-06": "call <PHONE> 2024-01-06",
        "jörg@müller.example, josé@example.com": "<EMAIL>, <EMAIL>",
        "請寄到a@example.com謝謝": "請寄到<EMAIL>謝謝",
    }
    rows = collect_rows(
        redact_personal_data(documents(spark, enumerate(expected))), "doc_id", "text"
    )
    assert [text for _, text in rows] == list(expected.values())


def test_alternate_formats_add_no_false_positives_or_duplicate_spans(spans_of):
    expected_kinds = {
        "years 4111 1111 1111 1111 2020 2021": [],
        "card 4111 1111 1111 1112 10/26": [],
        "0.4111111111111111 0000.5": [],
        "BE68 5390 0754 7035 2024": [],
        "+1 202 555 0143 2024-01-06": [],
        "card 4111 1111 1111 1111, 4111111111111111": ["card", "card"],
        "call +1 202 555 0143 or a@example.com": ["email", "phone"],
    }
    assert [[span[0] for span in spans] for spans in spans_of(*expected_kinds)] == list(
        expected_kinds.values()
    )


def test_context_words_adjust_score(spans_of):
    expected_scores = {
        "192.0.2.1": [0.6],
        "Server 192.0.2.1": [0.95],
        "192.0.2.1 is the VERSION": [0.4],
        "server" + " " * 50 + "192.0.2.1 observer": [0.6],
        "call (202) 555-0143": [0.55],
        "call +1 (202) 555-0143": [0.95],
        "(202) 555-0143": [],
    }
    assert [
        [span[3] for span in spans] for spans in spans_of(*expected_scores)
    ] == list(expected_scores.values())


def test_handles_long_repetitive_texts_and_many_spans(spans_of):
    long_texts = [
        "a" * 10**6 + " @",
        "1 " * 10**5,
        "1" * 10**6 + ".1",
        "+1" + "(" * 10**6,
        "a@b" + ".c" * 10**5,
    ]
    *long_text_spans, email_spans = spans_of(*long_texts, "é a@b.c " * 30_000)
    assert [len(spans) for spans in long_text_spans] == [0, 0, 0, 0, 1]
    assert [span[1:3] for span in email_spans] == [
        (offset + 2, offset + 7) for offset in range(0, 240_000, 8)
    ]


def test_redaction_replaces_only_detected_spans(spark):
    expected = {
        "😀 a@example.com\ufeff, 192.0.2.1": "😀 <EMAIL>\ufeff, <IP>",
        "\ufeffa@192.0.2.1 b": "\ufeff<EMAIL> b",
        "+4222222222222 x 4111111111111112": "<PHONE> x 4111111111111112",
        "a@b.c " * 1000: "<EMAIL> " * 1000,
    }
    rows = collect_rows(
        redact_personal_data(documents(spark, enumerate(expected))), "doc_id", "text"
    )
    assert [text for _, text in rows] == list(expected.values())


def test_edge_case_rows_have_no_spans_and_are_unchanged(odd_docs, no_docs):
    assert collect_values(find_personal_data(odd_docs), "spans") == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert_same_result(redact_personal_data(odd_docs), odd_docs)
    assert find_personal_data(no_docs).isEmpty()
