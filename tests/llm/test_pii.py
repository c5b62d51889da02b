"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.pii import detect_pii, redact, train_pii_model
from shoptrail.llm.pii_spans import generate_candidates, find_strict_spans
from tests.llm.samples import documents, prose
from tests.samples import collect_dicts, table, collect_sorted_tuples

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    "_",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "0",
    "25",
    "256",
    "1.2.",
    "5550100",
    CARD_NUMBER,
]


def digits(value: str) -> list[int]:
    return [int(char) for char in reversed(value) if char.isdigit()]


def is_luhn_valid(value: str) -> bool:
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(digits(value)[::2]) + sum(doubled[d] for d in digits(value)[1::2])
    ) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference_regexes(text):
    assert list(find_strict_spans(text)) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize("piece", ["a", "1", "a.", "dot ", ":"])
def test_repetitive_input_does_not_cause_catastrophic_backtracking(piece):
    text = f"{piece * 200_000} @ 1"
    assert not list(find_strict_spans(text))
    assert not list(generate_candidates(text))


def make_annotated_texts(count: int, seed: int) -> list[tuple[str, list[dict]]]:
    """Generate labeled texts where only the preceding word distinguishes PII from non-PII."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        phone = f"{rng.randint(200, 999)}-555-{rng.randint(1000, 9999)}"
        date = f"{rng.randint(1950, 2020)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"
        kind, keyword, value = rng.choice(
            [
                ("phone", "call", phone),
                (None, "order", phone),
                ("birthdate", "born", date),
                (None, "on", date),
            ]
        )
        prefix = f"{prose(n % 9, (seed, n))} {keyword} "
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        rows.append((f"{prefix}{value} today", spans))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return train_pii_model(
        table(spark, schema, [*make_annotated_texts(400, 0), (None, []), ("", None)])
    )


def test_detects_pii_from_context_in_unseen_texts(spark, model):
    holdout = make_annotated_texts(200, 1)
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(holdout)])
    rows = collect_dicts(detect_pii(docs_df, model).orderBy("doc_id"))
    detected_spans = [
        [{key: s[key] for key in ("kind", "start", "end")} for s in row["spans"]]
        for row in rows
    ]
    assert detected_spans == [spans for _, spans in holdout]


def test_redacts_all_spans_and_preserves_other_content(spark, model):
    long_text = prose(300_000, 0)
    cases = [
        (None, None, None),
        (1, "", ""),
        *[(2, "😀 a.b@example.org, 10.0.0.1!", "😀 [EMAIL], [IP]!")] * 2,
        (3, f"{CARD_NUMBER} or 10.0.0.1@example.org", "[CARD] or [EMAIL]"),
        (
            4,
            "call 212-555-0100 about order 212-555-0199",
            "call [PHONE] about order 212-555-0199",
        ),
        (5, f"{long_text} +1 (212) 555-0100", f"{long_text} [PHONE]"),
    ]
    redacted_df = redact(documents(spark, [case[:2] for case in cases]), model)
    assert collect_sorted_tuples(redacted_df) == collect_sorted_tuples(
        documents(spark, [case[::2] for case in cases])
    )
    assert detect_pii(documents(spark, []), model).count() == 0
