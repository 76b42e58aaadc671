"""Tests for anchor-expansion PII detection against reference regular expressions.

All addresses, numbers and secrets in this file are synthetic.
"""

import random
import re

from bedspan.llm.pii import detect_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(divmod(digit << n % 2, 10))
        for n, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def by_patterns(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_core_pii_types_match_reference_regexes_on_fuzzed_text(spark):
    fragments = [
        *"@@..  -+()%_:😀é٣İ\n019",
        "A",
        "b.c",
        "x@y.z",
        "1.2.3",
        "255",
        "256",
        "007",
        "+49 30",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4000-0000-0000-0002",
        "555-0100",
        "tel:",
        "token=",
        "[at]",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(5000)
    ] + EDGE_CASE_TEXTS
    actual = collect_by_doc_id(detect_pii(make_documents_df(spark, enumerate(texts))))
    core_spans = [
        [span for span in actual[n].spans if span.kind in RULES]
        for n in range(len(texts))
    ]
    assert core_spans == list(map(by_patterns, texts))
    assert {span.kind for spans in core_spans for span in spans} == set(RULES)


def test_context_keywords_and_uri_schemes_produce_validated_spans(spark):
    cases = {
        "IBAN: DE89 3704 0044 0532 0130 00 please": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "IBAN: DE88 3704 0044 0532 0130 00": [],
        "my Account no. 12-345678.": [("account", "12-345678")],
        "on account 12 of the subaccount 12345678": [],
        "SSN 123-45-6789, ssn 000-45-6789": [("ssn", "123-45-6789")],
        "ftp://ann:s3cret@host/ or http://host:80/": [("login", "ann:s3cret")],
        "call tel:555-0100, not hotel:5550100": [("phone_link", "555-0100")],
        "to ann.b [at] example [dot] org now": [
            ("masked_email", "ann.b [at] example [dot] org")
        ],
        'api_key = "abc123def456" and a token: gesture': [("secret", "abc123def456")],
        "from 2001:db8::8a2e:7334 at 12:30:45 in std::abc": [
            ("ipv6", "2001:db8::8a2e:7334")
        ],
        "at 221B Made Up Street, down the road": [("street", "221B Made Up Street")],
    }
    rows = detect_pii(make_documents_df(spark, enumerate(cases))).collect()
    assert {
        r.text: [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in rows
    } == cases


def test_long_adversarial_texts_are_fully_scanned_in_linear_time(spark):
    fragments = [
        "a",
        "1",
        "1.",
        "@",
        "a@a",
        "+1 ",
        ":",
        "://",
        "://a:",
        "iban ",
        "a[at]",
        " road",
    ]
    texts = [fragment * 100_000 + "\nann@example.org" for fragment in fragments]
    for row in detect_pii(make_documents_df(spark, enumerate(texts))).collect():
        assert row.spans[0] == ("email", len(row.text) - 15, len(row.text))


def test_preserves_all_rows_and_passthrough_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "a@b.c")] * 2), "spans"
    )
    assert (
        detect_pii(docs).collect() == [(None, "a@b.c", [("email", 0, 5)], "mine")] * 2
    )
    assert detect_pii(make_documents_df(spark, [])).collect() == []
