"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes and keywords.
Parsers run only at those anchors, to find the span boundaries and validate the match. Plain prose
costs one automaton step per character, and the worst-case running time is linear in text length.
"""

import string
from collections import defaultdict
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, struct, transform, upper

from bedspan.llm import pii_parsers as parsers
from bedspan.llm.batches import text_udf

# Maps each PII kind to its parser and trigger anchors. Entry order determines output order.
KINDS = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip, string.digits),
    "card": (parsers.card, string.digits),
    "phone": (parsers.phone, [f"+{digit}" for digit in string.digits]),
    "account": (parsers.account, ["account", "acct", "konto", "compte", "cuenta"]),
    "iban": (parsers.iban, ["iban"]),
    "ipv6": (parsers.ipv6, [":"]),
    "login": (parsers.login, ["://"]),
    "masked_email": (parsers.masked_email, ["[at]", "(at)"]),
    "phone_link": (parsers.phone_link, ["tel:", "sms:", "fax:"]),
    "secret": (
        parsers.secret,
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
    ),
    "ssn": (parsers.social_security, ["ssn", "social security"]),
    "street": (parsers.street, [" street", " avenue", " road", " boulevard", " lane"]),
}

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add or replace a `spans` column with the PII in `text`. Keeps all rows, even duplicates."""
    return docs.withColumn("spans", pii_spans("text"))


def pii_spans(text: Column | str) -> Column:
    """Return an array column of the PII spans found in the full text.

    Each span is a (kind, start, end) struct with code point offsets and an exclusive `end`. Spans
    are ordered by kind as in `KINDS`, then by start. Within a kind, matches are leftmost and
    non-overlapping, and substrings of a candidate that fails validation are not retried. Spans of
    different kinds may overlap. Null or empty text yields an empty array.
    """

    def build_scanner():
        automaton = _build_anchor_automaton()

        def scan_texts(texts: pa.Array) -> pa.Array:
            lowercased = pc.ascii_lower(texts.fill_null("")).to_pylist()
            spans = [
                _expand_anchors(doc_text, automaton.iter(doc_text))
                for doc_text in lowercased
            ]
            return pa.array(spans, pa.list_(_SPAN_TYPE))

        return scan_texts

    spans_udf = text_udf(
        build_scanner, "array<struct<kind: string, start: long, end: long>>"
    )
    return spans_udf(text)


def masking_edits(spans: Column | str) -> Column:
    """Build edits for `apply_edits` that replace each span with a placeholder such as <EMAIL>."""

    def mask(span: Column) -> Column:
        placeholder = format_string("<%s>", upper(span["kind"])).alias("replacement")
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), placeholder
        )

    return transform(spans, mask)


def _build_anchor_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, (parse, anchors) in KINDS.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def _expand_anchors(
    text: str, anchors: Iterable[tuple[int, tuple]]
) -> list[tuple[str, int, int]]:
    cursors = defaultdict(int)
    spans = defaultdict(list)
    for last_idx, (length, kinds) in anchors:
        start, end = last_idx + 1 - length, last_idx + 1
        for kind, parse in kinds:
            if start >= cursors[kind]:
                result = parse(text, start, end, cursors[kind])
                cursors[kind] = result.end
                if result.is_valid:
                    spans[kind].append((kind, result.start, result.end))
    return [span for kind in KINDS for span in spans.get(kind, ())]
