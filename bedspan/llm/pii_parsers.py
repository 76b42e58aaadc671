"""Small deterministic parsers that expand an anchor into a PII span and validate it.

Each parser takes the ASCII-lowercased text, the anchor's `start` and `end` offsets, and `floor`,
the offset where its previous attempt ended. It reads only the text around the anchor.
"""

import ipaddress
import re
import string
from typing import NamedTuple

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+")
_DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE_NUMBER = re.compile(r"[ ().0-9-]*")
_PHONE_NUMBER_IN_URI = re.compile(r"[().0-9-]*[0-9]")
_HEX_GROUP_CHARS = frozenset("0123456789abcdef:")
_HEX_GROUPS = re.compile(r"[0-9a-f:]*")
_URL_CREDENTIALS = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@[a-z0-9])")
_NUMBER_LABEL = re.compile(r"(?: ?(?:number|no\.?|#))?[ :=]{1,3}")
_IBAN = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")
_SOCIAL_SECURITY = re.compile(
    r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b"
)
_SECRET_ASSIGNMENT = re.compile(
    r"""["']? ?[:=] ?["']?([a-z0-9_+/=!#$%&*@^~-]{8,256})"""
)
_HOUSE_NUMBER_AND_STREET = re.compile(r"(?<![\w.,-])[0-9]{1,4}[a-z]?(?: [a-z']+){1,3}$")
_MAX_STREET_NAME_LENGTH = 64


class ParseResult(NamedTuple):
    """The span a parser consumed and whether it passed validation."""

    start: int
    end: int
    is_valid: bool = False


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, an at-sign and a domain of two or more labels."""
    span_start = _find_run_start(text, start, floor, _EMAIL_LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        ParseResult(span_start, domain.end(), True)
        if domain and span_start < start
        else ParseResult(start, end)
    )


def masked_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an obfuscated email address that uses [at] or (at), and optionally [dot] or (dot)."""
    local_end = start - text.endswith(" ", 0, start)
    span_start = _find_run_start(text, local_end, floor, _EMAIL_LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        ParseResult(span_start, domain.end(), True)
        if domain and span_start < local_end
        else ParseResult(start, end)
    )


def ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    in_range = all(len(octet) == 3 and octet <= "255" for octet in octets)
    return ParseResult(*match.span(), len(octets) == 4 and in_range)


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a well-formed IPv6 address with at least three non-empty hex groups."""
    span_start = _find_run_start(text, start, floor, _HEX_GROUP_CHARS)
    span_end = _HEX_GROUPS.match(text, end).end()
    groups = text[span_start:span_end].split(":")
    if sum(map(bool, groups)) < 3 or not _has_word_boundaries(
        text, span_start, span_end
    ):
        return ParseResult(span_start, span_end)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return ParseResult(span_start, span_end)
    return ParseResult(span_start, span_end, True)


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a Luhn-valid card number of 16 to 19 digits, allowing single spaces or hyphens."""
    match = _SPACED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return ParseResult(*match.span(), 16 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number: "+" and 8 to 15 digits, allowing spaces, dots, hyphens and parentheses."""
    span_end = end + len(_PHONE_NUMBER.match(text, end)[0].rstrip(" ().-"))
    return ParseResult(
        start, span_end, 8 <= len(_extract_digits(text[start:span_end])) <= 15
    )


def phone_link(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number without a country code from a tel:, sms: or fax: URI."""
    match = _PHONE_NUMBER_IN_URI.match(text, end)
    if not match or _is_word_char(text, start - 1):
        return ParseResult(start, end)
    return ParseResult(*match.span(), 7 <= len(_extract_digits(match[0])) <= 15)


def login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the username:password credentials between a URL's scheme and host."""
    match = _URL_CREDENTIALS.match(text, end)
    return ParseResult(*match.span(), True) if match else ParseResult(start, end)


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the longest IBAN after the keyword that passes the mod-97 checksum."""
    match = _match_after_keyword(text, start, end, _IBAN)
    for span_end in range(match.end(), match.start() + 14, -1) if match else ():
        candidate = text[match.start() : span_end].replace(" ", "")
        rearranged = "".join(
            str(int(char, 36)) for char in candidate[4:] + candidate[:4]
        )
        at_word_end = _is_word_char(text, span_end - 1) and not _is_word_char(
            text, span_end
        )
        if len(candidate) >= 15 and at_word_end and int(rearranged) % 97 == 1:
            return ParseResult(match.start(), span_end, True)
    return ParseResult(start, end)


def account(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an account number of 6 to 20 digits directly after an account keyword."""
    match = _match_after_keyword(text, start, end, _SPACED_DIGITS)
    if not match:
        return ParseResult(start, end)
    return ParseResult(*match.span(), 6 <= len(_extract_digits(match[0])) <= 20)


def social_security(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a US Social Security number directly after its keyword, rejecting unissued ranges."""
    match = _match_after_keyword(text, start, end, _SOCIAL_SECURITY)
    return ParseResult(*match.span(), True) if match else ParseResult(start, end)


def secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a secret assigned to a key such as "password". It must contain letters and digits."""
    match = _SECRET_ASSIGNMENT.match(text, end)
    if not match:
        return ParseResult(start, end)
    return ParseResult(
        *match.span(1),
        bool(_extract_digits(match[1])) and any(map(str.isalpha, match[1]))
    )


def street(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a street address: a house number, one to three words and a street suffix."""
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
    )
    if not match or _is_word_char(text, end):
        return ParseResult(start, end)
    return ParseResult(match.start(), end, True)


def _find_run_start(text: str, end: int, floor: int, chars: frozenset[str]) -> int:
    while end > floor and text[end - 1] in chars:
        end -= 1
    return end


def _match_after_keyword(
    text: str, start: int, end: int, pattern: re.Pattern
) -> re.Match | None:
    label = None if _is_word_char(text, start - 1) else _NUMBER_LABEL.match(text, end)
    return label and pattern.match(text, label.end())


def _is_word_char(text: str, position: int) -> bool:
    return 0 <= position < len(text) and text[position].isalnum()


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not _is_word_char(text, start - 1) and not _is_word_char(text, end)


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[-1::-2] + doubled)) % 10 == 0
