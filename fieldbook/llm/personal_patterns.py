"""Detect unambiguous personal data (PII) with regex patterns and validators.

Matches are leftmost and do not overlap within a kind. A match that fails validation is discarded
entirely, and its substrings are not retried. Every pattern runs in linear time on any input.
"""

import re
from collections.abc import Iterator

KINDS = ["email", "ip", "card", "phone", "name", "address", "identifier", "secret"]
LABELS = {kind: label for label, kind in enumerate(KINDS, 1)}

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def _extract_digits(text: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", text)


def _is_email(text: bytes) -> bool:
    return b"@" in text


def _is_ip(text: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in text.split(b"."))
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card(text: bytes) -> bool:
    digits = [digit - ord("0") for digit in reversed(_extract_digits(text))]
    checksum = sum(digits[::2]) + sum(
        LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: bytes) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# The email pattern also consumes a local part with no domain, so its suffixes are not rescanned.
PATTERNS = {
    "email": (
        rb"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
        _is_email,
    ),
    "ip": (rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (rb"[0-9](?:[ -]?[0-9]++)+", _is_card),
    "phone": (rb"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}


def find_pattern_spans(text: bytes) -> Iterator[tuple[int, int, int]]:
    """Yield the label and byte offsets of each match in UTF-8 text, ordered by kind, then start."""
    for kind, (pattern, is_valid) in PATTERNS.items():
        if kind != "email" or b"@" in text:
            matches = (
                match for match in re.finditer(pattern, text) if is_valid(match[0])
            )
            yield from ((LABELS[kind], *match.span()) for match in matches)
