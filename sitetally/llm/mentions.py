"""Detects known PII formats and other candidate identifiers in text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

# Anchor email matches at the @ and IP matches at the first digit of a number. This finds the same
# matches as searching from every position, but in linear time.
_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_GROUPS = r"\+?\(?[0-9]+(?:(?:\)? ?\(|\)?[ .-]|\))[0-9]+)+(?![\w@])"
_MIXED_WORD = r"(?=[\w.%+/-]*?[0-9@])[+@]?\w+(?:[@.%+/-]\w+)*"
_IDENTIFIER = re.compile(rf"(?<![\w@.%+/-])(?:{_DIGIT_GROUPS}|{_MIXED_WORD})")
_MIN_IDENTIFIER_LENGTH = 6
_MIN_IDENTIFIER_DIGITS = 4
_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 48


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def find_known_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, kind) for the valid leftmost, non-overlapping matches of each PII kind."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end(), "email"
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_mentions(text: str) -> Iterator[tuple[int, int, str | None]]:
    """Yield known PII spans, then other identifiers with an @ or several digits as kind `None`."""
    known_mask = bytearray(len(text))
    for start, end, kind in find_known_spans(text):
        known_mask[start:end] = b"\1" * (end - start)
        yield start, end, kind
    for match in _IDENTIFIER.finditer(text):
        value = match[0]
        is_candidate = (
            "@" in value or len(_extract_digits(value)) >= _MIN_IDENTIFIER_DIGITS
        )
        if (
            is_candidate
            and len(value) >= _MIN_IDENTIFIER_LENGTH
            and known_mask.find(1, *match.span()) < 0
        ):
            yield *match.span(), None


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's lexical patterns: nearby words around a typed or wildcard placeholder."""
    value = text[start:end]
    typed_placeholder = (
        "<handle>" if "@" in value else "<code>" if _WORD.search(value) else "<number>"
    )
    before = _WORD.findall(text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower())
    after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    templates = [
        (1, typed_placeholder, 0),
        (2, typed_placeholder, 0),
        (1, typed_placeholder, 1),
        (0, typed_placeholder, 2),
        (2, "<any>", 0),
    ]
    return [
        " ".join([*before[len(before) - num_before :], placeholder, *after[:num_after]])
        for num_before, placeholder, num_after in templates
        if num_before <= len(before) and num_after <= len(after)
    ]
