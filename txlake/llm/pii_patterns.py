"""Rule-based PII detection using regexes and check digits. Each search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A labelled text range, measured in code points, with an exclusive `end`."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit for the preceding digits."""
    return (
        sum(map(int, digits[::-2]))
        + sum(LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by extending each domain match back over its local part, stopping at the previous address."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def _is_ip(found: str) -> bool:
    return all(
        len(octet := digits.lstrip("0")) < 3 or (len(octet) == 3 and octet <= "255")
        for digits in found.split(".")
    )


def _is_card(found: str) -> bool:
    return 16 <= len(digits := _NON_DIGIT_PATTERN.sub("", found)) <= 19 and passes_luhn(
        digits
    )


def _is_phone(found: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", found)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Matches that fail validation are dropped, not retried."""
    spans = [Span("email", *bounds) for bounds in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
