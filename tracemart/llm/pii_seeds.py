"""Rule-based PII detection. All regexes are ASCII, so they run directly on UTF-8 bytes."""

import re
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

_LOCAL_PART_CHARS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")

# IP addresses, card numbers and phone numbers all fall within these runs, so one scan of the text covers all three.
_NUMERIC_RUN = re.compile(rb"[+0-9][0-9 ().+-]{6,}")
_IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

# A secret is a long value that contains a digit and is assigned to a common credential name.
_ASSIGNED_VALUE = re.compile(
    rb"""[=:] ?["']?((?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,})"""
)
_CREDENTIAL_NAME = re.compile(
    rb"""(?i)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']? ?\Z"""
)
_MAX_CREDENTIAL_NAME_LENGTH = 12

_LUHN_DOUBLED_DIGITS = bytes.maketrans(b"0123456789", b"0246813579")


def _extract_digits(match: bytes) -> bytes:
    return match.translate(None, b" ().+-")


def _is_ip(match: bytes) -> bool:
    return all(
        len(octet := raw_octet.lstrip(b"0")) <= 3 and int(b"0" + octet) <= 255
        for raw_octet in match.split(b".")
    )


def _is_card(match: bytes) -> bool:
    digits = _extract_digits(match)
    luhn_sum = (
        sum(digits[::-2])
        + sum(digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS))
        - ord("0") * len(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def _find_emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backward from each ``@``. A forward search would be quadratic in word length."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def find_seeds(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each match, using byte offsets.

    Matches of the same kind are leftmost and non-overlapping; matches of different kinds may overlap.
    IP octets must be at most 255, cards must have 12 to 19 digits and pass the Luhn check, and phone numbers must have
    9 to 15 digits. A match that fails validation is dropped, and its substrings are not retried.
    """
    yield from (("email", start, end) for start, end in _find_emails(text))
    for run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text, *run.span())
                if is_valid(match[0])
            )
    for assignment in _ASSIGNED_VALUE.finditer(text):
        if _CREDENTIAL_NAME.search(
            text,
            max(assignment.start() - _MAX_CREDENTIAL_NAME_LENGTH, 0),
            assignment.start(),
        ):
            yield SECRET, *assignment.span(1)
