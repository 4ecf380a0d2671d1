"""Anchor strings for PII detection and the parsers that expand them into full matches.

A parser takes the text, the anchor's start and end offsets (``at``, ``after``) and a lower bound
for backward scans (``floor``). It returns ``(start, end, is_valid)`` if it finds a candidate in
the expected format, and ``None`` otherwise.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

Match = tuple[int, int, bool] | None

_DIGIT = frozenset(string.digits)
_ALNUM = _DIGIT | frozenset(string.ascii_letters)
_MAILBOX = _ALNUM | frozenset("._%+-")
_HOST_LABEL = _ALNUM | {"-"}
_PHONE_CHARS = _DIGIT | frozenset(" ().-")
_CAPITAL_OR_DIGIT = _DIGIT | frozenset(string.ascii_uppercase)
_USER_INFO = _ALNUM | frozenset("._~%!$&'()*+,;=:-")
_SECRET = _ALNUM | frozenset("._~+/=!@#$%^&*-")
_CUE_SEPARATORS = frozenset(" \t:=#.\"'")

_DOT_VARIANTS = (".", "[dot]", "(dot)", " [dot] ", " (dot) ", " dot ")
_CUE_SUFFIXES = (" number", " no", " is")
_CARD_GROUPINGS = ((16,), (15,), (4, 4, 4, 4), (4, 6, 5))
_MAX_PHONE_LENGTH = 40
_MAX_STREET_LENGTH = 60


def _scan_right(text: str, at: int, allowed: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _scan_left(text: str, at: int, allowed: frozenset[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _scan_groups(
    text: str,
    at: int,
    allowed: frozenset[str],
    separators: Iterable[str],
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return groups of allowed characters delimited by single separators, and the end offset."""
    groups, end = [], at
    while len(groups) != most and (stop := _scan_right(text, at, allowed)) > at:
        groups.append(text[at:stop])
        end = stop
        at = stop + next(
            (len(sep) for sep in separators if text.startswith(sep, stop)), 0
        )
    return groups, end


def _parse_email(text: str, at: int, after: int, floor: int) -> Match:
    start = _scan_left(text, at, _MAILBOX, floor)
    labels, end = _scan_groups(text, after, _HOST_LABEL, ".")
    return (start, end, True) if start < at and len(labels) > 1 else None


def _parse_obfuscated_email(text: str, at: int, after: int, floor: int) -> Match:
    at -= at > floor and text[at - 1] == " "
    start = _scan_left(text, at, _MAILBOX, floor)
    labels, end = _scan_groups(
        text, after + text.startswith(" ", after), _HOST_LABEL, _DOT_VARIANTS
    )
    return (
        (start, end, labels[-1].isalpha()) if start < at and len(labels) > 1 else None
    )


def _parse_ip_address(text: str, at: int, after: int, floor: int) -> Match:
    parts, end = _scan_groups(text, at, _DIGIT, ".", most=4)
    octets = (part.lstrip("0").zfill(3) for part in parts)
    return (
        at,
        end,
        len(parts) == 4 and all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> Match:
    groups, end = _scan_groups(text, at, _DIGIT, " -")
    digits = "".join(groups)
    return at, end, 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_embedded_card(text: str, at: int, after: int, floor: int) -> Match:
    """Parse a card number in a standard grouping, allowing adjacent numbers on either side."""
    groups, _ = _scan_groups(text, at, _DIGIT, " -", most=4)
    for grouping in _CARD_GROUPINGS:
        card_groups = groups[: len(grouping)]
        if tuple(map(len, card_groups)) == grouping and _passes_luhn(
            "".join(card_groups)
        ):
            return at, at + sum(grouping) + len(grouping) - 1, True
    return at, at + len(groups[0]), False


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _scan_phone_digits(text: str, at: int) -> tuple[int, int]:
    """Scan digits and separators; return the offset after the last digit and the digit count."""
    number = text[at : _scan_right(text, at, _PHONE_CHARS)].rstrip(" ().-")
    return at + len(number), sum(char in _DIGIT for char in number)


def _parse_international_phone(text: str, at: int, after: int, floor: int) -> Match:
    end, n_digits = _scan_phone_digits(text, at + 1)
    return at, end, 10 <= n_digits <= 15


def _parse_embedded_phone(text: str, at: int, after: int, floor: int) -> Match:
    """Parse a phone number followed by another number, taking whole groups up to 15 digits."""
    end = _scan_phone_digits(text, at + 1)[0]
    parts = text[at : min(end, at + _MAX_PHONE_LENGTH)].split(" ")
    while (n_digits := sum(char in _DIGIT for char in "".join(parts))) > 15:
        parts.pop()
    return at, at + len(" ".join(parts).rstrip(" ().-")), n_digits >= 10


def _parse_url_credentials(text: str, at: int, after: int, floor: int) -> Match:
    end = _scan_right(text, after, _USER_INFO)
    user, _, password = text[after:end].partition(":")
    return (
        (after, end, True) if user and password and text.startswith("@", end) else None
    )


def _parse_street_address(text: str, at: int, after: int, floor: int) -> Match:
    """Parse a house number, one to three capitalized or ordinal words, and a street suffix."""
    if text[after : after + 1].isalnum() or not text[at + 1].isupper():
        return None
    start = at + 1
    preceding_words = (
        text[max(floor, at - _MAX_STREET_LENGTH) : at].replace("\n", " ").split(" ")
    )
    for n_name_words, word in enumerate(reversed(preceding_words[-4:])):
        start -= len(word) + 1
        if n_name_words and len(word) <= 6 and word.rstrip("ABCDabcd").isdecimal():
            return start, after, True
        if word[:1] not in _DIGIT and not word[:1].isupper():
            break
    return None


def _make_cue_parser(
    parse_value: Callable[[str, int], tuple[int, bool]],
) -> Callable[..., Match]:
    """Build a parser for the value that follows a cue word, as in ``Account no.: 12345678``."""

    def parse(text: str, at: int, after: int, floor: int) -> Match:
        if at and text[at - 1].isalnum():
            return None
        for suffix in _CUE_SUFFIXES:
            stop = after + len(suffix)
            if (
                text[after:stop].lower() == suffix
                and text[stop : stop + 1] in _CUE_SEPARATORS
            ):
                after = stop
        start = _scan_right(text, after, _CUE_SEPARATORS)
        return (start, *parse_value(text, start)) if start > after else None

    return parse


def _parse_local_phone(text: str, start: int) -> tuple[int, bool]:
    end, n_digits = _scan_phone_digits(text, start)
    return end, 7 <= n_digits <= 15


def _parse_iban(text: str, start: int) -> tuple[int, bool]:
    """Parse the longest sequence of groups that passes the ISO 13616 mod-97 checksum."""
    groups, end = _scan_groups(text, start, _CAPITAL_OR_DIGIT, " ", most=9)
    while groups:
        iban = "".join(groups)
        if 15 <= len(iban) <= 34 and iban[:2].isalpha():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return end, True
        end -= len(groups.pop()) + 1
    return start, False


def _parse_account_number(text: str, start: int) -> tuple[int, bool]:
    groups, end = _scan_groups(text, start, _DIGIT, " -")
    return end, 6 <= sum(map(len, groups)) <= 20


def _parse_social_security_number(text: str, start: int) -> tuple[int, bool]:
    groups, end = _scan_groups(text, start, _DIGIT, " -", most=3)
    digits = "".join(groups)
    in_valid_range = (
        "001" <= digits[:3] < "900" and digits[3:5] != "00" and digits[5:] != "0000"
    )
    return end, list(map(len, groups)) in ([9], [3, 2, 4]) and in_valid_range


def _parse_secret(text: str, start: int) -> tuple[int, bool]:
    """Parse a secret. Ordinary words are rejected and not consumed, as they may be the next cue."""
    value = text[start : _scan_right(text, start, _SECRET)].rstrip(".")
    if value.isalpha() and len(value) < 20:
        return start, False
    is_mixed = not _DIGIT.isdisjoint(value) and not value.isdigit()
    return start + len(value), len(value) >= (8 if is_mixed else 20)


def _parse_prefixed_key(text: str, at: int, after: int, floor: int) -> Match:
    if at and text[at - 1].isalnum():
        return None
    end = _scan_right(text, after, _HOST_LABEL)
    key = text[after:end]
    return at, end, len(key) >= 16 and not (key.isalpha() and key.islower())


class Detector(NamedTuple):
    """A PII type, the lowercase anchors that trigger detection, and its parser."""

    kind: str
    anchors: Iterable[str]
    parse: Callable[[str, int, int, int], Match]
    is_base: bool = False


# Street suffixes, keywords that precede a secret, and well-known access key prefixes.
_STREET_SUFFIXES = (
    "street",
    "st",
    "avenue",
    "ave",
    "road",
    "rd",
    "boulevard",
    "blvd",
    "lane",
    "drive",
)
_SECRET_CUES = ("password", "passwd", "secret", "token", "bearer", "api_key", "apikey")
_SECRET_CUES += ("access_key", "secret_key")
_KEY_PREFIXES = ("akia", "ghp_", "sk_live_", "xoxb-")
_PLUS_DIGIT = [f"+{digit}" for digit in string.digits]

DETECTORS = (
    Detector("email", "@", _parse_email, is_base=True),
    Detector("ip", string.digits, _parse_ip_address, is_base=True),
    Detector("card", string.digits, _parse_card, is_base=True),
    Detector("phone", _PLUS_DIGIT, _parse_international_phone, is_base=True),
    Detector("card", string.digits, _parse_embedded_card),
    Detector("phone", _PLUS_DIGIT, _parse_embedded_phone),
    Detector("email", ("[at]", "(at)"), _parse_obfuscated_email),
    Detector(
        "phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        _make_cue_parser(_parse_local_phone),
    ),
    Detector("account", ("iban",), _make_cue_parser(_parse_iban)),
    Detector(
        "account",
        ("account", "acct", "routing"),
        _make_cue_parser(_parse_account_number),
    ),
    Detector(
        "address", [f" {suffix}" for suffix in _STREET_SUFFIXES], _parse_street_address
    ),
    Detector("login", ("://",), _parse_url_credentials),
    Detector("secret", _SECRET_CUES, _make_cue_parser(_parse_secret)),
    Detector("secret", _KEY_PREFIXES, _parse_prefixed_key),
    Detector(
        "ssn",
        ("ssn", "social security"),
        _make_cue_parser(_parse_social_security_number),
    ),
)

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
