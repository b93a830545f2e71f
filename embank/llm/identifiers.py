"""Detect direct personal identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

import regex

from embank.llm.spans import Span

# Every text that contains an identifier matches this pattern, so non-matching texts can skip detection.
IDENTIFIER_PREFILTER_PATTERN = (
    r"[0-9@](?:(?<=@)|(?<=\+.)|\.[0-9]+\.[0-9]|(?:[ -]?[0-9]){12})"
)

_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(match))]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(_LUHN_DOUBLED[d] for d in digits[1::2])) % 10 == 0
    )


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Maps each identifier kind to (pattern, validator). (*SKIP) skips a whole run after a failed match instead of
# retrying from each of its characters, which finds the same matches in linear time.
_DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then position."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def normalize_identifier(text: str, span: Span) -> str:
    """Return the canonical ``kind:value`` form of an identifier."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
