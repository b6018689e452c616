"""Linear-time regex detection of fixed-format PII, with checksum or range validation."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span in a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


# The regex and validator for each kind. A second regex alternative consumes runs in which no match
# can start, which would otherwise be rescanned from every character.
_PII_PATTERNS = {
    "email": (
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]+(?:\.[0-9]+){3})|[0-9]+", _is_ip_address),
    "card": (r"([0-9](?:[ -]?[0-9])+)", _is_card_number),
    "phone": (
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PII_PATTERNS)
# A text must contain one of these characters to match any pattern.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches, ordered by kind and start."""
    return [
        Span(kind, *match.span(1))
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[1])
    ]
