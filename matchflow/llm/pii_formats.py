"""PII formats: strict rules whose matches are always reported, and permissive patterns that generate candidate spans.

All patterns run in linear time, even on texts that are one long run of letters or digits.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator

from matchflow.llm.spans import Span

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "ssn", "iban", "birthdate")


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in re.findall("[0-9]+", text)]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.ip_address(text).version == 6
    except ValueError:
        return False


def _is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


# Per-kind validation of a span's checksum, value ranges or length.
FORMAT_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda text: "@" in text,
    "ip": lambda text: _is_ipv6(text) if ":" in text else _is_ipv4(text),
    "card": _is_card,
    "phone": lambda text: 10 <= len(extract_digits(text)) <= 15,
    "ssn": lambda text: not text.startswith(("000", "666", "9")),
    "iban": lambda text: iban_remainder(text.replace(" ", "")) == 1,
    "birthdate": lambda text: bool(re.search("(19|20)[0-9]{2}", text)),
}

_RULES = {
    # The second alternative consumes a non-address run in one step, to avoid retrying at each of its characters.
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| ?@ ?| at )"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_CANDIDATE_PATTERNS = [
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,5}}",
            re.I,
        ),
    ),
    (
        "ip",
        re.compile(
            r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| dot |\.)[0-9]{1,3}){3}(?![0-9])"
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
    ),
    ("card", re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])")),
    (
        "card",
        re.compile(
            r"(?<![0-9])[0-9]{4}([ ._/-]{1,3})[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])"
        ),
    ),
    (
        "phone",
        re.compile(r"(?<![\w+])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}+(?![0-9])"),
    ),
    (
        "phone",
        re.compile(
            r"(?<![\w+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        ),
    ),
    ("ssn", re.compile(r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])")),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    (
        "birthdate",
        re.compile(r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])"),
    ),
]
_DIGIT = re.compile("[0-9]")
# Unless the text contains one of these markers, "at" is treated as an ordinary word rather than an obfuscated "@".
_EMAIL_MARKERS = ("@", "at]", "at)", "at}", " dot ", "dot]", "dot)", "dot}")


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield each rule's leftmost non-overlapping matches that pass format validation."""
    has_digit = bool(_DIGIT.search(text))
    for kind, pattern in _RULES.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if match[1] and FORMAT_VALIDATORS[kind](match[1]):
                    yield Span(kind, *match.span(), True)


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans. Candidates may overlap, and the same substring may match several kinds."""
    lowered = text.lower()
    has_digit = bool(_DIGIT.search(text))
    has_email_marker = any(marker in lowered for marker in _EMAIL_MARKERS)
    patterns = [
        (kind, pattern)
        for kind, pattern in _CANDIDATE_PATTERNS
        if (has_email_marker if kind == "email" else has_digit)
    ]
    matches = (
        (kind, match) for kind, pattern in patterns for match in pattern.finditer(text)
    )
    return sorted({Span(kind, *match.span(), False) for kind, match in matches})
