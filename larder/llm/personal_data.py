"""Detect and mask PII and credentials using anchor expansion.

A single Aho-Corasick pass finds candidate positions (anchors): at signs, plus signs, digits, URL
schemes and keywords. A small parser then expands each anchor to a full match and validates it.
Text without anchors costs only the initial pass. No shuffle is required.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.texts import map_texts

Bounds = tuple[int, int]
# Arguments: the text, the anchor's start offset, and the end of the previous match of this type.
Parser = Callable[[str, int, int], Bounds | None]

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_DIGITS = frozenset(string.hexdigits)
_LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# Keywords that precede a credential or an account number, and prefixes of well-known API keys.
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "passwort",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)
_ACCOUNT_KEYWORDS = ("account", "acct", "konto", "compte", "cuenta", "passport", "ssn")
_KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "xoxb-", "xoxp-", "sk_live_")
# Countries whose IBANs are detected without a preceding keyword.
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()


@dataclass(frozen=True)
class PiiType:
    """Detection rule for one PII type. Leftmost non-overlapping matches are found, then validated."""

    name: str
    anchors: Sequence[str]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


def forward_parser(pattern: str) -> Parser:
    """Build a parser that matches at the anchor. A capture group, if present, defines the span."""
    regex = re.compile(pattern, re.ASCII)

    def parse(text: str, anchor_pos: int, prev_end: int) -> Bounds | None:
        match = regex.match(text, anchor_pos)
        return match and match.span(regex.groups)

    return parse


def bidirectional_parser(prefix_chars: frozenset[str], pattern: str) -> Parser:
    """Build a parser that matches at the anchor and extends left over one or more ``prefix_chars``."""
    regex = re.compile(pattern, re.ASCII)

    def parse(text: str, anchor_pos: int, prev_end: int) -> Bounds | None:
        start = anchor_pos
        while start > prev_end and text[start - 1] in prefix_chars:
            start -= 1
        match = regex.match(text, anchor_pos) if start < anchor_pos else None
        return match and (start, match.end())

    return parse


def _digits(item: str) -> list[int]:
    return [int(char) for char in item if char in string.digits]


def _is_ipv4(item: str) -> bool:
    octets = (octet.lstrip("0") for octet in item.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(item: str) -> bool:
    try:
        ipaddress.IPv6Address(item)
    except ValueError:
        return False
    return len(_digits(item)) >= 3


def _is_card(item: str) -> bool:
    digits = _digits(item)[::-1]
    checksum = sum(digits[::2]) + sum(_LUHN_DOUBLES[digit] for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(item: str) -> bool:
    return 9 <= len(_digits(item)) <= 15


def _is_iban(item: str) -> bool:
    iban = item.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _is_secret(item: str) -> bool:
    """Reject ordinary words, which are likely to be prose rather than credentials."""
    return not item.rstrip(".!?)").replace("-", "").isalpha()


def _case_variants(words: Iterable[str]) -> list[str]:
    return [
        variant for word in words for variant in (word, word.upper(), word.capitalize())
    ]


CONTACT_PII_TYPES = (
    PiiType(
        "email",
        "@",
        bidirectional_parser(
            _MAILBOX_CHARACTERS, r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
    ),
    PiiType("ip", string.digits, forward_parser(r"(?<!\d)\d+(?:\.\d+){3}"), _is_ipv4),
    PiiType("card", string.digits, forward_parser(r"\d(?:[ -]?\d)+"), _is_card),
    PiiType("phone", "+", forward_parser(r"\+\d[ ().\d-]+\d"), _is_phone),
)
PII_TYPES = (
    *CONTACT_PII_TYPES,
    PiiType(
        "mailbox",
        ("[at]", "(at)", " [at] ", " (at) "),
        bidirectional_parser(
            _MAILBOX_CHARACTERS, r" ?.at. ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+"
        ),
    ),
    PiiType(
        "address",
        ":",
        bidirectional_parser(_HEX_DIGITS, r"(?:::?[\dA-Fa-f]{1,4}){1,7}(?![\w:])"),
        _is_ipv6,
    ),
    PiiType(
        "login", ("://",), forward_parser(r"(?<=[A-Za-z\d])://([^\s:/@]+:[^\s/@]+)@")
    ),
    PiiType(
        "iban",
        [country + digit for country in _IBAN_COUNTRIES for digit in string.digits],
        forward_parser(r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"),
        _is_iban,
    ),
    PiiType(
        "account",
        _case_variants(_ACCOUNT_KEYWORDS),
        forward_parser(
            r"(?i)\b[a-z]+(?: (?:number|no|nr|id))?[ .:#=]{1,4}([a-z]{0,2}\d[\d-]{4,}\d)\b"
        ),
    ),
    PiiType(
        "secret",
        _case_variants(_SECRET_KEYWORDS),
        forward_parser(r"""[\w-]{5,24}["']? ?[:=] ?["']?([^\s"',;]{6,})"""),
        _is_secret,
    ),
    PiiType(
        "key",
        _KEY_PREFIXES,
        forward_parser(
            r"\b(?:A[KS]IA[A-Z\d]{16}\b|(?:ghp_|xox[bp]-|sk_live_)[\w-]{20,})"
        ),
    ),
)


class PiiScanner:
    """Scans text for the given PII types."""

    def __init__(self, pii_types: Sequence[PiiType] = PII_TYPES) -> None:
        self._kinds = pii_types
        type_ids_by_anchor = defaultdict(list)
        for type_id, pii_type in enumerate(pii_types):
            for anchor in pii_type.anchors:
                type_ids_by_anchor[anchor].append(type_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, type_ids in type_ids_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor) - 1, type_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each match, sorted by start, then by PII type order."""
        matches, prev_ends = [], [0] * len(self._kinds)
        for last_pos, (offset, type_ids) in self._anchors.iter(text):
            for type_id in type_ids:
                pii_type = self._kinds[type_id]
                pos = last_pos - offset
                if pos >= prev_ends[type_id] and (
                    span := pii_type.parse(text, pos, prev_ends[type_id])
                ):
                    start, end = span
                    prev_ends[type_id] = end
                    if pii_type.is_valid(text[start:end]):
                        matches.append((start, type_id, end))
        return [
            (self._kinds[type_id].name, start, end)
            for start, type_id, end in sorted(matches)
        ]

    def mask(self, text: str) -> str:
        """Replace each match with ``[KIND]``. Overlapping matches share the first placeholder."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_pii_spans(
    text: Column | str, pii_types: Sequence[PiiType] = PII_TYPES
) -> Column:
    """Return an array of PII spans, each with ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different types
    may overlap. Null or empty text yields an empty array.
    """
    scanner = PiiScanner(pii_types)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.spans, texts.to_pylist()), pa.list_(span_type))

    return map_texts(
        text, scan_batch, "array<struct<kind: string, start: int, end: int>>"
    )


def mask_pii(text: Column | str, pii_types: Sequence[PiiType] = PII_TYPES) -> Column:
    """Replace each PII match with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    scanner = PiiScanner(pii_types)

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.mask, texts.to_pylist()), pa.string())

    return F.when(F.isnotnull(text), map_texts(text, mask_batch, "string"))
