"""Personal data in texts: patterns propose spans, validators confirm, context decides the rest.

A kind of data has a pattern that proposes spans, a validator that drops
false ones (octet range, digit count, the Luhn sum of card numbers, the
mod-97 sum of bank account numbers) and a starting score.  Context words of
the kind close before a span raise its score.  Spans that reach
``MIN_SCORE`` are reported:

=======  ==========================================  ======================
kind     pattern                                     needs
=======  ==========================================  ======================
email    local part, ``@``, dotted host              pattern alone
ip       four dotted numbers                         each at most 255
card     12 to 19 digits, single spaces or hyphens   Luhn sum
phone    ``+`` and 9 to 15 digits with separators    digit count
iban     country, check digits, account number       length, mod-97 sum
local    7 to 12 digits in two to five groups        digit count and context
secret   20 to 200 characters without a space        randomness and context
=======  ==========================================  ======================

The first four are found on their own, leftmost and without overlaps within
a kind; the others only where no earlier kind is, though a secret may hold
digits that look like a number of another kind.  All scans take
time in proportion to the text, also on endless runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

KINDS = ("email", "ip", "card", "phone", "iban", "local", "secret")
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local": 0.3, "secret": 0.3}
CONTEXT = {
    "email": r"e-?mail|mail|contact|write",
    "ip": r"ip|address|host|server",
    "card": r"card|visa|credit|debit|karte|tarjeta|carte",
    "phone": r"phone|tel|call|mobile|fax|telefon|t[eé]l[eé]fono?",
    "iban": r"iban|account|bank|konto|cuenta|compte",
    "local": r"phone|tel|call|mobile|fax|telefon|t[eé]l[eé]fono?",
    "secret": r"\w*(?:token|secret|passw(?:or)?[dt]|credentials?|(?:api|access|private)[ _-]?key)|bearer|contraseña",
}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Characters of a bank account number, spaces aside, by the countries that issue that length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
ACCOUNT = {country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
           for length, countries in IBAN_LENGTHS.items() for country in countries.split()}
IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
# Numbers of short groups, and numbers with groups of any length that leaves two digits for another.
LOCAL, LONG_LOCAL = (
    re.compile(rf"(?<![0-9A-Za-z+.-])\(?[0-9]{{2,{most}}}\)?(?:([ /-])[0-9]{{2,{most}}}){{1,4}}(?![0-9A-Za-z-])")
    for most in (5, 10))
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,200}+(?![A-Za-z0-9+/_-])={0,2}")
TURN = re.compile(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

Span = tuple[int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def luhn(text: str) -> bool:
    """Whether the digits of a card number have a valid Luhn sum."""
    digits = _digits(text)[::-1]
    return (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def mod97(text: str) -> bool:
    """Whether an international bank account number has valid check digits."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def random_looking(text: str) -> bool:
    """Whether letters and digits take turns, once in ten characters at least, as words and numbers do not."""
    return len(set(text)) >= 8 and 10 * len(TURN.findall(text)) >= len(text)


def emails(text: str) -> Iterator[Span]:
    """Found from each ``@``: the characters before it, then the host after it."""
    taken = 0
    at = text.find("@")
    while at >= 0:
        start = taken + len(text[taken:at].rstrip(LOCAL_PART))
        host = HOST.match(text, at + 1) if start < at else None
        taken = host.end() if host else at + 1
        if host:
            yield start, taken
        at = text.find("@", taken)


def ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield m.span()


def cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(_digits(m[0])) <= 19 and luhn(m[0]):
            yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield m.span()


def ibans(text: str) -> Iterator[Span]:
    """As long as the country's numbers are, so that words and amounts after a number stay outside."""
    taken = 0
    for m in IBAN.finditer(text):
        account = ACCOUNT[m[1]].match(text, m.end()) if m[1] in ACCOUNT and m.start() >= taken else None
        if account and mod97(text[m.start():account.end()]):
            taken = account.end()
            yield m.start(), taken


def long_local_numbers(text: str, at: int, end: int) -> Iterator[Span]:
    """Leftmost numbers in a part of a text, without the last groups that would make them too long."""
    while m := LONG_LOCAL.search(text, at, end):
        at = m.start() + 1
        while m and len(_digits(m[0])) > 12:
            m = LONG_LOCAL.match(text, m.start(), m.start(1))
        if m and len(_digits(m[0])) >= 7:
            yield m.span()
            at = m.end()


def local_numbers(text: str) -> Iterator[Span]:
    """Numbers of short groups, and those with longer groups between them."""
    at = 0
    for m in LOCAL.finditer(text):
        if 7 <= len(_digits(m[0])) <= 12:
            yield from long_local_numbers(text, at, m.start())
            yield m.span()
            at = m.end()
    yield from long_local_numbers(text, at, len(text))


def secrets(text: str) -> Iterator[Span]:
    """Keys and tokens as programs make them."""
    for m in SECRET.finditer(text):
        if random_looking(m[0]):
            yield m.span()


FIND = {"email": emails, "ip": ips, "card": cards, "phone": phones, "iban": ibans, "local": local_numbers, "secret": secrets}
NEAR = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in CONTEXT.items()}


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans of a whole text as (kind, start, end, score), by start and then kind."""
    if not text:
        return []
    found: list[tuple[int, int, int, float]] = []
    for order, kind in enumerate(KINDS):
        sure = list(found)
        for start, end in FIND[kind](text):
            if order > 3 and any(s < end and start < e and not (kind == "secret" and start <= s and e <= end)
                                 for s, _, e, _ in sure):
                continue
            near = NEAR[kind].search(text, max(0, start - CONTEXT_CHARS), start)
            score = SCORES[kind] + CONTEXT_BONUS * bool(near)
            if score >= MIN_SCORE:
                found.append((start, order, end, min(1.0, score)))
    return [(KINDS[order], start, end, score) for start, order, end, score in sorted(found)]


def _spans(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "score")
    return pa.array([[dict(zip(names, s)) for s in find_spans(t.as_py())] for t in texts], pa.list_(SPAN))


def personal_data(text: Column) -> Column:
    """Spans of personal data in each whole text, in code points with an exclusive end.

    An array of (kind, start, end, score), empty for null and empty texts.
    """
    return F.arrow_udf(_spans, "array<struct<kind string, start int, end int, score double>>")(text)
