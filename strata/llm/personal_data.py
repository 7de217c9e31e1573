"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "iban")

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match starts within a run of digits, so a long run is read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)"
                     r"(?![A-Za-z0-9])")

#: Score of a confirmed match, and how much words nearby raise or lower it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
RAISED, LOWERED, NEARBY = 0.3, 0.3, 40
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "login", "client"),
    "card": ("card", "visa", "credit", "payment", "cvv"), "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
}
AGAINST = {"ip": ("version", "release", "section"), "card": ("order", "serial", "isbn", "tracking"),
           "phone": ("score", "result")}
WORDS = re.compile(r"[a-z]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, @ and dotted domain, working outwards from each @."""
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield at - size, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in emails(text):
        yield "email", start, end
    for m in ADDRESS.finditer(text):
        # A part may have any number of leading zeros.
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in ACCOUNT.finditer(text):
        if mod97(m[0]):
            yield "iban", *m.span()


def find(text: str | None) -> list[tuple[str, int, int, float]]:
    """All confirmed spans (kind, start, end, score) of a text, by kind and start."""
    found = []
    for kind, start, end in _confirmed(text or ""):
        near = set(WORDS.findall((text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY]).lower()))
        score = (SCORES[kind] + RAISED * any(w in near for w in CONTEXT[kind])
                 - LOWERED * any(w in near for w in AGAINST.get(kind, ())))
        found.append((kind, start, end, round(min(1.0, score), 2)))
    return found


def _find_all(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    names = [f.name for f in kind]
    return pa.array([[dict(zip(names, span)) for span in find(t.as_py())] for t in texts], pa.list_(kind))


def personal_data(text: Column) -> Column:
    """The personal data of whole texts, as an array of (kind, start, end, score).

    Positions are in characters, ends exclusive.  Matches of one kind don't
    overlap; those of different kinds may.  A match that fails its checksum,
    range or length is dropped and not tried again in part.  Words nearby
    change the score, never whether a span is listed.  A null text has none.
    """
    return F.arrow_udf(_find_all, "array<struct<kind:string,start:int,end:int,score:double>>")(text)
