"""Personal-data spans against plain patterns, checksums and context."""

import random
import re

from strata.llm.personal_data import find, luhn, mod97, personal_data

# All addresses and numbers below are made up for the test.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def count(text):
    return sum(c in "0123456789" for c in text)


def check_digit(digits):
    return next(d for d in "0123456789" if luhn(digits + d))


def plain(text):
    for m in EMAIL.finditer(text):
        yield "email", *m.span()
    for m in IP.finditer(text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 13 <= count(m[0]) <= 19:
            digits, total = [int(c) for c in m[0] if c.isdigit()], 0
            for i, d in enumerate(reversed(digits)):
                d = d * 2 if i % 2 else d
                total += d - 9 if d > 9 else d
            if total % 10 == 0:
                yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= count(m[0]) <= 15:
            yield "phone", *m.span()


def test_equals_plain_patterns_on_random_text():
    rng = random.Random(4)
    parts = ["a@b.c", "@", ".", "x", "_", "-", " ", "+", "1", "23", "255", "256", "1.2.3.4", "+49 (30) 123456", "é",
             "4111 1111 1111 1111", "4" * 9, "()", "@b", ".d"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        assert [s[:3] for s in find(text) if s[0] != "iban"] == list(plain(text)), text


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("DE89370400440532013000") and not mod97("DE88370400440532013000")


def test_account_numbers_and_context():
    text = "IBAN: DE89 3704 0044 0532 0130 00, or DE89370400440532013000."
    assert [text[s:e] for k, s, e, _ in find(text) if k == "iban"] == ["DE89 3704 0044 0532 0130 00",
                                                                       "DE89370400440532013000"]
    card = "411111111111111" + check_digit("411111111111111")
    scores = [dict((k, v) for k, _, _, v in find(t))["card"] for t in (f"credit card {card}", card, f"order no {card}")]
    assert scores[0] > scores[1] > scores[2]


def test_odd_rows(spark):
    rows = [(None,), ("",), ("é😀 a@b.co",), ("a" * 300_000 + "@",), ("1" * 300_000,), ("+1" + " " * 200_000,),
            ("a@b.co " * 3000,), ("a@b.co " * 3000,)]
    docs = spark.createDataFrame(rows, "found string")
    got = [r.p for r in docs.select(personal_data(docs.found).alias("p")).collect()]
    assert [len(p) for p in got] == [0, 0, 1, 0, 0, 0, 3000, 3000]
    assert got[2][0][:3] == ("email", 3, 9)
    assert docs.limit(0).select(personal_data(docs.found)).count() == 0


def test_very_long_numbers():
    zeros, nines = "0" * 5000, "9" * 5000
    assert [f[:3] for f in find(f"{zeros}1.2.3.{zeros}")] == [("ip", 0, 10_006)]
    assert find(f"{nines}.1.1.1 +{nines}") == []
