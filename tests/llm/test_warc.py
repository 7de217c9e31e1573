"""WARC round trips, and recovery from damage that the tests make on purpose."""

import base64
import gzip
import hashlib
import random
import re

import pytest

from strata.llm.warc import build_record, read_archive, salvage, write_archive

SCHEMA = "page_id long, url string, html string, digest string, original int"
DATE = "2020-01-01T00:00:00Z"


def records(count):
    payloads = [f"page {i} ".encode() * 50 for i in range(count)]
    return payloads, [build_record(i, f"http://a.example/{i}", p, hashlib.sha1(p).hexdigest(), None, DATE)
                      for i, p in enumerate(payloads)]


def damage(data, at):
    return data[:at] + bytes([data[at] ^ 0xFF]) + data[at + 1:]


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["members", "plain"])
def test_later_records_survive_damage(pack):
    payloads, plain = records(6)
    packed = [pack(r) for r in plain]
    starts = [sum(map(len, packed[:i])) for i in range(7)]
    whole = b"".join(packed)
    assert [r["payload"] for r in salvage(whole)] == payloads
    broken = damage(damage(whole, starts[1] + len(packed[1]) // 2), starts[4] + 3)  # made up: two flipped bytes
    rows = list(salvage(broken[:-10]))  # made up: the file also lacks its end
    assert [r["payload"] for r in rows if "problem" not in r] == [payloads[i] for i in (0, 2, 3)]
    gaps = [(r["start"], r["end"]) for r in rows if "problem" in r]
    assert gaps == [(starts[1], starts[2]), (starts[4], len(broken) - 10)]


def test_base32_digests_are_checked():
    payloads, plain = records(3)
    hexadecimal = re.compile(rb"(WARC-Block-Digest: sha1:)([0-9a-f]{40})")
    plain = [hexadecimal.sub(lambda m: m[1] + base64.b32encode(bytes.fromhex(m[2].decode())), r) for r in plain]
    assert [r["payload"] for r in salvage(b"".join(plain))] == payloads
    at = len(plain[0]) + len(plain[1]) - 6  # made up: a flipped byte in the second payload
    rows = list(salvage(damage(b"".join(plain), at)))
    assert [r["payload"] for r in rows if "problem" not in r] == [payloads[0], payloads[2]]


def test_one_member_with_many_records():
    payloads, plain = records(4)
    content = damage(b"".join(plain), len(plain[0]) + len(plain[1]) // 2)
    rows = list(salvage(b"junk" + gzip.compress(content)))
    assert [r["payload"] for r in rows if "problem" not in r] == [payloads[i] for i in (0, 2, 3)]
    assert [r["start"] for r in rows if "problem" in r] == [0, 4]
    assert list(salvage(b"")) == [] and list(salvage(b"\r\n\r\n")) == []


def test_round_trip(spark, tmp_path):
    long = "é<b>\0\n" * 400
    rows = [(1, "http://a.example/x y", long, "x", 0), (5, None, long, "x", 0), (3, "http://b.example", long, "x", 0),
            (None, "u", long, None, None), (7, "u", None, None, None), (8, "u", None, None, None), (9, "u", "same", "", 0),
            (10, "u", "same", "", 0), (11, "u", "WARC/1.1\r\n" * 200, "", 0), (12, "u", "z" * 17_000_000, "", 0),
            (7, "u", None, None, None)]
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    got = read_archive(spark, path).collect()
    assert len(got) == len(rows) and not any(r.problem for r in got)
    named = {r.record_id: r for r in got}
    for page, _, html, _, _ in rows:
        r = named[f"<urn:page:{'' if page is None else page}>"]
        data = (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = html == long and page != 5
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:5>") if revisit else ("response", None))
        assert revisit or bytes(r.payload) == data


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([], SCHEMA), path)
    assert read_archive(spark, path).count() == 0


@pytest.mark.parametrize("cut", [False, True], ids=["flipped", "cut"])
def test_records_before_damage_in_a_long_member(cut):
    # Made up for the test: random payloads, so that the member spans several steps, then damage to its bytes.
    payloads = [random.Random(i).randbytes(3000) for i in range(60)]
    plain = [build_record(i, None, p, hashlib.sha1(p).hexdigest(), None, DATE) for i, p in enumerate(payloads)]
    packed, after = gzip.compress(b"".join(plain)), gzip.compress(plain[0])
    middle = len(packed) // 2
    whole = packed[:middle] if cut else packed[:middle] + b"\xff" * 500 + packed[middle + 500:]
    rows = list(salvage(whole + (b"" if cut else after)))
    found = [r["payload"] for r in rows if "problem" not in r]
    before = found if cut else found[:-1]
    assert 28 <= len(before) <= 30 and before == payloads[:len(before)]
    assert cut or found[-1] == payloads[0]
    gap, = [r for r in rows if "problem" in r]
    assert middle - 3500 < gap["start"] <= middle and gap["end"] == len(whole) and gap["problem"].startswith("gzip")
