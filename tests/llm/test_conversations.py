"""Conversation repair: all edit strings tried out, long conversations and odd rows.  All turns are made up."""

import hashlib
import itertools
import random
import re

from strata.llm import conversations
from strata.llm.conversations import audit_conversations, repair, repaired_turns, sign_of, turn_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def brute(rows):
    """The cheapest edits of (initial, fault) rows, by trying out all strings with up to two insertions in a row."""
    best = None
    gaps = [["", "I", "II"]] * (len(rows) + 1)
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(f > 1 and e != "D" for e, (_, f) in zip(edits, rows)):
            continue
        for filled in itertools.product(*gaps):
            audit = "".join(g + e for g, e in zip(filled, [*edits, ""]))
            cost, roles, left = 0, "", iter(rows)
            for e in audit:
                initial, fault = next(left) if e != "I" else (None, 0)
                cost += {"K": 0, "R": 1, "D": 2, "I": 5}[e] + (5 if fault == 1 and e != "D" else 0)
                if e != "D":
                    # Inserted and reroled turns may be the user's or the assistant's.
                    roles += initial if e == "K" else "*"
            pattern = "".join("[ua]" if r == "*" else r for r in roles)
            fits = any(re.fullmatch(pattern, s + "ua" * n) for s in ("", "s") for n in range(len(roles) // 2 + 1) if s + "ua" * n
                       not in ("s",) and len(s) + 2 * n == len(roles))
            if fits and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def test_cheapest_edits():
    rng = random.Random(1)
    for _ in range(300):
        rows = [(rng.choice("suuaax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(5))]
        signs = "".join(sign_of("suax".index(i), f) for i, f in rows)
        assert repair(signs) == brute(rows), rows


def test_blocks_agree_with_one_lattice(monkeypatch):
    rng = random.Random(2)
    cases = ["".join(chr(65 + rng.randrange(16)) for _ in range(rng.randrange(40))) for _ in range(200)]
    apart = [repair(c) for c in cases]
    monkeypatch.setattr(conversations, "BLOCK", 64)
    assert apart == [repair(c) for c in cases]


def run(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    audits = audit_conversations(turns)
    found = {r.conversation: r.asDict() for r in audits.collect()}
    said = {}
    for r in sorted(repaired_turns(turns, audits).collect(), key=lambda r: r.place):
        said.setdefault(r.conversation, []).append((r.role, r.text))
    hashes = {r.conversation: r.sha256 for r in turn_digests(repaired_turns(turns, audits)).collect()}
    assert hashes == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
                      for c, lines in said.items()}
    return found, said


def test_faults_and_repairs(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Why?"), (2, 3, "assistant", " \t"), (2, 4, "assistant", "Because."), (2, 4, "assistant", "Because."),
            (3, None, "user", "One?"), (3, None, None, None), (3, 5, "user", "Two."), (3, 6, "user", "and"),
            (None, 0, "tool", "No role fits."), (4, 0, "assistant", " ")]
    found, said = run(spark, rows)
    faults = {c: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"])
              for c, r in found.items()}
    assert faults == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 4, "KDKD"), 3: (0, 1, 0, 1, 3, 5, "DKRD"),
                      None: (0, 0, 0, 0, 0, 2, "D"), 4: (0, 1, 0, 0, 0, 2, "D")}
    assert said[2] == [("user", "Why?"), ("assistant", "Because.")]
    assert said[3] == [("user", "One?"), ("assistant", "Two.")]
    assert set(said) == {1, 2, 3}


def test_long_conversation_and_copies(spark):
    rows = [(7, t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(3000)]
    rows += [(7, 3000, "user", "Again!")] * 500 + [(8, t, "user", f"{t}.") for t in range(4)]
    found, said = run(spark, rows)
    assert found[7]["audit"] == "K" * 3000 + "D" * 500 and found[7]["duplicate"] == 499
    assert said[7] == [(r, t) for _, _, r, t in rows[:3000]]
    assert found[8]["audit"] == "KRKR" and found[8]["illegal"] == 3


def test_no_rows(spark):
    assert run(spark, []) == ({}, {})
