"""Audit and repair of conversation structure at the lowest cost.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Rows can be kept, given another role or deleted, and
empty turns can be inserted, each at a small integer cost.  All ways to repair
a conversation form a lattice: its columns are the rows, its four nodes per
column say what the repaired text ends with so far.  An auction finds the
cheapest way: a path grows to the node that its prices favour and shrinks when
a node's price must rise.  The final prices show which steps are tight, that
is, lie on a cheapest way, and the least of these ways in letter order counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

#: Costs of the edits, and of leaving a truncated row in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: A row's faults; the first that applies counts.
SOUND, CUT, BLANK, REPEATED = range(4)
#: What the repaired text ends with: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Letter of the edits that complete each ending, which are all insertions.
COMPLETION = ("", "II", "I", "")
#: Rows per lattice; prices pass from one to the one before.
BLOCK = 8
#: Rows whose signs are joined at once.
SEGMENT = 1 << 16
BLANKS = " \t\n\x0b\x0c\r"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def sign_of(initial: int, fault: int) -> str:
    """One letter for a row's role (0-2 for s, u, a, else 3) and fault."""
    return chr(65 + 4 * initial + fault)


def _row_steps(sign: str, ending: int) -> list[tuple[int, str, int]]:
    """(cost, letter, new ending) of each edit that one row allows."""
    initial, fault = divmod(ord(sign) - 65, 4)
    steps = [(DELETE, "D", ending)]
    if fault in (SOUND, CUT):
        extra = TRUNCATED if fault == CUT else 0
        wanted = ASSISTANT if ending == USER else USER
        if initial + 1 == wanted or (initial + 1 == SYSTEM and ending == NOTHING):
            steps.append((extra, "K", initial + 1))
        steps.append((REROLE + extra, "R", wanted))
    return steps


def _auction(arcs: list[list[tuple[int, str, int]]], prices: list[int], source: int, target: int) -> None:
    """Raise ``prices`` until a path from ``source`` to ``target`` runs over tight arcs only.

    No price may exceed an arc's cost plus the price at its end, at the start or later.
    """
    path = [source]
    while path[-1] != target:
        node = path[-1]
        best, following = min((cost + prices[end], end) for cost, _, end in arcs[node])
        if prices[node] < best:
            prices[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(following)


@lru_cache(maxsize=200_000)
def _repair_block(signs: str, ends: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Per ending before some rows: the least cost from there on, and the edits with the ending they lead to.

    ``ends`` holds the least cost after the rows, per ending.
    """
    last = 4 * len(signs)
    target = last + 4
    arcs = [[*((cost, letter, at + 4 - at % 4 + new) for cost, letter, new in _row_steps(signs[at // 4], at % 4)),
             (INSERT, "I", at - at % 4 + (ASSISTANT if at % 4 == USER else USER))] for at in range(last)]
    arcs += [[(cost, "", target)] for cost in ends] + [[]]
    # The cheapest edits of the rows to come, whatever the ending, bound each price from below.
    prices = [min(ends)] * (last + 4) + [0]
    for at in range(last - 4, -1, -4):
        least = min(cost for ending in range(4) for cost, _, _ in _row_steps(signs[at // 4], ending))
        prices[at:at + 4] = [prices[at + 4] + least] * 4
    for source in range(4):
        _auction(arcs, prices, source, target)
    tight, leads = {}, {target}

    def reaches(node: int) -> bool:
        """Whether tight arcs lead from ``node`` to the target; keeps them in letter order."""
        if node not in tight:
            tight[node] = sorted((letter, end) for cost, letter, end in arcs[node]
                                 if prices[node] == cost + prices[end] and reaches(end))
            if tight[node]:
                leads.add(node)
        return node in leads

    ways = []
    for source in range(4):
        reaches(source)
        node, edits = source, []
        while node < last:
            letter, node = tight[node][0]
            edits.append(letter)
        ways.append(("".join(edits), node - last))
    return tuple(prices[:4]), tuple(ways)


def repair(signs: str) -> tuple[int, str]:
    """The least cost of repairing rows with these signs, and the edits: (K)eep, (R)erole, (D)elete, (I)nsert."""
    ends, ways, paid = tuple(INSERT * len(c) for c in COMPLETION), [], 0
    for at in range((len(signs) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        least = min(ends)
        paid += least
        ends, way = _repair_block(signs[at:at + BLOCK], tuple(e - least for e in ends))
        ways.append(way)
    ending, edits = NOTHING, []
    for way in reversed(ways):
        some, ending = way[ending]
        edits.append(some)
    return paid + ends[NOTHING], "".join(edits) + COMPLETION[ending]


def _in_order(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> tuple[DataFrame, list[str]]:
    """The rows with plain names, and the columns that order them: by turn, role and text.

    Texts are compared by their first characters and then by a digest, so that
    they need not be moved to be ordered.
    """
    said = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    plain = rows.select(F.col(f"`{conversation}`").cast("long").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        F.coalesce(F.col(f"`{role}`").cast("string"), F.lit("")).alias("role"), said.alias("text"))
    return (plain.withColumns({"head": F.substring("text", 1, 32), "digest": F.md5(F.encode("text", "UTF-8"))}),
            ["conversation", "turn", "role", "head", "digest"])


def _sign(repeated: Column) -> Column:
    """The sign of a row whose text ends with ``tail``, its last character that isn't blank."""
    fault = (F.when(F.col("tail") == "", BLANK).when(repeated, REPEATED)
             .when(F.col("tail").isin(".", "!", "?"), SOUND).otherwise(CUT))
    initial = F.substring("role", 1, 1)
    return F.char(65 + 4 * F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3) + fault)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted rows of one conversation: their signs, first and last turn and number of turns."""
    number, found = TaskContext.get().partitionId() << 33, []
    current = None

    def close():
        nonlocal number
        if current:
            found.append({"conversation": current["of"], "at": number, "first": current["first"],
                          "last": current["last"], "turns": current["turns"], "signs": "".join(current["signs"])})
            number += 1

    def portion():
        done = pa.RecordBatch.from_pylist(found, SEGMENTS)
        found.clear()
        return done

    for batch in batches:
        for of, turn, sign, again, copies in zip(*(batch.column(c).to_pylist() for c in
                                                   ("conversation", "turn", "sign", "again", "copies"))):
            if current is None or current["of"] != of or current["length"] >= SEGMENT:
                close()
                current = {"of": of, "first": None, "last": None, "turns": 0, "signs": [], "length": 0}
            if turn is not None and turn != current["last"]:
                current["first"] = turn if current["turns"] == 0 else current["first"]
                current["last"], current["turns"] = turn, current["turns"] + 1
            current["signs"].append(sign + again * (copies - 1))
            current["length"] += copies
        yield portion()
    close()
    yield portion()


SEGMENTS = pa.schema([("conversation", pa.int64()), ("at", pa.int64()), ("first", pa.int64()), ("last", pa.int64()),
                      ("turns", pa.int64()), ("signs", pa.string())])


def report(segments: list[dict]) -> dict:
    """Faults, cost and edits of one conversation, from its segments in order."""
    signs = "".join(s["signs"] for s in segments)
    dated = [s for s in segments if s["turns"]]
    turns = sum(s["turns"] for s in dated) - sum(a["last"] == b["first"] for a, b in zip(dated, dated[1:]))
    roles = signs.translate({65 + i: "suax"[i // 4] for i in range(16)})
    cost, audit = repair(signs)
    faults = [sum(signs.count(sign_of(i, fault)) for i in range(4)) for fault in (BLANK, REPEATED, CUT)]
    return {"gaps": dated[-1]["last"] - dated[0]["first"] + 1 - turns if dated else 0,
            "blank": faults[0], "duplicate": faults[1], "truncated": faults[2],
            "illegal": max(len(roles) - 1, 0) - sum(map(roles.count, ("su", "ua", "au"))), "cost": cost, "audit": audit}


def audit_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text") -> DataFrame:
    """One row per ``conversation``: its faults, the cost of its repair and the edits.

    ``gaps`` counts missing turn numbers; ``blank`` rows have no visible text,
    ``duplicate`` ones repeat the role and text of an earlier row, ``truncated``
    ones don't end with ``.``, ``!`` or ``?``; ``illegal`` counts neighbouring
    roles that don't follow each other.  Rows are ordered by turn (nulls first),
    those of one turn by role and text.  A null role or text counts as an empty
    one.  Conversation ids are whole numbers; null ones form one conversation.
    An empty table has no conversations.

    Equal rows are merged before they are moved, and a long conversation is
    spread over tasks.  Only one letter per row comes together in the end, as
    much as the ``audit`` that is returned.
    """
    plain, order = _in_order(rows, conversation, turn, role, text)
    tail = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    merged = plain.select(*order, tail.alias("tail")).groupBy(*order, "tail").agg(F.count(F.lit(1)).alias("copies"))
    merged = stored(merged, "turns")
    said = ["conversation", "role", "digest"]
    earlier = (merged.groupBy(*said).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"),
                                         F.count(F.lit(1)).alias("times")).filter(F.col("times") > 1))
    earlier = earlier.select(*[F.col(c).alias(f"_{c}") for c in said], F.col("first.turn").alias("first"), "times")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in said]
    repeated = F.col("times").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first"))
    signed = (merged.join(earlier, same[0] & same[1] & same[2], "left")
              .select(*order, "copies", _sign(repeated).alias("sign"), _sign(F.lit(True)).alias("again")))
    pieces = (signed.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conversation", "turn", "sign", "again", "copies")
              .mapInArrow(_segments, "conversation long, at long, first long, last long, turns long, signs string"))

    @F.arrow_udf(REPORT_TYPE)
    def reported(found: pa.Array) -> pa.Array:
        return pa.array([report(segments) for segments in found.to_pylist()],
                        pa.struct([(c.split()[0], pa.string() if c.endswith("string") else pa.int64())
                                   for c in REPORT.split(", ")]))

    whole = pieces.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("at", "first", "last", "turns", "signs"))).alias("segments"))
    return whole.select("conversation", reported("segments").alias("report")).select("conversation", "report.*")


REPORT_TYPE = f"struct<{', '.join(c.replace(' ', ':') for c in REPORT.split(', '))}>"
TURNS = pa.schema([("conversation", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its rows; an empty row after them takes the last insertions."""
    edits, place, before = iter(()), 0, ""
    for batch in batches:
        found = []

        def add(of: int | None, role: str, text: str) -> None:
            nonlocal place, before
            found.append({"conversation": of, "place": place, "role": role, "text": text})
            place, before = place + 1, role[:1]

        for of, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "audit", "role", "text"))):
            if audit is not None:
                edits, place, before = iter(audit), 0, ""
                continue
            for edit in edits:
                wanted = "assistant" if before == "u" else "user"
                if edit == "I":
                    add(of, wanted, "")
                    continue
                if edit != "D":
                    add(of, role if edit == "K" else wanted, text)
                break
        yield pa.RecordBatch.from_pylist(found, TURNS)


def repaired_turns(rows: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: (``conversation``, ``place``, ``role``, ``text``).

    ``audits`` is what ``audit_conversations`` found in the same rows.  Each
    conversation comes out in order and within one partition, so that a reader
    can go through it without sorting again; a long one passes through its task
    row by row and is never held as a whole.
    """
    plain, order = _in_order(rows, conversation, turn, role, text)
    said = plain.select(*order, "text", F.lit(1).alias("part"), F.lit(None).cast("string").alias("audit"))

    def mark(part: int, audit: Column) -> DataFrame:
        values = {"conversation": F.col("conversation"), "part": F.lit(part), "audit": audit.cast("string")}
        return audits.select(*[values.get(c, F.lit(None).cast(said.schema[c].dataType)).alias(c) for c in said.columns])

    both = said.unionByName(mark(0, F.col("audit"))).unionByName(mark(2, F.lit(None)))
    return (both.repartition("conversation").sortWithinPartitions("conversation", "part", *order[1:])
            .select("conversation", "audit", "role", "text")
            .mapInArrow(_edited, "conversation long, place long, role string, text string"))


def turn_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, for turns as ``repaired_turns`` gives them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            found = []
            for of, place, role, text in zip(*(batch.column(c).to_pylist() for c in TURNS.names)):
                said = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if place == 0:
                    if current:
                        found.append((current[0], current[1].hexdigest()))
                    current = (of, hashlib.sha256(said))
                else:
                    current[1].update(b"\n" + said)
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.string())], ["conversation", "sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([current[0]], pa.int64()),
                                              pa.array([current[1].hexdigest()], pa.string())], ["conversation", "sha256"])

    return turns.mapInArrow(digest, "conversation long, sha256 string")
