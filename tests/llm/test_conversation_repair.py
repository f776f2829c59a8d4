"""Conversation repair against a shortest-path search over whole conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from linetally.llm.conversation_repair import (
    cheapest_edits,
    repair_report,
    repaired_conversations,
)

SCHEMA = "conv_id long, turn long, role string, text string, cost string, piece int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def shortest_path(rows):
    """Cost, edits and turns of the cheapest repair; ties are broken by the edits' letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, turns = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, turns
        if (at, last) in done:
            continue
        done.add((at, last))
        new = [r for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        for role in new:
            heapq.heappush(heap, (cost + 3, edits + "I", at, role[0], (*turns, (role, ""))))
        if at < len(rows):
            goes, extra, role, text = rows[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, turns))
            if not goes:
                if role and role[0] in FOLLOWS[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[0], (*turns, (role, text))))
                for role in new:
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, role[0], (*turns, (role, text))))


def expected(rows):
    found, out = defaultdict(list), []
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            found[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    for conv_id, own in found.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        turns = {t for t, _, _ in own} - {None}
        seen, searched, faults = set(), [], []
        for _, role, text in own:
            body = text.strip(" \t\n\v\f\r")
            fault = ("blank" if not body else "duplicate" if (role, text) in seen
                     else "truncated" if body[-1] not in ".!?" else "")
            seen.add((role, text))
            faults.append(fault)
            searched.append((fault in ("blank", "duplicate"), 3 * (fault == "truncated"), role, text))
        cost, edits, result = shortest_path(searched)
        lines = "\n".join(f"{role}:{text}" for role, text in result)
        out.append((conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                    *map(faults.count, ("blank", "duplicate", "truncated")),
                    sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:])),
                    cost, edits, hashlib.sha256(lines.encode()).hexdigest()))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns with every fault, ties and nulls."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "Cut off", "", " \n", None, "Ünï 日本.", "b" * 30_000 + "."]
    roles = ["system", "user", "user", "assistant", "assistant", None, "", "tool"]
    out = [(c, None if rng.random() < 0.05 else rng.randrange(12), rng.choice(roles),
            f"{i} {t}" if (t := rng.choice(texts)) and rng.random() < 0.8 else t, "x", 1)
           for c in range(40) for i in range(rng.randrange(1, 14))]
    return [*out, out[0], out[0], (None, 1, "user", "Nobody's.", None, None), (41, None, None, None, None, None)]


@pytest.mark.parametrize("piece_rows", [1000, 4, 1])
def test_repairs_equal_the_shortest_path(spark, rows, piece_rows):
    """Conversations cut into pieces give the same result as whole ones."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, repair_report(df, df, piece_rows).collect())) == expected(rows)


def test_a_long_conversation_is_repaired_in_pieces(spark):
    rng = random.Random(4)
    turns = [(7, t, "user" if t % 2 == 0 or rng.random() < 0.1 else "assistant", f"{t}.", "", 0)
             for t in range(6000) if rng.random() > 0.05]
    df = spark.createDataFrame(turns, SCHEMA)
    assert list(map(tuple, repair_report(df, df).collect())) == expected(turns)
    pieces = repaired_conversations(df).collect()
    assert len(pieces) > 5 and sum(p["cost"] for p in pieces) == expected(turns)[0][6]
    roles = [t["role"] for p in sorted(pieces, key=lambda p: p["piece"]) for t in p["turns"]]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_conversations_without_rows_are_reported(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).count() == 0
    assert repaired_conversations(none).count() == 0
    asked = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    assert list(map(tuple, repair_report(none, asked).collect())) == [
        (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]


def test_equal_costs_are_settled_by_letters():
    # Of two user turns in a row one can be deleted, or a turn be inserted between them.
    assert cheapest_edits([("u", 0), ("u", 0), ("a", 0)])[0] == (3, "KIKK")
    assert cheapest_edits([("a", 0)])[0] == (3, "IK")
    assert cheapest_edits([(None, 0)])[0] == (4, "D")
