"""Conversation repair against a search through all edits.  All messages here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from eventide.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, pos string"
EMPTY = hashlib.sha256(b"").hexdigest()


def expected(rows: list[tuple]) -> tuple:
    """Try edits in order of cost and letters until one gives a sound conversation."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum((a[1][:1] or "?") + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        roles = "".join(r[:1] or "?" for r, _ in out)
        if not re.fullmatch(r"s?(ua)*u?", roles) or (at, roles[-1:], len(roles) > 0) in done:
            continue
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            text = "\n".join(f"{r}:{t}" for r, t in out)
            return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()
        done.add((at, roles[-1:], len(roles) > 0))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, out))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] == "truncated" else 0
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*out, (own, text))))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, (*out, (role, text))))
    raise AssertionError("no repair")


def made_up(rng: random.Random) -> list[tuple]:
    texts = ["Yes.", "No!", "Well", "", " \n", None, "Why?  ", "1.5", "é…"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    return [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(9))]


@pytest.mark.parametrize("block_bits", [1, 12])
def test_repair_equals_search_through_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rng = random.Random(8)
    talks = {i: made_up(rng) for i in range(150)}
    talks[None] = [(1, "user", "Hi."), (2, "assistant", "Hi.")]
    df = spark.createDataFrame([(i, *row, "x", "x") for i, rows in talks.items() for row in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in talks for _ in range(2)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in conversations.repair(df, ids).collect()}
    assert got.keys() == talks.keys()
    for i, rows in talks.items():
        assert got[i] == expected(rows), (i, rows)


def test_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert conversations.repair(df).count() == 0
    one = conversations.repair(df, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == [(7, 0, 0, 0, 0, 0, 0, "", EMPTY)]


def test_a_conversation_over_many_blocks(spark):
    """9,000 copies of one message between sound pairs: all but the first go, in whatever blocks they lie."""
    rows = [(1, 2 * i + j, role, f"{i} {role}.", "", "") for i in range(3000) for j, role in enumerate(("user", "assistant"))]
    rows += [(1, 7000, "user", "Again.", "", "")] * 9000 + [(1, 7001, "assistant", "x" * 3_000_000 + ".", "", "")]
    found = conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    text = "\n".join(f"{r[2]}:{r[3]}" for r in [*rows[:6001], rows[-1]])
    assert [tuple(r) for r in found] == [(1, 1000, 0, 8999, 0, 8999, 4 * 8999, "K" * 6001 + "D" * 8999 + "K", hashlib.sha256(text.encode()).hexdigest())]
