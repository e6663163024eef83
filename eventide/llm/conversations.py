"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of a
user's and an assistant's message.  Messages can be kept, given another role or deleted,
and empty ones can be inserted.  The cheapest edits follow from the cost of finishing
the conversation from each place and role, which is known from the end backwards, while
the edits are wanted from the start forwards.  So those costs are stored only at
checkpoints: the walk forward computes the costs between two checkpoints again.

Spark sorts the messages of all conversations into blocks of bounded size.  The costs at
the ends of the blocks are one kind of checkpoint; within a block, the costs are
stored at about as many places as the square root of its length.  A task thus
never holds more than one block, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.extend import in_order
from eventide.session import cut_lineage

BLOCK_BITS = 12  # a block holds up to 4,096 messages
WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping is free, and an undeleted truncated message costs extra

# What the repaired conversation ends with so far: nothing, a system message, a user's, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPEAKS_NEXT = (USER, USER, ASSISTANT, USER)  # who an inserted or changed message is from
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
AT_THE_END = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}
IMPOSSIBLE = 1 << 60

Costs = tuple[int, int, int, int]


def repair(messages: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` with its faults, the cheapest edits and a checksum of the repaired messages.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, and a null
    role or text counts as one space.  Messages are taken by turn, nulls first; those of one turn by
    role and text.  With ``ids``, every ``conv_id`` in it gets a row, also without any message.

    * ``gaps``: missing turns between the first and the last.  ``illegal``: neighbours whose roles can't follow each other.
    * ``blank``, ``duplicate``, ``truncated``: messages without a character, with the role and text of an earlier
      one, and not ending in ``.``, ``!`` or ``?``; each message counts for the first of these that it has.
    * ``cost`` and ``audit``: the cheapest edits, one letter each: Keep, Rerole, Delete, Insert.  Blank and duplicate messages
      must go.  Of several cheapest ways, the first in alphabetical order is taken.
    * ``repaired_sha256``: of ``role:text`` of the repaired messages, one per line.
    """
    key = messages.schema["conv_id"].dataType.simpleString()
    said = messages.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    # The beginning and a hash of a text stand for the text, as Spark samples these columns; ``copy`` lets it split equal rows.
    order = ["conv_id", "turn", "role", "start", "hash", "copy"]
    said = said.select("*", F.substring("text", 1, 64).alias("start"), F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("copy"))
    said = said.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("pos"))
    said = cut_lineage(said).withColumn("block", F.shiftright("pos", BLOCK_BITS))

    costs = in_order(_blocks(said).withColumn("later", -F.col("block")), ["conv_id"], ["later"], lambda: AT_THE_END, _checkpoint, f"conv_id {key}, block long, codes string, after array<long>")
    # A block's codes and costs come before its messages, and each conversation has a first row of its own.
    codes = costs.withColumn("pos", F.lit(-1).cast("long"))
    names = (ids or messages).select("conv_id").distinct().select("conv_id", *[F.lit(-1).cast("long").alias(c) for c in ("block", "pos")])
    rows = said.unionByName(codes, allowMissingColumns=True).unionByName(names, allowMissingColumns=True)
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return in_order(rows, ["conv_id"], ["block", "pos"], Repair, Repair.step, f"conv_id {key}, {counts}, audit string, repaired_sha256 string", Repair.finish)


def _blocks(said: DataFrame) -> DataFrame:
    """``conv_id, block, codes``: two letters for each message, the first of its role and that of its fault."""
    first = said.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("first"))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    short = said.select("conv_id", "block", "pos", F.substring("role", 1, 1).alias("who"), (end == "").alias("blank"), F.right(end, F.lit(1)).isin(".", "!", "?").alias("ended"))
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(~F.col("ended"), "t").otherwise("-")
    who = F.when(F.col("who").isin("s", "u", "a"), F.col("who")).otherwise("-")
    rows = short.join(first, "pos", "left").select("conv_id", "block", F.struct("pos", F.concat(who, fault).alias("code")).alias("row"))
    return rows.groupBy("conv_id", "block").agg(F.array_join(F.sort_array(F.collect_list("row")).getField("code"), "").alias("codes"))


def _checkpoint(after: Costs, row: dict) -> tuple[Costs, list[tuple]]:
    """Keep the costs behind a block with it, and pass those before it on to the block before."""
    costs = after
    for i in range(len(row["codes"]) - 2, -1, -2):
        costs = costs_before(row["codes"][i : i + 2], costs)
    return costs, [(row["conv_id"], row["block"], row["codes"], list(after))]


def costs_before(code: str, after: Costs) -> Costs:
    """The cost of finishing from just before a message, given that from just behind it."""
    who, extra = code[0], TRUNCATED if code[1] == "t" else 0
    best = [DELETE + cost for cost in after]
    if code[1] not in "bd":
        for last in range(4):
            kept = KEPT.get((who, last))
            best[last] = min(best[last], extra + REROLE + after[SPEAKS_NEXT[last]], IMPOSSIBLE if kept is None else extra + after[kept])
    user, assistant = min(best[USER], INSERT + best[ASSISTANT]), min(best[ASSISTANT], INSERT + best[USER])
    return min(best[NOTHING], INSERT + user), min(best[SYSTEM], INSERT + user), user, assistant


def edits(codes: str, after: Costs, last: int) -> Iterator[tuple[str, int]]:
    """The alphabetically first of the cheapest edits of a block: a letter, and what the conversation ends with then."""
    n = len(codes) // 2
    stride = math.isqrt(n) + 1
    stored, costs = [after], after
    for i in range(n - 1, 0, -1):
        costs = costs_before(codes[2 * i : 2 * i + 2], costs)
        if i % stride == 0:
            stored.append(costs)
    for start in range(0, n, stride):
        between = [stored.pop()]
        for i in range(min(start + stride, n) - 1, start - 1, -1):
            between.append(costs_before(codes[2 * i : 2 * i + 2], between[-1]))
        now = between.pop()
        for i in range(start, min(start + stride, n)):
            then, who, extra = between.pop(), codes[2 * i], TRUNCATED if codes[2 * i + 1] == "t" else 0
            while DELETE + then[last] != now[last] and INSERT + now[SPEAKS_NEXT[last]] == now[last]:
                last = SPEAKS_NEXT[last]
                yield "I", last
            if DELETE + then[last] == now[last]:
                yield "D", last
            elif (who, last) in KEPT and extra + then[KEPT[who, last]] == now[last]:
                last = KEPT[who, last]
                yield "K", last
            else:
                last = SPEAKS_NEXT[last]
                yield "R", last
            now = then


class Repair:
    """Walks forward through one conversation: its blocks' codes, each followed by the block's messages."""

    def __init__(self) -> None:
        self.conv_id, self.edits, self.last, self.who = None, iter(()), NOTHING, ""
        self.faults = {"b": 0, "d": 0, "t": 0}
        self.illegal = self.cost = self.lines = self.turns = 0
        self.first_turn = self.last_turn = None
        self.audit, self.hash = [], hashlib.sha256()

    def step(self, row: dict) -> tuple[Repair, list[tuple]]:
        self.conv_id = row["conv_id"]
        if row["codes"] is not None:
            codes = row["codes"]
            self.edits = edits(codes, tuple(row["after"]), self.last)
            for fault in self.faults:
                self.faults[fault] += codes[1::2].count(fault)
            roles = self.who + codes[::2]
            self.illegal += sum(roles[i : i + 2] not in LEGAL for i in range(len(roles) - 1))
            self.who, self.truncated = roles[-1], iter(codes[1::2])
        elif row["pos"] >= 0:
            self._message(row)
        return self, []

    def _message(self, row: dict) -> None:
        turn = row["turn"]
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn, self.turns = turn if self.first_turn is None else self.first_turn, turn, self.turns + 1
        fault = next(self.truncated)
        for edit, self.last in self.edits:
            self.audit.append(edit)
            if edit == "I":
                self._insert()
                continue
            self.cost += DELETE if edit == "D" else (REROLE if edit == "R" else 0) + (TRUNCATED if fault == "t" else 0)
            if edit != "D":
                self._write(ROLES[self.last] if edit == "R" else row["role"], row["text"])
            return

    def _insert(self) -> None:
        self.cost += INSERT
        self._write(ROLES[self.last], "")

    def _write(self, role: str, text: str) -> None:
        self.hash.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
        self.lines += 1

    def finish(self) -> list[tuple]:
        while self.last in (SYSTEM, USER):
            self.last = SPEAKS_NEXT[self.last]
            self.audit.append("I")
            self._insert()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return [(self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())]
