"""Pack token sequences of any length into as few fixed-size training sequences as possible.

The plan needs only how many pieces there are of each length, a table of at
most ``size`` rows, so it costs the same for a thousand documents as for a
billion.  It works in two steps:

1. Exact complements: for each length from the longest down, the gap that it
   leaves is filled exactly by one, two or three shorter pieces, found through
   indexes of single lengths and of pair sums.  A combination is used as often
   as the counts of its lengths allow.
2. Best fit: every remaining length goes, longest first, into the open
   sequences with the smallest gap that takes it.

The plan is then dealt out to the pieces by their rank among equal lengths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.word_encoding import as_strings, slices, word_encoder

ROWS_PER_BUCKET = 4_096


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """Documents as pieces of at most ``size`` ids: ``doc_id, piece, start, length, ids``.

    Each document is its ids with ``end_id`` after them; a null text counts as
    an empty one.  Only longer documents are cut, into full pieces and a last one
    that may be shorter.  ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            seen = 0
            for texts in slices(as_strings(batch.column("text"))):
                ids, at = encoder.encode(texts)
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                pieces = -(-np.diff(at) // size)
                doc = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = at[doc] + piece * size
                offsets = pa.py_buffer((4 * np.append(begin, len(ids))).astype(np.int32))
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(seen + doc)),
                        pa.array(piece, pa.int32()),
                        pa.array(piece * size, pa.int64()),
                        pa.array(np.diff(np.append(begin, len(ids))), pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(doc), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )
                seen += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with the number of sequences that hold exactly it.

    ``counts`` has the number of pieces of each length from 1 to ``size``.
    Every piece is used once and no combination is longer than ``size``.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    done = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    for longest in range(size - 1, 0, -1):
        while left[longest]:
            combination = _complement(left, longest, size - longest)
            if combination is None:
                break
            uses = Counter(combination)
            times = min(int(left[length]) // n for length, n in uses.items())
            for length, n in uses.items():
                left[length] -= n * times
            done.append((combination, times))
    return done + _best_fit(left, size)


def _complement(left: np.ndarray, longest: int, gap: int) -> tuple[int, ...] | None:
    """``longest`` with one, two or three other pieces that fill ``gap`` exactly, the longest ones first."""
    left[longest] -= 1  # the piece itself is taken while its partners are sought
    try:
        if gap <= longest and left[gap]:
            return longest, gap
        pair = _pair(left, gap)
        if pair:
            return longest, *pair
        for first in np.flatnonzero(left[: gap - 1])[::-1]:
            left[first] -= 1
            pair = _pair(left, gap - int(first))
            left[first] += 1
            if pair:
                return longest, int(first), *pair
        return None
    finally:
        left[longest] += 1


def _pair(left: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two available lengths with the sum ``total``, the longer one as long as can be."""
    high = np.arange(total - 1, (total - 1) // 2, -1)
    found = np.flatnonzero((left[high] > 0) & (left[total - high] > (high * 2 == total)))
    return (int(high[found[0]]), int(total - high[found[0]])) if len(found) else None


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Put what is left into sequences, longest first, each into the smallest gap that takes it."""
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(size, 0, -1):
        waiting = int(left[length])
        while waiting:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                each = min(size // length, waiting)
                held, times = (), waiting // each
                waiting -= each * times
                open_by_gap.setdefault(size - each * length, []).append(((length,) * each, times))
                continue
            held, times = open_by_gap[gap].pop()
            used = min(times, waiting)
            if used < times:
                open_by_gap[gap].append((held, times - used))
            if not open_by_gap[gap]:
                del open_by_gap[gap]
            open_by_gap.setdefault(gap - length, []).append(((*held, length), used))
            waiting -= used
    return [x for group in open_by_gap.values() for x in group]


def _slots(plans: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted: where the pieces of a length go by rank."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in plans:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their places in sequences of at most ``size``.

    ``pieces`` needs the columns ``doc_id``, ``piece`` and ``length`` (1 to
    ``size``) and is read twice, so pass a written or checkpointed table.  Its
    columns stay as they are, except that ``sequence_id`` and ``offset`` are replaced.
    Sequences have no gaps: offsets start at 0 and each piece begins where the one
    before it ends.  No rows give no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    if any(not 1 <= length <= size for length in counts):
        raise ValueError(f"pieces must be 1 to {size} long")
    slots = _slots(plan(counts, size))
    # Equal lengths are ranked in buckets of bounded size, so that a length that many pieces share is not one group.
    spread = pieces.sparkSession.createDataFrame([(length, -(-n // ROWS_PER_BUCKET)) for length, n in counts.items()], "length long, _buckets long")
    dealt = pieces.join(F.broadcast(spread), "length").withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), "_buckets")).drop("_buckets")
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
        .select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    )
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(within) - 1)
        .join(bases, ["length", "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_base"))
    )

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            slot = slots[np.searchsorted(keys, length.astype(np.int64) << 44 | rank, side="right") - 1]
            where = [pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.record_batch([*(batch.column(c) for c in names), *where], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
