"""Find what documents have in common without sending their texts around.

Documents are dealt into blocks of a few megabytes by a hash of ``doc_id``.  Each
block names what it holds by 64-bit keys, and sends them to buckets by their high
bits, once per block however many of its documents share a key.  A bucket answers
with one bit per key: whether more than one document has it.  Only what is shared
needs a closer look afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.word_encoding import as_strings

#: Text of a block; a task needs some fifty times as much memory.
BLOCK_BYTES = 2 << 20
CHUNK = 1 << 20
#: Text whose words are hashed at once; each byte needs some forty more for a moment.
PART = 1 << 17
NO_ID = np.iinfo(np.int64).max

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, text, block`` of all rows and the number of blocks; a null ``doc_id`` counts as the largest one."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / BLOCK_BYTES))
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), "text")
    return named.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int")), count


def block_texts(block: pa.Table) -> tuple[np.ndarray, pa.LargeStringArray]:
    """Ids and texts of a block in an order that does not depend on how its rows arrived."""
    block = block.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_numpy(), as_strings(block["text"])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, size: int = CHUNK) -> np.ndarray:
    up, down = _powers(1 << max(size.bit_length(), len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[: len(sums)][starts])


def run_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of every run of ``width`` bytes."""
    return _hashes(data, slice(0, len(data) - width + 1), slice(width, None))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, for ascending ranges; equal bytes have equal hashes wherever they stand."""
    found = [np.zeros(0, np.uint64)]
    cuts = np.append(np.unique(np.searchsorted(starts, np.arange(0, len(data), PART))), len(starts))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            found.append(_hashes(data[starts[a] : ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a], PART))
    return np.concatenate(found)


def sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """``least`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = least(values[:-step], values[step:])
        done += step
    return values


class Keys:
    """The distinct keys of a block, in order, cut to the bits that buckets compare."""

    def __init__(self, keys: np.ndarray, buckets: int):
        bits = (buckets - 1).bit_length()
        self.short = keys >> np.uint64(32 - bits)
        self.order = np.argsort(self.short, kind="stable")
        ordered = self.short[self.order]
        new = np.append(True, ordered[1:] != ordered[:-1]) if len(keys) else np.zeros(0, bool)
        self.first = np.flatnonzero(new)
        self.distinct = ordered[self.first]
        self.bucket = (self.distinct >> np.uint64(32)).astype(np.int64)
        self.number = np.empty(len(keys), np.int64)  # of each key among the distinct ones
        self.number[self.order] = np.cumsum(new) - 1

    def several(self, doc_ids: np.ndarray) -> np.ndarray:
        """Which distinct keys more than one document has; ``doc_ids`` of the keys must ascend."""
        last = np.append(self.first[1:], len(self.order)) - 1
        return doc_ids[self.order[self.first]] != doc_ids[self.order[last]]


def shared_keys(blocks: DataFrame, count: int, keys_of: Callable[[pa.LargeStringArray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For every block, which of its keys more than one document has: ``block, bucket, shared`` (one bit per distinct key).

    ``keys_of`` returns the keys of a block's texts and the number of the text of
    each, ascending.  Of a key 32 bits and the bucket are compared, so one in some
    thousand keys is shared only by accident.
    """

    def send(block: pa.Table) -> pa.Table:
        ids, texts = block_texts(block)
        found, text = keys_of(texts)
        keys = Keys(found, count)
        several = keys.several(ids[text]) if len(found) else np.zeros(0, bool)
        cuts = np.append(np.flatnonzero(np.diff(keys.bucket, prepend=-1)), len(keys.bucket))
        parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table(
            {
                "bucket": pa.array([int(keys.bucket[p.start]) for p in parts], pa.int32()),
                "block": pa.array([block["block"][0].as_py()] * len(parts), pa.int32()),
                "keys": pa.array([keys.distinct[p].astype(np.uint32).tobytes() for p in parts], pa.binary()),
                "several": pa.array([np.packbits(several[p]).tobytes() for p in parts], pa.binary()),
            }
        )

    def answer(bucket: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k.as_py(), np.uint32) for k in bucket["keys"]]
        several = [np.unpackbits(np.frombuffer(s.as_py(), np.uint8), count=len(k)) for s, k in zip(bucket["several"], sent)]
        _, number, blocks_with = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        shared = (blocks_with[number] > 1) | np.concatenate(several).astype(bool)
        ends = np.cumsum([len(k) for k in sent])
        bits = [np.packbits(s).tobytes() for s in np.split(shared, ends[:-1])]
        return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "shared": pa.array(bits, pa.binary())})

    sent = blocks.groupBy("block").applyInArrow(send, "bucket int, block int, keys binary, several binary")
    return sent.groupBy("bucket").applyInArrow(answer, "block int, bucket int, shared binary")


def are_shared(keys: Keys, answers: pa.Table) -> np.ndarray:
    """For every key of a block, whether another document has it too, from the answers of all buckets."""
    counts = np.bincount(keys.bucket) if len(keys.bucket) else np.zeros(0, int)
    answers = answers.sort_by("bucket")
    bits = [np.unpackbits(np.frombuffer(s.as_py(), np.uint8), count=counts[b.as_py()]) for b, s in zip(answers["bucket"], answers["shared"])]
    return np.concatenate(bits).astype(bool)[keys.number] if bits else np.zeros(len(keys.number), bool)
