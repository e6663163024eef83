"""Exact substring deduplication: cut every long string that an earlier document has too.

All strings of ``LENGTH`` bytes that documents share are sorted with suffix arrays:

1. Each string is named by the smallest hash among its shorter runs.  Neighbouring
   strings mostly have the same name, so a document is a few snippets per name, and
   equal strings always meet in the bucket of their name.
2. A bucket builds the suffix array of its snippets in two stages: suffixes that
   are smaller than their successors are sorted directly, all others are induced
   from them by scanning the buckets of first bytes in order.
3. Adjacent suffixes with a common prefix of ``LENGTH`` bytes are equal strings, and
   the smallest ``doc_id`` among them keeps its copy.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from eventide.llm.blocks import CHUNK, Keys, are_shared, block_texts, in_blocks, mix, run_hashes, shared_keys, sliding
from eventide.llm.word_encoding import text_bytes
from eventide.session import cut_lineage

LENGTH = 50
RUN = 16
LONGEST = 1024


def snippets(at: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and key of every snippet of the texts ``data[at[i]:at[i + 1]]``.

    A snippet is a run of up to ``LONGEST`` neighbouring strings with one key; its
    bytes reach ``LENGTH - 1`` beyond its last string's start.
    """
    found = []
    doc_end = np.zeros(len(data) + 1, bool)
    doc_end[at] = True
    for start in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[start : start + CHUNK + LENGTH - 1]
        keys = sliding(run_hashes(part, RUN), LENGTH - RUN + 1, np.minimum)
        here = np.arange(start, start + len(keys))
        inside = at[np.searchsorted(at, here, side="right")] >= here + LENGTH
        new = np.append(True, (keys[1:] != keys[:-1]) | ~inside[:-1] | doc_end[here[1:]])
        place = np.arange(len(keys))
        new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % LONGEST == 0
        edges = np.append(np.flatnonzero(new | ~inside), len(keys))
        own = inside[edges[:-1]]
        found.append((here[edges[:-1]][own], np.diff(edges)[own], keys[edges[:-1]][own]))
    if not found:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    start, count, key = (np.concatenate(x) for x in zip(*found))
    return start, count, mix(key)


def _keys(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    at, data = text_bytes(texts)
    start, _, key = snippets(at, data)
    return key, np.searchsorted(at, start, side="right") - 1


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Block:
    """A block's texts and its distinct shared snippets, in the order in which they go to the buckets."""

    def __init__(self, block: pa.Table, answers: pa.Table, buckets: int):
        self.ids, self.texts = block_texts(block)
        self.at, self.data = text_bytes(self.texts)
        start, count, key = snippets(self.at, self.data)
        keys = Keys(key, buckets)
        shared = are_shared(keys, answers)
        self.start, self.count = start[shared], count[shared]
        self.doc = self.ids[np.searchsorted(self.at, self.start, side="right") - 1]
        bucket = keys.bucket[keys.number[shared]]
        size = self.count + LENGTH - 1
        offsets = np.append(0, np.cumsum(size))
        strings = pa.Array.from_buffers(
            pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[_ragged(self.start, size)])]
        )
        number = strings.dictionary_encode().indices.to_numpy() if len(size) else np.zeros(0, int)
        # Documents ascend, so the first place of a snippet is in its smallest document.
        _, first, number = np.unique(number, return_index=True, return_inverse=True)
        order = np.argsort(bucket[first], kind="stable")
        self.first = first[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.number = place[number]
        self.bucket = bucket[self.first]

    def parts(self) -> list[slice]:
        """The snippets of each bucket."""
        cuts = np.append(np.flatnonzero(np.diff(self.bucket, prepend=-1)), len(self.bucket))
        return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted suffixes in the order of their first ``depth`` letters at least.

    ``text`` has letters from 1 and a 0 after each string.  Two stages: a suffix
    smaller than its successor is sorted directly; any other follows from its
    successor while the buckets of first letters are scanned in order.
    """
    step = np.sign(np.diff(text.astype(np.int32), append=-1))
    step[-1] = 1
    last = len(text) - 1
    differs = np.minimum.accumulate(np.where(step != 0, np.arange(len(text)), last)[::-1])[::-1]
    direct = step[differs] > 0  # equal letters: as the first one that differs
    direct |= text == 0
    # A suffix is induced from its successor, so successors belong to it up to one that is sorted directly.
    anchor = np.minimum.accumulate(np.where(direct, np.arange(len(text)), last)[::-1])[::-1]
    needed = np.cumsum(wanted.astype(np.int64) - np.bincount(anchor[wanted] + 1, minlength=len(text) + 1)[:-1]) > 0
    first = np.flatnonzero(needed & direct)
    first = first[np.lexsort(words_at(text, first, depth)[::-1])]
    letters = text[first]
    cuts = np.searchsorted(letters, np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(258)]
    out = []
    for letter in range(257):
        induced = np.concatenate(waiting[letter]) if waiting[letter] else np.zeros(0, np.int64)
        whole = [induced]
        while len(induced):  # runs of one letter: the next generation is in the same bucket
            before = induced - 1
            induced = before[(before >= 0) & needed[before] & ~direct[before] & (text[before] == letter)]
            whole.append(induced)
        bucket = np.concatenate([*whole, first[cuts[letter] : cuts[letter + 1]]])
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket - 1
        before = before[(before >= 0) & needed[before] & ~direct[before] & (text[before] > letter)]
        to = text[before]
        order = np.argsort(to, kind="stable")
        before, to = before[order], to[order]
        edges = np.flatnonzero(np.diff(to, prepend=0))
        for a, b in zip(edges, np.append(edges[1:], len(to))):
            waiting[to[a]].append(before[a:b])
    found = np.concatenate(out) if out else np.zeros(0, np.int64)
    return found[wanted[found]]


def words_at(text: np.ndarray, places: np.ndarray, depth: int) -> list[np.ndarray]:
    """The first ``depth`` letters (of 9 bits) at each place, as words of seven letters in their order."""
    padded = np.concatenate([text, np.zeros(depth, text.dtype)])
    out = []
    for i in range(0, depth, 7):
        word = np.zeros(len(places), np.uint64)
        for j in range(i, min(i + 7, depth)):
            word = word << np.uint64(9) | padded[places + j]
        out.append(word)
    return out


def earliest(offsets: np.ndarray, data: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document that has each string of the snippets, and where the strings of each snippet begin in that list.

    Snippet ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and stands in document ``doc[i]``.
    """
    n, sizes = len(doc), np.diff(offsets)
    text = np.zeros(len(data) + n, np.uint16)
    text[np.arange(len(data)) + np.repeat(np.arange(n), sizes)] = data.astype(np.uint16) + 1
    begin, count = offsets[:-1] + np.arange(n), sizes - LENGTH + 1
    places = _ragged(begin, count)
    wanted = np.zeros(len(text), bool)
    wanted[places] = True
    order = sort_suffixes(text, wanted, LENGTH)
    words = words_at(text, order, LENGTH)
    new = np.append(True, np.any([w[1:] != w[:-1] for w in words], axis=0))  # the common prefix with the one before is shorter
    owner = np.zeros(len(text), np.int64)
    owner[places] = np.repeat(doc, count)
    group = np.flatnonzero(new)
    smallest = np.empty(len(text), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(owner[order], group), np.diff(np.append(group, len(order))))
    return smallest[places], np.append(0, np.cumsum(count))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the kept ``text`` and what was cut: ``n_bytes, n_removed, n_spans, spans, kept_sha256``.

    Texts are read as UTF-8 bytes, so ``text`` is binary and may end within a
    character.  A byte is cut if it lies in a string of 50 bytes that also starts in
    a document with a smaller ``doc_id``; strings are judged on the texts as they
    came.  ``spans`` are the start and end of each maximal run that was cut.  A null
    text counts as empty; rows with the same ``doc_id`` don't cut each other; a null
    ``doc_id`` counts as the largest.  Further columns are ignored.
    """
    blocks, count = in_blocks(docs)
    answers = cut_lineage(shared_keys(blocks, count, _keys))

    def send(rows: pa.Table, own: pa.Table) -> pa.Table:
        block = Block(rows, own, count)
        parts, first = block.parts(), block.first
        data = [zstandard.compress(block.data[_ragged(block.start[first[p]], block.count[first[p]] + LENGTH - 1)].tobytes(), 1) for p in parts]
        return pa.table(
            {
                "bucket": pa.array([int(block.bucket[p.start]) for p in parts], pa.int32()),
                "block": pa.array([rows["block"][0].as_py()] * len(parts), pa.int32()),
                "counts": pa.array([block.count[first[p]].astype(np.uint16).tobytes() for p in parts], pa.binary()),
                "docs": pa.array([block.doc[first[p]].tobytes() for p in parts], pa.binary()),
                "data": pa.array(data, pa.binary()),
            }
        )

    def answer(bucket: pa.Table) -> pa.Table:
        counts = [np.frombuffer(x.as_py(), np.uint16).astype(np.int64) for x in bucket["counts"]]
        size, doc = np.concatenate(counts) + LENGTH - 1, np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in bucket["docs"]])
        data = np.frombuffer(b"".join(zstandard.decompress(x.as_py()) for x in bucket["data"]), np.uint8)
        offsets = np.append(0, np.cumsum(size))
        strings = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = strings.dictionary_encode()
        number, distinct = coded.indices.to_numpy(), coded.dictionary
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, number, doc)
        at = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
        smallest, begin = earliest(at, np.frombuffer(distinct.buffers()[2], np.uint8)[: at[-1]], least)
        windows = size - LENGTH + 1
        bits = smallest[_ragged(begin[number], windows)] < np.repeat(doc, windows)
        ends = np.cumsum([int(c.sum()) for c in counts])
        packed = [np.packbits(x).tobytes() for x in np.split(bits, ends[:-1])]
        return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "repeated": pa.array(packed, pa.binary())})

    def finish(rows: pa.Table, own: pa.Table) -> pa.Table:
        block = Block(rows, own.filter(own["shared"].is_valid()), count)
        bits = own.filter(own["repeated"].is_valid()).sort_by("bucket")
        counts = block.count[block.first]
        begin = np.append(0, np.cumsum(counts))
        own_bits = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=begin[p.stop] - begin[p.start]) for b, p in zip(bits["repeated"], block.parts())]
        flags = np.concatenate(own_bits).astype(bool) if own_bits else np.zeros(0, bool)
        # A snippet's smallest document in this block has its strings judged by the bucket; all later ones repeat that document.
        later = block.doc > block.doc[block.first][block.number]
        repeated = flags[_ragged(begin[:-1][block.number], block.count)] | np.repeat(later, block.count)
        places = _ragged(block.start, block.count)[repeated]
        size = len(block.data) + 1
        cut = np.cumsum(np.bincount(places, minlength=size) - np.bincount(places + LENGTH, minlength=size))[:-1] > 0
        return _results(block, cut)

    blocks_by = blocks.groupBy("block")
    sent = blocks_by.cogroup(answers.groupBy("block")).applyInArrow(send, "bucket int, block int, counts binary, docs binary, data binary")
    judged = sent.groupBy("bucket").applyInArrow(answer, "block int, bucket int, repeated binary")
    back = answers.unionByName(judged, allowMissingColumns=True)
    return blocks_by.cogroup(back.groupBy("block")).applyInArrow(
        finish, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long, spans array<struct<start: long, end: long>>, kept_sha256 string"
    )


def _results(block: Block, cut: np.ndarray) -> pa.Table:
    rows = []
    for doc, start, end in zip(block.ids, block.at[:-1], block.at[1:]):
        own = cut[start:end]
        edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        kept = block.data[start:end][~own].tobytes() if len(edges) else block.data[start:end].tobytes()
        spans = [{"start": int(a), "end": int(b)} for a, b in edges]
        rows.append((None if doc == np.iinfo(np.int64).max else int(doc), kept, len(own), int(own.sum()), len(edges), spans, hashlib.sha256(kept).hexdigest()))
    kinds = {
        "doc_id": pa.int64(), "text": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
        "spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), "kept_sha256": pa.string(),
    }
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})
