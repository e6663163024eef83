"""Near-duplicate passages: find and cut passages of 50 words or more that nearly repeat an earlier document.

A compact window is the widest run of word shingles that has the same smallest
hash, so it stands for all runs within it that contain that hash.  The windows of a
text are the nodes of the Cartesian tree over its hashes; only those as wide as a
passage matter, and there are about two for every passage length of text and hash
function.

1. Documents learn which of their shingles others have.  A run of which too much stands
   nowhere else has no partner, so only windows around the other runs are kept: a phrase
   that thousands of documents share leads nowhere unless its surroundings are shared too.
2. Where the windows of two hash functions cross, they meet the earliest document with
   the same two smallest hashes, and the two texts are compared around them.  A run of 50 words is a repeat if the
   sets of its five-word shingles and of a run there have a Jaccard similarity of
   0.8 or more, so words may be exchanged, put in or left out.
3. Copies with many edits share all their shingles with some other copy, but seldom a whole
   run.  So crossings that this found no repeat for are looked up again by exact keys:
   similar runs without repeated phrases have 45 equal words in a row, or so many around
   one word that was exchanged, put in or left out, or the same words with two parts swapped.
   Runs of words or phrases that are repeated many times have the same set of shingles.
4. What is still left meets all other earlier documents with its exact keys, or with its
   hashes if a phrase is repeated in one of the runs, from the earliest on, in rounds of a
   bounded number of meetings.  Only places whose neighbouring words agree on one side meet,
   so a common line in texts that have nothing else in common leads nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import Keys, are_shared, block_texts, in_blocks, mix, range_hashes, shared_keys, sliding
from eventide.llm.word_encoding import as_strings, forget_encoders, text_bytes
from eventide.session import write_result

WORDS = 50
SHINGLE = 5
SHINGLES = WORDS - SHINGLE + 1
FUNCTIONS = 6
SIMILARITY = 0.8
#: Shingles that one of two runs of that similarity can have alone: what both have is at least this share of either.
ALONE = int(SHINGLES * (1 - SIMILARITY) + 1e-9)
#: Equal words of two similar runs, around at most one edit.
EQUAL = WORDS - SHINGLE
#: Two runs that differ in two places still have so many equal words in a row.
STRETCH = (WORDS - 2) // 3
#: Meetings of a round, if there are more than windows.
MEETINGS = 2_000_000
#: Places that are sent to their buckets together.
SENT = 200_000
#: Texts of one document are cut for so many groups of later documents at once.
GROUPS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words_of(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first and last byte (exclusive) of every word; A-Z count as a-z, and white space is ASCII's."""
    at, data = text_bytes(texts)
    data = _LOWER[data]
    inside = np.append((data != 32) & ((data < 9) | (data > 13)), False)
    first = np.zeros(len(inside), bool)
    first[at] = True
    starts = np.flatnonzero(inside & (first | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
    return range_hashes(data, starts, ends), np.searchsorted(at, starts, side="right") - 1, starts, ends


def compact_windows(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows of (place of the smallest hash, first, last) for each window of at least ``SHINGLES`` hashes.

    ``text`` numbers the texts that the hashes belong to; no window leaves its text.
    """
    if len(hashes) < SHINGLES:
        return np.zeros((0, 3), np.int64)
    least = sliding(hashes, SHINGLES, np.minimum)
    least = np.where(text[: len(least)] == text[SHINGLES - 1 :], least, np.uint64(0))  # 0: that run is in two texts
    edge = np.zeros(SHINGLES - 1, np.uint64)
    # A hash is the root of a wide enough subtree if it is the smallest of some run around it.
    roots = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), SHINGLES, np.maximum) == hashes)
    begin, end = np.searchsorted(text, np.arange(text[-1] + 1)), np.searchsorted(text, np.arange(text[-1] + 1), side="right")
    out, path, now = [], [], -1  # path: the right spine of the tree, as [hash, place, first, last place of that hash]
    for place, value, of in zip(roots.tolist(), hashes[roots].tolist(), text[roots].tolist()):
        if of != now:
            out += [(node[1], node[2], end[now] - 1) for node in path]
            path, now = [], of
        while path and path[-1][0] > value:
            node = path.pop()
            out.append((node[1], node[2], place - 1))
        if path and path[-1][0] == value:
            path[-1][3] = place
        else:
            path.append([value, place, path[-1][3] + 1 if path else begin[of], place])
    out += [(node[1], node[2], end[now] - 1) for node in path]
    found = np.array(out, np.int64).reshape(-1, 3)
    return found[found[:, 2] - found[:, 1] + 1 >= SHINGLES]


def long_texts(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, text number and place in its text of all shingles whose text is long enough for a passage."""
    forget_encoders()  # a Python worker may have encoded texts before
    words, text, _, _ = words_of(texts)
    shingles = _shingles(words)
    own = np.flatnonzero(text[: len(shingles)] == text[len(words) - len(shingles) :])
    own = own[np.bincount(text[own], minlength=len(texts))[text[own]] >= SHINGLES]
    return mix(shingles[own]), text[own], own - np.searchsorted(text, text[own])


def repeatable_runs(shingles: np.ndarray, text: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """How many runs before each place could be similar to a run of another document.

    ``shared`` tells which shingles other documents have.  A run with more shingles of its
    own than two similar runs can differ in has no partner anywhere, whatever phrases it holds.
    """
    if len(shingles) < SHINGLES:
        return np.zeros(1, np.int64)
    alone = np.append(0, np.cumsum(~shared & ~_again(shingles)))
    fits = (alone[SHINGLES:] - alone[:-SHINGLES] <= ALONE) & (text[: len(text) - SHINGLES + 1] == text[SHINGLES - 1 :])
    return np.append(0, np.cumsum(fits))


def windows(shingles: np.ndarray, text: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key and (place, first, last, hash function) of all windows whose smallest hash stands for a shared shingle."""
    keys, rows = [], []
    for function in range(FUNCTIONS):
        hashes = mix(shingles + np.uint64((function + 1) * 0xD1B54A32D192ED03 % (1 << 64))) | np.uint64(1)
        found = compact_windows(hashes, text)
        found = found[shared[found[:, 0]]]
        keys.append(mix(hashes[found[:, 0]] + np.uint64(function)))
        rows.append(np.column_stack([found, np.full(len(found), function)]))
    return np.concatenate(keys), np.concatenate(rows)


def crossings(keys: np.ndarray, found: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of two hash functions have a run in common that could be repeated: key and (place, first, last).

    The key stands for both smallest hashes, so that a common phrase alone seldom leads from text to text.
    ``runs`` counts the runs that could be repeated before each place.
    """
    order = np.lexsort((found[:, 3], found[:, 0]))
    keys, found = keys[order], found[order]
    out, step = [(np.zeros(0, np.uint64), np.zeros((0, 3), np.int64))], 1
    while step < len(keys):
        a, b = found[:-step], found[step:]
        near = b[:, 0] - a[:, 0] < SHINGLES
        if not near.any():
            break
        first, last = np.maximum(a[:, 1], b[:, 1]), np.minimum(a[:, 2], b[:, 2])
        low, high = np.maximum(first, b[:, 0] - SHINGLES + 1), np.minimum(a[:, 0], last - SHINGLES + 1)
        i = np.flatnonzero(near & (low <= high) & (a[:, 3] != b[:, 3]))
        i = i[runs[high[i] + 1] > runs[low[i]]]
        out.append((mix(keys[i] + keys[i + step]), np.column_stack([a[i, 0], first[i], last[i]])))
        step += 1
    return tuple(np.concatenate(x) for x in zip(*out))


def _shared_windows(blocks: DataFrame, count: int) -> DataFrame:
    """Crossings of windows around runs that other documents may repeat: ``key, doc_id, place, first, last, again``.

    ``again`` is the largest number of repeated shingles in a run around the place.  ``hub``
    is the earliest crossing with the same key; crossings whose key no other one has are left out.
    """
    answers = write_result(shared_keys(blocks, count, lambda texts: long_texts(texts)[:2]), "shared-shingles")  # the keys can go before more is sent

    def kept(rows: pa.Table, own: pa.Table) -> pa.Table:
        ids, texts = block_texts(rows)
        shingles, text, place = long_texts(texts)
        shared = are_shared(Keys(shingles, count), own)
        keys, found = crossings(*windows(shingles, text, shared), repeatable_runs(shingles, text, shared))
        at, first, last = found.T
        again, (left, right) = most_repeated(shingles, text), stretches(shingles, text)
        return to_buckets(keys, ids[text[at]], _packed(place[at], at - first, last - at, again[at], left[at], right[at]), count)

    return write_result(_with_hub(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(kept, SENT_AS)), "windows")


def stretches(shingles: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Short hashes of the ``STRETCH`` words that end with each shingle and of those that begin with it; 0 where the text is too short."""
    reach = STRETCH - SHINGLE
    left, right = np.zeros(len(shingles), np.int64), np.zeros(len(shingles), np.int64)
    # A word that is repeated many times is no stretch.
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1]))[: len(shingles)]
    number, shingles, text = np.cumsum(new) - 1, shingles[new], text[new]
    count = len(shingles) - reach
    if count > 0:
        words = sum(mix(shingles[i : i + count] + np.uint64(i)) for i in {*range(0, reach, SHINGLE), reach})
        words, edge = np.where(text[:count] == text[reach:], _short(words), 0), np.zeros(reach, np.int64)
        left, right = np.append(edge, words)[number], np.append(words, edge)[number]
    return left, right


def _short(hashes: np.ndarray) -> np.ndarray:
    """Numbers from 1 to 255."""
    return (mix(hashes) % np.uint64(255)).astype(np.int64) + 1


def _packed(place: np.ndarray, before: np.ndarray | int, after: np.ndarray | int, again: np.ndarray | int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A place and what is around it, as one number that is in order of the places.

    ``before`` and ``after`` tell how far a run may reach to its sides, ``left`` and ``right`` are short hashes of the words there.
    """
    reach = np.minimum(before, SHINGLES - 1) << 12 | np.minimum(after, SHINGLES - 1) << 6 | again
    return place.astype(np.int64) << 34 | reach << 16 | left << 8 | right


def _unpacked(at: str) -> list[Column]:
    place, before, after = F.shiftright(at, 34), F.shiftright(at, 28).bitwiseAND(63), F.shiftright(at, 22).bitwiseAND(63)
    return [x.cast("int").alias(name) for x, name in ((place, "place"), (place - before, "first"), (place + after, "last"))]


def _place() -> Column:
    return F.struct("doc_id", "place", "first", "last")


SENT_AS = "bucket int, places binary"


def to_buckets(keys: np.ndarray, ids: np.ndarray, at: np.ndarray, buckets: int) -> pa.Table:
    """Places with their keys and documents, compressed together for each bucket of keys; 48 bits of a key are sent."""
    keys = keys >> np.uint64(16)
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = np.stack([keys.view(np.int64), ids, at])[:, order], bucket[order]
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    # First bytes stand next to first bytes and so on, as most of them are alike.
    pack = zstandard.ZstdCompressor(level=1).compress
    places = [pack(rows[:, a:b].copy().view(np.uint8).reshape(-1, 8).T.tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({"bucket": pa.array(bucket[cuts[:-1]], pa.int32()), "places": pa.array(places, pa.binary())})


def with_earliest(bucket: pa.Table) -> pa.Table:
    """The places of a bucket whose key stands in several documents, each with the earliest place of its key."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(unpack(p.as_py()), np.uint8).reshape(8, -1).T.copy().view(np.int64).reshape(3, -1) for p in bucket["places"]]
    rows = np.concatenate(rows, axis=1)
    keys, ids, at = rows[:, np.lexsort(rows[::-1])]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    count = np.diff(np.append(first, len(keys)))
    several = np.repeat(ids[first + count - 1] > ids[first], count)
    hub = np.repeat(first, count)[several]
    return pa.table({"key": keys[several], "doc_id": ids[several], "at": at[several], "hub_id": ids[hub], "hub_at": at[hub]})


def _with_hub(sent: DataFrame) -> DataFrame:
    """The places in buckets whose key stands in several documents, with the earliest of them as ``hub``."""
    found = sent.groupBy("bucket").applyInArrow(with_earliest, "key long, doc_id long, at long, hub_id long, hub_at long")
    again, sides = F.shiftright("at", 16).bitwiseAND(63).cast("int").alias("again"), F.col("at").bitwiseAND(65535).cast("int").alias("sides")
    hub = F.struct(F.col("hub_id").alias("doc_id"), *_unpacked("hub_at")).alias("hub")
    return found.select("key", "doc_id", *_unpacked("at"), again, sides, hub)


def exact_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of which two similar runs without repeated phrases have one in common, the word where each begins and its number of words."""
    base = 0x9E3779B97F4A7C15
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(words), x % (1 << 64), np.uint64))) for x in (base, pow(base, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(mix(words) * up[:-1]))

    def hashes(start: int, end: int, count: int) -> np.ndarray:
        """Of the words from ``start`` to ``end`` after each of the first ``count`` words."""
        return (sums[end : end + count] - sums[start : start + count]) * down[start : start + count]

    keys = [hashes(0, EQUAL, max(0, len(words) - EQUAL + 1))]
    count = max(0, len(words) - EQUAL)
    for left in range(SHINGLE, EQUAL, SHINGLE):  # one word is skipped after so many
        keys.append(hashes(0, left, count) + up[left] * hashes(left + 1, EQUAL + 1, count) if count else keys[0][:0])
    total = np.append(np.uint64(0), np.cumsum(mix(words)))  # the order does not matter to a sum
    for width in (WORDS - 1, WORDS):
        keys.append(mix(total[width:] - total[: max(0, len(total) - width)]))
    keys.append(mix(run_sets(_shingles(words)) + np.uint64(1)))  # all that counts where a word or phrase is repeated many times
    widths = [EQUAL, *[EQUAL + 1] * (len(keys) - 4), WORDS - 1, WORDS, WORDS]
    return mix(np.concatenate(keys)), np.concatenate([np.arange(len(k)) for k in keys]), np.repeat(widths, [len(k) for k in keys])


def _exact_places(waiting: DataFrame, shared: DataFrame, named: DataFrame, count: int) -> DataFrame:
    """Exact keys around the waiting crossings and all that have their keys: as :func:`_shared_windows`; any two with one key may be similar."""
    # Of documents with one text, the earliest is enough to be met.
    needed = named.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id").union(waiting.select("doc_id")).distinct()
    near = shared.join(waiting.select("key").distinct(), "key", "left_semi").join(needed, "doc_id", "left_semi")
    near = near.select("doc_id", F.col("first").alias("low"), (F.col("last") + SHINGLE).alias("high"))
    near = write_result(near.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("near")), "near")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waits, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                words, end = words_of(as_strings(batch.column("text").slice(i, 1)))[0], 0
                inside = np.zeros(len(words) + 1, np.int8)
                for span in batch.column("near")[i].as_py():
                    inside[span["low"] : span["high"]] = 1
                edges = np.flatnonzero(np.diff(inside, prepend=0, append=0)).reshape(-1, 2)
                for low, end in edges:
                    found, at, width = exact_keys(words[low:end])
                    at += low
                    # A run goes on beyond the equal words of its key, so those of a similar one go on alike on one side at least.
                    beside = np.concatenate([[0], _short(words), [0]])
                    left, right = (np.where(width < WORDS - 1, beside[x], 1) for x in (at, at + width + 1))
                    packed = _packed(at, np.minimum(at, SHINGLE - 1), SHINGLES - 1, 2, left, right)
                    waits.append((found, np.full(len(at), batch.column("doc_id")[i].as_py()), packed))
                    size += len(at)
                    if size >= SENT:
                        yield from to_buckets(*map(np.concatenate, zip(*waits)), count).to_batches()
                        waits, size = [], 0
        if size:
            yield from to_buckets(*map(np.concatenate, zip(*waits)), count).to_batches()

    found = near.join(named, "doc_id").select("doc_id", "text", "near").mapInArrow(keys, SENT_AS)
    return write_result(_with_hub(found), "exact")


def _alike(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each row of two tables of shingles, whether the two sets are similar enough."""
    found = np.zeros(len(own), bool)
    for i in range(0, len(own), 4096):
        a, b = own[i : i + 4096], other[i : i + 4096]
        one, two, both = (1 + np.count_nonzero(np.diff(np.sort(x, axis=1), axis=1), axis=1) for x in (a, b, np.hstack([a, b])))
        found[i : i + 4096] = one + two - both >= SIMILARITY * both - 1e-9
    return found


def _shingles(words: np.ndarray) -> np.ndarray:
    count = max(0, len(words) - SHINGLE + 1)
    found = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return found


def _again(shingles: np.ndarray) -> np.ndarray:
    """Which shingles stand less than a run before too; without them, those of a run are counted at most once each."""
    order = np.argsort(shingles, kind="stable")
    again = np.zeros(len(shingles), bool)
    again[order[1:]] = (shingles[order[1:]] == shingles[order[:-1]]) & (np.diff(order) < SHINGLES)
    return again


def _pairs(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of shingles that stand less than a run before too, and the last such place of each."""
    order = np.argsort(shingles, kind="stable")
    place, before = order[1:], order[:-1]
    near = (shingles[place] == shingles[before]) & (place - before < SHINGLES)
    return place[near], before[near]


def run_sets(shingles: np.ndarray) -> np.ndarray:
    """A hash of the set of shingles of each run, however often and in which order they stand there."""
    count = len(shingles) - SHINGLES + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    hashes, again = mix(shingles), np.zeros(len(shingles) + 1, np.uint64)
    place, before = _pairs(shingles)
    np.add.at(again, np.maximum(place - SHINGLES + 1, 0), hashes[place])
    np.subtract.at(again, before + 1, hashes[place])
    sums = np.append(np.uint64(0), np.cumsum(hashes))
    return sums[SHINGLES:] - sums[:count] - np.cumsum(again)[:count]


def most_repeated(shingles: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The largest number of repeated shingles in a run around each place; only runs within one text count."""
    if len(shingles) < SHINGLES:
        return np.zeros(len(shingles), np.int64)
    place, before = _pairs(shingles)
    # A repeated shingle counts in all runs that hold the one before it too.
    size = len(shingles) + 1
    runs = np.cumsum(np.bincount(np.maximum(place - SHINGLES + 1, 0), minlength=size) - np.bincount(before + 1, minlength=size))[:-SHINGLES]
    runs = np.where(text[: len(runs)] == text[SHINGLES - 1 :], runs, 0)
    edge = np.zeros(SHINGLES - 1, np.int64)
    return sliding(np.concatenate([edge, runs, edge]), SHINGLES, np.maximum)


def _in_both(earliest: np.ndarray, latest: np.ndarray, low: int, high: int, their_low: int, their_high: int) -> np.ndarray:
    """An upper bound of the shingles that two runs share, for each start of a run in ``low:high`` and ``their_low:their_high``.

    Each shingle counts for a rectangle of pairs of starts: those of the runs that hold it on either side.
    """
    at = np.arange(low, high + SHINGLES - 1)
    top, bottom = np.maximum(at - SHINGLES + 1, low) - low, np.minimum(at + 1, high) - low
    left, right = (np.clip(x - their_low, 0, their_high - their_low) for x in (earliest[at] - SHINGLES + 1, latest[at] + 1))
    right = np.maximum(left, right)
    shape = (high - low + 1, their_high - their_low + 1)
    corners = [np.bincount(np.concatenate([a * shape[1] + b, c * shape[1] + d]), minlength=shape[0] * shape[1]) for a, b, c, d in ((top, left, bottom, right), (top, right, bottom, left))]
    return (corners[0] - corners[1]).reshape(shape).cumsum(axis=0).cumsum(axis=1)


def repeated_words(own: np.ndarray, other: np.ndarray, shift: int = 0) -> np.ndarray:
    """Which words of ``own`` lie in a near repeat of a run of ``other``.

    Word ``i`` of ``own`` is thought to lie on word ``i + shift`` of ``other``; runs up
    to a run's length away from there are compared where equal shingles lead to them.
    """
    covered = np.zeros(len(own), bool)
    mine, theirs = _shingles(own), _shingles(other)
    if min(len(mine), len(theirs)) < SHINGLES:
        return covered
    order = np.argsort(theirs, kind="stable")
    low, high = (np.searchsorted(theirs[order], mine, side=side) for side in ("left", "right"))
    known = high > low
    alone = np.append(0, np.cumsum(~known & ~_again(mine)))
    left = np.flatnonzero(alone[SHINGLES:] - alone[:-SHINGLES] <= ALONE)
    if not len(left):
        return covered
    at = np.flatnonzero(known)
    ways = np.concatenate([order[low[at]] - at, order[high[at] - 1] - at]) - shift
    ways = ways[np.abs(ways) < SHINGLES]
    if not len(ways):
        return covered
    ways = np.arange(ways.min(), ways.max() + 1)
    # Equal runs need no sets.
    differ = np.ones(len(mine), np.int64)
    begin, end = max(0, -shift), min(len(mine), len(theirs) - shift)
    differ[begin:end] = mine[begin:end] != theirs[begin + shift : end + shift]
    sums = np.append(0, np.cumsum(differ))
    equal = sums[left + SHINGLES] == sums[left]
    found, left = [left[equal]], left[~equal]
    # Where each shingle stands in the other text for the first and the last time; nowhere: behind all and before all.
    earliest, latest = np.full(len(mine), 2 * len(theirs) + 2 * len(mine)), np.full(len(mine), -1)
    earliest[at], latest[at] = order[low[at]], order[high[at] - 1]
    sizes, their_sizes = (SHINGLES - np.convolve(_again(x), np.ones(SHINGLES, np.int64), "valid") for x in (mine, theirs))
    runs, their_runs = (np.lib.stride_tricks.sliding_window_view(x, SHINGLES) for x in (mine, theirs))
    for part in np.split(left, np.flatnonzero(np.diff(left // 256)) + 1) if len(left) else []:
        to = part[:, None] + shift + ways
        inside = (to >= 0) & (to < len(their_runs))
        to = np.where(inside, to, 0)
        # At most so many shingles are in both runs; few pairs of runs are left to compare as sets.
        both = _in_both(earliest, latest, part[0], part[-1] + 1, part[0] + shift + ways[0], part[-1] + shift + ways[-1] + 1)
        both = both[part[:, None] - part[0], part[:, None] - part[0] + ways - ways[0]]
        enough = both * (1 + SIMILARITY) >= SIMILARITY * (sizes[part][:, None] + their_sizes[to]) - 1e-9
        both = np.where(inside & enough, both, -1)
        best = both.argmax(axis=1)
        rows = np.flatnonzero(both.max(axis=1) >= 0)
        similar = np.zeros(len(part), bool)
        similar[rows] = _alike(runs[part[rows]], their_runs[to[rows, best[rows]]])
        row, way = np.nonzero((both >= 0) & ~similar[:, None])
        similar[row[_alike(runs[part[row]], their_runs[to[row, way]])]] = True
        found.append(part[similar])
    found, size = np.concatenate(found), len(own) + 1
    covered = np.cumsum(np.bincount(found, minlength=size) - np.bincount(found + WORDS, minlength=size))[:-1] > 0
    # A run may reach a little beyond the passage: each stretch ends with the equal shingles at its ends.
    in_equal = np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + SHINGLE, minlength=size))[:-1] > 0
    for start, end in np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).reshape(-1, 2):
        held = np.flatnonzero(in_equal[start:end])
        covered[start : start + held[0]] = False
        covered[start + held[-1] + 1 : end] = False
    return covered


def _compared(met: DataFrame, named: DataFrame, width: int = 1) -> DataFrame:
    """The repeats around meetings of two windows: ``doc_id, text_key, other, first_word, n_words``.

    ``met`` has ``doc_id, place, first, last`` of a window and, as ``hub``, the same of
    an earlier document's.  ``text_key`` tells texts with one ``doc_id`` apart.
    Meetings of two documents whose shifts differ by less than ``width`` can be one.
    """
    shift = F.col("hub.place") - F.col("place")
    near = met.select(
        "doc_id", F.col("hub.doc_id").alias("other"), shift.alias("shift"),
        F.greatest("first", F.col("place") - SHINGLES + 1).alias("first"), F.least("last", F.col("place") + SHINGLES - 1).alias("last"),
    )
    near = near.groupBy("doc_id", "other", F.floor((F.col("shift") + width // 2) / width)).agg(
        F.mode("shift", True).alias("shift"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    near = write_result(near.select("doc_id", "other", "shift", "first", "last"), "meetings")
    sides = F.array(
        F.struct(F.col("doc_id").alias("source"), F.col("first").alias("low"), (F.col("last") + SHINGLE).alias("high")),
        F.struct(
            F.col("other").alias("source"), F.greatest(F.lit(0), F.col("first") + F.col("shift") - SHINGLES).alias("low"),
            (F.col("last") + F.col("shift") + SHINGLE + SHINGLES).alias("high"),
        ),
    )
    asked = near.select("doc_id", "other", "shift", "first", F.explode(sides).alias("side")).select("doc_id", "other", "shift", "first", "side.*")
    asked = asked.groupBy("source", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))).agg(F.collect_list(F.struct("doc_id", "other", "shift", "first", "low", "high")).alias("asked"))
    names = ["doc_id", "other", "shift", "first", "low"]

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            for i, text in enumerate(zip(batch.column("source").to_pylist(), batch.column("text_key").to_pylist())):
                if text != known:
                    known, words = text, words_of(as_strings(batch.column("text").slice(i, 1)))[0].astype(np.uint32)
                wanted = batch.column("asked").slice(i, 1).flatten()
                for j in range(0, len(wanted), 1000):
                    part = pa.RecordBatch.from_struct_array(wanted.slice(j, 1000))
                    cut = [words[a:b].tobytes() for a, b in zip(part.column("low").to_numpy(), part.column("high").to_numpy())]
                    same = [pa.repeat(batch.column(c)[i], len(part)) for c in ("source", "text_key")]
                    yield pa.record_batch([*(part.column(c) for c in names), *same, pa.array(cut, pa.binary())], [*names, "source", "text_key", "words"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, shift, first, texts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "other", "shift", "first", "texts"))):
                for own in (t for t in texts if t["source"] == doc):
                    for their in (t for t in texts if t["source"] == other):
                        a, b = (np.frombuffer(t["words"], np.uint32).astype(np.uint64) for t in (own, their))
                        edges = np.diff(repeated_words(a, b, first + shift - their["low"]).astype(np.int8), prepend=0, append=0)
                        rows += [(doc, own["text_key"], other, first + int(x), int(y - x)) for x, y in np.flatnonzero(edges).reshape(-1, 2)]
            yield pa.record_batch([pa.array([r[j] for r in rows], pa.int64()) for j in range(5)], ["doc_id", "text_key", "other", "first_word", "n_words"])

    fetched = asked.join(named.withColumnRenamed("doc_id", "source"), "source").mapInArrow(
        slices, "doc_id long, other long, shift int, first int, low int, source long, text_key long, words binary"
    )
    pairs = fetched.groupBy("doc_id", "other", "shift", "first").agg(F.collect_list(F.struct("source", "low", "text_key", "words")).alias("texts"))
    return write_result(pairs.mapInArrow(compare, "doc_id long, text_key long, other long, first_word long, n_words long"), "repeats")


def _without_repeat(met: DataFrame, repeats: DataFrame) -> DataFrame:
    """The places of which not all ``width`` words lie in one of the repeats."""
    spans = repeats.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("_spans"))
    inside = F.exists("_spans", lambda s: (s["first_word"] <= F.col("place")) & (F.col("place") + F.col("width") <= s["first_word"] + s["n_words"]))
    return met.join(spans, "doc_id", "left").where(~F.coalesce(inside, F.lit(False))).drop("_spans")


def _repeats(docs: DataFrame) -> DataFrame:
    """All repeats, as ``doc_id, text_key, other, first_word, n_words``."""
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL").withColumn("text_key", F.xxhash64("text"))
    blocks, count = in_blocks(named.select("doc_id", "text"))
    shared = _shared_windows(blocks, count)
    later = F.col("doc_id") > F.col("hub.doc_id")
    found = _compared(shared.where(later), named)
    waiting = write_result(_without_repeat(shared.where(later).withColumn("width", F.lit(SHINGLE)), found), "waiting")
    exact = _exact_places(waiting, shared, named, count)
    found = found.union(_compared(exact.where(later), named))
    left = waiting.unionByName(exact.where(later).withColumn("width", F.lit(EQUAL)))
    return found.union(_other_holders(write_result(_without_repeat(left, found), "waiting"), shared.unionByName(exact), named, found))


def _other_holders(waiting: DataFrame, places: DataFrame, named: DataFrame, found: DataFrame) -> DataFrame:
    """The repeats that ``waiting`` places have in documents behind their ``hub``; a pair meets in one round with all its places."""
    def by_side(rows: DataFrame) -> DataFrame:
        """Each place once for the words on its left and once for those on its right, if there are any."""
        left, right = F.shiftright("sides", 8), F.col("sides").bitwiseAND(255)
        return rows.select("*", F.explode(F.array(F.when(left > 0, left), F.when(right > 0, right + 256))).alias("side")).where("side IS NOT NULL").drop("sides")

    holders = places.select("key", _place().alias("hub"), F.col("again").alias("hub_again"), "sides")
    holders = by_side(holders.join(waiting.select("key").distinct(), "key", "left_semi"))  # few keys wait, so few places are sent twice
    more_found, waiting = found.limit(0), waiting.withColumnRenamed("hub", "tried")

    def met(part: DataFrame) -> DataFrame:
        behind = (F.col("hub") > F.col("tried")) & (F.col("hub.doc_id") < F.col("doc_id"))
        # Two edits cost each run six shingles or more, too many for their similarity unless two of these are repeated ones.
        return by_side(waiting).join(part, ["key", "side"]).where(behind & (F.col("again") + F.col("hub_again") >= 2))

    asked = write_result(holders.join(by_side(waiting).select("key", "side").distinct(), ["key", "side"], "left_semi"), "holders")
    meetings = met(asked).select("doc_id", "hub.doc_id", F.col("hub.place") - F.col("place")).distinct().count()
    rounds = -(-meetings // max(MEETINGS, waiting.count()))
    if not rounds:
        return more_found
    steps = [i / rounds for i in range(1, rounds)]
    ends = sorted(set(asked.select(F.col("hub.doc_id").alias("doc_id")).approxQuantile("doc_id", steps, 0.1 / rounds))) if steps else []
    for low, high in zip([None, *ends], [*ends, None]):
        part = asked
        part = part.where(F.col("hub.doc_id") > int(low)) if low is not None else part
        part = part.where(F.col("hub.doc_id") <= int(high)) if high is not None else part
        # Repeated words meet at many shifts, and runs are compared at all shifts around one.
        more = _compared(met(part), named, SHINGLES // 2)
        more_found = more_found.union(more)
        if high is not None:
            waiting = write_result(_without_repeat(waiting, more), "waiting")
    return more_found


def whole_passages(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of one text, as (other, first word, number of words), joined where they overlap in one other document.

    A passage that lies within another one is left out.
    """
    joined: list[tuple[int, int, int]] = []
    for other, first, count in sorted(spans):
        if joined and joined[-1][0] == other and first <= joined[-1][1] + joined[-1][2]:
            _, start, length = joined[-1]
            joined[-1] = (other, start, max(length, first + count - start))
        else:
            joined.append((other, first, count))
    kept, end = [], -1
    for other, first, count in sorted(joined, key=lambda s: (s[1], -s[2], s[0])):
        if first + count > end:
            kept.append((other, first, count))
            end = first + count
    return kept


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, other, first_word, n_words`` for each passage that nearly repeats one of an earlier document.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored.  Words are
    separated by ASCII white space and compared without regard to the case of A-Z.
    ``other`` is the document with the smallest ``doc_id`` that the passage was
    found in.  Texts of fewer than 50 words, null texts and rows without ``doc_id``
    have no repeats; rows with one ``doc_id`` don't repeat each other.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *p) for doc, spans in zip(*(c.to_pylist() for c in batch.columns)) for p in whole_passages([tuple(s.values()) for s in spans])]
            yield pa.record_batch([pa.array([r[j] for r in rows], pa.int64()) for j in range(4)], ["doc_id", "other", "first_word", "n_words"])

    spans = _repeats(docs).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("other", "first_word", "n_words")).alias("spans"))
    return spans.select("doc_id", "spans").mapInArrow(join, "doc_id long, other long, first_word long, n_words long")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; all rows, columns and other texts stay as they are.

    The text around a cut is kept byte for byte.  A document of which nothing is
    left keeps its row with an empty text.  ``n_chars``, if there is such a column,
    becomes the length of the text that is left.
    """
    names, at = docs.columns, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("_spans")):
                if spans.is_valid:
                    texts[i] = without(texts[i], [(s["first_word"], s["n_words"]) for s in spans.as_py()])
            columns = [batch.column(c) for c in names]
            columns[at] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    spans = _repeats(docs).groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("_spans"))
    same = (docs["doc_id"].cast("long") == F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_text"))
    left = docs.join(spans, same, "left").drop("_doc", "_text").mapInArrow(cut, schema)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else left


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without runs of words, each given by its first word and its number of words."""
    data = text.encode()
    _, _, starts, ends = words_of(pa.array([text], pa.large_string()))
    keep = np.ones(len(data), bool)
    for first, count in spans:
        after = starts[first + count] if first + count < len(starts) else ends[first + count - 1]
        keep[starts[first] : after] = False
    return np.frombuffer(data, np.uint8)[keep].tobytes().decode()
