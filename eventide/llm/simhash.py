"""Near-duplicate documents by SimHash: fingerprints, their exact comparison in tiles, and the groups they form."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.session import cut_lineage

TILE = 4096
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's runs of ``shingle`` words, as an unsigned integer.

    A-Z are lower-cased and words are what ASCII white space separates.  A bit is
    set if it is set in over half of the shingles' hashes (XXH64, seed 42),
    repeats included.  A shorter text is one shingle; a text without words gives 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    digest, last = xxhash.xxh64_digest, ends[min(shingle, len(words)) - 1 :].tolist()
    hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(starts[:count].tolist(), last)])
    bits = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(count, 8)
    for i in range(0, count, 1 << 16):
        bits += np.unpackbits(rows[i : i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed integer) of every row; a null text has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``distance`` bits between two tiles, thinned to what keeps them connected.

    A large group of near copies would give a link for each of its pairs; each
    fingerprint instead keeps one link to the smallest member of its group.
    """
    found = []
    for i in range(0, len(left), 128):
        near = np.bitwise_count(left[i : i + 128, None] ^ right[None, :]) <= distance
        a, b = np.nonzero(near)
        found.append((a + i, b))
    a, b = (np.concatenate(x) for x in zip(*found))
    values, at = np.unique(np.concatenate([left[a], right[b]]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(values)))
    return values[moved], values[root[moved]]


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``distance`` bits apart.

    Fingerprints are dealt into tiles by the number of their set bits.  Two
    fingerprints whose numbers differ by more than ``distance`` cannot be near, so
    only tiles within that range meet.
    """
    prints = prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct().withColumn("ones", F.bit_count("fingerprint"))
    tiles = {r["ones"]: math.ceil(r["count"] / TILE) for r in prints.groupBy("ones").count().collect()}  # 65 rows at most
    if not tiles:
        return prints.selectExpr("fingerprint AS a", "fingerprint AS b")
    # The tiles that each tile meets: those of an equal number of ones from itself on, and all of a higher number in range.
    meets = prints.sparkSession.createDataFrame(
        [(n, other, tiles[other]) for n in tiles for other in range(n, n + distance + 1) if other in tiles], "ones int, with int, tiles int"
    )
    count = F.element_at(F.create_map(*(F.lit(x) for pair in tiles.items() for x in pair)), F.col("ones"))
    dealt = (
        prints.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), count).cast("int"))
        .groupBy("ones", "tile").agg(F.collect_list("fingerprint").alias("prints"))
    )
    left = (
        dealt.join(F.broadcast(meets), "ones")  # at most 65 * (distance + 1) rows
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .where("with > ones OR other >= tile")
        .select(F.col("with").alias("ones"), F.col("other").alias("tile"), F.col("prints").alias("left"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tile = [batch.column(c).slice(row, 1).flatten().to_numpy().view(np.uint64) for c in ("left", "prints")]
                yield pa.record_batch([pa.array(x.view(np.int64)) for x in _links(*tile, distance)], ["a", "b"])

    return left.join(dealt, ["ones", "tile"]).select("left", "prints").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links, itself included.  ``docs`` needs ``doc_id`` and ``text``; null and empty
    texts have the fingerprint 0.  Rows without a ``doc_id`` take part, but never
    name a group unless nobody else is in it.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    groups = connected_components(near_fingerprints(prints, distance))
    # Exact copies meet here as one row each, so a large group of them is no larger than another.
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = first.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
