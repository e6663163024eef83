"""Token ids as flat binary files with document offsets, ready to be memory-mapped.

A folder holds one file per range of ``doc_id``.  Each file has, in order and
all little-endian:

* the ids of its documents, every document followed by the end id, as unsigned
  integers of 2 bytes (vocabularies of up to 65,536 ids) or 4 bytes;
* one pair of signed 64-bit integers per document: its ``doc_id`` (the lowest
  integer stands for null) and the offset of its first id in this file;
* the number of documents as a signed 64-bit integer.

Files are written by Spark's own text writer, so they land on any file system
that Spark can reach, and a task that is run again replaces its file whole.
Each record that the writer gets ends in a zero byte (the high byte of the end
id, of an offset or of a count), which is the writer's line separator.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.word_encoding import as_strings, slices, word_encoder

#: Text of a file; a file is read back whole by one task.
FILE_TEXT_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).min


def id_type(tokenizer_file: str) -> np.dtype:
    """The narrowest unsigned integer that holds every id of the tokenizer."""
    from tokenizers import Tokenizer

    return np.dtype("<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 65_536 else "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, file_text_bytes: int = FILE_TEXT_BYTES) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``; more columns are ignored) in ascending ``doc_id`` order.

    A null text counts as an empty one and yields the end id alone.  Rows with
    the same ``doc_id`` are all written, one after the other.  A table without
    rows leaves a folder without token files.
    """
    kind = id_type(tokenizer_file)
    if not 0 <= end_id < 256 ** (kind.itemsize - 1):
        raise ValueError(f"the high byte of the end id must be zero, and {end_id} has another")
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        written, index = 0, []
        for batch in batches:
            names = batch.column("doc_id").cast(pa.int64()).fill_null(int(NO_ID)).to_numpy()
            seen = 0
            for texts in slices(as_strings(batch.column("text"))):
                ids, at = encoder.encode(texts)
                out = np.insert(ids, at[1:], end_id).astype(kind)
                starts = written + at[:-1] + np.arange(len(texts))
                index.append(np.stack([names[seen : seen + len(texts)], starts], axis=1).astype("<i8"))
                written += len(out)
                seen += len(texts)
                yield pa.record_batch([pa.array([out.tobytes()[:-1]], pa.binary())], ["value"])
        if index:
            tail = np.concatenate(index)
            yield pa.record_batch([pa.array([tail.tobytes() + np.int64(len(tail)).tobytes()[:-1]], pa.binary())], ["value"])

    (
        docs.repartitionByRange(max(1, math.ceil(total / file_text_bytes)), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", "\0")
        .text(folder)
    )


def open_tokens(data, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Views of one file's ids, ``doc_id``s and offsets (with the end as a last offset), without copying.

    ``data`` is the file's content as bytes or as ``numpy.memmap(path, numpy.uint8)``.
    """
    data = np.frombuffer(data, np.uint8)
    n = int(data[-8:].view("<i8")[0])
    split = len(data) - 8 - 16 * n
    index = np.frombuffer(data, "<i8", 2 * n, split).reshape(n, 2)
    ids = np.frombuffer(data, kind, split // kind.itemsize)
    return ids, index[:, 0], np.append(index[:, 1], len(ids))


def read_token_files(spark: SparkSession, folder: str, kind: np.dtype) -> DataFrame:
    """Every document of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers,
    with the end id.  The first id of each file is the sum of the lengths of the
    files before it.
    """
    files = (
        spark.read.schema("path string, modificationTime timestamp, length long, content binary")
        .format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(folder)
        .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("part"), "length", "content")
    )

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(part, (size - 8 - 16 * int.from_bytes(n, "little")) // kind.itemsize) for part, size, n in zip(*(c.to_pylist() for c in batch.columns)) if size]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int64()))], ["part", "n"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in zip(*batch.columns):
                if len(content.as_buffer()):
                    ids, names, at = open_tokens(content.as_buffer(), kind)
                    for i in range(0, len(names), 2000):
                        own = at[i : i + 2001]
                        words = ids[own[0] : own[-1]].astype("<u4")
                        ends = pa.py_buffer((4 * (own - own[0])).astype(np.int32))
                        yield pa.record_batch(
                            [
                                pa.array(names[i : i + 2000], pa.int64(), mask=names[i : i + 2000] == NO_ID),
                                pa.array(bases[part.as_py()] + own[:-1], pa.int64()),
                                pa.array(np.diff(own), pa.int64()),
                                pa.Array.from_buffers(pa.binary(), len(own) - 1, [None, ends, pa.py_buffer(words)]),
                            ],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )

    # One number per file, no more than Spark's own list of the files; the last 8 bytes tell how many documents a file has.
    ends = files.select("part", "length", F.substring("content", -8, 8))
    sizes = dict(sorted(map(tuple, ends.mapInArrow(lengths, "part int, n long").collect())))
    bases = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    return files.select("part", "content").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
