"""Text sources: byte-exact lines, line numbers and file names relative to the folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventide.session import write_result
from eventide.streaming import sources


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_text_files_are_byte_exact(spark):
    root = tempfile.mkdtemp(prefix="eventide-text-")
    # Made-up file contents with a carriage return, an empty line, a line of spaces and no final newline.
    _write(root, "a/one.txt", "x y\n\r z\n\n   \n")
    _write(root, "two.txt", "last line without newline")
    got = sorted(tuple(r) for r in sources.text_files(spark, root).collect())
    assert got == [
        ("a/one.txt", 1, "x y"),
        ("a/one.txt", 2, "\r z"),
        ("a/one.txt", 3, ""),
        ("a/one.txt", 4, "   "),
        ("two.txt", 1, "last line without newline"),
    ]
    only = sources.text_files(spark, root, glob="two*").collect()
    assert [r.file_name for r in only] == ["two.txt"]


def test_text_lines_keep_carriage_returns(spark):
    root = tempfile.mkdtemp(prefix="eventide-text-")
    _write(root, "one.txt", "x y\n\r z\n")
    got = sorted((r.file_name, r.line) for r in sources.text_lines(spark, root).collect())
    assert got == [("one.txt", "\r z"), ("one.txt", "x y")]
    single = sources.text_lines(spark, os.path.join(root, "one.txt")).collect()
    assert {r.file_name for r in single} == {"one.txt"}


def test_shuffled_files_go_when_a_result_is_written(spark):
    def files() -> int:
        held = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
        return held.count("/shuffle_")

    before = files()
    written = write_result(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    assert files() <= before
    assert written.count() == 7
