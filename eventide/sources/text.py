"""Plain UTF-8 text files read back to lines.

* ``text_files`` -- one row per line with the file's name relative to the
  folder and a 1-based line number.  Files are read whole (``binaryFile``), so
  lines are byte-exact: only ``\\n`` ends a line, a ``\\r`` stays inside it, and
  the newline after the last line does not create an empty line.  One file
  must fit in one task.
* ``text_lines`` -- the same lines without numbers, read by splittable text
  input, for files too large to read whole.
* ``numbered_lines`` -- lines with their numbers from files of any size, each read
  by as many tasks as it has splits.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
TEXT_LINE_COLUMNS = ("file_name", "line_no", "line")


def relative_name(path: Column, folder: str) -> Column:
    """The path below ``folder``; the bare file name when ``folder`` is the file itself."""
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "", folder.rstrip("/"))
    below = F.regexp_extract(path, re.escape(root) + r"/(.*)$", 1)
    return F.when(below == F.lit(""), F.regexp_extract(path, r"([^/]*)$", 1)).otherwise(below)


def lines_of(files: DataFrame, folder: str) -> DataFrame:
    text = F.decode(F.col("content"), "UTF-8")
    parts = F.split(text, "\n", -1)
    lines = (
        F.when(text == F.lit(""), F.array().cast("array<string>"))
        .when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )
    named = files.select(relative_name(F.col("path"), folder).alias("file_name"), lines.alias("lines"))
    exploded = named.select("file_name", F.posexplode("lines").alias("pos", "line"))
    return exploded.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line of the text file or folder at ``path``: ``file_name, line``, without line numbers.

    Splittable, so one large file is read by many tasks; only ``\n`` ends a
    line.  Use ``text_files`` when line numbers are needed.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(path)
    return lines.select(relative_name(F.col("_metadata.file_path"), path).alias("file_name"), F.col("value").alias("line"))


def text_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every line of every text file under ``folder``: ``file_name, line_no, line``.

    ``glob`` limits the files by name (for example ``"*.txt"``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return lines_of(reader.load(folder), folder)


def numbered_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """``file_name, line_no, line`` for every line of the text file or folder at ``path``, however large the files are.

    Each split of a file is read by a task of its own.  A line's number is its place within its split plus the
    lines of all splits before it, so only one small row per split is sorted and sent to the lines.  The lines are written
    down once in between: Spark may cut the files differently when it reads them again.

    Only ``\n`` ends a line.  A byte order mark at the start of a file is not part of its first line.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = cut_lineage(
        reader.text(path).select(
            relative_name(F.col("_metadata.file_path"), path).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        )
    )
    # A split is read from start to end by one task, so its ids follow each other without gaps.
    splits = lines.groupBy("file_name", "split").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file_name", "split", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(F.broadcast(splits), ["file_name", "split"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")
