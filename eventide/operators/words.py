"""Word and line counts over a table of text lines.

Arrival order of tokens is ``(arrival_ts, line_id, pos)``.  Final counts use a
partial (map-side) aggregate before the shuffle, so a word that is a tenth of
all tokens costs no more than any other.  Running counts go through the
bucketed running aggregate, which splits hot words across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import tokens
from eventide.operators.running import running, running_count

TOKEN_ORDER = ("arrival_ts", "line_id", "pos")
LINE_ORDER = ("arrival_ts", "line_id")


def tokenize(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based, empty tokens counted) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(F.col(line_col))).alias("pos", "word"))


def unit_pairs(token_rows: DataFrame) -> DataFrame:
    """Attach weight 1 to every token: the weighted form all counts build on."""
    return token_rows.withColumn("weight", F.lit(1))


def count_words(token_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Final number of tokens per ``(*by, word)``."""
    return token_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by code-point order of the word.

    ``orderBy().limit()`` becomes a distributed top-k (each task keeps its best
    ``k``); only ``k`` rows are ranked at the end.
    """
    best = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "cnt")


def running_word_counts(token_rows: DataFrame, order: Sequence[str] = TOKEN_ORDER) -> DataFrame:
    """Every token with ``cnt``: how often its word occurred at or before it in arrival order."""
    return running(token_rows, ["word"], order, {"cnt": running_count()})


def running_line_counts(lines: DataFrame, order: Sequence[str] = LINE_ORDER, line_col: str = "line") -> DataFrame:
    """Every line with ``cnt``: how many rows with exactly its text arrived at or before it."""
    return running(lines, [line_col], order, {"cnt": running_count()})


def count_windows(running_counts: DataFrame, size: int = 5) -> DataFrame:
    """One row per complete group of ``size`` consecutive occurrences of a word.

    The token that completes a group is the one whose running count is a
    multiple of ``size``; an unfinished last group yields nothing.
    """
    full = running_counts.filter(F.col("cnt") % F.lit(size) == 0)
    return full.select(
        "word",
        (F.col("cnt") / F.lit(size)).cast("bigint").alias("group_no"),
        F.lit(size).cast("bigint").alias("cnt"),
        F.col("line_id").alias("last_line_id"),
    )


def index_files(lines: DataFrame) -> DataFrame:
    """``file_name, word, cnt, files, weight``: how often each word stands in each file, and how characteristic it is.

    ``weight`` is ``cnt * ln(all files / files with the word)``: 0 for a word that is in every file.  The
    empty token is no word, and files without words still count.
    """
    found = tokenize(lines, keep=("file_name",)).where("word <> ''").groupBy("file_name", "word").agg(F.count("*").alias("cnt"))
    files = found.groupBy("word").agg(F.count("*").alias("files"))
    total = lines.agg(F.countDistinct("file_name")).scalar()
    return found.join(files, "word").select("file_name", "word", "cnt", "files", (F.col("cnt") * F.log(total / F.col("files"))).alias("weight"))
