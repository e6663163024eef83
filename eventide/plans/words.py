"""Word-count queries over the ``word_lines`` table.

Each query takes the folder that holds the tables and returns a DataFrame.
The SQL constants state the same results in plain SQL over the table
``word_lines``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import window_label as format_label
from eventide.functions.time import window_start_ts
from eventide.operators import sketches, windows, words
from eventide.session import use_utc, write_result
from eventide.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "word_lines")


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    return words.tokenize(_lines(spark, folder))


def project_unit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every token as a ``(word, 1)`` pair, keyed by line and position."""
    return words.unit_pairs(tokenize_words(spark, folder))


def word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Final number of occurrences of each word over all lines, written to a result table."""
    return write_result(words.count_words(tokenize_words(spark, folder)), "word-count")


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Number of occurrences of each word per source file."""
    toks = words.tokenize(_lines(spark, folder), keep=("file_name",))
    return words.count_words(toks, by=("file_name",))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts and ranks."""
    return words.top_words(words.count_words(tokenize_words(spark, folder)), k)


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Every token in arrival order with its word's running count, written to a result table."""
    toks = words.tokenize(_lines(spark, folder), keep=("line_id", "arrival_ts"))
    return write_result(words.running_word_counts(toks).select("line_id", "pos", "word", "cnt"), "word-count-running")


def line_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Every line in arrival order with the running count of identical lines."""
    lines = _lines(spark, folder).select("line_id", "arrival_ts", "line")
    return words.running_line_counts(lines).select("line_id", "line", "cnt")


def word_count_every_five(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complete group of five occurrences of a word, in arrival order."""
    toks = words.tokenize(_lines(spark, folder), keep=("line_id", "arrival_ts"))
    return words.count_windows(words.running_word_counts(toks), 5)


def window_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each line labelled with its 5-second arrival window start and its file."""
    lines = _lines(spark, folder)
    return lines.select("line_id", format_label(window_start_ts(F.col("arrival_ts"), 5), F.col("file_name")).alias("label"))


def word_count_clock_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per word and 5-second window of arrival time, with the window label."""
    toks = words.tokenize(_lines(spark, folder), keep=("arrival_ts",))
    return windows.tumbling_counts(toks, "word", 5)


def word_count_clock_session(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per word and arrival-time session that ends after 5 seconds without the word."""
    toks = words.tokenize(_lines(spark, folder), keep=("arrival_ts",))
    return windows.session_counts(toks, "word", 5)


def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, about 1% relative error)."""
    return sketches.distinct_estimate(tokenize_words(spark, folder), "word", "distinct_words")


def top_words_approx(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Every word with at least ``support`` of all tokens, with its count."""
    return sketches.heavy_hitters(tokenize_words(spark, folder), "word", support)


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """All text files by word, each word weighted by how characteristic it is of the file."""
    return words.index_files(_lines(spark, folder))


# Tokens in SQL: split at U+0020 after dropping trailing spaces; a non-empty
# line made only of spaces has no token; the empty line has one empty token.
TOKENS_SQL = """
WITH split AS (
  SELECT line_id, file_name, arrival_ts,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM word_lines
), tokens AS (
  SELECT line_id, file_name, arrival_ts, unnest(range(len(t)))::INTEGER AS pos, unnest(t) AS word
  FROM split
)
"""

TOKENIZE_WORDS_SQL = TOKENS_SQL + "SELECT line_id, pos, word FROM tokens"

PROJECT_UNIT_PAIRS_SQL = TOKENS_SQL + "SELECT line_id, pos, word, 1::INTEGER AS weight FROM tokens"

WORD_COUNT_BATCH_SQL = TOKENS_SQL + "SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word"

WORD_COUNT_BY_FILE_SQL = (
    TOKENS_SQL + "SELECT file_name, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY file_name, word"
)

TOP_WORDS_SQL = (
    TOKENS_SQL
    + """, counts AS (SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word)
SELECT row_number() OVER (ORDER BY cnt DESC, word ASC)::INTEGER AS rank, word, cnt
FROM counts ORDER BY cnt DESC, word ASC LIMIT 100"""
)

WORD_COUNT_RUNNING_SQL = (
    TOKENS_SQL
    + """SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM tokens"""
)

LINE_COUNT_RUNNING_SQL = """
SELECT line_id, line,
       count(*) OVER (PARTITION BY line ORDER BY arrival_ts, line_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM word_lines
"""

WORD_COUNT_EVERY_FIVE_SQL = (
    TOKENS_SQL
    + """, numbered AS (
  SELECT line_id, word,
         row_number() OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos) AS n
  FROM tokens
)
SELECT word, (n / 5)::BIGINT AS group_no, 5::BIGINT AS cnt, line_id AS last_line_id
FROM numbered WHERE n % 5 = 0"""
)

WINDOW_LABEL_SQL = """
SELECT line_id,
       strftime(make_timestamp((floor(epoch_us(arrival_ts) / 5000000) * 5000000)::BIGINT), '%Y-%m-%d %H:%M:%S')
         || '.0:' || file_name AS label
FROM word_lines
"""

WORD_COUNT_CLOCK_TUMBLING_SQL = (
    TOKENS_SQL
    + """, windowed AS (SELECT word, (epoch_us(arrival_ts) // 5000000) * 5000000 AS ws FROM tokens)
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') || '.0:' || word AS label, count(*)::BIGINT AS cnt
FROM windowed GROUP BY word, ws"""
)

WORD_COUNT_CLOCK_SESSION_SQL = (
    TOKENS_SQL
    + """, per_time AS (SELECT word, arrival_ts, count(*) AS n FROM tokens GROUP BY word, arrival_ts),
flagged AS (
  SELECT *, CASE WHEN lag(arrival_ts) OVER w IS NULL
                   OR epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) > 5000000 THEN 1 ELSE 0 END AS opens
  FROM per_time WINDOW w AS (PARTITION BY word ORDER BY arrival_ts)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY word ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT word, make_timestamp(min(epoch_us(arrival_ts))) AS session_start,
       make_timestamp(max(epoch_us(arrival_ts)) + 5000000) AS session_end, sum(n)::BIGINT AS cnt
FROM numbered GROUP BY word, sid"""
)

# Exact values that the approximate queries estimate.
DISTINCT_WORDS_EXACT_SQL = TOKENS_SQL + "SELECT count(DISTINCT word)::DOUBLE AS distinct_words FROM tokens"

WORD_SHARES_SQL = TOKENS_SQL + """SELECT word, count(*)::DOUBLE AS cnt, count(*) / (SELECT count(*) FROM tokens) AS share
FROM tokens GROUP BY word"""

SEARCH_INDEX_SQL = (
    TOKENS_SQL
    + """, found AS (SELECT file_name, word, count(*)::BIGINT AS cnt FROM tokens WHERE word <> '' GROUP BY ALL)
SELECT file_name, word, cnt, count(*) OVER (PARTITION BY word)::BIGINT AS files,
       cnt * ln((SELECT count(DISTINCT file_name) FROM word_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM found"""
)
