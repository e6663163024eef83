"""Groups the spelling variants of words: rare words next to a far more common one.

Two words are near if they differ by exactly one inserted, deleted or replaced
character.  To find such pairs without comparing all words, every character is
hashed to one of a few symbols.  Words that differ by one edit still differ by one
edit at most after that, and a short alphabet has few possible edits: so the whole
one-edit neighbourhood of every reduced word is written out and joined with the
reduced words that occur.  The words behind each hit are then compared as they are.

Everything runs on columns of Spark; the tables here grow with the number of
different words, not with the text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"


def long_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id, word``: every run of Latin letters with ``min_length`` characters or more, A to Z in lower case.

    A null or empty text has no words.  Repeated rows count as often as they stand there.
    Columns other than ``doc_id`` and ``text`` are left out.
    """
    small = F.translate("text", CAPITALS, SMALL)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(small, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))).alias("word"))


def variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word's frequency, number of near words, usual form and root: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per occurrence in its column ``word``; other columns are
    ignored.  Only words of ``min_length`` characters or more that occur ``min_count``
    times are kept.  A word's ``form`` is its most frequent near word (ties: the first by
    code points) if that occurs at least ``ratio`` times as often, else null.  ``root``
    follows the forms to the last one, and is the word itself where there is none.
    ``ratio`` is at least 2, so that forms never lead back.  Nulls are no words.
    """
    if ratio < 2:
        raise ValueError("the ratio must be 2 or more")
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = cut_lineage(counted)
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= F.lit(ratio) * F.col("n")
    found = counted.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n"),
    )
    found = cut_lineage(found)
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(counted: DataFrame, symbols: int | None = None) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of different words in ``counted`` (``word``, ``n``) one edit apart.

    ``symbols`` sizes the reduced alphabet.  It changes the speed, never the result: few
    symbols leave many words behind each hit, many symbols allow many edits.  By
    default it grows slowly with the number of words.
    """
    symbols = symbols or min(16, max(2, math.ceil(counted.count() ** (1 / 10))))
    words = counted.select("word", "n", reduce_word(F.col("word"), symbols).alias("code"))
    # Short words become many edits, so the codes are dealt out to all tasks, not by their small size.
    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    codes = words.select("code").repartition(tasks, "code").distinct()
    around = codes.select("code", F.explode(neighbourhood(F.col("code"), symbols)).alias("near_code"))
    around = around.select(F.xxhash64("code").alias("code"), F.xxhash64("near_code").alias("near_code"))
    words = words.withColumn("code", F.xxhash64("code"))
    # Each of two codes lies in the other's neighbourhood: the pair is looked up from the smaller one and turned round at the end.
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("code").alias("near_code"))
    pairs = around.where("near_code >= code").join(others, "near_code").join(words, "code")
    once = (F.col("code") < F.col("near_code")) | (F.col("word") < F.col("near"))
    found = pairs.where(once & (F.levenshtein("word", "near", 1) == 1))
    both = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(both.alias("pair")).select("pair.*")


def reduce_word(word: Column, symbols: int) -> Column:
    """The word with each of its letters replaced by one of ``symbols`` letters; frequent letters are dealt out in turn."""
    accented = "".join(chr(c) for c in range(0xC0, 0x100))
    alphabet = LETTERS_BY_FREQUENCY + accented + CAPITALS
    return F.translate(word, alphabet, "".join(SMALL[i % symbols] for i in range(len(alphabet))))


def neighbourhood(code: Column, symbols: int) -> Column:
    """``code`` and all different strings one insertion, deletion or replacement away from it."""
    choices = F.array(*[F.lit(s) for s in SMALL[:symbols]])

    def edits(at: Column) -> Column:
        head, rest, tail = (F.substring(code, start, length) for start, length in ((F.lit(1), at), (at + 1, F.char_length(code)), (at + 2, F.char_length(code))))
        # Behind the last letter there is nothing to replace or delete: that gives insertions again, and the code itself.
        return F.concat(F.transform(choices, lambda s: F.concat(head, s, rest)), F.transform(choices, lambda s: F.concat(head, s, tail)), F.array(F.concat(head, tail)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.char_length(code)), edits)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` with each root replaced by its own root until none has one; every round doubles the steps."""
    while True:
        forms = cut_lineage(forms)
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
