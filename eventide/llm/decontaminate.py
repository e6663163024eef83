"""Find benchmark passages in documents, also where single words were exchanged.

A seed is a run of words of which some are ignored, so a word that was exchanged
there does not hide the passage.  Documents and benchmark items meet on
the hashes of their seeds; each meeting fixes how the item lies on the document,
and the words are then compared one by one.

Only DataFrame expressions are used.  The seeds of a document are made, looked up
and compared in one pass over its text, and only found overlaps are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions within a run of words that a seed reads; the others are ignored.
SEEDS = ((0, 1, 2, 4, 5), (0, 1, 3, 4, 5))
#: Items of fewer words are also looked up by these.  If a fifth of its words were exchanged, three neighbours are still as they were.
SHORT, SHORT_SEEDS = 20, ((0, 1, 2),)
SHORTEST = 3
BROADCAST_WORDS = 2_000_000


def words_of(text: str) -> Column:
    """Lower-case words, separated by white space; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def _seeds(words: DataFrame, position: str, seeds: list[tuple[int, ...]]) -> DataFrame:
    """One row per seed: the columns of ``words``, the seed's ``position`` in ``words`` and its hash ``seed``."""
    placed = words.where(F.size("words") > 0).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias(position))
    hashes = [
        F.when(F.col(position) + seed[-1] < F.size("words"), F.xxhash64(*(F.lit(i) for i in seed), *(F.get("words", F.col(position) + i) for i in seed)))
        for seed in seeds
    ]
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed")).where("seed IS NOT NULL")


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, matched_words, item_words, first_word`` for every item that a document holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    more columns are ignored.  An item is held if at least ``share`` of its words
    stand in the document in the item's order; each word of the item and of the document counts once.
    A passage that words were put into or taken out of lies on the document in several ways: all equal
    words count in the best of them, and in the others those with a neighbour that matches too.
    Items of one or two words stand in any text and take no part.
    """
    items = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") >= SHORTEST).distinct()
    texts = items.select("item_id", F.col("words").alias("item"))
    size, shortest = items.agg(F.sum(F.size("words")), F.min(F.size("words"))).first()
    brief = [] if shortest is None or shortest >= SHORT else list(SHORT_SEEDS)
    seeds = _seeds(items, "item_at", list(SEEDS)).unionByName(_seeds(items.where(F.size("words") < SHORT), "item_at", list(SHORT_SEEDS)))
    seeds = seeds.select("seed", "item_id", "item_at").distinct()
    # A benchmark of known, small size goes to every task; a larger one is joined by shuffling the seeds.
    if (size or 0) <= BROADCAST_WORDS:
        seeds, texts = F.broadcast(seeds), F.broadcast(texts)
    found = (
        _seeds(docs.select("doc_id", words_of("text").alias("words")), "at", [*SEEDS, *brief])
        .join(seeds, "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"), "words")
        .join(texts, "item_id")
    )
    same = F.transform("item", lambda w, i: F.coalesce(w == F.when(F.col("first_word") + i >= 0, F.get("words", F.col("first_word") + i)), F.lit(False)))
    beside = F.filter(
        F.sequence(F.lit(0), F.size("item") - 1),
        lambda i: F.get("same", i) & (F.coalesce(F.get("same", i + 1), F.lit(False)) | F.coalesce(F.when(i > 0, F.get("same", i - 1)), F.lit(False))),
    )
    equal = F.filter(F.sequence(F.lit(0), F.size("item") - 1), lambda i: F.get("same", i))
    lies = (
        found.withColumn("same", same)
        .select("doc_id", "item_id", "first_word", F.size("item").alias("item_words"), beside.alias("beside"), equal.alias("equal"))
        .dropDuplicates(["doc_id", "item_id", "item_words", "first_word"])
    )
    # The ways in which a passage lies on a document differ by a few words; another copy of it lies elsewhere.
    near = F.floor(F.col("first_word") / F.col("item_words"))
    beside_in_doc = F.transform("beside", lambda i: i + F.col("first_word"))
    counted = (
        lies.select("*", beside_in_doc.alias("in_doc"), F.explode(F.array(near, near + 1)).alias("near"))
        .groupBy("doc_id", "item_id", "item_words", "near")
        .agg(
            F.max_by(F.struct("equal", "first_word"), F.struct(F.size("equal"), "first_word")).alias("best"),
            F.flatten(F.collect_list("beside")).alias("beside"),
            F.flatten(F.collect_list("in_doc")).alias("in_doc"),
            F.min("first_word").alias("first_word"),
        )
    )
    of_item = F.size(F.array_union("best.equal", "beside"))
    of_doc = F.size(F.array_union(F.transform("best.equal", lambda i: i + F.col("best.first_word")), "in_doc"))
    return (
        counted.withColumn("matched_words", F.least(of_item, of_doc))
        .where(F.col("matched_words") >= share * F.col("item_words"))
        .groupBy("doc_id", "item_id", "item_words").agg(F.max("matched_words").cast("int").alias("matched_words"), F.min("first_word").alias("first_word"))
        .select("doc_id", "item_id", "matched_words", "item_words", "first_word")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay, and rows without ``doc_id`` too."""
    held = find_leaks(docs, benchmark, share).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)
