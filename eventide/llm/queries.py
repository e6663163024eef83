"""Ready-made queries of the text operators over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontaminate, html_text, packing, passages, posting_lists, repeats, simhash, token_files, toxicity, url_filter, vector_search
from eventide.session import fresh_dir, write_result
from eventide.sources.tables import read_table


URL_RULES = [
    url_filter.Rule("com/", "allow"),
    url_filter.Rule("example.com/en/", "block"),
    url_filter.Rule("www.example.com/en/", "allow"),
    url_filter.Rule("net/es/", "block"),
    url_filter.Rule("net/fr/", "block"),
]


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read the files back and return each document's place and checksum."""
    tokenizer, out = tokenizer_path("byte_bpe_50k.json"), fresh_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), out, tokenizer, end_id=2)
    read = token_files.read_token_files(spark, out, token_files.id_type(tokenizer))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each piece's place and checksum."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences of 2,048 tokens: every piece with its ``ids`` and its place."""
    return packing.pack(write_result(packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=0, size=2048), "pieces"), 2048)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches, by inner product in steps of 1/256, of every fiftieth embedding among all others."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False))
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, folder, "embeddings").where(usable).select("vec_id", steps.alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict: by the longest fitting rule, else by its path template."""
    return url_filter.judge(read_table(spark, folder, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels; the rest is marked as held out."""
    docs, fold = read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = toxicity.learn(docs, read_table(spark, folder, "labels").where(fold != 0))
    scored = toxicity.score(docs.select("doc_id", "text"), model).withColumnRenamed("toxicity", "score")
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, whole or with some words exchanged."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, folder, "pages")
    return html_text.main_text(pages, html_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has, as sizes and a checksum."""
    found = repeats.cut_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that nearly repeats one of an earlier document, with that document."""
    return passages.find_repeats(read_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth one among all others, by Euclidean distance."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return posting_lists.search(vectors, vectors.where("vec_id % 100 = 0"), 10)
