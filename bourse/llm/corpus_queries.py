"""Named queries: each applies one operator to a whole stored table.

Every function takes ``(spark, base)``, where ``base`` holds
``<table>.parquet``. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import (
    byte_bpe, html_text, kd_shards, ngram_join, packing, personal_data, quality, suffix_dedup, token_alignment, url_filter,
    vector_graph, word_tokens,
)
from bourse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Editorial rules for hosts and paths; the longest that fits a URL decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict for every page's URL; the trees learn from words in host names."""
    pages = read_table(spark, base, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.train(url_filter.label_by_host_words(pages)))


def extract_page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_text(read_table(spark, base, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 4096 tokens."""
    pieces = word_tokens.tokenize_pieces(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096)


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, base, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes that keep similar sources, languages and lengths together."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        kd_shards.category_coordinate("source").alias("_source"), kd_shards.category_coordinate("lang").alias("_lang"),
        kd_shards.size_coordinate(F.octet_length(text)).alias("_length"))
    return kd_shards.kd_shards(rows, ["_source", "_lang", "_length"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of texts that share 85 in 100 of their four-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, base, "documents"), words=4, percent=85)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_graph.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality and whether the corpus keeps it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return quality.score(docs, *quality.train(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))


def remove_repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier one has."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("_whole"))
    cut = suffix_dedup.without_repeats(docs, 50).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("_kept"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("_kept", "_whole").alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers stand for the same text in every document."""
    return token_alignment.link_tokens(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    return personal_data.find_personal_data(read_table(spark, base, "documents"))
