"""Named corpus jobs: each takes ``(spark, tables_dir)`` and reads the stored ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm import (filter_audit, language, lines, mixing, packing, passages, quality, sharding, simhash,
                            tokenize, whitening)
from ordercraft.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"
# Target weights of the corpus mix; names that are not listed weigh 1.
MIX = {"domain": {"notes": 1.0, "articles": 4.0, "books": 2.0},
       "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def tokenizer_file() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 400-byte passages that occur more than once."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    out = passages.remove_repeats(docs, length=400)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return out.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"),
                      F.size("removed_spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept_bytes", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), words=4, budget=4)


def without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that recur across sites."""
    return lines.remove_boilerplate(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    out = tokenize.encode_documents(docs, tokenizer_file())
    return out.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256)
                      .alias("ids_sha256"),
                      F.sha2("decoded_text", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt to 16 shards whose row counts differ by one at most, copies kept together."""
    out = sharding.shard_documents(read_table(spark, root, "documents"), shards=16)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus mixed to target weights by domain, language and source."""
    docs = read_table(spark, root, "documents").withColumn("domain", mixing.by_length())
    return mixing.mix_sources(docs, MIX).drop("text")


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from the labelled documents that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    found = language.identify(docs, ~F.col("held_out"))
    found = found.select("doc_id", "held_out", "lang_pred", "score", "cross_entropy").checkpoint()
    return language.reject(found, ~F.col("held_out"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, perplexity and verdict of each document."""
    return quality.judge(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS), size=1024, end=0)
    return pieces.select("doc_id", "start", "length", packing.checksum("ids", "length").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def word_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a document is short, repetitive, in capitals or full of symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.char_length(text),
            "D": text.rlike(r"[#$%&*|]")}


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """What four text filters and the removal of repeated texts cost and catch, in every order."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return filter_audit.audit_filters(docs, labels, word_filters(F.col("text")), repeats="E")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 strongest components of each embedding, scaled to unit variance."""
    out = whitening.whiten(read_table(spark, root, "embeddings"), components=32, scale=64)
    return out.withColumn("deviation", F.expr("try_cast(deviation as long)"))
