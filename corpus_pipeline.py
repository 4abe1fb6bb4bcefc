"""From raw documents to encoded training data, one stored table per stage.

Each stage takes the documents its predecessor kept, in the columns of ``documents``;
the last one adds piece ids and the text they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.llm import jobs, lines, mixing, quality, simhash, tokenize
from ordercraft.session import job_dir
from ordercraft.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across sites; their lengths follow."""
    return lines.remove_boilerplate(docs, length="n_chars").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs, words=4, budget=4).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of the words, shifted towards the target weights without repeating a document."""
    return mixing.mix_sources(docs, jobs.MIX, share=0.9, epochs=1).select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their piece ids and decoded texts."""
    return tokenize.encode_documents(docs, jobs.tokenizer_file())


STAGES = [("quality_rules", quality_rules), ("line_dedup", line_dedup), ("near_dedup", near_dedup),
          ("source_mixing", source_mixing), ("encoding", encoding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and reread."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
