"""Preparing a text corpus: toxic documents, copies and near copies go, benchmark
passages are cut out, and what remains is tokenized.

Each stage takes the session, the documents that the stage before kept and the folder
of tables, and returns documents with their columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import bpe, decontamination, exact_dedup, jaccard_join, jobs, toxicity
from stockledger.sources.output import new_run_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, accepts."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, jobs.read(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of similar ones."""
    return jaccard_join.drop_similar(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without benchmark passages in their texts."""
    clean = decontamination.remove_benchmark(docs, jobs.read(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the token ids of every document as little-endian 32-bit integers."""
    tokens = bpe.encode_texts(docs, jobs.tokenizer_json("word_bpe_49k.json"))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each written before the next reads it."""
    docs = jobs.read(spark, folder, "documents")
    out = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_table(stage(spark, docs, folder), f"{out}/{name}"))
    return docs
