"""The corpus operators applied to the tables of a folder: ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding).

Long results are given as digests, so that two runs can be compared; the operators
themselves return texts, spans, ids and files. Tokenizer files lie in the folder that
``tokenizers`` names, by default the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import (bpe, centroid_clusters, decontamination, exact_dedup, jaccard_join, language, line_dedup,
                             packing, pseudonyms, substring_dedup, token_alignment, token_records, toxicity)
from stockledger.sources.output import new_run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json(name: str, tokenizers: str | None = None) -> str:
    return tokenizer_file(name, tokenizers).decode()


def in_fold(folds: int, number: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts that its id fixes."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == number, F.lit(False))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies: groups of documents whose word 5-grams overlap by 0.8 or more."""
    return jaccard_join.similar_groups(read(spark, folder, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model that has not seen the held-out quarter of the labels."""
    return toxicity.train_toxicity_model(docs, labels.where(~in_fold(4, 2)))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; labels of a held-out quarter stay unseen."""
    docs = read(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "toxic_words", "spans")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that two or more others repeat."""
    kept = line_dedup.drop_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def bpe_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    spec = tokenizer_json("word_bpe_49k.json", tokenizers)
    decoded = bpe.decode_ids(bpe.encode_texts(read(spark, folder, "documents"), spec), spec)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies, white space aside, and which of them stays."""
    found = exact_dedup.find_copies(read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain windows of 10 words of the benchmark."""
    found = decontamination.find_benchmark(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("bigint")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to record files, read them back, and place each
    document in the sequence of all ids."""
    out = new_run_dir(spark, "token_records", out_dir)
    index = token_records.write_records(read(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json", tokenizers), out)
    records = token_records.positions(token_records.read_records(index, out), index)
    return records.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))


def pseudonymous_texts(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with keyed pseudonyms in place of personal data. The key comes from
    the session setting ``spark.stockledger.pseudonymKey`` if it is not given; without
    either the documents are only safe for trials, as the key is then known."""
    key = key or spark.conf.get("spark.stockledger.pseudonymKey", None)
    if not key:
        warnings.warn("no pseudonym key is set: anyone can undo these pseudonyms", stacklevel=2)
        key = "trial"
    return pseudonyms.replace_personal_data(read(spark, folder, "documents"), key).select("doc_id", "text", "n_replaced")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; the language of a held-out third stays unseen."""
    docs = read(spark, folder, "documents")
    model, known = language.train_language_model(docs.where(~in_fold(3, 1)))
    return language.identify_language(docs, model, known).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score", "shares")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words that a smaller one has."""
    kept = substring_dedup.drop_repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document,
    and how common each correspondence is in the corpus."""
    found = token_alignment.align_tokens(
        read(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json", tokenizers),
        tokenizer_file("piece_bpe_32k.model", tokenizers), new_run_dir(spark, "token_alignment", out_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def vector_clusters(spark: SparkSession, folder: str, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """The cluster of every embedding, with how tight its cluster and all of them are."""
    vectors = read(spark, folder, "embeddings")
    found = centroid_clusters.fit_clusters(vectors, k, rounds, seed)
    facts = [(c, own, sum(found.inertia), ",".join(map(str, centroid.tolist())))
             for c, (own, centroid) in enumerate(zip(found.inertia, found.centroids))]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return centroid_clusters.assign_clusters(vectors, found).join(F.broadcast(clusters), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 2048 tokens."""
    packed = packing.pack_texts(read(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json", tokenizers),
                                new_run_dir(spark, "packing", out_dir))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
