"""Lines that several documents repeat, as a bitmap of dropped lines per document.

Only 128-bit hashes of lines travel, never their text, and they are made and sent once.
They are partitioned by line, with a secondary sort by document, so that the first
occurrence of a line, in descending document order, comes first and the documents that
hold it are counted as they stream by. A line's documents are dealt over ``SLICES`` slices, which
may lie in different partitions: each slice passes on one row, its first document and
its count, and gets back those of the whole line. So a line that a third of all
documents hold fills no task. Dropped lines become bitmaps of 64 lines a word; words
without a dropped line are not stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"
#: Parts into which the documents of one line are dealt, a power of two.
SLICES = 256
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, text_key, dropped): for each document that loses lines, a map from word
    number to a 64-bit word whose bit ``i`` says that line ``64 * number + i`` goes.

    A line goes if its key has ``min_chars`` characters and occurs in ``min_docs``
    documents, unless this document has the largest ``doc_id`` of them. Repeated rows
    of one ``doc_id`` count as one document; a null ``doc_id`` counts as a document
    smaller than the others."""
    own = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("id"),
                      F.xxhash64("text").alias("text_key"), F.posexplode(lines(F.col("text"))).alias("at", "line"))
    own = own.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars).select(
        "id", "text_key", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(min_chars), "line").alias("h2"))
    slice_key = ["h1", "h2", "slice"]
    # Spark shares this exchange between its two uses below: it goes by hash, not by range, both
    # read all its columns, and none of its keys can be null, which would add a filter to one.
    hashes = own.withColumn("slice", F.xxhash64("id").bitwiseAND(F.lit(SLICES - 1))).repartition(*slice_key)
    stream = hashes.withColumn("doc_no", F.dense_rank().over(Window.partitionBy(*slice_key).orderBy(F.desc("id"))))
    slices = stream.groupBy(*slice_key).agg(F.max("doc_no").alias("n"), F.max(F.struct("id", "text_key", "at")).alias("first"))
    line = Window.partitionBy("h1", "h2")
    repeated = slices.select(*slice_key, F.sum("n").over(line).alias("n"), F.max("first.id").over(line).alias("stays")).where(
        F.col("n") >= min_docs)
    gone = stream.join(repeated.drop("n"), slice_key).where((F.col("doc_no") > 1) | (F.col("id") != F.col("stays")))
    words = gone.select("id", "text_key", "at").repartition("id", "text_key").groupBy(
        "id", "text_key", F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, at & 63)")).alias("bits"))
    return words.groupBy("id", "text_key").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("word", "bits")))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_lines`` before dropping, ``n_dropped``, and
    ``kept_text``, the other lines joined by newlines. Null texts have one empty line."""
    marks = repeated_lines(docs, min_chars, min_docs)
    own = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_key"),
                      F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("id"))
    goes = lambda _, at: (F.shiftright(F.coalesce(F.col("dropped")[F.shiftright(at, 6)], F.lit(0).cast("bigint")), 0)
                          .bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), at.bitwiseAND(F.lit(63)))) != 0)
    kept = F.filter(lines(F.col("text")), lambda line, at: ~goes(line, at))
    return own.join(marks, ["id", "text_key"], "left").select(
        "doc_id", F.size(lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.coalesce(F.aggregate(F.map_values("dropped"), F.lit(0).cast("bigint"), lambda n, w: n + F.bit_count(w)),
                   F.lit(0).cast("bigint")).alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("kept_text"))
