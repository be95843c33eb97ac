"""Exact copies of texts, found by a stateful stream.

The state holds, for the SHA-256 digest of every normalised text seen so far, the
stable identifier of the row that stays, where it lies, and how many rows share it.
It never expires and is kept on disk by the RocksDB state store, with checkpoints in
the shared folder, so it may exceed memory and a restarted run goes on from it. Each
batch reports the entries that it changed; a row that stays can only move to a
smaller identifier and a count can only grow, so the smallest and largest reports are
final even if a batch is reported twice.

The normalised texts are kept beside the digests. On a hit, the text of the row that stays
is fetched by its place and compared with the other one, byte by byte. Only texts that occur
more than once are sent for that, and from each task only one of its copies.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.sources.output import new_run_dir, write_table

_SPACES = "[\\x09-\\x0D\\x20]{2,}|[\\x09-\\x0D]"  # single spaces stay as they are
#: State on disk; small partitions of it reserve no space ahead, and a batch saves only its changes.
_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STATE = "digest binary, first struct<known:boolean,doc_id:bigint,place:bigint>, size bigint"
#: Words of 64 bits in the filter that tells which texts to fetch; its size is the same for any data.
FILTER_WORDS = 1 << 18


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {k: spark.conf.get(k, None) for k in _STORE}
    for k, v in _STORE.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def update_state(spark: SparkSession, digests: str, run: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed the digest files of the folder ``digests`` that are new to the state kept below
    ``run``, and return the state's newest entries. A later call with more files goes on."""
    changes = run + "/changes"
    source = spark.readStream.schema("digest binary, doc_id bigint, place bigint")
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    state = source.parquet(digests).groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "place")).alias("first"),
        F.count(F.lit(1)).alias("size"))
    with _state_on_disk(spark):
        query = (state.writeStream.outputMode("update").option("checkpointLocation", run + "/state")
                 .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(changes))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.read.schema(STATE).parquet(changes).groupBy("digest").agg(
        F.min("first").alias("first"), F.max("size").alias("size"))


def _fetch(texts: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``texts`` whose ``key`` is in ``wanted``, and a few others: a filter of
    fixed size keeps the other texts from being sent."""
    at = F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright(at, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), at.bitwiseAND(F.lit(63)).cast("int"))
    words = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return texts.join(F.broadcast(words), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)).drop("_word", "_bits")


def differing_texts(texts: DataFrame, state: DataFrame) -> DataFrame:
    """The digests of ``texts`` (digest, place, text) under which the text of some row differs
    from that of the row that stays."""
    hits = state.where("size > 1").select("digest", F.col("first.place").alias("place"))
    stored = _fetch(texts, hits, "place").join(hits.hint("merge"), ["digest", "place"]).select("digest", F.col("text").alias("stored"))
    others = _fetch(texts, hits, "digest").groupBy("digest", "text").agg(F.count(F.lit(1)).alias("copies"))
    return others.join(stored.hint("merge"), "digest").where(F.col("text") != F.col("stored")).select("digest")


def find_copies(docs: DataFrame, run_dir: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest``, ``keep_id`` (the ``doc_id`` of the
    row that stays), ``group_size`` and ``kept``.

    Texts are equal when they are identical after ``normalized``. The smallest ``doc_id``
    stays; a null one counts as the smallest, and of rows that share it one stays."""
    spark = docs.sparkSession
    run = run_dir or new_run_dir(spark, "exact_dedup")
    own = docs.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("place"),
                      normalized(F.col("text")).alias("text"))
    digests = write_table(own.withColumn("digest", F.unhex(F.sha2("text", 256))), run + "/digests")
    state = update_state(spark, digests, run)
    if not differing_texts(spark.read.parquet(digests), state).isEmpty():
        raise ValueError("different texts share a SHA-256 digest")
    rows = spark.read.parquet(digests)
    # The state has a row for every text: too many to broadcast, though its files are small.
    return rows.join(state.hint("merge"), "digest").select(
        "doc_id", "digest", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("place") == F.col("first.place")).alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    own = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"),
                      F.unhex(F.sha2(normalized(F.col("text")), 256)).alias("digest"))
    same = own["id"].eqNullSafe(kept["_id"]) & (own["digest"] == kept["_digest"])
    return own.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
