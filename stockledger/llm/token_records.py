"""Token ids in length-delimited binary record files with an offset index.

Every text is encoded with the ``tokenizers`` library, ends with an end id, and is
stored as one record of little-endian ids: of 16 bits where the vocabulary allows,
filled up to whole 32-bit words with 65535, which is no id, else of 32. A record is framed as in the
TFRecord format: 8 bytes of payload length, their masked CRC-32C, the payload, and
its masked CRC-32C. Files hold the documents in ascending ``doc_id`` order (missing
ids first); they go to a folder that all executors share, through its own file
system. The index, a Parquet table, has one row per record with its file, byte
offset, length and number of ids, so that records can be read in any order.

A task names its file by a fresh id, and only the index says which files count: the
file of a lost or repeated attempt is never referred to.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockledger.llm.blocks import cut, map_blocks, once_per_worker, split_at_single_spaces
from stockledger.llm.bpe import byte_alphabet
from stockledger.sources.output import write_table

_CHUNK = 256  # ids of a record that are summed side by side
_TOGETHER = 4096  # new words that the library encodes in one call
_REMEMBERED = 3_000_000  # characters of words whose ids a worker keeps, twice at most
INDEX = ("doc_id bigint, shard int, file string, offset bigint, payload_bytes bigint, first_token bigint, "
         "n_tokens bigint, id_bytes int")


def _crc_tables(polynomial: int = 0x82F63B78) -> list[np.ndarray]:
    """Tables that advance a reflected CRC by each byte of a 32-bit word."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> 1) ^ np.where(crc & 1, np.uint32(polynomial), np.uint32(0))
    tables = [crc]
    for _ in range(3):
        tables.append(crc[tables[-1] & 255] ^ (tables[-1] >> 8))
    return tables


_TABLES = _crc_tables()


def _advance(crc: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """The CRCs after the four bytes that ``crc`` has been combined with."""
    return tables[3][crc & 255] ^ tables[2][(crc >> 8) & 255] ^ tables[1][(crc >> 16) & 255] ^ tables[0][crc >> 24]


def _skip_tables(words: int) -> list[np.ndarray]:
    """Tables that advance a CRC by ``words`` zero words at once (CRCs are linear)."""
    crc = np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])
    for _ in range(words):
        crc = _advance(crc, _TABLES)
    return [crc[256 * i:256 * (i + 1)] for i in (3, 2, 1, 0)]


_SKIP = _skip_tables(_CHUNK)


def masked_crc32c(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive non-empty runs of 32-bit words.

    Each run is padded in front with zeros, which leave a CRC that starts at 0 as it
    is, to whole chunks. All chunks are summed at once, then joined run by run."""
    if not len(lengths):
        return np.zeros(0, np.uint32)
    lengths = lengths.astype(np.int64)
    chunks = -(-lengths // _CHUNK)
    ends = np.cumsum(chunks)
    pad = chunks * _CHUNK - lengths
    padded = np.zeros(ends[-1] * _CHUNK, np.uint32)
    place = np.arange(len(words)) + np.repeat(np.cumsum(pad), lengths)
    padded[place] = words
    padded[(ends - chunks) * _CHUNK + pad] ^= np.uint32(0xFFFFFFFF)
    columns = np.ascontiguousarray(padded.reshape(-1, _CHUNK).T)
    each = np.zeros(ends[-1], np.uint32)
    for column in columns:
        each = _advance(each ^ column, _TABLES)
    order = np.argsort(-chunks, kind="stable")
    crc = np.zeros(len(lengths), np.uint32)
    first, longest = (ends - chunks)[order], chunks[order]
    for step in range(longest[0]):
        n = np.searchsorted(-longest, -step, side="left")
        crc[:n] = _advance(crc[:n], _SKIP) ^ each[first[:n] + step]
    out = np.empty_like(crc)
    out[order] = crc ^ np.uint32(0xFFFFFFFF)
    return ((out >> np.uint32(15)) | (out << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame(payloads: list[bytes]) -> list[bytes]:
    """Records of non-empty payloads whose lengths are multiples of 4."""
    sizes = np.array([len(p) for p in payloads], "<u8")
    heads = masked_crc32c(sizes.view("<u4"), np.full(len(sizes), 2))
    sums = masked_crc32c(np.frombuffer(b"".join(payloads), "<u4"), sizes // 4)
    return [n.tobytes() + h.tobytes() + p + c.tobytes() for n, h, p, c in zip(sizes, heads, payloads, sums)]


def unframe(record: bytes) -> bytes:
    """The payload of one record without its sums, which ``check`` tests for many at once."""
    return record[12:-4]


def check(records: list[bytes]) -> None:
    """Raise unless every record is whole: framing it anew must give the same bytes."""
    if frame([unframe(r) for r in records]) != records:
        raise ValueError("damaged token record")


class TextEncoder:
    """``encode`` gives the library's ids for texts. Its split pattern never joins
    what lies before a single space to what follows it, so the stretches between
    single spaces are encoded, and remembered, apart from their texts: each distinct
    one of a block once, many of them side by side. With ``special`` off, special tokens
    in a text are ordinary text."""

    def __init__(self, tokenizer_json: str, special: bool = True):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = not special
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 65535 else "<u4")
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith(byte_alphabet()[32])]] = True
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}  # what was known when ``known`` was last full
        self.held = 0

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.id_type).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        words, index, starts = split_at_single_spaces(texts)
        firsts = [self._encode(words[i]) for i in index[starts[:-1]]]  # nothing stands before them
        index = index.copy()
        index[starts[:-1]] = np.arange(len(words), len(words) + len(firsts))
        laid = pa.array(self.after_space(words) + firsts, pa.large_binary()).take(pa.array(index))
        data = memoryview(laid.buffers()[2] or b"")
        edges = np.frombuffer(laid.buffers()[1], np.int64)[starts].tolist()
        return [bytes(data[a:b]) for a, b in zip(edges, edges[1:])]

    def after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words`` with a space before it."""
        found = list(map(self.known.get, words))
        unseen = [i for i, ids in enumerate(found) if ids is None]
        for i in unseen:
            found[i] = self.before.get(words[i])
        new = [i for i in unseen if found[i] is None]
        together = [i for i in new if words[i] and " " not in words[i] and words[i] == words[i].strip()]
        for a in range(0, len(together), _TOGETHER):
            part = together[a:a + _TOGETHER]
            for i, ids in zip(part, self._side_by_side([words[i] for i in part])):
                found[i] = ids
        for i in new:
            if found[i] is None:
                found[i] = self._encode(" " + words[i])
        self.held += sum(len(words[i]) for i in unseen)
        if self.held > _REMEMBERED:
            self.known, self.before, self.held = {}, self.known, 0
        self.known.update(zip(words, found))
        return found

    def _side_by_side(self, words: list[str]) -> list[bytes]:
        """As ``after_space``, for words without white space at their ends, in one call."""
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids)
        starts = np.flatnonzero(self.begins[ids])
        if len(starts) != len(words):
            half = len(words) // 2
            return self._side_by_side(words[:half]) + self._side_by_side(words[half:]) if half else [self._encode(" " + words[0])]
        raw, edges = ids.astype(self.id_type).tobytes(), [*(starts * self.id_type.itemsize).tolist(), None]
        return [raw[a:b] for a, b in zip(edges, edges[1:])]


def text_encoder(tokenizer_json: str) -> TextEncoder:
    return once_per_worker("library-" + hashlib.sha256(tokenizer_json.encode()).hexdigest(),
                           lambda: TextEncoder(tokenizer_json))


def write_records(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as record files below ``folder``, which must be new and shared by
    all executors, and return the index: ``doc_id``, the file and its place in the
    order, the record's offset and payload length, the ids before it in its file, and
    its number of ids and their width.
    Null texts count as empty and hold just the end id; repeated rows give a record each."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)  # one vocabulary file
    spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
               .withColumn("shard", F.spark_partition_id()))
    names = [c.split()[0] for c in INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, store, out = text_encoder(shared.value), None, None
        offset = tokens = 0
        for batch in batches:
            for block in cut(batch, "text", 4_000_000):
                if out is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    name = uuid.uuid4().hex + ".tfrecord"
                    out = store.open_output_stream(f"{root}/{name}")
                width, last = encoder.id_type.itemsize, np.array([end_id], encoder.id_type).tobytes()
                payloads = [p + last for p in encoder.encode(block.column("text"))]
                counts = np.array([len(p) // width for p in payloads], np.int64)
                payloads = [p + b"\xff" * (-len(p) % 4) for p in payloads]
                out.write(b"".join(frame(payloads)))
                sizes = np.array([len(p) for p in payloads], np.int64)
                starts = np.cumsum(sizes + 16) - sizes - 16 + offset
                first = np.cumsum(counts) - counts + tokens
                offset, tokens = offset + int(sizes.sum()) + 16 * len(sizes), tokens + int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("shard"), pa.array([name] * len(sizes)), pa.array(starts),
                     pa.array(sizes), pa.array(first), pa.array(counts), pa.array(np.full(len(sizes), width, np.int32))],
                    names=names)
        if out is not None:
            out.close()

    index = folder.rstrip("/") + "/index"
    write_table(ordered.mapInArrow(write, INDEX), index)
    return spark.read.parquet(index)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, shard, first_token, ids) of the records that ``index`` lists, in any
    order, with ids of 32 bits; each record's length and sums are checked."""

    def work(block: pa.RecordBatch) -> dict:
        store, root = fs.FileSystem.from_uri(folder)
        files: dict = {}
        records = []
        for name, offset, size in zip(*(block.column(c).to_pylist() for c in ("file", "offset", "payload_bytes"))):
            if name not in files:
                files[name] = store.open_input_file(f"{root}/{name}")
            records.append(files[name].read_at(size + 16, offset))
        check(records)
        for file in files.values():
            file.close()
        ids = [np.frombuffer(unframe(r), f"<u{width}", count).astype("<u4").tobytes() for r, count, width in
               zip(records, block.column("n_tokens").to_pylist(), block.column("id_bytes").to_pylist())]
        return {c: block.column(c) for c in ("doc_id", "shard", "first_token")} | {"ids": ids}

    return map_blocks(index, work, "doc_id bigint, shard int, first_token bigint, ids binary", text="payload_bytes")


def positions(records: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all documents before this one. There is one
    total per file, and their running sum is small."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return records.join(F.broadcast(bases), "shard").withColumn("start", F.col("_base") + F.col("first_token")).drop("_base")
