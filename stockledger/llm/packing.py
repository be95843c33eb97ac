"""Packing token sequences of a fixed length with whole documents.

Documents are encoded with the ``tokenizers`` library and end with an end id. Only one
that is longer than a sequence is cut, into pieces of the full length; what is left over
becomes its first piece. Pieces are placed batch by batch as they come, the longest of a
batch first: each goes into the fullest open sequence that has room for it. The number of open sequences is fixed; their free space is
marked in a bitset, so the best fit is the lowest bit at or above the piece's length.
Where nothing fits, a new sequence is opened, and the fullest open one is closed for it.

The encoded pieces are written first. They take a fraction of the space of their texts, so
one packing task then serves many of them, and few sequences stay open at the ends of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.blocks import cut, map_blocks
from stockledger.llm.token_records import text_encoder
from stockledger.sources.output import write_table

#: Sequences that a task holds open.
OPEN_SEQUENCES = 4096
#: Tokens that one packing task places.
TASK_TOKENS = 100_000_000
_TASK_BITS = 40


class BestFit:
    """Places pieces into sequences of ``capacity`` tokens, one after another."""

    def __init__(self, capacity: int, open_sequences: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, open_sequences
        self.free = 0  # bit n: an open sequence has room for exactly n more tokens
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = self.open = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset in it."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            room, number = self.capacity, self.opened
            self.opened += 1
        if room > length:
            self.by_free[room - length].append(number)
            self.free |= 1 << (room - length)
            self.open += 1
        return number, self.capacity - room

    def _take(self, room: int) -> int:
        number = self.by_free[room].pop()
        self.open -= 1
        if not self.by_free[room]:
            self.free &= ~(1 << room)
        return number


def encode_pieces(docs: DataFrame, tokenizer_json: str, folder: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Write (doc_id, piece, start, length, ids, id_bytes) below ``folder``, which must be new
    and shared by all executors, and return them. Null texts count as empty and hold just
    the end id; repeated rows are documents of their own."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    def work(block: pa.RecordBatch) -> dict:
        encoder = text_encoder(shared.value)
        width, end = encoder.id_type.itemsize, np.array([end_id], encoder.id_type).tobytes()
        made: dict[str, list] = {c: [] for c in ("doc_id", "piece", "start", "length", "ids", "id_bytes")}
        for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(block.column("text"))):
            ids += end
            total = len(ids) // width
            edges = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
            for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                for name, value in zip(made, (doc_id, piece, a, b - a, ids[a * width:b * width], width)):
                    made[name].append(value)
        return made

    pieces = map_blocks(docs.select(F.col("doc_id").cast("bigint"), "text"), work,
                        "doc_id bigint, piece int, start bigint, length bigint, ids binary, id_bytes int", block_bytes=4_000_000)
    return docs.sparkSession.read.parquet(write_table(pieces, folder.rstrip("/") + "/pieces"))


def pack_pieces(pieces: DataFrame, length: int = 2048, open_sequences: int = OPEN_SEQUENCES,
                task_tokens: int = TASK_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): every piece with its ids as
    little-endian unsigned 32-bit integers and its place. Pieces of one sequence follow each
    other without gaps from offset 0."""
    total = pieces.agg(F.sum("length")).first()[0] or 0
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(length, open_sequences), TaskContext.get().partitionId() << _TASK_BITS
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            places = np.zeros((len(lengths), 2), np.int64)
            for row in np.argsort(-lengths, kind="stable").tolist():
                places[row] = packer.place(int(lengths[row]))
            for part in cut(batch.append_column("number", pa.array(places[:, 0] + first))
                            .append_column("offset", pa.array(places[:, 1])), "ids", 4_000_000):
                ids = [np.frombuffer(x, f"<u{width}").astype("<u4").tobytes()
                       for x, width in zip(part.column("ids").to_pylist(), part.column("id_bytes").to_pylist())]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names[:4]), pa.array(ids, pa.binary()),
                                                  part.column("number"), part.column("offset")], names=names)

    return pieces.coalesce(-(-total // task_tokens) or 1).mapInArrow(
        pack, "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")


def pack_texts(docs: DataFrame, tokenizer_json: str, folder: str, length: int = 2048) -> DataFrame:
    """``encode_pieces`` and ``pack_pieces`` in one."""
    return pack_pieces(encode_pieces(docs, tokenizer_json, folder, length), length)
