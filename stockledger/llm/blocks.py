"""Running a Python function over blocks of rows inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Text bytes handled at once; one longer text makes a block of its own.
BLOCK_BYTES = 8_000_000


def map_blocks(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, text: str | None = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``work`` to consecutive blocks of rows whose ``text`` column holds, or as a
    number names, about ``block_bytes``. ``work`` gets a record batch and returns a column of values for
    each name in ``schema``; it may return any number of rows."""
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in cut(batch, text, block_bytes):
                made = work(block)
                columns = [made[f.name] if isinstance(made[f.name], pa.Array) else pa.array(made[f.name], f.type)
                           for f in out]
                yield pa.RecordBatch.from_arrays(columns, schema=out)
        pa.default_memory_pool().release_unused()  # the worker may serve other tasks for long

    return df.mapInArrow(run, schema)


def select_rows(df: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray], text: str = "text") -> DataFrame:
    """The rows for which ``keep``, called with blocks of rows, says true; all columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in cut(batch, text, BLOCK_BYTES):
                yield block.filter(pa.array(keep(block), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def extend_rows(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, drop: tuple[str, ...] = (),
                text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``df`` with the columns of ``schema`` that ``work`` makes for each row of a block added
    or replaced, and without those in ``drop``."""
    made = StructType.fromDDL(schema)
    stay = [f for f in df.schema if f.name not in {*drop, *made.names}]
    out = to_arrow_schema(StructType([*stay, *made]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in cut(batch, text, block_bytes):
                new = work(block)
                yield pa.RecordBatch.from_arrays(
                    [block.column(f.name) for f in stay] + [pa.array(new[f.name], out.field(f.name).type) for f in made],
                    names=out.names)

    return df.mapInArrow(run, StructType([*stay, *made]))


def cut(batch: pa.RecordBatch, text: str | None, block_bytes: int) -> Iterator[pa.RecordBatch]:
    if text is None or batch.num_rows < 2:
        if batch.num_rows:
            yield batch
        return
    column = batch.column(text)
    sizes = pc.fill_null(column if pa.types.is_integer(column.type) else pc.binary_length(column), 0)
    sizes = sizes.to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // block_bytes
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def byte_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def listed(column: pa.Array) -> list:
    """The values as Python objects; for strings much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


_ASCII_WHITE_SPACE = np.array([chr(b).isspace() and b < 128 for b in range(256)])
_WIDE_WHITE_SPACE = [chr(c).encode() for c in range(128, 0x3001) if chr(c).isspace()]
_BESIDE_WHITE_SPACE = re.compile(r"(?<=\s) | (?=\s)")
_BESIDE_OR_FIRST = re.compile(r"(?<=\s) | (?=\s)|^ ")


def _touching(data: bytes) -> bool:
    """Whether a space touches other white space anywhere."""
    codes = np.frombuffer(data, np.uint8)
    space, white = codes == 32, _ASCII_WHITE_SPACE[codes]
    return bool((space[:-1] & white[1:]).any() or (white[:-1] & space[1:]).any()) or any(
        c[:1] in data and c in data and (c + b" " in data or b" " + c in data) for c in _WIDE_WHITE_SPACE)


def split_at_single_spaces(texts: pa.Array, after_space: bool = False) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts at every space that touches no other white space. Returns the distinct
    stretches between them, the number of the stretch at each place of all texts laid end
    to end, and the place where each text starts, with the end of the last one added."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    data = b"".join(listed(texts.cast(pa.large_binary())))
    mark = None
    if _touching(data) or after_space and pc.any(pc.starts_with(texts, " ")).as_py():
        mark = next(chr(c) for c in range(0xE000, 0x110000) if chr(c).encode() not in data)
        beside = _BESIDE_OR_FIRST if after_space else _BESIDE_WHITE_SPACE
        texts = pa.array([beside.sub(mark, t) for t in listed(texts)], pa.large_string())
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    words = listed(coded.dictionary)
    if mark:
        words = [w.replace(mark, " ") for w in words]
    return words, coded.indices.to_numpy(), lists.offsets.to_numpy().astype(np.int64)


class Memo(dict):
    """Results of ``make`` by argument, kept in a worker process between tasks. It is
    emptied when it holds ``limit`` entries, which bounds its memory."""

    def __init__(self, make: Callable, limit: int = 500_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        self.add({key: value})
        return value

    def add(self, values: dict) -> None:
        if len(self) >= self.limit:
            self.clear()
        self.update(values)


_MODELS: dict = {}


def once_per_worker(key: str, make: Callable):
    """``make()`` on first use in this worker process, the same object afterwards. Only the
    latest key is kept, as a worker may serve one job after another."""
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = make()
    return _MODELS[key]
