"""Exact BPE encoding by backtracking, and decoding through an offset table.

A word's merges are not replayed. An Aho-Corasick automaton finds every vocabulary
token in the word; the encoder takes the longest one at each place whose pair with
the token before it is compatible, meaning that BPE itself would leave that pair
unmerged, and steps back where none fits. A sequence of compatible pairs is unique
for every prefix, so a place that fails once is never tried again and the work is
linear in the word's length.

The tokenizer is read from its JSON text: NFC, white-space and lower-case
normalisation, a split pattern, the byte alphabet, and an optional end-of-word
suffix. Special tokens that occur in a text get their ids. Null texts count as
empty and give no ids; the columns of the input other than the text are kept.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockledger.llm.blocks import Memo, byte_texts, map_blocks, once_per_worker

#: Stands for the end-of-word suffix inside words; no byte maps to it.
_END = "\x00"
#: Letters up to here are the same in every version of Unicode; beyond, the ``tokenizers``
#: library itself normalises and splits, as its letter tables may be older than Python's.
_SETTLED = "\u017f"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary strings."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BpeCodec:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.library = Tokenizer.from_str(tokenizer_json)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.steps = self._normalizers(spec.get("normalizer"))
        self.pattern = self._split_pattern(spec["pre_tokenizer"])
        self.alphabet = {b: c for b, c in enumerate(byte_alphabet())}

        vocabulary = {self._inner(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = (vocabulary[self._inner(x)] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            made = vocabulary[self._inner(merge.replace(" ", "") if isinstance(merge, str) else "".join(merge))]
            self.merge_rank.setdefault((a, b), rank)
            self.parts.setdefault(made, (rank, a, b))
        self.matcher = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self.matcher.add_word(token, (i, len(token)))
        self.matcher.make_automaton()
        self.compatible = Memo(self._compatible)
        self.words = Memo(self._encode_word, 250_000)
        self.chunks = Memo(self._encode_chunk, 250_000)

        strings = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.separator = b" " if spec.get("decoder") is None else b""
        if self.separator:
            as_bytes = str.encode
        else:
            back = {c: b for b, c in self.alphabet.items()}
            as_bytes = lambda t: bytes(back[c] for c in t) if all(c in back for c in t) else t.encode()
        self.table = pa.array([as_bytes(strings.get(i, "")) + self.separator for i in range(max(strings) + 1)],
                              pa.large_binary())

    def _inner(self, token: str) -> str:
        return token.removesuffix(self.suffix) + _END if self.suffix and token.endswith(self.suffix) else token

    @staticmethod
    def _normalizers(spec: dict | None) -> list[str]:
        parts = [] if spec is None else spec["normalizers"] if spec["type"] == "Sequence" else [spec]
        kinds = ["Spaces" if p["type"] == "Replace" and p["pattern"] == {"Regex": "\\s+"} and p["content"] == " "
                 else p["type"] for p in parts]
        if set(kinds) - {"NFC", "Spaces", "Lowercase"}:
            raise ValueError(f"unsupported normalizers: {kinds}")
        return kinds

    @staticmethod
    def _split_pattern(spec: dict):
        parts = spec["pretokenizers"] if spec["type"] == "Sequence" else [spec]
        split = [p for p in parts if p["type"] == "Split" and p["behavior"] == "Removed" and p["invert"]]
        if len(split) != 1 or not any(p["type"] == "ByteLevel" for p in parts):
            raise ValueError("only tokenizers that drop what their split pattern does not match are supported")
        return regex.compile(split[0]["pattern"]["Regex"])

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether BPE leaves tokens ``a b`` apart: undo the merges inside both from the
        latest to the earliest; none across the border may have come before them."""
        a, b = pair
        base = (-1, -1, -1)
        before = float("inf")
        while True:
            if self.merge_rank.get((a, b), before) < before:
                return False
            (rank_a, _, right), (rank_b, left, _) = self.parts.get(a, base), self.parts.get(b, base)
            if rank_a < 0 and rank_b < 0:
                return True
            if rank_a > rank_b:
                before, a = rank_a, right
            else:  # of equal merges the left one comes first, so the border's own would win
                before, b = rank_b + 1, left

    def _encode_word(self, word: str) -> list[int]:
        return self.match(word.encode().decode("latin-1").translate(self.alphabet) + (_END if self.suffix else ""))

    def match(self, word: str) -> list[int]:
        """Token ids of one word in the byte alphabet, end mark included."""
        options: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, found in self.matcher.iter(word):
            options[end - found[1] + 1].append(found)  # by length, so that pop() gives the longest
        path: list[tuple[int, int]] = []
        at, failed = 0, set()
        while at < len(word):
            while options[at]:
                token, length = options[at].pop()
                if at + length not in failed and (not path or self.compatible[path[-1][0], token]):
                    path.append((token, length))
                    at += length
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a byte of this text")
                failed.add(at)
                at -= path.pop()[1]
        return [token for token, _ in path]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Ids, as little-endian 32-bit integers, of a stretch of text without ASCII white space."""
        ids: list[int] = []
        text = chunk.decode()
        for part in self.special_pattern.split(text) if self.special_pattern and "<" in text else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            if part and max(part) > _SETTLED:
                normal = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self.match(word + (_END if self.suffix else ""))
                continue
            for step in self.steps:
                if step == "NFC":
                    part = unicodedata.normalize("NFC", part)
                elif step == "Lowercase":
                    part = part.replace("Σ", "σ").lower()
            for word in self.pattern.findall(part):
                ids += self.words[word]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """White space belongs to no token, so each stretch between it is encoded, and remembered, alone."""
        return b"".join(map(self.chunks.__getitem__, text.split()))

    def decode(self, ids: list[bytes]) -> pa.Array:
        """Texts of several id sequences: the table's strings are laid end to end, and
        the offsets of each sequence's first and last token cut them into texts."""
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        taken = self.table.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
        data = memoryview(taken.buffers()[2] or b"")
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:] if len(taken) else np.zeros(1, np.int64)
        cut = len(self.separator)
        return pa.array([bytes(data[offsets[a]:max(offsets[a], offsets[b] - cut)]) for a, b in zip(ends, ends[1:])],
                        pa.binary()).cast(pa.string())


def _codec(tokenizer_json: str) -> BpeCodec:
    return once_per_worker("bpe-" + hashlib.sha256(tokenizer_json.encode()).hexdigest(), lambda: BpeCodec(tokenizer_json))


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text as little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    def work(block: pa.RecordBatch) -> dict:
        codec = _codec(shared.value)
        return {"doc_id": block.column("doc_id"), "ids": [codec.encode(t) for t in byte_texts(block.column("text"))]}

    return map_blocks(docs.select(F.col("doc_id").cast("bigint"), "text"), work, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids, decoded): the text of each id sequence, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(block: pa.RecordBatch) -> dict:
        ids = block.column("ids")
        return {"doc_id": block.column("doc_id"), "ids": ids, "decoded": _codec(shared.value).decode(ids.to_pylist())}

    return map_blocks(encoded, work, "doc_id bigint, ids binary, decoded string", text="ids")
