"""Aligned tokens of two tokenizers against a plain comparison of byte offsets."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockledger.llm.bpe import byte_alphabet
from stockledger.llm.token_alignment import PerfectHash, align_tokens

# Made up for the test: white space of all kinds, special tokens as text, letters beyond both vocabularies.
ODD = [None, "", " ", "  ", "word", " word", "word ", "  two  spaces ", "line\nbreak\n next", "a\n b \nc", "<|endoftext|> a<s></s><unk>",
       "é́ ́x", "  b　c", "漢字かな 🙂🙂🙂", "under▁score x", "it's 's  's", "tab\tx \t y", "===== ------ ====",
       "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "the the the of the", "x" * 30_000, "long text " * 5_000]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain(texts, models):
    """Figures and groups of each text, straight from the definition."""
    a = Tokenizer.from_str(models[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    back = {c: i for i, c in enumerate(byte_alphabet())}

    def sides(text):
        if not text:
            return []
        left = [(i, bytes(back[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text)]
        if any(b"".join(x for _, x in side) != b" " + text.encode() for side in (left, right)):
            return []
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (left, right)]
        groups = defaultdict(lambda: ([], []))
        cuts = sorted(set(ends[0]) & set(ends[1]))
        for number, side in enumerate((left, right)):
            for (i, _), end in zip(side, ends[number]):
                groups[int(np.searchsorted(cuts, end))][number].append(i)
        return [groups[g] for g in sorted(groups)]

    found = [sides(t) for t in texts]
    held, highest = Counter(), Counter()
    for groups in found:
        held.update({(x, y) for g in groups for x in set(g[0]) for y in set(g[1])})
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    rows = []
    for groups in found:
        links = [(x, y, n * m) for g in groups for x, n in Counter(g[0]).items() for y, m in Counter(g[1]).items()]
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(n for *_, n in links),
                     sum(n for x, y, n in links if held[x, y] == highest[x]), sum(n * held[x, y] for x, y, n in links),
                     ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)))
    return rows


@pytest.mark.parametrize("table_pairs", [2_000_000, 2_000])
def test_alignment_matches_plain_comparison(spark, scratch, models, table_pairs):
    draw = random.Random(5)
    words = ["the", "of", "ção", "Ünder", "x1", "...", "\n", "’s", "wordish", "ab,", "(c)", "  "]
    texts = ODD + [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_a string").repartition(6)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(docs, *models, f"{scratch}/aligned-{table_pairs}", table_pairs).collect()}
    for i, want in enumerate(plain(texts, models)):
        assert got[i] == want, texts[i]


def test_texts_are_aligned_once(spark, scratch, models):
    spark.range(20).selectExpr("id AS doc_id", "concat('text number ', id) AS text").write.parquet(f"{scratch}/once/docs")
    got = align_tokens(spark.read.parquet(f"{scratch}/once/docs"), *models, f"{scratch}/once/aligned")
    assert got.count() == 20 and all("/once/aligned/" in file for file in got.inputFiles())


def test_no_documents(spark, scratch, models):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_tokens(docs, *models, f"{scratch}/aligned-none").collect() == []


def test_perfect_hash_numbers_every_key():
    keys = np.unique(np.random.default_rng(2).integers(0, 2 ** 62, 50_000))
    slots = PerfectHash(keys)
    assert sorted(slots(keys).tolist()) == list(range(len(keys)))
    assert len(PerfectHash(keys[:0])(keys)) == len(keys)
