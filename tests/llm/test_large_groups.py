"""Cases that small tables rarely hold: large groups of near copies, very long texts, letters
and signs of all kinds. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from stockledger.llm import bpe, jaccard_join, jobs, language, pseudonyms, toxicity


def _changed(words, places):
    return [f"new{random.random()}" if i in places else w for i, w in enumerate(words)]


def test_no_link_is_lost_in_large_groups(spark):
    random.seed(6)
    groups = []
    for g in range(6):
        base = [f"g{g}w{i}" for i in range(120)]
        near = [_changed(base, {random.randrange(5, 115)}) for _ in range(560)]
        far = [_changed(n, {20, 60}) for n in near[:4]]  # similar to the text it comes from, and to few others
        groups.append([base, *near, *far])
    texts = [" ".join(t) for g in groups for t in g]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    got = {r["doc_id"]: r["n_links"] for r in jaccard_join.similar_groups(docs).collect()}
    expected, at = {}, 0
    for group in groups:
        grams = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in group]
        names = {g: i for i, g in enumerate(set().union(*grams))}
        held = np.zeros((len(group), len(names)), np.float32)
        for row, own in enumerate(grams):
            held[row, [names[g] for g in own]] = 1
        common = held @ held.T
        sizes = held.sum(axis=1)
        links = (common >= 0.8 * (sizes[:, None] + sizes - common) - 1e-6).sum(axis=1) - 1
        expected |= {at + i: int(n) for i, n in enumerate(links)}
        at += len(group)
    assert all(got[i] <= n for i, n in expected.items())
    assert sum(got.values()) >= 0.99 * sum(expected.values())
    alone = [i for i, n in expected.items() if n and not got[i]]
    assert len(alone) <= 0.01 * len(expected)


def test_a_shared_passage_does_not_multiply_rows(spark, monkeypatch):
    passage = [f"p{i}" for i in range(24)]
    texts = [" ".join([*passage, *(f"t{t}w{i}" for i in range(8))]) for t in range(2_000)]
    texts += [f"{t} more" for t in texts[:30]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    rows = []
    save = jaccard_join.checkpointed

    def counted(df):
        saved = save(df)
        if "node" in saved.columns:
            rows.append(saved.count())
        return saved

    monkeypatch.setattr(jaccard_join, "checkpointed", counted)
    links = {r["doc_id"]: r["n_links"] for r in jaccard_join.similar_groups(docs).collect()}
    assert {i for i, n in links.items() if n} == {*range(30), *range(2_000, 2_030)} and max(links.values()) == 1
    assert max(rows) <= rows[0]


def test_models_learn_from_long_texts(spark):
    draw = random.Random(2)
    words = {"en": ["the", "house", "which", "water", "through"], "de": ["das", "Haus", "welches", "Wasser", "durch"]}
    rows = [(i, " ".join(draw.choices(words[lang], k=2_000)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model, known = language.train_language_model(docs)
    signs = spark.createDataFrame([(-1, "½ ² ①"), (-2, "Wasser ½")], "doc_id bigint, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs.drop("lang").unionByName(signs), model, known).collect()}
    assert found == {i: lang for i, _, lang in rows} | {-1: "und", -2: "de"}

    rude = [(i, " ".join(draw.choices(words["en"] + ["idiot"] * (i % 2), k=3_000)), i % 2) for i in range(60)]
    docs = spark.createDataFrame([r[:2] for r in rude], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rude], "doc_id bigint, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)).collect()}
    assert min(scores[i] for i, _, t in rude if t) > max(scores[i] for i, _, t in rude if not t)


def test_long_addresses_and_runs(spark):
    texts = ["x@" + "a." * 20_000, "x@" + "a." * 20_000 + "org end", "write to jo.doe@mail.example.org now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in pseudonyms.replace_personal_data(docs, "key").collect()}
    assert found[0]["text"] == texts[0] and found[1]["n_replaced"] == found[2]["n_replaced"] == 1


def test_encoding_agrees_on_all_letters():
    spec = jobs.tokenizer_json("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    draw = random.Random(9)
    texts = ["".join(chr(c) for c in (draw.randrange(0x20, 0x32000) for _ in range(40)) if not 0xD800 <= c < 0xE000) for _ in range(3_000)]
    codec, library = bpe.BpeCodec(spec), Tokenizer.from_str(spec)
    wrong = [t for t, e in zip(texts, library.encode_batch(texts, add_special_tokens=False))
             if np.frombuffer(codec.encode(t.encode()), "<u4").tolist() != e.ids]
    assert not wrong
