"""The text corpus operators against brute force on small tables. All texts are made
up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockledger.llm import (bpe, decontamination, exact_dedup, jaccard_join, language, line_dedup, pseudonyms,
                             substring_dedup, token_records, toxicity)
from stockledger.sources.output import new_run_dir

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    r = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été,", "naïve", "a", "A", "!!", "漢字", "🙂"]
    base = [" ".join(r.choice(words) for _ in range(r.randrange(1, 90))) for _ in range(40)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two", "x " * 400, "x " * 900, *base, *base[:6]]
    for text in base[:25]:  # near copies and shared passages
        tokens = text.split(" ")
        tokens[r.randrange(len(tokens))] = "changed"
        texts.append(" ".join(tokens))
        texts.append(r.choice(base) + "\n  A line that many documents REPEAT  \n" + text)
    return dict(enumerate(texts, start=-3))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(d, t, "x", 1) for d, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, _id string, id int").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r["doc_id"]: r for r in rows}


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for d, t in TEXTS.items():
        groups[SPACE.sub(" ", t or "")].append(d)
    got = by_id(exact_dedup.find_copies(docs))
    for text, ids in groups.items():
        for d in ids:
            expected = (min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).digest())
            assert (got[d]["keep_id"], got[d]["group_size"], got[d]["kept"], bytes(got[d]["digest"])) == expected
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(min, groups.values()))
    assert exact_dedup.find_copies(empty).count() == 0


def test_texts_are_compared_when_digests_agree(spark, monkeypatch):
    # Made-up digests that tell texts apart by their first letter only.
    weak = lambda text, *_: F.hex(F.substring(text, 1, 1))
    monkeypatch.setattr(F, "sha2", weak)
    monkeypatch.setattr(F, "md5", weak)
    docs = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert exact_dedup.find_copies(docs("apple", "berry", "apple", "cherry")).where("kept").count() == 3
    with pytest.raises(ValueError):
        exact_dedup.find_copies(docs("apple", "apply", "berry"))


def test_repeated_lines(docs, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = defaultdict(set)
    for d, t in TEXTS.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(d)
    got = by_id(line_dedup.drop_repeated_lines(docs))
    for d, t in TEXTS.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == d]
        assert (got[d]["n_lines"], got[d]["n_dropped"], got[d]["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_lines_are_hashed_once(docs):
    marks = line_dedup.repeated_lines(docs)
    marks.collect()
    plan = marks._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate posexplode") == 1


def test_repeated_passages(docs, empty):
    first = {}
    for d in sorted(TEXTS):
        w = words(TEXTS[d])
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), d)
    got = by_id(substring_dedup.drop_repeated_passages(docs))
    for d, t in TEXTS.items():
        w = words(t)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < d for j in range(i, i + 13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (got[d]["n_words"], got[d]["n_removed"], got[d]["kept_text"]) == (len(w), len(gone), kept)
    assert substring_dedup.drop_repeated_passages(empty).count() == 0


def test_similar_groups(docs, empty):
    sets = {}
    for d, t in TEXTS.items():
        w = words(t)
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    near = {d: {e for e in sets if e != d and sets[d] and len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e])} for d in sets}
    group = {d: d for d in sets}
    while any(group[e] < group[d] for d in sets for e in near[d]):
        group = {d: min([group[d], *(group[e] for e in near[d])]) for d in sets}
    got = by_id(jaccard_join.similar_groups(docs))
    assert {d: (got[d]["n_links"], got[d]["group_id"]) for d in sets} == {d: (len(near[d]), group[d]) for d in sets}
    assert jaccard_join.drop_similar(docs).columns == docs.columns
    assert jaccard_join.similar_groups(empty).count() == 0


@pytest.mark.parametrize("phrase_bytes", [1_000_000, 400])
def test_benchmark_passages(spark, docs, empty, phrase_bytes):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = {"1": TEXTS[8], "2": TEXTS[9], "3": "w1 W2", "4": None, "5": "...", "6": "x " * 12}
    windows = defaultdict(set)
    for item, text in items.items():
        w = find(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = by_id(decontamination.find_benchmark(docs, benchmark, phrase_bytes=phrase_bytes))
    for d, t in TEXTS.items():
        w, hit, found = find(t), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        spans = {i for s in got[d]["spans"] for i in range(s["start"], s["end"])}
        assert (got[d]["n_words"], spans, got[d]["item_ids"]) == (len(w), hit, sorted(found))
    clean = decontamination.remove_benchmark(docs, benchmark, phrase_bytes=phrase_bytes)
    assert clean.columns == docs.columns
    assert by_id(clean)[8]["text"].strip(" !,") == ""
    assert decontamination.find_benchmark(empty, benchmark).count() == 0


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_bpe_round_trip(spark, empty):
    spec = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    texts = dict(TEXTS) | {1000: "It's <|endoftext|>x<|startoftext|> ΑΣ İ ½ aaaaaaaaaaaa don't", 1001: "lol" * 200}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for r in bpe.decode_ids(bpe.encode_texts(frame, spec), spec).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.decode_ids(bpe.encode_texts(empty, spec), spec).count() == 0


def test_token_records(spark, docs, empty):
    spec = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    folder = new_run_dir(spark, "records")
    index = token_records.write_records(docs, spec, folder)
    got = by_id(token_records.positions(token_records.read_records(index, folder), index))
    start = 0
    for d in sorted(TEXTS):
        ids = library.encode(TEXTS[d] or "", add_special_tokens=False).ids + [0]
        assert (got[d]["start"], np.frombuffer(got[d]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_records.write_records(empty, spec, new_run_dir(spark, "records")).count() == 0
    record = token_records.frame([b"12345678"])[0]
    with pytest.raises(ValueError):
        token_records.check([record[:14] + b"0" + record[15:]])


def test_pseudonyms(spark):
    texts = ["card 4111 1111 1111 1111, not 4111 1111 1111 1112", "born 1999-12-31, not 2024-02-30",
             "at 10.1.2.3 or 1.2.3.4.5", "jo@b.example and jo@b.example", "version 3, 4.0", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in pseudonyms.replace_personal_data(frame, "made up").collect()}
    assert [got[i]["n_replaced"] for i in range(7)] == [1, 1, 1, 2, 0, 0, 0]
    assert re.fullmatch(r"card \d{4} \d{4} \d{4} \d{4}, not 4111 1111 1111 1112", got[0]["text"])
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, not 2024-02-30", got[1]["text"])
    assert len(set(got[3]["text"].split(" and "))) == 1
    assert [got[i]["text"] for i in (4, 5, 6)] == texts[4:]
    numbers = spark.range(1000).selectExpr("lpad(cast(id as string), 3, '0') as v")
    assert numbers.select(pseudonyms.permuted_digits(numbers["v"], "k", "t")).distinct().count() == 1000


def test_random_fields_on_held_out_texts(spark, empty):
    r = random.Random(2)
    stems = {"aa": ["bla", "blo", "the"], "zz": ["kru", "kri", "der"]}
    write = lambda lang, n: " ".join(r.choice(stems[lang]) + r.choice("aeiou") * r.randrange(3) for _ in range(n))
    rows = [(i, write(lang := r.choice(["aa", "zz"]), r.randrange(5, 60)), lang, int(i % 3 == 0)) for i in range(400)]
    rows = [(i, t + " vilething" * (3 * toxic), lang, toxic) for i, t, lang, toxic in rows]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    learn, test = frame.where("doc_id < 250"), frame.where("doc_id >= 250")
    model, known = language.train_language_model(learn)
    said = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(test, model, known).collect()}
    assert np.mean([said[i] == lang for i, _, lang, _ in rows[250:]]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !?")], "doc_id bigint, text string")
    assert {r["lang_pred"] for r in language.identify_language(odd, model, known).collect()} == {"und"}

    model = toxicity.train_toxicity_model(learn, learn.select("doc_id", "toxic"))
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(test, model).collect()}
    assert np.mean([(score[i] >= 0.3) == bool(toxic) for i, _, _, toxic in rows[250:]]) > 0.97
    assert toxicity.drop_toxic(test, model).columns == test.columns
    untaught = toxicity.train_toxicity_model(empty, learn.select("doc_id", "toxic").limit(0))
    assert {r["score"] for r in toxicity.score_toxicity(odd, untaught).collect()} == {0.5}
