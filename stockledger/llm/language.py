"""The language of texts, from word tags by a linear-chain conditional random field.

Every word of a text in a known language is a tagged word; the field learns which
affixes, n-grams and words speak for a language and how rarely it changes from one
word to the next. In a text that switches languages the words are tagged as they come,
and the text's language is the one with the most expected words.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm import crf
from stockledger.llm.blocks import map_blocks, once_per_worker

#: A training sample has at most so many texts, and so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 800, 3_000


def thinned(rows: DataFrame, wanted: int) -> DataFrame:
    """About four times ``wanted`` of the rows, or all if they are fewer, by a hash of
    ``doc_id``. Choosing the final ones then costs the same however many rows there are."""
    total = rows.count()
    return rows.where(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(total)) < 4 * wanted) if total > 4 * wanted else rows


def bounded_sample(rows: DataFrame, texts: int, chars: int) -> list:
    """At most ``texts`` rows (doc_id, text, ...) that have a text, chosen by a hash of ``doc_id``.
    Of a text with more than ``chars`` characters a stretch of that length is taken, from a
    place that depends on ``doc_id``, and ``whole`` is false; of equal texts one is returned."""
    start = 1 + F.pmod(F.xxhash64(F.lit(2), "doc_id"), F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int")
    some = thinned(rows, texts).where(F.length("text") > 0).withColumns({
        "text": F.substring(F.col("text"), start, F.lit(chars)), "whole": F.length("text") <= chars})
    chosen = some.orderBy(F.xxhash64("doc_id"), "text").limit(texts).collect()
    return list({r["text"]: r for r in chosen}.values())


def train_language_model(labelled: DataFrame, texts: int = SAMPLE_TEXTS,
                         chars: int = SAMPLE_CHARS) -> tuple[crf.Model, list[str]]:
    """Fit a field to a bounded sample of rows (doc_id, text, lang); returns it with its
    languages. Rows without text or language teach nothing."""
    rows = bounded_sample(labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull()), texts, chars)
    languages = sorted({r["lang"] for r in rows})
    tokens = [crf.words(r["text"]) for r in rows]
    tags = [np.full(len(t), languages.index(r["lang"])) for t, r in zip(tokens, rows)]
    return crf.train(tokens, tags, max(1, len(languages)), epochs=4), languages


def identify_language(docs: DataFrame, model: crf.Model, languages: list[str]) -> DataFrame:
    """(doc_id, lang_pred, score, shares): the language with the most expected words, its
    share of them, and every language's share. Texts that are null or have no letter get
    ``und`` with score 0; so does every text if the model has learned no language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    name = uuid4().hex

    def work(block: pa.RecordBatch) -> dict:
        vocabulary = once_per_worker(name, lambda: crf.Vocabulary(shared.value))
        tokens = [crf.words(t) if languages else [] for t in block.column("text").to_pylist()]
        lengths = np.array([len(t) for t in tokens], np.int64)
        chance = crf.marginals(vocabulary.model, vocabulary.score(tokens), lengths)
        shares = crf.by_text(chance, lengths) / np.maximum(lengths, 1)[:, None]
        best = shares.argmax(axis=1)
        return {"doc_id": block.column("doc_id"),
                "lang_pred": [languages[b] if n else "und" for b, n in zip(best, lengths)],
                "score": np.clip(shares.max(axis=1), 0, 1),
                "shares": [dict(zip(languages, row)) if n else {} for row, n in zip(shares.tolist(), lengths)]}

    return map_blocks(docs.select(F.col("doc_id").cast("bigint"), "text"), work,
                      "doc_id bigint, lang_pred string, score double, shares map<string,double>")
