"""Ranked lexical search against scoring every document."""

import math
import random
import re
from collections import Counter

from reelrank.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id {}, text string, score double, item_id long"


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def every_score(docs, items, k):
    counts = [(doc, Counter(plain_terms(text))) for doc, text in docs if plain_terms(text)]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            norm = 10 + 90 * sum(c.values()) * n_docs // total
            score = 0
            for t in set(plain_terms(text)) & set(c):
                holders = sum(t in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1))) * (
                    1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm))
            if score:
                scores.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def rows(frame):
    return sorted(map(tuple, frame.select("item_id", "rank", "doc_id", "score").collect()))


def test_equals_scoring_every_document(spark, monkeypatch):
    # Small shards, blocks and turns, so that all of them occur.
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", 7)
    monkeypatch.setattr(lexical, "BLOCK_DOCS", 4)
    rng = random.Random(5)
    words = ["the", "The", "of", "é", "Éa", "x1", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choices(words, weights=[40, 9, 30, 5, 5, 5] + [2] * 60, k=rng.randint(1, 60))) for _ in range(300)]
    docs = list(enumerate(texts + ["w7,w8;w9"] * 40 + [None, "", " .,- ", "w1 " * 30_000]))
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(12, "w7 w8 w9"), (13, None), (14, "--"), (15, "unheard")]
    got = lexical.top_documents(
        spark.createDataFrame([(d, t, 0.5, 1) for d, t in docs], SCHEMA.format("long")).repartition(3),
        spark.createDataFrame(items + items[:3], "item_id long, text string"))
    assert rows(got) == every_score(docs, items, 10)


def test_text_ids_and_empty_tables(spark):
    docs = [("b", "one two"), ("a", "one two"), ("c", "three")]
    items = spark.createDataFrame([(1, "ONE")], "item_id long, text string")
    frame = spark.createDataFrame([(d, t, 0.5, 1) for d, t in docs], SCHEMA.format("string"))
    assert [r[2] for r in rows(lexical.top_documents(frame, items))] == ["a", "b"]
    assert rows(lexical.top_documents(frame.where("false"), items)) == []
    assert rows(lexical.top_documents(frame, items.where("false"))) == []
