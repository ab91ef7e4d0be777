"""Ranked search against scoring every document for every query."""

import math
import random
import re

from chanlake.llm.search import search, search_benchmark
from tests.conftest import tables_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, queries, k=10):
    texts = [(i, terms(t)) for i, t in docs]
    n, length = sum(1 for _, t in texts if t), sum(len(t) for _, t in texts)
    held = [(i, len(t), {w: t.count(w) for w in set(t)}) for i, t in texts if len(t) < 2000]
    held += [(i, len(t), {w: t.count(w) for w in set(t) if t.count(w)}) for i, t in texts if len(t) >= 2000]
    df = {}
    for _, _, counts in held:
        for w in counts:
            df[w] = df.get(w, 0) + 1
    out = []
    for item, text in queries:
        scores = []
        for doc_id, size, counts in held:
            if not size or doc_id is None or item is None:
                continue
            m = 100 - 90 + 90 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1000000000 * counts[w] // (1000 * counts[w] + 8 * m))
                        for w in set(terms(text)) if w in counts)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_same_ranking_as_scoring_everything(spark):
    # invented words; some documents are copies, so scores tie
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)] + ["Äpfel", "ሀለ", "Über"]

    def text(n):
        return " ".join(words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(300)]
    docs += [(i, docs[7][1].upper()) for i in range(300, 330)]
    docs += [(None, text(30)), (330, None), (331, ""), (332, "  ...  "), (333, text(20_000)), (5, docs[5][1]), (9, "w1 w1 ÄPFEL Äpfel")]
    queries = [(i, text(rng.choice([1, 3, 20]))) for i in range(30)]
    queries += [(40, docs[7][1]), (41, None), (42, "no such words"), (43, "w1 w1 äpfel Äpfel"), (None, "w1"), (-4, "w3-w4")]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as term"),
                 spark.createDataFrame(queries, "item_id long, text string"), terms_at_once=60)
    assert sorted(tuple(r) for r in got.collect()) == ranked(docs, queries)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0


def test_benchmark_items(spark):
    folder = tables_dir("sf0.001")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(tuple(r) for r in search_benchmark(spark, folder).collect()) == ranked(map(tuple, docs), map(tuple, items))
