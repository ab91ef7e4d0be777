"""Weakly supervised quality rules: counts against plain Python, verdicts on labelled text."""

import random
import re

from chanlake.llm.rules import filter_documents, judge_documents
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_counts_of_odd_texts(spark):
    # invented word sequences, some with overlapping repeats
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b", "a b c", "a a a a a", "a b c a b c a b", "x\n\nx\n x\ny", "b c #1 <d>|", "ሀለ \U0001f600 a"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(30))) for _ in range(40)]
    texts.append(" ".join(f"w{rng.randrange(3000)}" for _ in range(60_000)))  # a very long one
    rows = [(i if i % 7 else None, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, votes string")
    got = [tuple(r) for r in judge_documents(docs).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()]
    assert sorted(got) == sorted(map(counted, texts))
    assert judge_documents(docs.limit(0)).count() == 0


def test_rules_find_junk_without_labels(spark):
    folder = tables_dir("sf0.1")
    judged = filter_documents(spark, folder).select("doc_id", "base_failed", "kept")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = judged.join(labels, "doc_id").where("not base_failed").collect()
    good, junk = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) > 0.98 * len(good) and sum(junk) < 0.05 * len(junk)
