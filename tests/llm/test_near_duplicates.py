"""Near-duplicate groups against all pairs, on random edits of random texts."""

import random

import pandas as pd

from chanlake.llm.near_duplicates import (_sets, _shingle_lists, _signatures, alike_edited, edited_texts, near_duplicate_groups,
                                         rare_shingles)
from chanlake.llm.shared import connected_components

SCHEMA = "doc_id long, text string, n_shingles string, component_id int"


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(map(lambda w: (w,), words))


def all_pairs(texts, threshold=80):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 6, 30, 200]))
        for _ in range(12):  # edits of one text, from none to too many
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 7))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    texts |= {500: None, 501: "", 502: " \n\t ", 503: "One", 504: "one", 505: "É", 506: "é", 507: "a b", 508: "x " * 30_000}
    rows = [(i, t, "other", 7) for i, t in texts.items()]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == all_pairs(texts)
    assert len(found) == len(rows)


def test_pages_of_one_template_are_not_compared(spark):
    template = [f"menu{i}" for i in range(80)]
    pages = {i: " ".join(template + [f"page{i}word{k}" for k in range(20)]) for i in range(2000)}
    pages |= {5000 + i: pages[i] + " more" for i in range(5)}
    docs = spark.createDataFrame(list(pages.items()), "doc_id long, text string")
    shared = {r.doc_id for r in rare_shingles(docs, 80).collect()}
    assert shared == {*range(5), *range(5000, 5005)}
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert found == {i: i % 5000 for i in pages}


def test_copies_edited_in_their_own_way_are_not_compared(spark):
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]

    def edited(words, name, edits):
        words = list(words)
        for spot in rng.sample(range(150), edits):
            words[spot] = f"{name}edit{spot}"
        return words

    texts = {0: base} | {i: edited(base, i, 5) for i in range(1, 200)} | {i: edited(base, i, 13) for i in range(200, 300)}
    # similar to a copy, but not to the text that the copies were made from
    texts |= {300 + i: edited(edited(texts[i], "more", 4), "most", 4) for i in range(1, 6)}
    texts = {i: " ".join(words) for i, words in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = all_pairs(texts)

    near = docs.where("doc_id > 0").selectExpr("doc_id", "if(doc_id < 200, 0, doc_id) as root", "0L as centre")
    pairs = {frozenset(r) for r in alike_edited(edited_texts(docs, near, 80), 80).collect()}
    sets = {i: shingles(t) for i, t in texts.items()}
    similar = {frozenset((a, b)) for a in range(200, 306) if a in sets and 100 * len(sets[a] & sets[0]) < 80 * len(sets[a] | sets[0])
               for b in range(1, 306) if b in sets and b != a and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar and similar <= pairs
    assert len(pairs) < 2 * len(texts)  # of 20,000 that share a rare shingle

    found = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected


def test_large_batches_are_worked_on_in_slices():
    batch = pd.DataFrame({"doc_id": range(4500), "text": [f"a b{i} c" for i in range(4500)]})
    for work in (_signatures, _sets, _shingle_lists):
        slices = list(work(iter([batch, batch[:0], batch[:3]])))
        assert max(map(len, slices)) <= 1000
        assert [i for part in slices for i in part["doc_id"]] == [*range(4500), 0, 1, 2]


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "a b c", None, None), (3, "a b c", None, None), (3, "a b c", None, None), (9, "a b c", None, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.doc_id) == [(3, 3, True)] * 2 + [(9, 3, False)]
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}
    assert len(found) == 100
