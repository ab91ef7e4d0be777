"""Fingerprints, language, quality and toxicity: exact values where they exist, held-out accuracy else."""

import hashlib
import random

import numpy as np
import pytest

from chanlake.llm import fingerprints, language, quality, toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "eng", "ür", "zt"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_an_anchor_depends_on_its_own_characters():
    text = prose(random.Random(1), "aa", 200)
    where, hashes = fingerprints.anchors(text)
    later, same = fingerprints.anchors("some words before. " + text)
    moved = {(p + 19, h) for p, h in zip(where.tolist(), hashes.tolist())}
    assert len(where) > 100 and moved <= set(zip(later.tolist(), same.tolist()))


def test_fingerprints_and_edits(spark):
    rng = random.Random(2)
    texts = {i: prose(rng, "aa", rng.randint(0, 90)) for i in range(40)} | {40: None, 41: "", 42: "é", 43: "ab" * 50_000}
    rows = [(i, t, "clash") for i, t in texts.items()]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(
        spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()}
    order = sorted(texts, reverse=True)
    assert len(found) == len(texts)
    for at, i in enumerate(order):
        own, following = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert found[i].n_chars == len(own)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == fingerprints.fingerprint(own)
        assert found[i].edited_fingerprint == fingerprints.fingerprint(edited)
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1


def test_fingerprints_across_tasks_null_ids_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCS_PER_PARTITION", 10)
    rows = [(i, f"text number {i} " * 5) for i in range(100)] + [(None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = fingerprints.compare_with_edits(df).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(100)) and len(found) == 101
    edited = {r.doc_id: r.edited_sha256 for r in found}
    for i in range(1, 100):
        own, following = rows[i][1], rows[i - 1][1]
        half = len(own) // 2
        assert edited[i] == hashlib.sha256((own[:len(own) - half] + following[:half]).encode()).hexdigest()
    assert fingerprints.compare_with_edits(df.where("doc_id < 0")).count() == 0
    assert fingerprints.anchor_positions(df).count() > 100


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, rng.randint(2, 80)), lang, "x") for i, lang in enumerate(["aa", "bb"] * 300)]
    rows += [(900, None, "aa", "x"), (901, "123 !", "bb", "x"), (None, prose(rng, "bb", 20), None, "x")]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")).collect()
    truth = {r[0]: r[2] for r in rows}
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(found) == len(rows) and len(held) > 100
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.95
    by_id = {r.doc_id: r for r in found}
    assert by_id[900].lang_pred == by_id[901].lang_pred == "und" and by_id[None].lang_pred == "bb"


def test_language_without_labels(spark):
    df = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.identify_languages(df).collect()] == ["und"]
    assert language.identify_languages(df.where("doc_id = 2")).count() == 0


def test_model_gives_probabilities():
    counts = np.bincount(quality.grams(prose(random.Random(4), "aa", 3000)), minlength=quality.SYMBOLS ** quality.ORDER)
    sums = np.exp(-quality.kneser_ney(counts).astype(float)).reshape(-1, quality.SYMBOLS).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-3)


def test_spelling_a_word_costs_the_same_anywhere():
    costs = np.random.default_rng(0).random(quality.SYMBOLS ** quality.ORDER)
    words = ["of", "Été", "x" * 50, "a", "7-up"]
    alone = [quality.spelling_costs([word], costs)[0] for word in words]
    assert np.allclose(quality.spelling_costs(words, costs), alone)
    runs = quality.grams("   of ")[2:]  # o, f and the space after them
    assert len(runs) == 3 and np.isclose(alone[0], costs[runs].sum())


def test_rare_words_count_as_much_as_common_ones(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, prose(rng, "aa", rng.randint(5, 60)), "aa") for i in range(200)] + [(None, "kalo mi", "aa"), (3, "lo tu", "aa")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = df.select("doc_id")

    def found():
        return sorted((r.doc_id or -1, round(r.perplexity, 9)) for r in quality.perplexities(df, trusted).collect())

    sent = found()
    monkeypatch.setattr(quality, "COMMON_SHARE", 2)  # no word is common, so all go through the join
    monkeypatch.setattr(quality, "SENT_BYTES", 0)
    assert len(sent) == len(rows) and found() == sent


def test_quality_rejects_junk_and_keeps_good_text(spark):
    rng = random.Random(5)
    good = {i: prose(rng, "aa", rng.randint(5, 200)) for i in range(300)}
    junk = {1000 + i: " ".join(w.upper() + "%%%" for w in prose(rng, "aa", 50).split()) for i in range(20)}
    junk |= {2000 + i: "mika " * 80 for i in range(5)}
    rows = [(i, t, "aa") for i, t in (good | junk).items()] + [(5000, None, None), (5001, " ", "zz"), (None, good[1], "aa")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(150)], "doc_id long")
    found = quality.classify_quality(df, trusted).collect()
    assert len(found) == len(rows)
    rejected = {r.doc_id for r in found if not r.accepted}
    assert set(junk) <= rejected and len(rejected - set(junk)) <= 3
    nothing = quality.classify_quality(df, trusted.where("doc_id < 0"))
    assert nothing.where("accepted").count() == len(rows)
    assert quality.classify_quality(df.where("doc_id = -1"), trusted).count() == 0


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        toxic, junk = i % 5 == 0, i % 7 == 0
        words = prose(rng, "aa", rng.randint(5, 60)).split()
        if toxic:  # invented stems that stand for insults
            words.insert(rng.randrange(len(words)), "grobzz" + rng.choice(["ka", "lo", "mitu", "tu"]))
        rows.append((i, " ".join(f"{w}%%" if junk else w for w in words), "x"))
        if i < 600:
            labels.append((i, int(junk), int(toxic)))
    rows += [(1000, None, "x"), (None, "kalo", "x"), (1001, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    known = spark.createDataFrame(labels, "doc_id long, junk int, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(df, known, ["junk", "toxic"]).collect()}
    unseen = range(600, 900)
    assert np.mean([found[i].flagged == (i % 5 == 0) for i in unseen]) > 0.97
    assert np.mean([(found[i].junk > 0.5) == (i % 7 == 0) for i in unseen]) > 0.97
    assert found[1000].toxic == found[1001].toxic == 0 and len(found) == len(rows)
    none = toxicity.score_toxicity(df, known.where("doc_id < 0"), ["junk", "toxic"])
    assert none.where("flagged").count() == 0


@pytest.mark.parametrize("text", ["", "a", "퟿", "x" * 100])
def test_short_texts_have_a_fingerprint(text):
    assert fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(text)) == 1
    assert bool(fingerprints.fingerprint(text)) == bool(text)


def test_numerals_have_no_language(spark):
    # invented texts; one is very long
    rows = [(i, "the cat and the dog", "en") if i % 2 else (i, "der Hund und die Katze", "de") for i in range(60)]
    rows += [(100, "½ ² ① 12", "en"), (101, "", "en"), (102, "und die Katze " * 50_000, "de")]
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert (found[100], found[101], found[102]) == ("und", "und", "de")
