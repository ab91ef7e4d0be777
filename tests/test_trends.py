"""Trending words against a plain Python count; laws of versions, holes and cohorts."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from chanlake.operators.history import message_versions, unscraped_ranges
from chanlake.plans import history, inputs
from chanlake.plans.trends import trending_terms
from chanlake.operators.trends import trending_terms as terms_of
from tests.conftest import tables_dir


def words(text):
    found, word = set(), ""
    for char in text + " ":
        kind = unicodedata.category(char)[0]
        if kind == "L" or word and kind == "M":
            word += char
        elif word:
            found.add(word.lower())
            word = ""
    return found


def expected(messages, n=10):
    counts = Counter((when.year * 12 + when.month - 1, word) for when, text in messages if when and text for word in words(text))
    out = []
    for month in {m for m, _ in counts}:
        grown = [(-(c - counts.get((m - 1, w), 0)), -c, w) for (m, w), c in counts.items() if m == month]
        best = sorted((g for g in grown if g[0] < 0), key=lambda g: (g[0], g[1], g[2].encode()))[:n]
        out += [(dt.date(month // 12, month % 12 + 1, 1), i, w, -c, -g) for i, (g, c, w) in enumerate(best, 1)]
    return sorted(out)


def test_words_of_mixed_scripts(spark):
    texts = ["Sale SALE sale!", "ΟΔΟΣ İstanbul étude ́x", "ሀለ፡ሐመ 5mg a_b don't", "", None, "Straße STRASSE ǅ", "日本語 x"]
    rows = [(dt.datetime(2024, month, 1 + i, tzinfo=dt.timezone.utc), text) for month in (1, 2, 4) for i, text in enumerate(texts * month) if i < 28]
    rows.append((None, "undated"))
    current = spark.createDataFrame(rows, "message_date timestamp, message_text string")
    assert sorted(tuple(r) for r in terms_of(current, 10).collect()) == expected(rows)


def test_words_of_the_lake(spark):
    for data_set in ("sf0.001", "odd"):
        folder = tables_dir(data_set)
        rows = history.current(spark, folder).select(F.convert_timezone(None, F.lit("UTC"), "message_date"), "message_text").collect()
        assert sorted(tuple(r) for r in trending_terms(spark, folder).collect()) == expected([tuple(r) for r in rows])


def test_one_open_version_that_is_the_current_state(spark):
    folder = tables_dir("odd")
    stg = inputs.staged(spark, folder).where("scraped_at is not null")
    values = ["channel_name", "message_id", "message_text", "views", "forwards"]
    now = message_versions(stg.orderBy(F.rand(3))).where("valid_to is null").select(values)
    current = history.history.current_state(stg).select(values)
    assert now.count() == current.count() and now.exceptAll(current).count() == 0


def test_a_returning_state_is_a_new_version(spark):
    rows = [(None, 1, day, text, None) for day, text in ((1, "a"), (2, "a"), (3, "b"), (4, "a"), (4, None), (6, "a"))]
    stg = spark.createDataFrame(rows, "channel_name string, message_id long, day int, message_text string, views int").select(
        "*", F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("scraped_at"), F.lit(1).alias("forwards"),
        *[F.lit(None).cast("string").alias(c) for c in ("message_date", "has_image", "image_path", "message_day", "message_hour", "text_length")])
    got = message_versions(stg).orderBy("version").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.message_text) for r in got] == [
        (1, 1, 3, "a"), (2, 3, 4, "b"), (3, 4, 6, None), (4, 6, None, "a")]


def test_holes_fill_the_range_of_ids(spark):
    ids = [-3, 1, 2, 2, 49_999, 50_000, 50_003, 900_000, None]
    records = spark.createDataFrame([("a", i) for i in ids] + [("b", 7), (None, 1), (None, 3)], "channel_name string, message_id long")
    assert sorted((tuple(r) for r in unscraped_ranges(records).collect()), key=str) == sorted([
        ("a", -2, 0, 3), ("a", 3, 49_998, 49_996), ("a", 50_001, 50_002, 2), ("a", 50_004, 899_999, 849_996), (None, 2, 2, 1)], key=str)
