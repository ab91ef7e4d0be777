"""Distributed surrogate keys and positions against a brute-force ranking."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chanlake.functions.ordinals import consecutive_keys, ordered_positions


def _names(n: int) -> list:
    rng = random.Random(7)
    # Made-up channel names: shared prefixes, case variants, non-ASCII and a NULL.
    stems = ["pharma", "Pharma", "ph", "ሰላም", "zeta", "a", "", "éclair", "💊shop"]
    out = {f"{rng.choice(stems)}{i}" for i in range(n)} | {"pharma", "", "ph"}
    return sorted(out) + [None]


def test_consecutive_keys_match_binary_order(spark):
    names = _names(3000)
    df = spark.createDataFrame([(x,) for x in names], "name string").repartition(7)
    keyed = consecutive_keys(df, "name", "k", F.substring(F.encode("name", "UTF-8"), 1, 2)).collect()
    got = {r["name"]: r["k"] for r in keyed}
    expected_order = sorted([x for x in names if x is not None], key=lambda s: s.encode("utf-8")) + [None]
    assert [got[x] for x in expected_order] == list(range(1, len(names) + 1))


def test_ordered_positions_with_heavy_ties(spark):
    rng = random.Random(3)
    # A third of the rows share one sort value; the name breaks ties.
    rows = [(0 if i % 3 == 0 else rng.randint(1, 50), f"c{i:05d}") for i in range(6000)]
    df = spark.createDataFrame(rows, "posts long, name string").repartition(9)
    out = ordered_positions(df, [F.col("posts").desc(), F.col("name").asc()]).collect()
    got = sorted((r["position"], r["posts"], r["name"]) for r in out)
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(p, a, b) for p, a, b in got] == [(i + 1, a, b) for i, (a, b) in enumerate(expected)]
