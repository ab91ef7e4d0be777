"""Approximate aggregates within their error bounds; images stored byte for byte."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from chanlake.operators import approx, history
from chanlake.plans import inputs
from tests.conftest import tables_dir


def test_distinct_counts_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    stg = inputs.staged(spark, folder)
    exact = {r["channel_name"]: r["n"] for r in
             stg.groupBy("channel_name").agg(F.count_distinct("message_id").alias("n")).collect()}
    for r in approx.approx_distinct_messages(stg).collect():
        assert abs(r["approx_messages"] - exact[r["channel_name"]]) <= 0.05 * exact[r["channel_name"]]
    fact = inputs.star(spark, folder).fact
    n = fact.agg(F.count_distinct("channel_name")).first()[0]
    first = approx.approx_channel_count(fact).first()[0]
    assert abs(first - n) <= 0.05 * n
    assert approx.approx_channel_count(fact).first()[0] == first


def test_view_quantiles_within_rank_bound(spark):
    current = history.current_state(inputs.staged(spark, tables_dir("sf0.01")))
    views = {}
    for r in current.where(F.col("views").isNotNull()).select("channel_name", "views").collect():
        views.setdefault(r["channel_name"], []).append(r["views"])
    for r in approx.approx_view_quantiles(current).collect():
        vals = sorted(views[r["channel_name"]])
        n = len(vals)
        assert r["messages"] == n
        slack = max(1, int(0.01 * n))
        for value, q in ((r["median_views"], 0.5), (r["p90_views"], 0.9)):
            lo = sum(v < value for v in vals)
            hi = sum(v <= value for v in vals)
            target = q * n
            assert lo - slack <= target <= hi + slack


def test_star_views_answer_sql(spark):
    from chanlake.plans import star

    version = inputs.star(spark, tables_dir("sf0.001")).version_dir
    assert star.register_star_views(spark, version) == list(star.STAR_TABLES)
    n = spark.sql("SELECT count(*) FROM fct_messages f JOIN dim_channels c USING (channel_key)").first()[0]
    assert n == spark.sql("SELECT count(*) FROM fct_messages WHERE channel_key IS NOT NULL").first()[0]
