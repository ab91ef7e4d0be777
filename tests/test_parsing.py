"""Timestamps, payloads and tables stored as folders: cases that ordinary rows don't hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chanlake.functions.payload import is_integer_value, is_json_object, metric_texts, payload_variant
from chanlake.functions.timestamps import parse_iso_instant
from chanlake.operators.approx import approx_distinct_messages
from chanlake.operators.reconcile import repost_spread, tracked_channel_freshness
from chanlake.plans import streams
from tests.conftest import tables_dir


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_iso_texts(spark, zone):
    expected = {
        "2024-01-07T10:00": "2024-01-07 10:00:00", "2024-01-07T10:00+03:00": "2024-01-07 07:00:00",
        "2024-01-07T10:00Z": "2024-01-07 10:00:00", "2024-01-07": "2024-01-07 00:00:00", "12:30:00": None, "T12:30": None,
        "2024-01-07T10:00:01.5": "2024-01-07 10:00:01.5", "2024-01-07T10:00:01-0230": "2024-01-07 12:30:01",
        "2024-01-07T10:00:01+03": "2024-01-07 07:00:01", "2024-13-07": None, "2024": None, "now": None, "": None, None: None,
    }
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in expected], "t string").select(
            "t", F.unix_micros(parse_iso_instant(F.col("t"))).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for row in rows:
        want = expected[row.t]
        micros = want and round(dt.datetime.fromisoformat(want + "+00:00").timestamp() * 1e6)
        assert row.m == micros, row.t


def test_payload_must_be_one_object(spark):
    texts = ['{"views": 5}', '{"views":5} x', '{"views":5},{"views":6}', "[1]", "7", "null", "", None, '{"views": 12345678901234567890}',
             '{"views": 120.0}', '{"views": "45"}']
    raw = F.col("raw")
    views = F.try_variant_get(payload_variant(raw), "$.views", "variant")
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").select(
        is_json_object(payload_variant(raw)).alias("object"), metric_texts(raw)["views"].alias("views"),
        is_integer_value(views).alias("integer")).collect()
    assert [r.object for r in rows] == [True] + [False] * 7 + [True] * 3
    assert [r.views for r in rows] == ["5"] + [None] * 7 + ["12345678901234567890", "120.0", "45"]
    assert [r.integer for r in rows if r.object] == [True, True, False, True]


def test_streams_read_folders_and_empty_tables(spark, tmp_path):
    source = tables_dir("sf0.001")
    for name in ("lake_messages", "detector_runs", "image_files", "detector_classes"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_path}/parts/{name}.parquet")
        table.limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    for job in (streams.lake_ingest_stream, streams.stream_channel_counts, streams.stream_image_enrichment):
        one, parts, none = job(spark, source), job(spark, f"{tmp_path}/parts"), job(spark, f"{tmp_path}/none")
        columns = [c for c in one.columns if c not in ("id", "created_at")]
        assert one.count() == parts.count() > 0
        assert one.select(columns).exceptAll(parts.select(columns)).count() == 0
        assert none.count() == 0 and none.dtypes == one.dtypes


def test_many_small_channels_are_counted_closely(spark):
    stg = spark.range(30_000).selectExpr("cast(id % 2000 as string) as channel_name", "id as message_id")
    assert approx_distinct_messages(stg).where("abs(approx_messages - 15) > 0.75").count() == 0


def test_half_a_day_over_the_limit_is_stale(spark):
    raw = spark.sql("select 'a' as channel_name, timestamp'2024-01-01' as message_date, timestamp'2024-01-01 12:00:00' as scraped_at")
    catalog = spark.sql("select 'a' as channel_name, 'Other' as channel_type, true as tracked")
    assert tracked_channel_freshness(raw, catalog, dt.datetime(2024, 2, 1)).first().status == "stale"


def test_a_repeated_text_with_one_missing_date_stays(spark):
    posts = spark.sql("select 'x' as message_text, 'a' as channel_name, timestamp'2024-01-01' as message_date union all select 'x', 'b', null")
    assert {(r.channel_name, r.posts, r.delay_hours) for r in repost_spread(posts).collect()} == {("a", 1, 0.0), ("b", 1, None)}
