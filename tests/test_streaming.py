"""Streaming jobs: restarts resume exactly once and results ignore arrival order."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from chanlake.operators import history, loading
from chanlake.operators.staging import stage_messages
from chanlake.plans import enrichment, inputs
from chanlake.schemas import RAW_MESSAGES
from chanlake.streaming import jobs
from tests.conftest import assert_same_rows, rows_of_spark, tables_dir

VALUE_COLS = [c for c in RAW_MESSAGES.fieldNames() if c != "id"]


def _drop_parts(df, folder: str, parts: list[int], n_parts: int = 3) -> None:
    """Write the rows of some hash slices as new parquet files in folder."""
    bucket = F.abs(F.hash("source_file", "message_id", "scraped_at")) % n_parts
    for p in parts:
        df.where(bucket == p).coalesce(1).write.mode("append").parquet(folder)


def _arrivals(spark, data_set: str):
    lake = inputs.lake(spark, tables_dir(data_set))
    work = tempfile.mkdtemp(prefix="chanlake-stream-")
    return lake, f"{work}/incoming", work


def test_ingest_resumes_exactly_once(spark):
    lake, incoming, work = _arrivals(spark, "odd")
    _drop_parts(lake, incoming, [2, 0])
    jobs.ingest_lake_stream(jobs.lake_stream(spark, incoming), f"{work}/raw", f"{work}/cp")
    _drop_parts(lake, incoming, [1])
    jobs.ingest_lake_stream(jobs.lake_stream(spark, incoming), f"{work}/raw", f"{work}/cp")
    jobs.ingest_lake_stream(jobs.lake_stream(spark, incoming), f"{work}/raw", f"{work}/cp")
    out = jobs.read_ingested(spark, f"{work}/raw")
    assert out.select("id").distinct().count() == out.count()
    assert_same_rows(rows_of_spark(out, VALUE_COLS), rows_of_spark(loading.lake_to_raw(lake), VALUE_COLS))


def test_dedup_counts_and_hourly_match_batch_whatever_the_order(spark):
    lake, incoming, work = _arrivals(spark, "odd")
    _drop_parts(lake, incoming, [1])
    runs = [
        (jobs.dedup_lake_stream, "dedup"), (jobs.channel_counts_stream, "counts"),
        (jobs.hourly_posts_stream, "hourly")]
    for job, name in runs:
        job(jobs.lake_stream(spark, incoming), f"{work}/{name}", f"{work}/cp-{name}")
    _drop_parts(lake, incoming, [2, 0])
    for job, name in runs:
        job(jobs.lake_stream(spark, incoming), f"{work}/{name}", f"{work}/cp-{name}")

    dedup = jobs.read_deduplicated(spark, f"{work}/dedup")
    assert dedup.select("id").distinct().count() == dedup.count()
    expected = loading.earliest_per_message(loading.lake_to_raw(lake))
    assert_same_rows(rows_of_spark(dedup, VALUE_COLS), rows_of_spark(expected, VALUE_COLS))

    staged = stage_messages(loading.lake_to_raw(lake))
    counts = staged.groupBy("channel_name").agg(F.count(F.lit(1)).alias("posts"),
                                                F.count_if("has_image").alias("images"))
    got = jobs.read_channel_counts(spark, f"{work}/counts")
    assert_same_rows(rows_of_spark(got, ["channel_name", "posts", "images"]),
                     rows_of_spark(counts, ["channel_name", "posts", "images"]))

    hourly = (staged.where(F.col("message_date").isNotNull())
              .groupBy("channel_name", F.date_trunc("hour", "message_date").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("posts")))
    got = jobs.read_hourly_posts(spark, f"{work}/hourly")
    cols = ["channel_name", "window_start", "posts"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(hourly, cols))


def test_image_stream_keeps_rows_of_latest_attempt(spark):
    folder = tables_dir("odd")
    runs = enrichment.runs(spark, folder)
    work = tempfile.mkdtemp(prefix="chanlake-stream-")
    incoming = f"{work}/runs"
    # Newest attempts arrive first, older ones later: they must not win.
    order = F.row_number().over(
        Window.partitionBy("image_path").orderBy(F.col("inferred_at").desc(), F.col("run_id").desc()))
    ranked = runs.withColumn("_r", order)
    ranked.where("_r = 1").drop("_r").coalesce(1).write.mode("append").parquet(incoming)
    for _ in range(2):
        jobs.image_enrichment_stream(jobs.detector_run_stream(spark, incoming), enrichment.images(spark, folder),
                                     enrichment.classes(spark, folder), f"{work}/det", f"{work}/cp")
        ranked.where("_r > 1").drop("_r").coalesce(1).write.mode("append").parquet(incoming)
    got = jobs.read_enriched(spark, f"{work}/det")
    cols = ["message_id", "channel_name", "image_path", "detected_class", "confidence_score", "image_category"]
    assert got.select("id").distinct().count() == got.count()
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(enrichment.detections(spark, folder), cols))
    assert os.path.isdir(f"{work}/cp")


def test_current_state_upserts_in_any_order(spark):
    from chanlake.plans import history as history_plans

    stg = stage_messages(loading.lake_to_raw(inputs.lake(spark, tables_dir("odd"))))
    bucket = F.abs(F.hash("message_id", "scraped_at")) % 3
    root = tempfile.mkdtemp(prefix="chanlake-current-") + "/current"
    for part in (2, 0, 1):
        history_plans.upsert_current_table(spark, root, stg.where(bucket == part))
    got = history_plans.read_current_table(spark, root)
    expected = history.current_state(stg)
    cols = expected.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(expected, cols))


def test_far_future_post_does_not_drop_later_rows(spark):
    from chanlake.schemas import LAKE_RECORD

    work = tempfile.mkdtemp(prefix="chanlake-stream-")
    incoming = f"{work}/incoming"
    # Made-up records: a post dated in year 2999 arrives before ordinary posts.
    first = [("2024-01-02/a.json", "a", 1, "2999-01-01T00:00:00+00:00", "x", False, None,
              "2024-01-02T00:00:00.000001+00:00", "{}")]
    later = [("2024-01-02/a.json", "a", i, f"2023-05-0{i}T10:00:00+00:00", "y", True, None,
              "2024-01-02T00:00:00.000001+00:00", "{}") for i in range(2, 6)]
    spark.createDataFrame(first, LAKE_RECORD).coalesce(1).write.mode("append").parquet(incoming)
    jobs.hourly_posts_stream(jobs.lake_stream(spark, incoming), f"{work}/hourly", f"{work}/cp")
    spark.createDataFrame(later, LAKE_RECORD).coalesce(1).write.mode("append").parquet(incoming)
    jobs.hourly_posts_stream(jobs.lake_stream(spark, incoming), f"{work}/hourly", f"{work}/cp")
    got = jobs.read_hourly_posts(spark, f"{work}/hourly")
    assert got.agg(F.sum("posts")).first()[0] == 5
