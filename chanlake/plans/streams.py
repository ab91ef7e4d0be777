"""Streaming jobs run over the input tables as a stream of arriving files.

Each job streams the input table's files with a fixed schema, processes
everything available (availableNow trigger), stops, and returns its sink
read back.  Rerunning on the same checkpoint resumes without re-reading
processed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.plans import enrichment
from chanlake.schemas import DETECTOR_RUNS, LAKE_RECORD, RAW_MESSAGES
from chanlake.session import work_dir
from chanlake.sources.tables import table_path
from chanlake.streaming import jobs


# What a job returns when its input has no rows.
COUNTS = "channel_name string, posts long, images long"
HOURLY = "channel_name string, window_start timestamp, posts long"
DETECTIONS = ("id long, message_id long, channel_name string, image_path string, detected_class string, "
              "confidence_score double, image_category string, created_at timestamp")


def _lake_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.table_stream(spark, table_path(tables_dir, "lake_messages"), LAKE_RECORD)


def _or_empty(spark: SparkSession, table: DataFrame | None, schema) -> DataFrame:
    return spark.createDataFrame([], schema) if table is None else table


def lake_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the lake into a fresh raw table, exactly once; the table read back."""
    root = work_dir(spark, "stream-ingest")
    jobs.ingest_lake_stream(_lake_stream(spark, tables_dir), f"{root}/raw", f"{root}/checkpoint")
    return _or_empty(spark, jobs.read_ingested(spark, f"{root}/raw"), RAW_MESSAGES)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the lake into a one-row-per-message raw table; the table read back."""
    root = work_dir(spark, "stream-dedup")
    jobs.dedup_lake_stream(_lake_stream(spark, tables_dir), f"{root}/raw", f"{root}/checkpoint")
    return _or_empty(spark, jobs.read_deduplicated(spark, f"{root}/raw"), RAW_MESSAGES)


def stream_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running posts and photo posts per channel from the streamed lake."""
    root = work_dir(spark, "stream-counts")
    jobs.channel_counts_stream(_lake_stream(spark, tables_dir), f"{root}/counts", f"{root}/checkpoint")
    return _or_empty(spark, jobs.read_channel_counts(spark, f"{root}/counts"), COUNTS)


def stream_hourly_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per channel in hourly event-time windows from the streamed lake."""
    root = work_dir(spark, "stream-hourly")
    jobs.hourly_posts_stream(_lake_stream(spark, tables_dir), f"{root}/hourly", f"{root}/checkpoint")
    return _or_empty(spark, jobs.read_hourly_posts(spark, f"{root}/hourly"), HOURLY)


def stream_image_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections kept equal to each image's latest streamed attempt."""
    root = work_dir(spark, "stream-images")
    attempts = jobs.table_stream(spark, table_path(tables_dir, "detector_runs"), DETECTOR_RUNS)
    jobs.image_enrichment_stream(attempts, enrichment.images(spark, tables_dir),
                                 enrichment.classes(spark, tables_dir), f"{root}/detections",
                                 f"{root}/checkpoint")
    return _or_empty(spark, jobs.read_enriched(spark, f"{root}/detections"), DETECTIONS)
