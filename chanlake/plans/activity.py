"""Jobs reporting channel activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.operators import activity, reconcile
from chanlake.plans import enrichment, inputs
from chanlake.plans.enrichment import DETECTION_ROWS_SQL
from chanlake.plans.reports import DEFAULT_SEARCH_TERM
from chanlake.plans.star import (CHANNEL_DIMENSION_SQL, DATE_DIMENSION_SQL, MESSAGE_FACT_SQL,
                                 STAGED_MESSAGES_SQL)


def channel_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, photo posts and views per channel and UTC day, from staged rows."""
    return activity.channel_daily_activity(inputs.staged(spark, tables_dir))


def channel_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each channel posts: posts per channel and UTC hour, with the hour's share."""
    return activity.channel_hourly_profile(inputs.staged(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting volume by day of week, with the date dimension's names and weekend flag."""
    s = inputs.star(spark, tables_dir)
    return activity.weekday_profile(s.fact, s.dates)


def channel_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and forwards per channel over the fact table."""
    return activity.channel_engagement(inputs.star(spark, tables_dir).fact)


def channel_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels, posts, images and active period per channel type."""
    return activity.channel_type_summary(inputs.star(spark, tables_dir).channels)


def filled_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last message day (not after now), posts included."""
    return activity.filled_calendar(inputs.staged(spark, tables_dir))


def keyword_daily_trend(spark: SparkSession, tables_dir: str, q: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Daily matches of a search term per channel, to follow a product or offer."""
    s = inputs.star(spark, tables_dir)
    return activity.keyword_daily_trend(s.fact, s.dates, q)


def channel_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection rows and images per image channel and category."""
    return reconcile.channel_category_mix(enrichment.detections(spark, tables_dir))


def confidence_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real detections per class and confidence tenth, to pick thresholds."""
    return reconcile.confidence_histogram(enrichment.detections(spark, tables_dir))


# DuckDB statements of the same answers; the tests compare the jobs with them.

CHANNEL_DAILY_ACTIVITY_SQL = f"""
SELECT channel_name, message_day, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE has_image) AS BIGINT) AS images, CAST(sum(views) AS BIGINT) AS total_views
FROM ({STAGED_MESSAGES_SQL}) s GROUP BY channel_name, message_day
"""

CHANNEL_HOURLY_PROFILE_SQL = f"""
SELECT channel_name, message_hour, posts,
       CAST(posts AS DOUBLE) / sum(posts) OVER (PARTITION BY channel_name) AS share
FROM (SELECT channel_name, message_hour, CAST(count(*) AS BIGINT) AS posts
      FROM ({STAGED_MESSAGES_SQL}) s WHERE message_hour IS NOT NULL GROUP BY 1, 2)
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT d.day_of_week, d.day_name, d.is_weekend, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE f.has_image) AS BIGINT) AS images,
       CAST(count(DISTINCT f.channel_name) AS BIGINT) AS channels,
       CAST(count(DISTINCT d.full_date) AS BIGINT) AS days
FROM ({MESSAGE_FACT_SQL}) f JOIN ({DATE_DIMENSION_SQL}) d ON f.date_key = d.date_key
GROUP BY 1, 2, 3
"""

CHANNEL_ENGAGEMENT_SQL = f"""
SELECT channel_name, CAST(count(*) AS BIGINT) AS posts, CAST(count(views) AS BIGINT) AS posts_with_views,
       CAST(avg(views) AS DOUBLE) AS avg_views, max(views) AS max_views,
       CAST(sum(forwards) AS BIGINT) AS total_forwards
FROM ({MESSAGE_FACT_SQL}) f GROUP BY channel_name
"""

CHANNEL_TYPE_SUMMARY_SQL = f"""
SELECT channel_type, CAST(count(*) AS BIGINT) AS channels, CAST(sum(total_posts) AS BIGINT) AS total_posts,
       CAST(sum(total_images) AS BIGINT) AS total_images, min(first_post_date) AS first_post_date,
       max(last_post_date) AS last_post_date
FROM ({CHANNEL_DIMENSION_SQL}) d GROUP BY channel_type
"""

FILLED_CALENDAR_SQL = f"""
WITH s AS (SELECT * FROM ({STAGED_MESSAGES_SQL}) x
           WHERE message_day IS NOT NULL AND message_day <= TIMESTAMP '2025-01-01 00:00:00'),
days AS (SELECT CAST(d AS TIMESTAMP) AS full_date
         FROM (SELECT min(message_day) AS lo, max(message_day) AS hi FROM s) b,
              generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d) WHERE b.lo IS NOT NULL),
per_day AS (SELECT message_day, count(*) AS posts, count(DISTINCT channel_name) AS channels FROM s GROUP BY 1)
SELECT days.full_date, CAST(coalesce(posts, 0) AS BIGINT) AS posts, CAST(coalesce(channels, 0) AS BIGINT) AS channels,
       dayofweek(days.full_date) IN (0, 6) AS is_weekend
FROM days LEFT JOIN per_day ON per_day.message_day = days.full_date
"""

KEYWORD_SALE_TREND_SQL = f"""
SELECT f.channel_name, d.full_date,
       CAST(count(*) FILTER (WHERE lower(f.message_text) LIKE '%sale%') AS BIGINT) AS matches,
       CAST(count(*) AS BIGINT) AS posts
FROM ({MESSAGE_FACT_SQL}) f JOIN ({DATE_DIMENSION_SQL}) d ON f.date_key = d.date_key
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE lower(f.message_text) LIKE '%sale%') > 0
"""

CHANNEL_CATEGORY_MIX_SQL = f"""
SELECT channel_name, image_category, CAST(count(*) AS BIGINT) AS detections,
       CAST(count(DISTINCT image_path) AS BIGINT) AS images
FROM ({DETECTION_ROWS_SQL}) d GROUP BY 1, 2
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
SELECT detected_class, least(floor(confidence_score * 10), 9) / 10.0 AS bucket, CAST(count(*) AS BIGINT) AS detections
FROM ({DETECTION_ROWS_SQL}) d WHERE detected_class IS NOT NULL AND detected_class <> 'none'
GROUP BY 1, 2
"""

CHANNEL_COUNTS_SQL = f"""
SELECT channel_name, CAST(count(*) AS BIGINT) AS posts, CAST(count(*) FILTER (WHERE has_image) AS BIGINT) AS images
FROM ({STAGED_MESSAGES_SQL}) s GROUP BY channel_name
"""

HOURLY_WINDOWS_SQL = f"""
SELECT channel_name, date_trunc('hour', message_date) AS window_start, CAST(count(*) AS BIGINT) AS posts
FROM ({STAGED_MESSAGES_SQL}) s WHERE message_date IS NOT NULL GROUP BY 1, 2
"""
