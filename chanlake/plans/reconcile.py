"""Jobs reconciling messages with images, detections and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.config import DEFAULT_NOW
from chanlake.operators import reconcile
from chanlake.plans import enrichment, history, inputs
from chanlake.plans.enrichment import (DETECTION_ROWS_SQL, FAILED_IMAGES_SQL, IMAGE_INVENTORY_SQL,
                                      PER_IMAGE_CATEGORY_SQL)
from chanlake.plans.history import CURRENT_MESSAGES_SQL
from chanlake.plans.star import RAW_ROWS_SQL


def missing_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo messages without a file and image files without a message."""
    return reconcile.missing_images(history.current(spark, tables_dir),
                                    enrichment.image_inventory(spark, tables_dir))


def unknown_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake channels missing from the registry, with unique near matches."""
    return reconcile.unknown_channels(inputs.lake(spark, tables_dir), inputs.catalog(spark, tables_dir))


def messages_with_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current messages joined to the category of their image."""
    return reconcile.messages_with_detections(history.current(spark, tables_dir),
                                              enrichment.per_image_category(spark, tables_dir))


# DuckDB statements of the same answers; the tests compare the jobs with them.

MISSING_IMAGES_SQL = f"""
WITH c AS ({CURRENT_MESSAGES_SQL}), i AS ({IMAGE_INVENTORY_SQL})
SELECT 'no_file' AS kind, channel_name, message_id,
       'data/raw/images/' || channel_name || '/' || CAST(message_id AS VARCHAR) || '.jpg' AS image_path
FROM c WHERE has_image AND channel_name IS NOT NULL
  AND 'data/raw/images/' || channel_name || '/' || CAST(message_id AS VARCHAR) || '.jpg'
      NOT IN (SELECT image_path FROM i)
UNION ALL
SELECT 'no_message', i.channel_name, i.message_id, i.image_path FROM i
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.channel_name = i.channel_name AND c.message_id = i.message_id)
"""

UNKNOWN_CHANNELS_SQL = """
WITH names AS (SELECT channel_name, CAST(count(*) AS BIGINT) AS records FROM lake_messages
               WHERE channel_name IS NOT NULL GROUP BY 1),
near AS (SELECT lower(trim(channel_name)) AS norm, min(channel_name) AS near_match FROM channel_catalog
         GROUP BY 1 HAVING count(*) = 1)
SELECT n.channel_name, n.records, near.near_match
FROM names n LEFT JOIN near ON near.norm = lower(trim(n.channel_name))
WHERE n.channel_name NOT IN (SELECT channel_name FROM channel_catalog)
"""

MESSAGES_WITH_DETECTIONS_SQL = f"""
SELECT c.channel_name, c.message_id, c.message_date, c.views, c.has_image, p.image_path, p.box_count, p.image_category
FROM ({CURRENT_MESSAGES_SQL}) c JOIN ({PER_IMAGE_CATEGORY_SQL}) p
  ON c.channel_name = p.channel_name AND c.message_id = p.message_id
"""


def tracked_channel_freshness(spark: SparkSession, tables_dir: str, max_age_days: int = 30) -> DataFrame:
    """Tracked channels with their last post and scrape, and whether scraping looks stale."""
    return reconcile.tracked_channel_freshness(inputs.raw_rows(spark, tables_dir),
                                               inputs.catalog(spark, tables_dir), DEFAULT_NOW, max_age_days)


def photo_enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post day: photo messages, how many have a file, were enriched, or failed."""
    return reconcile.photo_enrichment_coverage(
        history.current(spark, tables_dir), enrichment.image_inventory(spark, tables_dir),
        enrichment.per_image_category(spark, tables_dir), enrichment.failed_images(spark, tables_dir))


TRACKED_CHANNEL_FRESHNESS_SQL = f"""
WITH s AS (SELECT channel_name, count(*) AS records, max(message_date) AS last_post_date,
                  max(scraped_at) AS last_scraped_at
           FROM ({RAW_ROWS_SQL}) r WHERE channel_name IS NOT NULL GROUP BY 1),
j AS (SELECT c.channel_name, c.channel_type, CAST(coalesce(s.records, 0) AS BIGINT) AS records,
             s.last_post_date, s.last_scraped_at,
             CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(s.last_scraped_at)) / 86400000000)
                  AS INTEGER) AS days_since_scrape
      FROM channel_catalog c LEFT JOIN s ON s.channel_name = c.channel_name WHERE c.tracked)
SELECT *, CASE WHEN last_scraped_at IS NULL THEN 'never_scraped'
               WHEN epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_scraped_at) > 30 * 86400000000 THEN 'stale' ELSE 'fresh' END AS status FROM j
"""

PHOTO_ENRICHMENT_COVERAGE_SQL = f"""
WITH c AS ({CURRENT_MESSAGES_SQL}), i AS ({IMAGE_INVENTORY_SQL}), p AS ({PER_IMAGE_CATEGORY_SQL}),
     f AS ({FAILED_IMAGES_SQL}),
photos AS (SELECT message_day,
                  'data/raw/images/' || channel_name || '/' || CAST(message_id AS VARCHAR) || '.jpg' AS image_path
           FROM c WHERE has_image AND channel_name IS NOT NULL)
SELECT message_day, CAST(count(*) AS BIGINT) AS photos,
       CAST(count(*) FILTER (WHERE photos.image_path IN (SELECT image_path FROM i)) AS BIGINT) AS with_file,
       CAST(count(*) FILTER (WHERE photos.image_path IN (SELECT image_path FROM p)) AS BIGINT) AS enriched,
       CAST(count(*) FILTER (WHERE photos.image_path IN (SELECT image_path FROM f)) AS BIGINT) AS failed
FROM photos GROUP BY message_day
"""


def repost_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel that posted a repeated text, with its first post and delay."""
    return reconcile.repost_spread(history.current(spark, tables_dir))


def detection_class_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real detections per class and month of the post carrying the image."""
    return reconcile.detection_class_trend(enrichment.detections(spark, tables_dir),
                                           history.current(spark, tables_dir))


_WS_SQL = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
           r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

REPOST_SPREAD_SQL = f"""
WITH t AS (SELECT regexp_replace(message_text, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS text, channel_name, message_date
           FROM ({CURRENT_MESSAGES_SQL}) c
           WHERE message_text IS NOT NULL AND length(message_text) > 0),
pc AS (SELECT text, channel_name, CAST(count(*) AS BIGINT) AS posts, min(message_date) AS first_post
       FROM t GROUP BY 1, 2),
w AS (SELECT *, sum(posts) OVER (PARTITION BY text) AS messages, min(first_post) OVER (PARTITION BY text) AS origin
      FROM pc)
SELECT text, channel_name, posts, first_post,
       (epoch_us(first_post) - epoch_us(origin)) / 3600000000.0 AS delay_hours
FROM w WHERE messages >= 2
"""

DETECTION_CLASS_TREND_SQL = f"""
SELECT d.detected_class, CAST(date_trunc('month', c.message_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS detections, CAST(count(DISTINCT d.image_path) AS BIGINT) AS images
FROM ({DETECTION_ROWS_SQL}) d JOIN ({CURRENT_MESSAGES_SQL}) c
  ON c.channel_name = d.channel_name AND c.message_id = d.message_id
WHERE d.detected_class IS NOT NULL AND d.detected_class <> 'none' AND c.message_date IS NOT NULL
GROUP BY 1, 2
"""
