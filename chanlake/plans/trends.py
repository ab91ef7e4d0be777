"""Jobs following what gains attention in the channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.config import MAX_LIMIT, check_limit
from chanlake.operators import trends
from chanlake.plans import enrichment, inputs
from chanlake.plans.enrichment import PER_IMAGE_CATEGORY_SQL
from chanlake.plans.history import CURRENT_MESSAGES_SQL, current

DEFAULT_TERMS = 10


def trending_terms(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TERMS) -> DataFrame:
    """The n words of each month that gained most messages since the month before."""
    check_limit(n, MAX_LIMIT)
    return trends.trending_terms(current(spark, tables_dir), n)


def photo_category_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and forwards by what a post's photo shows, per channel type."""
    return trends.photo_category_engagement(current(spark, tables_dir), enrichment.per_image_category(spark, tables_dir),
                                            inputs.catalog(spark, tables_dir))


# DuckDB statement of the same answer; the tests compare the job with it.

PHOTO_ENGAGEMENT_SQL = f"""
SELECT coalesce(t.channel_type, 'Other') AS channel_type, image_category, count(*) AS messages,
       avg(views) AS avg_views, avg(forwards) AS avg_forwards
FROM ({CURRENT_MESSAGES_SQL}) c
LEFT JOIN (SELECT DISTINCT channel_name, message_id, image_category FROM ({PER_IMAGE_CATEGORY_SQL}) i) p
  ON p.channel_name = c.channel_name AND p.message_id = c.message_id
LEFT JOIN channel_catalog t ON t.channel_name = c.channel_name
GROUP BY 1, 2
"""
