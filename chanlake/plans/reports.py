"""Jobs answering the warehouse's analytical requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.config import (DEFAULT_CHANNEL_LIMIT, DEFAULT_DETECTIONS_LIMIT,
                             DEFAULT_RECENT_LIMIT, SEARCH_LIMIT)
from chanlake.operators import analytics
from chanlake.plans import enrichment, inputs
from chanlake.plans.enrichment import DETECTION_ROWS_SQL
from chanlake.plans.star import CHANNEL_DIMENSION_SQL, MESSAGE_FACT_SQL

# Default search term of the search job: a common offer word.
DEFAULT_SEARCH_TERM = "sale"


def list_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All channels with type and totals, busiest first, numbered."""
    return analytics.list_channels(inputs.star(spark, tables_dir).channels)


def recent_messages(spark: SparkSession, tables_dir: str, n: int = DEFAULT_RECENT_LIMIT) -> DataFrame:
    """The n newest messages across all channels."""
    return analytics.recent_messages(inputs.star(spark, tables_dir).fact, n)


def search_messages(spark: SparkSession, tables_dir: str, q: str = DEFAULT_SEARCH_TERM,
                    limit: int = SEARCH_LIMIT) -> DataFrame:
    """The 50 newest messages matching a search term (case-insensitive, SQL wildcards)."""
    return analytics.search_messages(inputs.star(spark, tables_dir).fact, q, limit)


def busiest_channel(fact: DataFrame) -> DataFrame:
    """One-row DataFrame naming the channel with the most fact rows (ties by name)."""
    counts = fact.where(F.col("channel_name").isNotNull()).groupBy("channel_name").count()
    return counts.orderBy(F.col("count").desc(), F.col("channel_name").asc()).limit(1) \
        .select("channel_name")


def channel_messages(spark: SparkSession, tables_dir: str, channel: str | None = None,
                     n: int = DEFAULT_CHANNEL_LIMIT) -> DataFrame:
    """Newest messages of one channel; without a channel, of the busiest one."""
    fact = inputs.star(spark, tables_dir).fact
    if channel is None:
        top = busiest_channel(fact).first()
        channel = None if top is None else top[0]
    return analytics.channel_messages(fact, channel, n)


def warehouse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of warehouse totals: messages, photo messages, real detections, channels."""
    return analytics.warehouse_stats(inputs.star(spark, tables_dir).fact,
                                     enrichment.detections(spark, tables_dir))


def top_detections(spark: SparkSession, tables_dir: str, n: int = DEFAULT_DETECTIONS_LIMIT) -> DataFrame:
    """The most detected classes with their mean confidence."""
    return analytics.top_detections(enrichment.detections(spark, tables_dir), n)


# DuckDB statements of the same answers; the tests compare the jobs with them.

CHANNEL_LIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_posts DESC, channel_name ASC NULLS LAST) AS INTEGER) AS position,
       channel_name, channel_type, total_posts, total_images, first_post_date, last_post_date
FROM ({CHANNEL_DIMENSION_SQL}) d
"""

_RECENCY_SQL = ("message_date DESC NULLS FIRST, channel_name ASC NULLS LAST, message_id ASC NULLS LAST, "
                "message_text ASC NULLS LAST, has_image ASC NULLS LAST, views ASC NULLS LAST, "
                "forwards ASC NULLS LAST")

RECENT_MESSAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_RECENCY_SQL}) AS INTEGER) AS position,
       message_id, channel_name, message_date, message_text, has_image, views, forwards
FROM ({MESSAGE_FACT_SQL}) f
ORDER BY {_RECENCY_SQL} LIMIT 10
"""

SEARCH_SALE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY message_date DESC NULLS FIRST, channel_name ASC NULLS LAST,
       message_id ASC NULLS LAST, message_text ASC NULLS LAST) AS INTEGER) AS position,
       message_id, channel_name, message_date, message_text
FROM ({MESSAGE_FACT_SQL}) f
WHERE lower(message_text) LIKE '%sale%'
ORDER BY message_date DESC NULLS FIRST, channel_name ASC NULLS LAST, message_id ASC NULLS LAST,
         message_text ASC NULLS LAST
LIMIT 50
"""

BUSIEST_CHANNEL_MESSAGES_SQL = f"""
WITH f AS ({MESSAGE_FACT_SQL}),
top AS (SELECT channel_name FROM f WHERE channel_name IS NOT NULL GROUP BY channel_name
        ORDER BY count(*) DESC, channel_name ASC LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY {_RECENCY_SQL}) AS INTEGER) AS position,
       message_id, channel_name, message_date, message_text, has_image, views, forwards
FROM f WHERE channel_name = (SELECT channel_name FROM top)
ORDER BY {_RECENCY_SQL} LIMIT 20
"""

WAREHOUSE_STATS_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({MESSAGE_FACT_SQL}) f) AS total_messages,
       (SELECT CAST(count(*) FILTER (WHERE has_image) AS BIGINT) FROM ({MESSAGE_FACT_SQL}) f) AS total_with_images,
       (SELECT CAST(count(*) AS BIGINT) FROM ({DETECTION_ROWS_SQL}) d WHERE detected_class <> 'none') AS total_detections,
       (SELECT CAST(count(DISTINCT channel_name) AS BIGINT) FROM ({MESSAGE_FACT_SQL}) f) AS total_channels
"""
