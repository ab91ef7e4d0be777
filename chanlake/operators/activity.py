"""Channel activity reports over staged rows, the fact and the dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.config import DEFAULT_NOW
from chanlake.functions.patterns import contains_pattern, matches
from chanlake.functions.timestamps import instant_literal, utc_wall_clock
from chanlake.operators.marts import calendar_attributes


def channel_daily_activity(stg: DataFrame) -> DataFrame:
    """Posts, photo posts and views per channel per UTC day."""
    return stg.groupBy("channel_name", "message_day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("has_image")).alias("images"),
        F.sum("views").cast("bigint").alias("total_views"))


def channel_hourly_profile(stg: DataFrame) -> DataFrame:
    """Posts per channel and UTC hour, with each hour's share of the channel."""
    hourly = (stg.where(F.col("message_hour").isNotNull())
              .groupBy("channel_name", "message_hour").agg(F.count(F.lit(1)).alias("posts")))
    total = F.sum("posts").over(Window.partitionBy("channel_name"))
    return hourly.select("channel_name", "message_hour", "posts",
                         (F.col("posts") / total).cast("double").alias("share"))


def weekday_profile(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Posting volume by day of week, with the date dimension's weekend flag."""
    joined = fact.join(dates, "date_key", "inner")
    return joined.groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("has_image")).alias("images"),
        F.count_distinct("channel_name").alias("channels"),
        F.count_distinct("full_date").alias("days"))


def channel_engagement(fact: DataFrame) -> DataFrame:
    """Views and forwards per channel over the fact table."""
    return fact.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("views").alias("posts_with_views"),
        F.avg("views").cast("double").alias("avg_views"),
        F.max("views").alias("max_views"),
        F.sum("forwards").cast("bigint").alias("total_forwards"))


def channel_type_summary(channels: DataFrame) -> DataFrame:
    """Channels, posts, images and active period per channel type."""
    return channels.groupBy("channel_type").agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("total_posts").cast("bigint").alias("total_posts"),
        F.sum("total_images").cast("bigint").alias("total_images"),
        F.min("first_post_date").alias("first_post_date"),
        F.max("last_post_date").alias("last_post_date"))


def filled_calendar(stg: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Every day from the first to the last message day not after now, with posts.

    The day range is generated from one min/max row; its length is bounded
    by the calendar span, not by the number of messages.
    """
    now_wall = utc_wall_clock(instant_literal(now))
    days = stg.where(F.col("message_day").isNotNull() & (F.col("message_day") <= now_wall))
    per_day = days.groupBy("message_day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("channel_name").alias("channels"))
    span = days.agg(F.min("message_day").alias("lo"), F.max("message_day").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))).alias("_d")) \
        .select(F.col("_d").cast("timestamp_ntz").alias("full_date"))
    filled = calendar.join(per_day, calendar["full_date"] == per_day["message_day"], "left")
    weekend = [c for c in calendar_attributes(F.col("full_date"))][-1]
    return filled.select(
        "full_date",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("channels", F.lit(0)).cast("bigint").alias("channels"),
        weekend)


def keyword_daily_trend(fact: DataFrame, dates: DataFrame, q: str) -> DataFrame:
    """Per channel and day: fact rows matching the search pattern, and all rows."""
    joined = fact.join(dates.select("date_key", "full_date"), "date_key", "inner")
    hit = matches(F.col("message_text"), contains_pattern(q))
    return (joined.groupBy("channel_name", "full_date")
            .agg(F.count_if(hit).alias("matches"), F.count(F.lit(1)).alias("posts"))
            .where(F.col("matches") > 0))
