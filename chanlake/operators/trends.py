"""What gains attention: words that more and more messages use, and what photos show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.timestamps import utc_month_start
from chanlake.operators.marts import OTHER_TYPE, channel_types

# A letter and all letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def trending_terms(current: DataFrame, n: int) -> DataFrame:
    """For each UTC month, the n words whose messages increased most since the month before.

    A message counts once for each of its words, in any case.  Texts are
    split where they lie; only counts per word and month are shuffled, and
    the last window keeps n rows per month before its own shuffle.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("message_text", F.lit(WORD), F.lit(0)), lambda w: F.lower(w)))
    monthly = (current.where(F.col("message_date").isNotNull())
               .select(utc_month_start(F.col("message_date")).alias("month"), F.explode(words).alias("word"))
               .groupBy("month", "word").agg(F.count(F.lit(1)).alias("messages")))
    before = Window.partitionBy("word").orderBy("month")
    last = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("messages").over(before))
    growth = monthly.withColumn("growth", F.col("messages") - F.coalesce(last, F.lit(0))).where("growth > 0")
    best = Window.partitionBy("month").orderBy(F.desc("growth"), F.desc("messages"), "word")
    return growth.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n).select(
        "month", "position", "word", "messages", "growth")


def photo_category_engagement(current: DataFrame, categories: DataFrame, catalog: DataFrame) -> DataFrame:
    """Messages with their mean views and forwards, per channel type and per category of the photo.

    categories has channel_name, message_id and image_category of each
    image.  A message without one has a NULL category; one with images of
    several categories counts once in each.
    """
    photos = categories.select(F.col("channel_name").alias("_channel"), F.col("message_id").alias("_message"), "image_category").distinct()
    types = channel_types(catalog).withColumnRenamed("channel_name", "_typed")
    joined = (current.select("channel_name", "message_id", "views", "forwards")
              .join(photos, (F.col("channel_name") == F.col("_channel")) & (F.col("message_id") == F.col("_message")), "left")
              .join(types, F.col("channel_name") == F.col("_typed"), "left"))
    return joined.groupBy(F.coalesce("channel_type", F.lit(OTHER_TYPE)).alias("channel_type"), "image_category").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("views").alias("avg_views"), F.avg("forwards").alias("avg_forwards"))
