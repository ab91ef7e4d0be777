"""Reconciling messages, images, detections and the channel registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.paths import canonical_image_path
from chanlake.functions.timestamps import instant_literal, utc_month_start
from chanlake.operators.history import trim_white_space


def missing_images(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Photo messages without a file ('no_file') and files without a message ('no_message')."""
    photos = current.where(F.col("has_image") & F.col("channel_name").isNotNull()).select(
        "channel_name", "message_id",
        canonical_image_path(F.col("channel_name"), F.col("message_id")).alias("image_path"))
    files = inventory.select("image_path")
    no_file = photos.join(files, "image_path", "left_anti") \
        .select(F.lit("no_file").alias("kind"), "channel_name", "message_id", "image_path")
    keys = current.select(F.col("channel_name").alias("_c"), F.col("message_id").alias("_m"))
    imgs = inventory.select("channel_name", "message_id", "image_path")
    no_message = imgs.join(keys, (imgs["channel_name"] == keys["_c"]) & (imgs["message_id"] == keys["_m"]),
                           "left_anti") \
        .select(F.lit("no_message").alias("kind"), "channel_name", "message_id", "image_path")
    return no_file.unionByName(no_message)


def _fold(name):
    """Name compared without case and surrounding blanks."""
    return F.lower(F.trim(name))


def unknown_channels(lake: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake channels missing from the registry, with a unique case/blank-insensitive match."""
    names = lake.where(F.col("channel_name").isNotNull()).groupBy("channel_name") \
        .agg(F.count(F.lit(1)).alias("records"))
    registered = catalog.select(F.col("channel_name").alias("_reg"))
    unknown = names.join(registered, names["channel_name"] == registered["_reg"], "left_anti")
    near = (catalog.groupBy(_fold(F.col("channel_name")).alias("_norm"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("channel_name").alias("near_match"))
            .where(F.col("_n") == 1).select("_norm", "near_match"))
    return unknown.join(near, _fold(unknown["channel_name"]) == near["_norm"], "left") \
        .select("channel_name", "records", "near_match")


def messages_with_detections(current: DataFrame, categories: DataFrame) -> DataFrame:
    """Messages joined to the category of their image on (channel, message id)."""
    msgs = current.select("channel_name", "message_id", "message_date", "views", "has_image")
    imgs = categories.select(F.col("channel_name").alias("_c"), F.col("message_id").alias("_m"),
                             "image_path", "box_count", "image_category")
    joined = msgs.join(imgs, (msgs["channel_name"] == imgs["_c"]) & (msgs["message_id"] == imgs["_m"]))
    return joined.select("channel_name", "message_id", "message_date", "views", "has_image",
                         "image_path", "box_count", "image_category")


def channel_category_mix(detections: DataFrame) -> DataFrame:
    """Detection rows and distinct images per (image channel, category)."""
    return detections.groupBy("channel_name", "image_category").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("image_path").alias("images"))


def confidence_histogram(detections: DataFrame) -> DataFrame:
    """Real detections per class and confidence tenth (1.0 goes into 0.9)."""
    real = detections.where(F.col("detected_class").isNotNull() & (F.col("detected_class") != "none"))
    tenth = F.least(F.floor(F.col("confidence_score") * 10), F.lit(9))
    return real.groupBy("detected_class", (tenth / F.lit(10.0)).cast("double").alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("detections"))


def tracked_channel_freshness(raw_rows: DataFrame, catalog: DataFrame, now, max_age_days: int = 30) -> DataFrame:
    """Scrape health of every tracked channel: last post, last scrape and status.

    status is 'never_scraped' without lake rows, 'stale' when the last scrape
    is more than max_age_days before now, else 'fresh'.  The lake is reduced
    to one row per channel before it meets the registry.
    """
    stats = raw_rows.where(F.col("channel_name").isNotNull()).groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("message_date").alias("last_post_date"),
        F.max("scraped_at").alias("last_scraped_at"))
    tracked = catalog.where(F.col("tracked")).select("channel_name", "channel_type")
    joined = tracked.join(stats, "channel_name", "left")
    exact_age = (F.unix_micros(instant_literal(now)) - F.unix_micros("last_scraped_at")) / F.lit(86_400_000_000)
    age = F.floor(exact_age).cast("int")
    status = (F.when(F.col("last_scraped_at").isNull(), F.lit("never_scraped"))
              .when(exact_age > max_age_days, F.lit("stale")).otherwise(F.lit("fresh")))
    return joined.select("channel_name", "channel_type",
                         F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                         "last_post_date", "last_scraped_at", age.alias("days_since_scrape"),
                         status.alias("status"))


def photo_enrichment_coverage(current: DataFrame, inventory: DataFrame, categories: DataFrame,
                              failures: DataFrame) -> DataFrame:
    """Per UTC post day: photo messages, those with an image file, enriched and failed.

    The image side is one row per image path (file, enriched, failed flags),
    joined once to the photo messages' canonical paths.
    """
    status = (inventory.select("image_path")
              .join(categories.select("image_path", F.lit(True).alias("_enriched")), "image_path", "left")
              .join(failures.select("image_path", F.lit(True).alias("_failed")), "image_path", "left"))
    photos = current.where(F.col("has_image") & F.col("channel_name").isNotNull()).select(
        "message_day", canonical_image_path(F.col("channel_name"), F.col("message_id")).alias("image_path"))
    joined = photos.join(status.withColumn("_file", F.lit(True)), "image_path", "left")
    return joined.groupBy("message_day").agg(
        F.count(F.lit(1)).alias("photos"),
        F.count_if(F.coalesce("_file", F.lit(False))).alias("with_file"),
        F.count_if(F.coalesce("_enriched", F.lit(False))).alias("enriched"),
        F.count_if(F.coalesce("_failed", F.lit(False))).alias("failed"))


def repost_spread(current: DataFrame) -> DataFrame:
    """How repeated texts spread: each channel that posted a text, and its delay.

    Texts are trimmed as in repeated_texts; only texts held by at least two
    messages count.  One row per (text, channel): that channel's first post
    of the text, its posts of it, and the hours after the text's very first
    post (NULL where none of its posts has a date).  Messages are reduced to one row per (text, channel) before any
    window, so a window holds one text's channels, never its messages.
    """
    texts = current.where(F.col("message_text").isNotNull() & (F.length("message_text") > 0)) \
        .select(trim_white_space(F.col("message_text")).alias("text"), "channel_name", "message_date")
    per_channel = texts.groupBy("text", "channel_name").agg(
        F.count(F.lit(1)).alias("posts"), F.min("message_date").alias("first_post"))
    by_text = Window.partitionBy("text")
    spread = per_channel.select(
        "*", F.sum("posts").over(by_text).alias("_messages"), F.min("first_post").over(by_text).alias("_origin"))
    return spread.where(F.col("_messages") >= 2).select(
        "text", "channel_name", "posts", "first_post",
        ((F.unix_micros("first_post") - F.unix_micros("_origin")) / F.lit(3_600_000_000.0)).alias("delay_hours"))


def detection_class_trend(detections: DataFrame, current: DataFrame) -> DataFrame:
    """Real detections per class and UTC month of the post that carries the image."""
    posts = current.where(F.col("message_date").isNotNull()).select(
        F.col("channel_name").alias("_c"), F.col("message_id").alias("_m"),
        utc_month_start(F.col("message_date")).alias("month"))
    real = detections.where(F.col("detected_class").isNotNull() & (F.col("detected_class") != "none"))
    joined = real.join(posts, (real["channel_name"] == posts["_c"]) & (real["message_id"] == posts["_m"]))
    return joined.groupBy("detected_class", "month").agg(
        F.count(F.lit(1)).alias("detections"), F.count_distinct("image_path").alias("images"))
