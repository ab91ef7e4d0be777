"""Staged messages: typed raw rows with calendar parts, length and engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.payload import integer_or_null, metric_texts
from chanlake.functions.timestamps import utc_day, utc_hour
from chanlake.schemas import STG_COLUMNS


def stage_messages(raw: DataFrame) -> DataFrame:
    """Stage raw-table rows.

    Drops only rows without a message_id; repeats are kept and nothing is
    trimmed.  message_day and message_hour are the UTC midnight and hour of
    message_date; text_length counts characters; views and forwards are the
    payload's top-level values as int when they are integers or integer text.
    """
    with_metrics = (raw.where(F.col("message_id").isNotNull())
                    .select("*", metric_texts(F.col("raw_data")).alias("_m"))
                    .select("*", F.col("_m.views").alias("_views"), F.col("_m.forwards").alias("_forwards")))
    return with_metrics.select(
        "message_id", "channel_name", "message_date", "message_text", "has_image",
        "image_path", "scraped_at",
        utc_day(F.col("message_date")).alias("message_day"),
        utc_hour(F.col("message_date")).alias("message_hour"),
        F.length("message_text").alias("text_length"),
        integer_or_null(F.col("_views")).alias("views"),
        integer_or_null(F.col("_forwards")).alias("forwards"),
    ).select(*STG_COLUMNS)
