"""The star schema: channel and date dimensions and the message fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.ordinals import consecutive_keys, ordered_positions, year_bucket
from chanlake.schemas import DIM_CHANNELS_COLUMNS, DIM_DATES_COLUMNS, FCT_COLUMNS

OTHER_TYPE = "Other"


def channel_types(catalog: DataFrame) -> DataFrame:
    """channel_name -> channel_type from the channel registry."""
    return catalog.select("channel_name", "channel_type")


def channel_totals(stg: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per staged channel_name (NULL is one row) with totals and type.

    The type is the registry's for the exactly equal name, else 'Other'.
    """
    stats = stg.groupBy("channel_name").agg(
        F.min("message_date").alias("first_post_date"),
        F.max("message_date").alias("last_post_date"),
        F.count(F.lit(1)).alias("total_posts"),
        F.sum(F.col("has_image").cast("int")).cast("bigint").alias("total_images"),
    )
    types = channel_types(catalog).withColumnRenamed("channel_name", "_cat_name")
    return stats.join(types, stats["channel_name"] == types["_cat_name"], "left").select(
        stats["channel_name"],
        F.coalesce(types["channel_type"], F.lit(OTHER_TYPE)).alias("channel_type"),
        "first_post_date", "last_post_date", "total_posts", "total_images")


def dim_channels(stg: DataFrame, catalog: DataFrame) -> DataFrame:
    """The channel totals with channel_key 1..n in binary order of the name, NULL last."""
    keyed = ordered_positions(channel_totals(stg, catalog), [F.col("channel_name").asc_nulls_last()], "channel_key")
    return keyed.withColumn("channel_key", F.col("channel_key").cast("bigint")).select(*DIM_CHANNELS_COLUMNS)


def calendar_attributes(day):
    """Calendar columns of a midnight timestamp without zone."""
    dow = (F.dayofweek(day) - 1)
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(day, "EEEE"), 9, " ").alias("day_name"),
        F.rpad(F.date_format(day, "MMMM"), 9, " ").alias("month_name"),
        F.coalesce(dow.isin(0, 6), F.lit(False)).alias("is_weekend"),
    ]


def dim_dates(stg: DataFrame) -> DataFrame:
    """One row per distinct message_day (NULL is one row); no gaps are filled.

    date_key runs 1..n in day order, NULL last.  day_of_week is Sunday 0 to
    Saturday 6; day and month names are padded to 9 characters.
    """
    days = stg.select(F.col("message_day").alias("full_date")).distinct()
    keyed = consecutive_keys(days, "full_date", "date_key", year_bucket(F.col("full_date")))
    return keyed.select("date_key", "full_date", *calendar_attributes(F.col("full_date"))) \
        .select(*DIM_DATES_COLUMNS)


def fct_messages(stg: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Every staged row with its channel and date keys (NULL never matches).

    Pass dimensions read from written tables: Spark then knows their size in
    bytes and broadcasts the small ones, so staged rows are joined where they lie.
    """
    ck = channels.select(F.col("channel_name").alias("_ck_name"), "channel_key")
    dk = dates.select(F.col("full_date").alias("_dk_day"), "date_key")
    joined = (stg.join(ck, stg["channel_name"] == ck["_ck_name"], "left")
              .join(dk, F.col("message_day") == dk["_dk_day"], "left"))
    return joined.select(*FCT_COLUMNS)
