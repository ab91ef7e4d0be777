"""Distinct counts for any period, from one small summary stored per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators.approx import SKETCH_BITS
from chanlake.session import work_dir
from chanlake.sources.tables import path_exists, read_written

SKETCHES = ["messages", "channels", "texts"]
SUMMARY = "message_day date, records long, messages binary, channels binary, texts binary, message_month date"


def _sketch(value: Column) -> Column:
    # Sketches pass over empty strings, but not over their hashes.
    return F.hll_sketch_agg(value, SKETCH_BITS)


def summarise_days(staged: DataFrame) -> DataFrame:
    """One row per day: the number of staged rows, and sketches of the messages, channels and texts in them.

    A sketch takes 16 kB at most, whatever the number of rows.  Rows without
    a message_day are left out.
    """
    def hashed(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.xxhash64(column))

    return (staged.where(F.col("message_day").isNotNull()).groupBy(F.to_date("message_day").alias("message_day"))
            .agg(F.count(F.lit(1)).alias("records"), _sketch(F.xxhash64("channel_name", "message_id")).alias("messages"),
                 _sketch(hashed("channel_name")).alias("channels"), _sketch(hashed("message_text")).alias("texts"))
            .withColumn("message_month", F.trunc("message_day", "month")))


def add_to_summaries(spark: SparkSession, staged: DataFrame, path: str) -> None:
    """Add newly loaded rows to the daily summaries stored in path.

    Only the months of days that the rows hold are read and written again;
    in them, the summaries of other days stay as they are.
    """
    new = summarise_days(staged)
    made = work_dir(spark, "summaries")
    new.write.parquet(f"{made}/new")
    new = read_written(spark, f"{made}/new", SUMMARY)
    if path_exists(spark, path):
        touched = new.select("message_month").distinct()
        both = new.union(read_written(spark, path, SUMMARY).select(new.columns).join(F.broadcast(touched), "message_month", "left_semi").select(new.columns))
        merged = both.groupBy("message_day", "message_month").agg(
            F.sum("records").alias("records"), *[F.hll_union_agg(s).alias(s) for s in SKETCHES]).select(new.columns)
        # The merged days are complete before any stored one is replaced.
        merged.write.parquet(f"{made}/merged")
        new = read_written(spark, f"{made}/merged", SUMMARY)
    (new.repartition("message_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("message_month").parquet(path))


def period_counts(summaries: DataFrame) -> DataFrame:
    """Rows and estimated distinct messages, channels and texts of every day, week, month and year.

    Each sketch is merged with itself first: merged sketches are estimated
    from their contents alone, not from the order in which rows came.
    """
    day = F.col("message_day")
    starts = F.array(*[F.struct(F.lit(p).alias("period"), (day if p == "day" else F.trunc(day, p)).alias("start_date"))
                       for p in ("day", "week", "month", "year")])
    settled = [F.hll_union(s, s).alias(s) for s in SKETCHES]
    return (summaries.select("records", *settled, F.explode(starts).alias("p")).groupBy("p.period", "p.start_date")
            .agg(F.sum("records").alias("records"),
                 *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(s)), F.lit(0)).cast("double").alias(f"approx_{s}") for s in SKETCHES]))
