"""Approximate aggregates for very large warehouses (HyperLogLog++ and
quantile sketches), which merge map-side and stay small per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Size of the sketches per channel, as a power of two; small counts are all but exact.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_channel_count(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL channel names, estimated within about 1% (deterministic)."""
    return fact.agg(F.approx_count_distinct("channel_name", DISTINCT_RSD).cast("double")
                    .alias("approx_channels"))


def approx_distinct_messages(stg: DataFrame) -> DataFrame:
    """Per channel: exact staged records and estimated distinct message ids."""
    return stg.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("message_id", SKETCH_BITS)), F.lit(0))
        .cast("double").alias("approx_messages"))


def approx_view_quantiles(current: DataFrame) -> DataFrame:
    """Per channel: messages with views and sketch-based median and 90th percentile."""
    q = F.percentile_approx("views", [0.5, 0.9], QUANTILE_ACCURACY)
    return (current.where(F.col("views").isNotNull()).groupBy("channel_name")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("channel_name", "messages",
                    F.col("_q")[0].cast("int").alias("median_views"),
                    F.col("_q")[1].cast("int").alias("p90_views")))
