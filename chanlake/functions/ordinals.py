"""Consecutive surrogate keys without one global window over the rows.

A key 1..n in sort order is the row's rank inside a coarse, order-preserving
bucket plus the number of rows in all earlier buckets.  Only the bucket
counts (at most one row per bucket) are ranked globally; the rows themselves
are ranked inside their bucket, in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def year_bucket(ts: Column) -> Column:
    """Calendar year: ordered like the timestamp."""
    return F.year(ts)


def consecutive_keys(df: DataFrame, order_col: str, key_name: str, bucket: Column) -> DataFrame:
    """Add key_name = 1..n in ascending order of order_col, NULL last.

    order_col must be unique in df (a dimension's natural key); bucket must
    be NULL exactly when order_col is NULL and never decrease as order_col
    grows.
    """
    bucketed = df.withColumn("_bucket", bucket)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: a bounded table, ranked in one task and broadcast.
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(F.col("_bucket").asc_nulls_last())
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    local = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(F.col(order_col).asc_nulls_last()))
    ranked = bucketed.withColumn("_local", local)
    joined = ranked.join(F.broadcast(offsets), ranked["_bucket"].eqNullSafe(offsets["_bucket"]), "inner")
    return joined.select(
        (offsets["_offset"] + F.col("_local")).cast("bigint").alias(key_name),
        *[ranked[c] for c in df.columns])


def ordered_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..n in a total order, without a single-task window.

    The rows are range-partitioned and sorted across tasks, then saved with
    checkpoint() (below the shared checkpoint folder) so that partition
    numbers and row order are fixed.  Each row's position is the number of
    rows in earlier partitions plus its index inside its own partition; only
    the per-partition counts (one row per partition) are summed in one task.
    """
    from chanlake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    stable = df.orderBy(*order).checkpoint(eager=True)
    tagged = stable.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + local + 1).cast("int").alias(name), *df.columns)
