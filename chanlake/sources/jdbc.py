"""Copying warehouse tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_ROWS = 10_000


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_rows: int = DEFAULT_BATCH_ROWS, partitions: int | None = None) -> None:
    """Append a DataFrame to a database table, creating the table if absent.

    Rows are inserted in batches of batch_rows per statement; partitions
    bounds the number of parallel connections (the database, not Spark, is
    usually the limit).
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table).option("batchsize", batch_rows)
     .options(**(properties or {})).save())


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read a database table back, split on a numeric column when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .options(**(properties or {}))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions or 8))
    return reader.load()
