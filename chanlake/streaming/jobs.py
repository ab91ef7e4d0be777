"""Streaming jobs over lake records and detector attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import enrichment
from chanlake.operators.history import MESSAGE_KEY
from chanlake.operators.loading import earliest_per_message, lake_to_raw
from chanlake.operators.staging import stage_messages
from chanlake.schemas import DETECTION_COLUMNS, DETECTOR_RUNS, LAKE_RECORD, RAW_COLUMNS
from chanlake.sources import batches
from chanlake.sources.tables import is_folder

# Allowed lateness of event-time windows.  It must cover the whole span of
# post dates, far-future dates included (a post dated in year 9999 moves the
# watermark that far), so that no record is dropped as late.
DEFAULT_LATENESS = "3650000 days"


def file_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files arriving in a folder, read with a fixed schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.load(folder)


def lake_stream(spark: SparkSession, folder: str, fmt: str = "parquet", glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of lake records from the files arriving in a folder."""
    return file_stream(spark, folder, LAKE_RECORD, fmt, glob, max_files_per_trigger)


def table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stream of a Parquet table, whether it is one file or a folder of part files."""
    if is_folder(spark, path):
        return file_stream(spark, path, schema)
    folder, _, name = path.rpartition("/")
    return file_stream(spark, folder, schema, glob=name)


def _columns(table: DataFrame | None, columns: list[str]) -> DataFrame | None:
    """The table's columns; None as long as nothing has arrived."""
    return None if table is None else table.select(*columns)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_lake_stream(records: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Append every arriving lake record to the raw table exactly once."""
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batches.append_batch(spark, root, lake_to_raw(batch), batch_id)

    return _run(records.writeStream.foreachBatch(write), checkpoint, available_now)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The raw table written by ingest_lake_stream."""
    return _columns(batches.read_appended(spark, root), RAW_COLUMNS)


def dedup_lake_stream(records: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep one raw row per message: its earliest-scraped record seen so far.

    The per-key choice is a streaming aggregation whose state survives
    restarts.  Each micro-batch appends only the keys whose choice changed,
    as a new version (an idempotent batch folder), so a batch costs its own
    size, not the table's; read_deduplicated resolves each key to its newest
    version.
    """
    spark = records.sparkSession
    best = earliest_per_message(lake_to_raw(records))

    def write(batch: DataFrame, batch_id: int) -> None:
        batches.append_batch(spark, root, batch, batch_id)

    return _run(best.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated raw table: each message's newest version."""
    return _columns(batches.read_latest_versions(spark, root, list(MESSAGE_KEY)), RAW_COLUMNS)


def channel_counts_stream(records: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Running posts and photo posts per channel over staged stream rows."""
    spark = records.sparkSession
    counts = stage_messages(lake_to_raw(records)).groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("has_image")).alias("images"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batches.append_batch(spark, root, batch, batch_id, with_ids=False)

    return _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_channel_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """Each channel's newest counts; None before the first record."""
    return batches.read_latest_versions(spark, root, ["channel_name"])


def hourly_posts_stream(records: DataFrame, root: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                        available_now: bool = True):
    """Posts per channel in tumbling UTC hours of message_date, with a lateness bound."""
    spark = records.sparkSession
    staged = stage_messages(lake_to_raw(records)).where(F.col("message_date").isNotNull())
    windows = (staged.withWatermark("message_date", lateness)
               .groupBy(F.window("message_date", "1 hour").alias("w"), "channel_name")
               .agg(F.count(F.lit(1)).alias("posts"))
               .select("channel_name", F.col("w.start").alias("window_start"), "posts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batches.append_batch(spark, root, batch, batch_id, with_ids=False)

    return _run(windows.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_hourly_posts(spark: SparkSession, root: str) -> DataFrame | None:
    """Each channel-hour's newest count; None before the first record."""
    return batches.read_latest_versions(spark, root, ["channel_name", "window_start"])


def image_enrichment_stream(attempts: DataFrame, images: DataFrame, classes: DataFrame, root: str,
                            checkpoint: str, available_now: bool = True):
    """Keep each image's detection rows equal to those of its latest attempt seen so far.

    The latest attempt per image is streaming state.  Each micro-batch
    appends, for every image whose latest attempt changed, its new rows as
    one version, or a tombstone when that attempt failed; read_enriched
    resolves each image to its newest version.
    """
    spark = attempts.sparkSession
    latest = enrichment.latest_attempts(attempts)

    def write(batch: DataFrame, batch_id: int) -> None:
        # several steps below use the batch; its streaming state is worked out once
        batch.persist()
        touched = batch.select("image_path").distinct()
        scoped = images.join(touched, "image_path", "left_semi")
        rows = (enrichment.detection_rows_from_latest(scoped, batch, classes)
                .withColumn("created_at", F.current_timestamp())
                .withColumn("_tombstone", F.lit(False)))
        emptied = touched.join(rows.select("image_path"), "image_path", "left_anti").select(
            *[F.col("image_path") if c == "image_path" else F.lit(None).cast(t).alias(c)
              for c, t in rows.dtypes if c != "_tombstone"],
            F.lit(True).alias("_tombstone"))
        batches.append_batch(spark, root, rows.unionByName(emptied), batch_id)
        batch.unpersist()

    return _run(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The detections table: every image's rows from its newest version."""
    return _columns(batches.read_latest_versions(spark, root, ["image_path"], "_tombstone"), DETECTION_COLUMNS)


def detector_run_stream(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of detector attempts from the files arriving in a folder."""
    return file_stream(spark, folder, DETECTOR_RUNS, "parquet", glob, max_files_per_trigger)
