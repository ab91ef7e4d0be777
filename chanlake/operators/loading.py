"""Loading lake records into the append-only raw message table.

Three ways to load: a plain append of every record, an idempotent load that
adds only messages not yet in the table, and an incremental load that takes
only lake files absent from a load log, committing each run's files at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.timestamps import parse_iso_instant
from chanlake.schemas import RAW_COLUMNS
from chanlake.sources.batches import append_batch, committed, next_batch_id, read_appended

MESSAGE_KEY = ["channel_name", "message_id"]


def lake_to_raw(lake: DataFrame, keep_source_file: bool = False) -> DataFrame:
    """Convert lake records to raw-table rows (without the row id).

    Timestamps become UTC instants (text without an offset is UTC; NULL or
    unparseable text gives NULL); a NULL payload becomes '{}'.  Everything
    else is kept as given, a NULL has_image included.
    """
    cols = [
        F.col("message_id"),
        F.col("channel_name"),
        parse_iso_instant(F.col("message_date")).alias("message_date"),
        F.col("message_text"),
        F.col("has_image"),
        F.col("image_path"),
        parse_iso_instant(F.col("scraped_at")).alias("scraped_at"),
        F.coalesce(F.col("raw"), F.lit("{}")).alias("raw_data"),
    ]
    if keep_source_file:
        cols.insert(0, F.col("source_file"))
    return lake.select(*cols)


def with_row_ids(df: DataFrame, base: int) -> DataFrame:
    """Prefix a unique id above base, assigned inside each task without a shuffle.

    Ids are unique and larger than base but not consecutive; a rerun task
    writes its whole output again, so retries never duplicate an id.
    """
    return df.select((F.lit(base + 1) + F.monotonically_increasing_id()).alias("id"), *df.columns)


def load_lake(spark: SparkSession, lake: DataFrame, raw_root: str) -> int:
    """Append every lake record to the raw table as one ledgered batch; returns its id.

    Repeats are kept.  The batch becomes visible only when it is fully
    written and ledgered, so a failing input (such as a malformed lake file
    read in FAILFAST mode) appends nothing.  Ids continue above every
    earlier batch, taken from the ledger rather than a scan of the table.
    """
    return append_batch(spark, raw_root, lake_to_raw(lake))


def read_raw(spark: SparkSession, raw_root: str) -> DataFrame | None:
    """The raw table: rows of every ledgered load, None before the first."""
    rows = read_appended(spark, raw_root)
    return None if rows is None else rows.select(*RAW_COLUMNS)


def earliest_per_message(raw_rows: DataFrame) -> DataFrame:
    """One row per (channel_name, message_id), NULL equal to NULL.

    Keeps the earliest scraped_at (NULL last); among tied records the one
    whose other columns sort first, ascending with NULLs first.  Runs as a
    partial (map-side) aggregation, so a hot channel is combined before the
    shuffle and never gathered in one task.
    """
    others = ["message_date", "message_text", "has_image", "image_path", "raw_data"]
    best = F.min(F.struct(
        F.col("scraped_at").isNull().alias("_late"),
        F.col("scraped_at"),
        *[F.col(c) for c in others])).alias("_best")
    picked = raw_rows.groupBy(*MESSAGE_KEY).agg(best)
    return picked.select(
        "message_id", "channel_name",
        "_best.message_date", "_best.message_text", "_best.has_image",
        "_best.image_path", "_best.scraped_at", "_best.raw_data")


def load_lake_skip_existing(spark: SparkSession, lake: DataFrame, raw_root: str) -> None:
    """Idempotent load: append only messages whose key is not in the raw table."""
    candidates = earliest_per_message(lake_to_raw(lake))
    existing = read_raw(spark, raw_root)
    if existing is not None:
        keys = existing.select(*MESSAGE_KEY)
        cond = (candidates["channel_name"].eqNullSafe(keys["channel_name"])
                & candidates["message_id"].eqNullSafe(keys["message_id"]))
        candidates = candidates.join(keys, cond, "left_anti")
    append_batch(spark, raw_root, candidates)


# Incremental loading by lake file: each batch's files are listed beside its rows.
FILES = "files"


def load_new_files(spark: SparkSession, lake: DataFrame, root: str,
                   max_files: int | None = None) -> int:
    """Load the lake files not loaded yet as one batch; returns how many.

    The batch's file list (source_file, records) is written before its rows,
    and both count only once the batch is ledgered: a run stopped earlier
    leaves nothing visible and the next run takes the same files again.
    max_files bounds the files taken by one run.  read_appended gives the rows.
    """
    files = lake.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
    loaded = committed(spark, root, FILES)
    if loaded is not None:
        files = files.join(loaded, files["source_file"].eqNullSafe(loaded["source_file"]), "left_anti")
    if max_files is not None:
        files = files.orderBy("source_file").limit(max_files)
    batch_id = next_batch_id(spark, root)
    listed = f"{root}/{FILES}/batch_id={batch_id}"
    files.write.mode("overwrite").parquet(listed)
    taken = spark.read.schema(files.schema).parquet(listed)
    n_files = taken.count()
    if n_files:
        pending = lake.join(taken, lake["source_file"].eqNullSafe(taken["source_file"]), "left_semi")
        append_batch(spark, root, lake_to_raw(pending, keep_source_file=True), batch_id)
    return n_files
