"""The star schema kept up to date load by load, with surrogate keys that never change.

A star version holds both dimensions and the list of raw loads it covers; the
fact is kept load by load beside it.  An update stages only the loads that the
newest version lacks, gives new channels and days the next free keys, merges
totals into the dimensions, and becomes visible when its version is published.
A run that stopped half-way is taken up by the next one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.ordinals import consecutive_keys, ordered_positions, year_bucket
from chanlake.operators import marts
from chanlake.operators.loading import load_new_files
from chanlake.operators.staging import stage_messages
from chanlake.plans import inputs
from chanlake.schemas import DIM_CHANNELS_COLUMNS, DIM_DATES_COLUMNS
from chanlake.session import work_dir
from chanlake.sources.batches import read_appended
from chanlake.sources.lake import scrape_day
from chanlake.sources.tables import current_snapshot, publish_snapshot, read_written

DEFAULT_CUTOFF = date(2024, 1, 1)
FACT = "fct_messages"


def _unknown(found: DataFrame, name: str, known: DataFrame | None) -> tuple[DataFrame, int]:
    """Rows of found whose name the dimension lacks (NULL is a name), and its largest key."""
    if known is None:
        return found, 0
    old = known.select(F.col(name).alias("_known"))
    key = known.columns[0]
    return found.join(old, found[name].eqNullSafe(old["_known"]), "left_anti"), known.agg(F.max(key)).first()[0] or 0


def extended_channels(stg: DataFrame, catalog: DataFrame, known: DataFrame | None) -> DataFrame:
    """The channel dimension after adding staged rows: known keys stay, totals and types are renewed."""
    added = marts.channel_totals(stg, catalog)
    new, largest = _unknown(stg.select("channel_name").distinct(), "channel_name", known)
    keys = ordered_positions(new, [F.col("channel_name").asc_nulls_last()], "channel_key").select(
        (F.col("channel_key") + F.lit(largest)).cast("bigint").alias("channel_key"), "channel_name")
    totals = added.drop("channel_type")
    if known is not None:
        keys = known.select("channel_key", "channel_name").union(keys)
        totals = totals.unionByName(known.select(*totals.columns))
    totals = totals.groupBy(F.col("channel_name").alias("_name")).agg(
        F.min("first_post_date").alias("first_post_date"), F.max("last_post_date").alias("last_post_date"),
        F.sum("total_posts").alias("total_posts"), F.sum("total_images").alias("total_images"))
    types = marts.channel_types(catalog).withColumnRenamed("channel_name", "_typed")
    return (keys.join(totals, keys["channel_name"].eqNullSafe(totals["_name"]))
            .join(types, F.col("channel_name") == F.col("_typed"), "left")
            .withColumn("channel_type", F.coalesce("channel_type", F.lit(marts.OTHER_TYPE))).select(*DIM_CHANNELS_COLUMNS))


def extended_dates(stg: DataFrame, known: DataFrame | None) -> DataFrame:
    """The date dimension after adding staged rows: new days take the next keys in their own order."""
    new, largest = _unknown(stg.select(F.col("message_day").alias("full_date")).distinct(), "full_date", known)
    keyed = consecutive_keys(new, "full_date", "date_key", year_bucket(F.col("full_date"))).select(
        (F.col("date_key") + F.lit(largest)).alias("date_key"), "full_date", *marts.calendar_attributes(F.col("full_date")))
    return keyed.select(*DIM_DATES_COLUMNS) if known is None else known.select(*DIM_DATES_COLUMNS).union(keyed.select(*DIM_DATES_COLUMNS))


def update_star(spark: SparkSession, raw_root: str, catalog: DataFrame, root: str) -> str | None:
    """Bring the star below root up to date with the raw table; returns its version folder.

    Only raw loads that the star doesn't cover yet are read.  Without any,
    nothing is written and the version stays the same (None before the first).
    """
    version = current_snapshot(spark, root)
    raw = read_appended(spark, raw_root, keep_batch=True)
    if raw is None:
        return version
    known = {name: None if version is None else read_written(spark, f"{version}/{name}")
             for name in ("dim_channels", "dim_dates", "loads")}
    done = set() if version is None else {r.batch_id for r in known["loads"].collect()}
    loads = {r.batch_id for r in raw.select("batch_id").distinct().collect()}
    if not loads - done:
        return version
    pending = raw.where(F.col("batch_id").isin(sorted(loads - done)))
    last = max(loads)
    # staged once; a repeated run writes the same folder again
    staged = f"{root}/staged/through={last}"
    stage_messages(pending).write.mode("overwrite").parquet(staged)
    stg = read_written(spark, staged)

    def write_channels(folder: str) -> None:
        extended_channels(stg, catalog, known["dim_channels"]).write.parquet(f"{folder}/dim_channels")

    def write_dates(folder: str) -> None:
        extended_dates(stg, known["dim_dates"]).write.parquet(f"{folder}/dim_dates")

    def write_fact(folder: str) -> None:
        fact = marts.fct_messages(stg, *[read_written(spark, f"{folder}/{name}") for name in ("dim_channels", "dim_dates")])
        fact.write.mode("overwrite").parquet(f"{root}/{FACT}/through={last}")

    def write_loads(folder: str) -> None:
        rows = [(b, last) for b in sorted(loads - done)]
        new = spark.createDataFrame(rows, "batch_id long, through long")
        (new if known["loads"] is None else known["loads"].union(new)).coalesce(1).write.parquet(f"{folder}/loads")

    return publish_snapshot(spark, root, {"dim_channels": write_channels, "dim_dates": write_dates,
                                          FACT: write_fact, "loads": write_loads})


def read_fact(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The fact rows that a star version covers."""
    parts = [r.through for r in read_written(spark, f"{version}/loads").select("through").distinct().collect()]
    return spark.read.parquet(*[f"{root}/{FACT}/through={part}" for part in sorted(parts)])


def load_and_update(spark: SparkSession, lake: DataFrame, catalog: DataFrame, root: str) -> str | None:
    """One daily run: load the lake files not loaded before, then bring the star up to date."""
    load_new_files(spark, lake, f"{root}/raw_messages")
    return update_star(spark, f"{root}/raw_messages", catalog, f"{root}/star")


def star_schema_incremental(spark: SparkSession, tables_dir: str, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Three daily runs: lake files scraped before cutoff, all others, and none; the fact after them."""
    root = work_dir(spark, "star-incremental")
    lake, catalog = inputs.lake(spark, tables_dir), inputs.catalog(spark, tables_dir)
    early = F.coalesce(scrape_day(F.col("source_file")) < F.lit(cutoff), F.lit(False))
    version = None
    for arrived in (lake.where(early), lake, lake):
        version = load_and_update(spark, arrived, catalog, root)
    if version is None:
        stg = inputs.staged(spark, tables_dir)
        return marts.fct_messages(stg, marts.dim_channels(stg, catalog), marts.dim_dates(stg))
    return read_fact(spark, f"{root}/star", version)
