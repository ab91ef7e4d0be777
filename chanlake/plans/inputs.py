"""Lazily composed inputs shared by the jobs: lake, raw rows, staging, star."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators.loading import lake_to_raw
from chanlake.operators.staging import stage_messages
from chanlake.session import work_dir
from chanlake.sources.tables import list_files, read_table, read_written, table_path


def lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake records table."""
    return read_table(spark, tables_dir, "lake_messages")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel registry table."""
    return read_table(spark, tables_dir, "channel_catalog")


def tracked_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scrape list: registered channels with tracked true."""
    return catalog(spark, tables_dir).where(F.col("tracked")).select("channel_name")


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake records converted as the raw table holds them (ids aside)."""
    return lake_to_raw(lake(spark, tables_dir))


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows derived from the lake, with only the columns a job asks for."""
    return stage_messages(raw_rows(spark, tables_dir))


class Star:
    """Staging, dimensions and fact of the lake, as Parquet tables.

    The star is built once per Spark application and input version (the
    input files' paths, sizes and modification times) with build_star, in
    the shared checkpoint folder; every job after the first reads the
    written tables, with column pruning, filter pushdown and size
    statistics, instead of re-deriving them from the lake.
    """

    def __init__(self, spark: SparkSession, version_dir: str):
        self.version_dir = version_dir
        self.stg = read_written(spark, f"{version_dir}/stg_messages")
        self.channels = read_written(spark, f"{version_dir}/dim_channels")
        self.dates = read_written(spark, f"{version_dir}/dim_dates")
        self.fact = read_written(spark, f"{version_dir}/fct_messages")


_BUILT: dict[tuple[str, str, str], str] = {}
STAR_INPUTS = ("lake_messages", "channel_catalog")


def input_version(spark: SparkSession, tables_dir: str, names=STAR_INPUTS) -> str:
    """Fingerprint of input tables: every file's path, size and modification time."""
    parts = []
    for name in names:
        for path, size, mtime in list_files(spark, table_path(tables_dir, name)):
            parts.append(f"{path}|{size}|{mtime}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()


def star(spark: SparkSession, tables_dir: str) -> Star:
    """The star of the lake in tables_dir, built on first use in this application."""
    from chanlake.plans.star import build_star

    key = (spark.sparkContext.applicationId, tables_dir, input_version(spark, tables_dir))
    if key not in _BUILT:
        root = work_dir(spark, "star")
        _BUILT[key] = build_star(spark, raw_rows(spark, tables_dir), catalog(spark, tables_dir), root)
    return Star(spark, _BUILT[key])
