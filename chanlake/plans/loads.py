"""Jobs loading the lake into the raw message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.operators import loading
from chanlake.plans import inputs
from chanlake.plans.star import RAW_ROWS_SQL
from chanlake.schemas import RAW_MESSAGES
from chanlake.session import work_dir
from chanlake.sources.batches import read_appended


def lake_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every lake record to a fresh raw table; the table read back."""
    root = f"{work_dir(spark, 'raw')}/raw_messages"
    loading.load_lake(spark, inputs.lake(spark, tables_dir), root)
    return loading.read_raw(spark, root)


def lake_load_skip_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lake twice with skip_existing; the second load adds nothing."""
    root = f"{work_dir(spark, 'raw')}/raw_messages"
    for _ in range(2):
        loading.load_lake_skip_existing(spark, inputs.lake(spark, tables_dir), root)
    return loading.read_raw(spark, root)


def lake_load_incremental(spark: SparkSession, tables_dir: str, files_per_run: int | None = None) -> DataFrame:
    """Load the lake file by file until no file is left, then once more.

    files_per_run bounds each run, as a scheduler would to keep runs short;
    every run resumes from the load log.
    """
    root = work_dir(spark, "raw-incremental")
    lake = inputs.lake(spark, tables_dir)
    while loading.load_new_files(spark, lake, root, max_files=files_per_run) > 0:
        pass
    loading.load_new_files(spark, lake, root, max_files=files_per_run)
    out = read_appended(spark, root)
    return out.select("id", "source_file", *[c for c in RAW_MESSAGES.fieldNames() if c != "id"])


# DuckDB statements of the same rows (ids aside); the tests compare the jobs with them.

EARLIEST_PER_MESSAGE_SQL = f"""
SELECT message_id, channel_name, message_date, message_text, has_image, image_path, scraped_at, raw_data
FROM (SELECT *, row_number() OVER (PARTITION BY channel_name, message_id
        ORDER BY scraped_at ASC NULLS LAST, message_date ASC NULLS FIRST, message_text ASC NULLS FIRST,
                 has_image ASC NULLS FIRST, image_path ASC NULLS FIRST, raw_data ASC NULLS FIRST) AS rn
      FROM ({RAW_ROWS_SQL}) r) WHERE rn = 1
"""

RAW_ROWS_WITH_FILE_SQL = RAW_ROWS_SQL.replace("SELECT message_id,", "SELECT source_file, message_id,", 1)
