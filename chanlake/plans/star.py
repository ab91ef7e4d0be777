"""Jobs building the staged messages and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import marts
from chanlake.operators.staging import stage_messages
from chanlake.plans import inputs
from chanlake.session import work_dir
from chanlake.sources.tables import publish_snapshot, read_written

STAR_TABLES = ("stg_messages", "dim_channels", "dim_dates", "fct_messages")


def stg_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged messages from the lake."""
    return inputs.staged(spark, tables_dir)


def dim_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel dimension."""
    return inputs.star(spark, tables_dir).channels


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension."""
    return inputs.star(spark, tables_dir).dates


def fct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message fact table."""
    return inputs.star(spark, tables_dir).fact


def build_star(spark: SparkSession, raw: DataFrame, catalog: DataFrame, root: str) -> str:
    """Rebuild staging, both dimensions and the fact from the raw table.

    Staging is written first and the dimensions and the fact read it back,
    so the raw payloads are parsed once.  The fact is range-partitioned and
    sorted by channel and date, which lets Parquet skip row groups for
    channel and recency filters.  All four tables become visible together.
    Returns the published version folder.
    """

    def write_stg(version_dir: str) -> None:
        stage_messages(raw).write.mode("overwrite").parquet(f"{version_dir}/stg_messages")

    def stg_of(version_dir: str) -> DataFrame:
        return read_written(spark, f"{version_dir}/stg_messages")

    def write_channels(version_dir: str) -> None:
        marts.dim_channels(stg_of(version_dir), catalog).write.mode("overwrite") \
            .parquet(f"{version_dir}/dim_channels")

    def write_dates(version_dir: str) -> None:
        marts.dim_dates(stg_of(version_dir)).write.mode("overwrite").parquet(f"{version_dir}/dim_dates")

    def write_fact(version_dir: str) -> None:
        channels = read_written(spark, f"{version_dir}/dim_channels")
        dates = read_written(spark, f"{version_dir}/dim_dates")
        fact = marts.fct_messages(stg_of(version_dir), channels, dates)
        (fact.repartitionByRange("channel_name", "message_date")
         .sortWithinPartitions("channel_name", "message_date")
         .write.mode("overwrite").parquet(f"{version_dir}/fct_messages"))

    return publish_snapshot(spark, root, {
        "stg_messages": write_stg, "dim_channels": write_channels,
        "dim_dates": write_dates, "fct_messages": write_fact})


def star_row_counts(spark: SparkSession, version_dir: str) -> DataFrame:
    """Rows of each table of a published star version."""
    parts = [read_written(spark, f"{version_dir}/{name}")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the star schema from the lake into a fresh warehouse; row counts."""
    root = work_dir(spark, "star")
    version_dir = build_star(spark, inputs.raw_rows(spark, tables_dir),
                             inputs.catalog(spark, tables_dir), root)
    return star_row_counts(spark, version_dir)


# DuckDB statements of the same tables, over views named like the input
# tables; the tests compare the jobs with them.

# ISO-8601 text to a UTC timestamp without zone; no offset means UTC.
UTC_TIMESTAMP_SQL = ("timezone('UTC', try_cast(CASE WHEN regexp_matches({c}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
            "THEN {c} ELSE {c} || '+00:00' END AS TIMESTAMPTZ))")
# A payload field as int when it is an integer or integer text.
_METRIC_SQL = ("CASE WHEN json_valid(raw_data) AND regexp_full_match("
               "json_extract_string(raw_data, '$.{f}'), '[+-]?[0-9]+') "
               "THEN try_cast(json_extract_string(raw_data, '$.{f}') AS INTEGER) END")

RAW_ROWS_SQL = f"""
SELECT message_id, channel_name,
       {UTC_TIMESTAMP_SQL.format(c='message_date')} AS message_date,
       message_text, has_image, image_path,
       {UTC_TIMESTAMP_SQL.format(c='scraped_at')} AS scraped_at,
       coalesce(raw, '{{}}') AS raw_data
FROM lake_messages
"""

STAGED_MESSAGES_SQL = f"""
SELECT message_id, channel_name, message_date, message_text, has_image, image_path, scraped_at,
       CAST(date_trunc('day', message_date) AS TIMESTAMP) AS message_day,
       CAST(hour(message_date) AS INTEGER) AS message_hour,
       CAST(length(message_text) AS INTEGER) AS text_length,
       {_METRIC_SQL.format(f='views')} AS views,
       {_METRIC_SQL.format(f='forwards')} AS forwards
FROM ({RAW_ROWS_SQL}) raw
WHERE message_id IS NOT NULL
"""

CHANNEL_DIMENSION_SQL = f"""
WITH stats AS (
  SELECT channel_name, min(message_date) AS first_post_date, max(message_date) AS last_post_date,
         CAST(count(*) AS BIGINT) AS total_posts,
         CAST(sum(CAST(has_image AS INTEGER)) AS BIGINT) AS total_images
  FROM ({STAGED_MESSAGES_SQL}) stg GROUP BY channel_name)
SELECT CAST(row_number() OVER (ORDER BY s.channel_name ASC NULLS LAST) AS BIGINT) AS channel_key,
       s.channel_name, coalesce(c.channel_type, 'Other') AS channel_type,
       first_post_date, last_post_date, total_posts, total_images
FROM stats s LEFT JOIN channel_catalog c ON c.channel_name = s.channel_name
"""

DATE_DIMENSION_SQL = f"""
WITH days AS (SELECT DISTINCT message_day AS full_date FROM ({STAGED_MESSAGES_SQL}) stg)
SELECT CAST(row_number() OVER (ORDER BY full_date ASC NULLS LAST) AS BIGINT) AS date_key,
       full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
       rpad(dayname(full_date), 9, ' ') AS day_name, rpad(monthname(full_date), 9, ' ') AS month_name,
       coalesce(dayofweek(full_date) IN (0, 6), false) AS is_weekend
FROM days
"""

MESSAGE_FACT_SQL = f"""
SELECT m.message_id, c.channel_key, d.date_key, m.channel_name, m.message_date, m.message_text,
       m.text_length, m.has_image, m.image_path, m.views, m.forwards, m.scraped_at
FROM ({STAGED_MESSAGES_SQL}) m
LEFT JOIN ({CHANNEL_DIMENSION_SQL}) c ON m.channel_name = c.channel_name
LEFT JOIN ({DATE_DIMENSION_SQL}) d ON m.message_day = d.full_date
"""

STAR_ROW_COUNTS_SQL = f"""
SELECT 'stg_messages' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({STAGED_MESSAGES_SQL}) a
UNION ALL SELECT 'dim_channels', CAST(count(*) AS BIGINT) FROM ({CHANNEL_DIMENSION_SQL}) b
UNION ALL SELECT 'dim_dates', CAST(count(*) AS BIGINT) FROM ({DATE_DIMENSION_SQL}) c
UNION ALL SELECT 'fct_messages', CAST(count(*) AS BIGINT) FROM ({MESSAGE_FACT_SQL}) d
"""


def register_star_views(spark: SparkSession, version_dir: str) -> list[str]:
    """Publish a star version as temporary views for SQL users; returns their names."""
    for name in STAR_TABLES:
        read_written(spark, f"{version_dir}/{name}").createOrReplaceTempView(name)
    return list(STAR_TABLES)
