"""Jobs running the warehouse's data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.operators import quality
from chanlake.plans import inputs
from chanlake.plans.star import (CHANNEL_DIMENSION_SQL, DATE_DIMENSION_SQL, MESSAGE_FACT_SQL,
                                 RAW_ROWS_SQL)


def check_not_null(spark: SparkSession, tables_dir: str, column: str = "message_date") -> DataFrame:
    """Lake rows with a NULL column (message_date by default)."""
    return quality.check_not_null(inputs.lake(spark, tables_dir), column)


def check_unique(spark: SparkSession, tables_dir: str,
                 columns: tuple[str, ...] = ("channel_name", "message_id")) -> DataFrame:
    """Repeated lake keys (channel_name, message_id by default)."""
    return quality.check_unique(inputs.lake(spark, tables_dir), list(columns))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake channel names that are not on the scrape list."""
    return quality.check_accepted_values(inputs.lake(spark, tables_dir), "channel_name",
                                         inputs.tracked_channels(spark, tables_dir))


def check_no_future_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of fact messages dated after now."""
    return quality.check_no_future_dates(inputs.star(spark, tables_dir).fact)


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eighteen warehouse checks with status and failure count."""
    s = inputs.star(spark, tables_dir)
    return quality.quality_suite(inputs.raw_rows(spark, tables_dir), s.channels, s.dates, s.fact,
                                 inputs.tracked_channels(spark, tables_dir))


# DuckDB statements of the same checks; the tests compare the jobs with them.

NULL_MESSAGE_DATES_SQL = "SELECT * FROM lake_messages WHERE message_date IS NULL"

REPEATED_MESSAGE_KEYS_SQL = """
SELECT channel_name, message_id, CAST(count(*) AS BIGINT) AS n_records FROM lake_messages
WHERE channel_name IS NOT NULL AND message_id IS NOT NULL
GROUP BY channel_name, message_id HAVING count(*) > 1
"""

UNTRACKED_CHANNELS_SQL = """
SELECT channel_name AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM lake_messages
WHERE channel_name IS NOT NULL
  AND channel_name NOT IN (SELECT channel_name FROM channel_catalog WHERE tracked)
GROUP BY channel_name
"""

FUTURE_MESSAGES_SQL = f"""
SELECT message_id FROM ({MESSAGE_FACT_SQL}) f WHERE message_date > TIMESTAMP '2025-01-01 00:00:00'
"""

QUALITY_SUITE_SQL = f"""
WITH raw AS ({RAW_ROWS_SQL}), dc AS ({CHANNEL_DIMENSION_SQL}), dd AS ({DATE_DIMENSION_SQL}),
     f AS ({MESSAGE_FACT_SQL}),
checks AS (
  SELECT 'not_null_raw_messages_message_id' AS check_name, count(*) FILTER (WHERE message_id IS NULL) AS failures FROM raw
  UNION ALL SELECT 'not_null_raw_messages_channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM raw
  UNION ALL SELECT 'not_null_raw_messages_message_date', count(*) FILTER (WHERE message_date IS NULL) FROM raw
  UNION ALL SELECT 'accepted_values_raw_messages_channel_name', count(DISTINCT channel_name) FROM raw
    WHERE channel_name NOT IN (SELECT channel_name FROM channel_catalog WHERE tracked)
  UNION ALL SELECT 'not_null_dim_channels_channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM dc
  UNION ALL SELECT 'not_null_dim_channels_channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM dc
  UNION ALL SELECT 'unique_dim_channels_channel_key', count(*) FROM (SELECT channel_key FROM dc WHERE channel_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'unique_dim_channels_channel_name', count(*) FROM (SELECT channel_name FROM dc WHERE channel_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_values_dim_channels_channel_type', count(DISTINCT channel_type) FROM dc
    WHERE channel_type NOT IN ('Medical', 'Cosmetics', 'Pharmaceutical', 'Other')
  UNION ALL SELECT 'not_null_dim_dates_date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dd
  UNION ALL SELECT 'not_null_dim_dates_full_date', count(*) FILTER (WHERE full_date IS NULL) FROM dd
  UNION ALL SELECT 'unique_dim_dates_date_key', count(*) FROM (SELECT date_key FROM dd WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'unique_dim_dates_full_date', count(*) FROM (SELECT full_date FROM dd WHERE full_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'not_null_fct_messages_message_id', count(*) FILTER (WHERE message_id IS NULL) FROM f
  UNION ALL SELECT 'not_null_fct_messages_channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM f
  UNION ALL SELECT 'not_null_fct_messages_date_key', count(*) FILTER (WHERE date_key IS NULL) FROM f
  UNION ALL SELECT 'unique_fct_messages_message_id', count(*) FROM (SELECT message_id FROM f WHERE message_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'no_future_dates_fct_messages_message_date', count(*) FILTER (WHERE message_date > TIMESTAMP '2025-01-01 00:00:00') FROM f)
SELECT check_name, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(failures AS BIGINT) AS failures FROM checks
"""
