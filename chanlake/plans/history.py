"""Jobs over message history: current state, edits, late arrivals, repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.config import DEFAULT_TOP_VIEWED_LIMIT, MAX_LIMIT, check_limit
from chanlake.operators import approx, history, periods
from chanlake.plans import inputs
from chanlake.plans.star import STAGED_MESSAGES_SQL
from chanlake.session import work_dir
from chanlake.sources import batches
from chanlake.sources.lake import file_channel
from chanlake.sources.tables import read_written


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every message, folded in one pass (not stored)."""
    return history.current_state(inputs.staged(spark, tables_dir))


def upsert_current_table(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Upsert a batch of staged rows into the current-state table under root.

    Only the messages in the batch are touched: their current rows are
    folded with the batch rows and appended as new versions (one folder per
    upsert, committed by its ledger row).  read_current_table resolves each
    message to its newest version, so an upsert costs the batch, not the
    table, and an older scrape never replaces a newer one.
    """
    old = batches.read_latest_versions(spark, root, list(history.MESSAGE_KEY))
    if old is None:
        merged = history.current_state(batch)
    else:
        keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in history.MESSAGE_KEY]).distinct()
        cond = reduce(lambda a, b: a & b, [old[k].eqNullSafe(keys[f"_k_{k}"]) for k in history.MESSAGE_KEY])
        touched = old.join(keys, cond, "left_semi")
        merged = history.upsert_current(touched, batch)
    batches.append_batch(spark, root, merged, with_ids=False)


def read_current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table: each message's newest version."""
    return batches.read_latest_versions(spark, root, list(history.MESSAGE_KEY))


def current_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the staged lake into a fresh current-state table; the table read back."""
    root = work_dir(spark, "current")
    upsert_current_table(spark, root, inputs.staged(spark, tables_dir))
    return read_current_table(spark, root).select(*history.CURRENT_COLUMNS)


def top_viewed_messages(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_VIEWED_LIMIT) -> DataFrame:
    """The most viewed messages, each once at its latest view count."""
    check_limit(n, MAX_LIMIT)
    return history.top_viewed(current(spark, tables_dir), n)


def edited_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose text or metrics changed between scrapes, first and latest versions."""
    return history.edited_messages(inputs.staged(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, min_lag_days: int = 30) -> DataFrame:
    """Messages first scraped long after they were posted."""
    return history.late_arrivals(inputs.staged(spark, tables_dir), min_lag_days)


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake records that occur more than once word for word."""
    return history.duplicate_records(inputs.lake(spark, tables_dir))


def repeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts posted as more than one message, within or across channels."""
    return history.repeated_texts(current(spark, tables_dir))


def monthly_channel_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per channel and month with the change from the previous active month."""
    return history.monthly_channel_growth(current(spark, tables_dir))


def text_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text length statistics per channel over the current messages."""
    return history.text_length_stats(current(spark, tables_dir))


def message_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each message with its period of validity."""
    return history.message_versions(inputs.staged(spark, tables_dir))


def unscraped_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each scraped channel's message ids, to plan a backfill."""
    lake = inputs.lake(spark, tables_dir)
    return history.unscraped_ranges(lake.select(file_channel(F.col("source_file")).alias("channel_name"), "message_id"))


def channel_growth_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per month of channels grouped by their first active month."""
    return history.channel_growth_cohorts(current(spark, tables_dir))


def channel_posting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's longest silence between consecutive posts."""
    return history.channel_posting_gaps(current(spark, tables_dir))


def approx_channel_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct channels of the fact (HyperLogLog++)."""
    return approx.approx_channel_count(inputs.star(spark, tables_dir).fact)


def approx_distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct messages per channel, with exact record counts."""
    return approx.approx_distinct_messages(inputs.staged(spark, tables_dir))


def daily_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages, channels and texts per day, week, month and year, from stored daily summaries."""
    path = work_dir(spark, "daily-summaries")
    periods.add_to_summaries(spark, inputs.staged(spark, tables_dir), path)
    return periods.period_counts(read_written(spark, path, periods.SUMMARY))


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current views per channel."""
    return approx.approx_view_quantiles(current(spark, tables_dir))


# DuckDB statements of the same answers; the tests compare the jobs with them.
_STATE_ORDER_SQL = ("message_date ASC NULLS FIRST, message_text ASC NULLS FIRST, has_image ASC NULLS FIRST, "
                    "image_path ASC NULLS FIRST, message_day ASC NULLS FIRST, message_hour ASC NULLS FIRST, "
                    "text_length ASC NULLS FIRST, views ASC NULLS FIRST, forwards ASC NULLS FIRST")

CURRENT_MESSAGES_SQL = f"""
SELECT message_id, channel_name, message_date, message_text, has_image, image_path, scraped_at,
       message_day, message_hour, text_length, views, forwards, CAST(n AS BIGINT) AS n_records
FROM (SELECT *, row_number() OVER (PARTITION BY channel_name, message_id
                                   ORDER BY scraped_at DESC NULLS LAST, {_STATE_ORDER_SQL}) AS rn,
             count(*) OVER (PARTITION BY channel_name, message_id) AS n
      FROM ({STAGED_MESSAGES_SQL}) s) WHERE rn = 1
"""

TOP_VIEWED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, message_date DESC NULLS LAST, channel_name ASC NULLS LAST,
       message_id ASC NULLS LAST, message_text ASC NULLS LAST, forwards ASC NULLS LAST) AS INTEGER) AS position,
       message_id, channel_name, message_date, message_text, views, forwards
FROM ({CURRENT_MESSAGES_SQL}) c WHERE views IS NOT NULL
ORDER BY views DESC, message_date DESC NULLS LAST, channel_name ASC NULLS LAST, message_id ASC NULLS LAST,
         message_text ASC NULLS LAST, forwards ASC NULLS LAST
LIMIT 10
"""

EDITED_MESSAGES_SQL = f"""
WITH s AS ({STAGED_MESSAGES_SQL}),
r AS (SELECT *,
        row_number() OVER (PARTITION BY channel_name, message_id ORDER BY scraped_at ASC NULLS LAST, {_STATE_ORDER_SQL}) AS rf,
        row_number() OVER (PARTITION BY channel_name, message_id ORDER BY scraped_at DESC NULLS LAST, {_STATE_ORDER_SQL}) AS rl,
        count(DISTINCT scraped_at) OVER (PARTITION BY channel_name, message_id) AS scrapes
      FROM s),
f AS (SELECT * FROM r WHERE rf = 1), l AS (SELECT * FROM r WHERE rl = 1)
SELECT f.channel_name, f.message_id, f.message_text AS first_text, l.message_text AS last_text,
       f.views AS first_views, l.views AS last_views,
       f.message_text IS DISTINCT FROM l.message_text AS text_changed
FROM f JOIN l ON f.channel_name IS NOT DISTINCT FROM l.channel_name AND f.message_id = l.message_id
WHERE f.scrapes >= 2 AND (f.message_text IS DISTINCT FROM l.message_text OR f.views IS DISTINCT FROM l.views
                          OR f.forwards IS DISTINCT FROM l.forwards)
"""

LATE_ARRIVALS_SQL = f"""
SELECT channel_name, message_id, message_date, first_scraped_at,
       CAST(floor((epoch_us(first_scraped_at) - epoch_us(message_date)) / 86400000000) AS INTEGER) AS lag_days
FROM (SELECT channel_name, message_id, min(scraped_at) AS first_scraped_at, min(message_date) AS message_date
      FROM ({STAGED_MESSAGES_SQL}) s GROUP BY channel_name, message_id)
WHERE epoch_us(first_scraped_at) - epoch_us(message_date) >= 30 * 86400000000
"""

DUPLICATE_RECORDS_SQL = """
SELECT source_file, channel_name, message_id, scraped_at, CAST(count(*) AS BIGINT) AS copies
FROM lake_messages
GROUP BY source_file, channel_name, message_id, message_date, message_text, has_image, image_path, scraped_at, raw
HAVING count(*) > 1
"""

_WS_SQL = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
           r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

REPEATED_TEXTS_SQL = f"""
SELECT regexp_replace(message_text, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS text,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT channel_name) AS BIGINT) AS channels,
       min(message_date) AS first_date
FROM ({CURRENT_MESSAGES_SQL}) c WHERE message_text IS NOT NULL AND length(message_text) > 0
GROUP BY 1 HAVING count(*) >= 2
"""

MONTHLY_GROWTH_SQL = f"""
SELECT channel_name, month, posts, previous_posts, posts - previous_posts AS change
FROM (SELECT channel_name, month, posts,
             lag(posts) OVER (PARTITION BY channel_name ORDER BY month) AS previous_posts
      FROM (SELECT channel_name, CAST(date_trunc('month', message_date) AS DATE) AS month,
                   CAST(count(*) AS BIGINT) AS posts
            FROM ({CURRENT_MESSAGES_SQL}) c WHERE message_date IS NOT NULL GROUP BY 1, 2))
"""

TEXT_LENGTH_STATS_SQL = f"""
SELECT channel_name, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE message_text IS NULL) AS BIGINT) AS null_texts,
       CAST(count(*) FILTER (WHERE text_length = 0) AS BIGINT) AS empty_texts,
       min(text_length) AS min_length, max(text_length) AS max_length,
       CAST(avg(text_length) AS DOUBLE) AS avg_length
FROM ({CURRENT_MESSAGES_SQL}) c GROUP BY channel_name
"""

POSTING_GAPS_SQL = f"""
WITH g AS (
  SELECT channel_name, lag(message_date) OVER (PARTITION BY channel_name ORDER BY message_date) AS start,
         message_date AS finish
  FROM ({CURRENT_MESSAGES_SQL}) c WHERE message_date IS NOT NULL AND channel_name IS NOT NULL),
r AS (SELECT channel_name, start, epoch_us(finish) - epoch_us(start) AS gap,
             row_number() OVER (PARTITION BY channel_name ORDER BY epoch_us(finish) - epoch_us(start) DESC, start ASC) AS rn
      FROM g WHERE start IS NOT NULL)
SELECT channel_name, gap / 3600000000.0 AS longest_gap_hours, start AS gap_start FROM r WHERE rn = 1
"""

MESSAGE_HISTORY_SQL = f"""
WITH scrapes AS (
  SELECT channel_name, message_id, scraped_at, message_text, views, forwards
  FROM ({STAGED_MESSAGES_SQL}) s WHERE scraped_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel_name, message_id, scraped_at ORDER BY
    message_date ASC NULLS FIRST, message_text ASC NULLS FIRST, has_image ASC NULLS FIRST, image_path ASC NULLS FIRST,
    message_day ASC NULLS FIRST, message_hour ASC NULLS FIRST, text_length ASC NULLS FIRST,
    views ASC NULLS FIRST, forwards ASC NULLS FIRST) = 1),
starts AS (
  SELECT * FROM scrapes
  WINDOW k AS (PARTITION BY channel_name, message_id ORDER BY scraped_at)
  QUALIFY row_number() OVER k = 1 OR message_text IS DISTINCT FROM lag(message_text) OVER k
          OR views IS DISTINCT FROM lag(views) OVER k OR forwards IS DISTINCT FROM lag(forwards) OVER k)
SELECT channel_name, message_id, CAST(row_number() OVER k AS INTEGER) AS version, scraped_at AS valid_from,
       lead(scraped_at) OVER k AS valid_to, message_text, views, forwards
FROM starts WINDOW k AS (PARTITION BY channel_name, message_id ORDER BY scraped_at)
"""

UNSCRAPED_RANGES_SQL = """
SELECT channel_name, before + 1 AS first_missing_id, message_id - 1 AS last_missing_id, message_id - before - 1 AS missing_ids
FROM (SELECT *, lag(message_id) OVER (PARTITION BY channel_name ORDER BY message_id) AS before
      FROM (SELECT DISTINCT regexp_replace(regexp_extract(source_file, '^[^/]*/(.*)$', 1), '\\.json$', '') AS channel_name, message_id
            FROM lake_messages WHERE message_id IS NOT NULL))
WHERE message_id - before > 1
"""

GROWTH_COHORTS_SQL = f"""
WITH posts AS (
  SELECT channel_name, CAST(date_trunc('month', message_date) AS DATE) AS month,
         min(CAST(date_trunc('month', message_date) AS DATE)) OVER (PARTITION BY channel_name) AS cohort_month
  FROM ({CURRENT_MESSAGES_SQL}) c WHERE channel_name IS NOT NULL AND message_date IS NOT NULL)
SELECT cohort_month, month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since_first,
       (SELECT count(DISTINCT channel_name) FROM posts q WHERE q.cohort_month = p.cohort_month) AS cohort_channels,
       count(DISTINCT channel_name) AS active_channels, count(*) AS posts
FROM posts p GROUP BY cohort_month, month
"""
