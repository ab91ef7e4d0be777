"""Message history across scrapes: current state, edits, late arrivals,
repeated records and texts, monthly growth, text lengths and posting gaps.

A message is (channel_name, message_id), NULL channel being one value.  Per
message choices (latest or earliest record) are min/max aggregates over a
struct whose leading fields encode the preference, so they combine map-side
and never gather one channel's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.timestamps import utc_month_start
from chanlake.schemas import STG_COLUMNS

MESSAGE_KEY = ["channel_name", "message_id"]
CURRENT_COLUMNS = STG_COLUMNS + ["n_records"]
_STATE_OTHERS = [c for c in STG_COLUMNS if c not in ("channel_name", "message_id", "scraped_at")]
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _latest_first(others: list[str]) -> Column:
    """Sort struct: latest scraped_at first (NULL last), then others ascending, NULL first."""
    return F.struct(
        F.col("scraped_at").isNull().alias("_no_scrape"),
        (-F.unix_micros(F.col("scraped_at"))).alias("_newest"),
        F.col("scraped_at"),
        *[F.col(c) for c in others])


def _earliest_first(others: list[str]) -> Column:
    """Sort struct: earliest scraped_at first (NULL last), then others ascending, NULL first."""
    return F.struct(
        F.col("scraped_at").isNull().alias("_no_scrape"),
        F.col("scraped_at"),
        *[F.col(c) for c in others])


def current_state(rows: DataFrame) -> DataFrame:
    """Fold staged rows, or current-state rows, into one current row per message.

    Input rows carry the staged columns and optionally n_records (taken as 1
    when absent).  Because the fold is a min over a total order plus a sum,
    folding batches in any order gives the same table as one pass.
    """
    if "n_records" not in rows.columns:
        rows = rows.withColumn("n_records", F.lit(1).cast("bigint"))
    folded = rows.groupBy(*MESSAGE_KEY).agg(
        F.min(_latest_first(_STATE_OTHERS)).alias("_best"),
        F.sum("n_records").alias("n_records"))
    return folded.select(
        *[F.col(f"_best.{c}").alias(c) if c not in MESSAGE_KEY else F.col(c) for c in STG_COLUMNS],
        "n_records")


def upsert_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-state table after upserting one batch of staged rows.

    An older scrape never replaces a newer one, whatever the batch order.
    """
    if current is None:
        return current_state(batch)
    return current_state(current.unionByName(
        batch.withColumn("n_records", F.lit(1).cast("bigint"))))


def top_viewed(current: DataFrame, n: int) -> DataFrame:
    """The n most viewed messages at their latest view count, numbered."""
    from chanlake.operators.analytics import top_n

    cols = ["message_id", "channel_name", "message_date", "message_text", "views", "forwards"]
    order = [F.col("views").desc(), F.col("message_date").desc_nulls_last(),
             F.col("channel_name").asc_nulls_last(), F.col("message_id").asc_nulls_last(),
             F.col("message_text").asc_nulls_last(), F.col("forwards").asc_nulls_last()]
    return top_n(current.where(F.col("views").isNotNull()).select(*cols), order, n)


def edited_messages(stg: DataFrame) -> DataFrame:
    """Messages whose text, views or forwards changed between first and latest scrape."""
    others = [c for c in STG_COLUMNS if c not in ("channel_name", "message_id", "scraped_at")]
    per_key = stg.groupBy(*MESSAGE_KEY).agg(
        F.count_distinct("scraped_at").alias("_scrapes"),
        F.min(_earliest_first(others)).alias("_first"),
        F.min(_latest_first(others)).alias("_last"))
    changed = (~F.col("_first.message_text").eqNullSafe(F.col("_last.message_text"))
               | ~F.col("_first.views").eqNullSafe(F.col("_last.views"))
               | ~F.col("_first.forwards").eqNullSafe(F.col("_last.forwards")))
    return per_key.where((F.col("_scrapes") >= 2) & changed).select(
        "channel_name", "message_id",
        F.col("_first.message_text").alias("first_text"),
        F.col("_last.message_text").alias("last_text"),
        F.col("_first.views").alias("first_views"),
        F.col("_last.views").alias("last_views"),
        (~F.col("_first.message_text").eqNullSafe(F.col("_last.message_text"))).alias("text_changed"))


def late_arrivals(stg: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Messages first scraped at least min_lag_days x 24 h after their post date."""
    per_key = stg.groupBy(*MESSAGE_KEY).agg(
        F.min("scraped_at").alias("first_scraped_at"),
        F.min("message_date").alias("message_date"))
    lag = F.unix_micros("first_scraped_at") - F.unix_micros("message_date")
    return per_key.where(lag >= F.lit(min_lag_days * MICROS_PER_DAY)).select(
        "channel_name", "message_id", "message_date", "first_scraped_at",
        F.floor(lag / F.lit(MICROS_PER_DAY)).cast("int").alias("lag_days"))


def duplicate_records(lake: DataFrame) -> DataFrame:
    """Record contents that occur more than once word for word (NULL equal to NULL)."""
    return (lake.groupBy(*lake.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("source_file", "channel_name", "message_id", "scraped_at", "copies"))


# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def trim_white_space(text: Column) -> Column:
    """Text without leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(text, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def repeated_texts(current: DataFrame) -> DataFrame:
    """Trimmed texts held by at least two messages, within or across channels."""
    texts = current.where(F.col("message_text").isNotNull() & (F.length("message_text") > 0))
    return (texts.groupBy(trim_white_space(F.col("message_text")).alias("text"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("channel_name").alias("channels"),
                 F.min("message_date").alias("first_date"))
            .where(F.col("messages") >= 2))


def monthly_channel_growth(current: DataFrame) -> DataFrame:
    """Messages per channel and UTC month with the change from the previous active month.

    The window runs over the monthly counts, at most one row per channel and
    month, never over the messages themselves.
    """
    monthly = (current.where(F.col("message_date").isNotNull())
               .groupBy("channel_name", utc_month_start(F.col("message_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("posts")))
    prev = F.lag("posts").over(Window.partitionBy("channel_name").orderBy("month"))
    return monthly.select("channel_name", "month", "posts", prev.alias("previous_posts")) \
        .withColumn("change", F.col("posts") - F.col("previous_posts"))


def text_length_stats(current: DataFrame) -> DataFrame:
    """Per channel: messages, NULL and empty texts, shortest, longest and mean length."""
    return current.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("message_text").isNull()).alias("null_texts"),
        F.count_if(F.col("text_length") == 0).alias("empty_texts"),
        F.min("text_length").alias("min_length"),
        F.max("text_length").alias("max_length"),
        F.avg("text_length").cast("double").alias("avg_length"))


def channel_posting_gaps(current: DataFrame) -> DataFrame:
    """Largest gap between consecutive posts per channel and where it starts.

    Consecutive gaps are found inside each (channel, UTC hour) bucket, and
    between the last post of one active hour and the first of the next, from
    per-hour bounds.  Every window therefore holds one channel-hour of posts
    or one channel's hourly bounds, never all posts of a busy channel.
    """
    posts = (current.where(F.col("message_date").isNotNull() & F.col("channel_name").isNotNull())
             .select("channel_name", F.col("message_date").alias("ts"),
                     F.date_trunc("hour", F.col("message_date")).alias("_hour")))
    in_hour = Window.partitionBy("channel_name", "_hour").orderBy("ts")
    within = posts.select(
        "channel_name", F.lag("ts").over(in_hour).alias("start"), F.col("ts").alias("end")) \
        .where(F.col("start").isNotNull())
    bounds = posts.groupBy("channel_name", "_hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    across_w = Window.partitionBy("channel_name").orderBy("_hour")
    across = bounds.select("channel_name", F.lag("last").over(across_w).alias("start"),
                           F.col("first").alias("end")).where(F.col("start").isNotNull())
    gaps = within.unionByName(across).select(
        "channel_name", "start", (F.unix_micros("end") - F.unix_micros("start")).alias("_gap"))
    best = gaps.groupBy("channel_name").agg(
        F.min(F.struct((-F.col("_gap")).alias("_neg_gap"), F.col("start"))).alias("_b"))
    return best.select(
        "channel_name",
        (-F.col("_b._neg_gap") / F.lit(float(MICROS_PER_HOUR))).alias("longest_gap_hours"),
        F.col("_b.start").alias("gap_start"))


def message_versions(stg: DataFrame) -> DataFrame:
    """Every state of each message with its period of validity.

    A scrape that finds another text, views or forwards than the scrape
    before it starts a version, which holds until the next one starts.
    Records of one scrape count as one, chosen as for the current state.
    The window holds one message's scrapes.
    """
    state = ["message_text", "views", "forwards"]
    scrapes = (stg.where(F.col("scraped_at").isNotNull()).groupBy(*MESSAGE_KEY, "scraped_at")
               .agg(F.min(F.struct(*_STATE_OTHERS)).alias("_best"))
               .select(*MESSAGE_KEY, "scraped_at", F.struct(*[F.col(f"_best.{c}").alias(c) for c in state]).alias("_state")))
    in_order = Window.partitionBy(*MESSAGE_KEY).orderBy("scraped_at")
    # a message's first scrape has no state before it, which differs from any
    starts = scrapes.withColumn("_before", F.lag("_state").over(in_order)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    return starts.select(*MESSAGE_KEY, F.row_number().over(in_order).alias("version"), F.col("scraped_at").alias("valid_from"),
                         F.lead("scraped_at").over(in_order).alias("valid_to"), "_state.*")


# Ids of a channel are searched for holes in ranges of this many, so a busy channel is many tasks' work.
IDS_PER_RANGE = 50_000


def unscraped_ranges(records: DataFrame) -> DataFrame:
    """Unbroken runs of ids that no record of a channel has, between its least and largest id.

    records has channel_name (the scraped channel) and message_id.  Holes
    are found between neighbouring ids inside each range of ids, and between
    the last id of one range and the first of the next that has any.
    """
    ids = (records.where(F.col("message_id").isNotNull()).select("channel_name", "message_id").distinct()
           .withColumn("_range", F.floor(F.col("message_id") / IDS_PER_RANGE)))
    in_range = Window.partitionBy("channel_name", "_range").orderBy("message_id")
    inside = ids.select("channel_name", F.lag("message_id").over(in_range).alias("before"), F.col("message_id").alias("after"))
    ends = ids.groupBy("channel_name", "_range").agg(F.min("message_id").alias("first"), F.max("message_id").alias("last"))
    ranges = Window.partitionBy("channel_name").orderBy("_range")
    between = ends.select("channel_name", F.lag("last").over(ranges).alias("before"), F.col("first").alias("after"))
    return inside.union(between).where("after - before > 1").select(
        "channel_name", (F.col("before") + 1).alias("first_missing_id"), (F.col("after") - 1).alias("last_missing_id"),
        (F.col("after") - F.col("before") - 1).alias("missing_ids"))


def channel_growth_cohorts(current: DataFrame) -> DataFrame:
    """Posts of channels that started in the same month, for every month in which they posted.

    Everything after the first aggregation works on one row per channel and month.
    """
    monthly = (current.where(F.col("message_date").isNotNull() & F.col("channel_name").isNotNull())
               .groupBy("channel_name", utc_month_start(F.col("message_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("posts")))
    first = F.min("month").over(Window.partitionBy("channel_name"))
    cohorts = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month")
               .agg(F.count(F.lit(1)).alias("active_channels"), F.sum("posts").alias("posts")))
    # every channel of a cohort is active in the cohort's first month
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_channels"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since_first"),
                          size.alias("cohort_channels"), "active_channels", "posts")
