"""Fixed schemas of the warehouse's inputs and tables.

Every read names its schema up front; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A message record as the scraper lands it in the lake: timestamps are
# ISO-8601 text, raw is the whole source payload as JSON text.
LAKE_RECORD = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("message_date", T.StringType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("has_image", T.BooleanType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
    T.StructField("raw", T.StringType()),
])
LAKE_COLUMNS = [f.name for f in LAKE_RECORD.fields]

# The append-only raw message table.
RAW_MESSAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("message_date", T.TimestampType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("has_image", T.BooleanType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("raw_data", T.StringType()),
])
RAW_COLUMNS = [f.name for f in RAW_MESSAGES.fields]

STG_COLUMNS = [
    "message_id", "channel_name", "message_date", "message_text", "has_image",
    "image_path", "scraped_at", "message_day", "message_hour", "text_length",
    "views", "forwards",
]

DIM_CHANNELS_COLUMNS = [
    "channel_key", "channel_name", "channel_type", "first_post_date",
    "last_post_date", "total_posts", "total_images",
]

DIM_DATES_COLUMNS = [
    "date_key", "full_date", "year", "month", "day", "week_of_year",
    "day_of_week", "day_name", "month_name", "is_weekend",
]

FCT_COLUMNS = [
    "message_id", "channel_key", "date_key", "channel_name", "message_date",
    "message_text", "text_length", "has_image", "image_path", "views",
    "forwards", "scraped_at",
]

DETECTION_COLUMNS = [
    "id", "message_id", "channel_name", "image_path", "detected_class",
    "confidence_score", "image_category", "created_at",
]

BOX = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("confidence", T.FloatType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

DETECTOR_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("inferred_at", T.TimestampType()),
    T.StructField("boxes", T.ArrayType(BOX)),
    T.StructField("error", T.StringType()),
])

DETECTOR_CLASSES = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
])

CHANNEL_CATALOG = T.StructType([
    T.StructField("channel_name", T.StringType()),
    T.StructField("channel_type", T.StringType()),
    T.StructField("tracked", T.BooleanType()),
    T.StructField("registered_at", T.TimestampType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("q", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("row_limit", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "lake_messages": LAKE_RECORD,
    "image_files": IMAGE_FILES,
    "detector_runs": DETECTOR_RUNS,
    "detector_classes": DETECTOR_CLASSES,
    "channel_catalog": CHANNEL_CATALOG,
    "api_requests": API_REQUESTS,
}
