"""Hand-made edge cases with hand-computed answers.

All rows are made up for the test: channel names, texts and payloads.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chanlake.operators import marts
from chanlake.operators.loading import lake_to_raw
from chanlake.operators.staging import stage_messages
from chanlake.schemas import (CHANNEL_CATALOG,
                              LAKE_RECORD)

LAKE_ROWS = [
    ("d/CheMed123.json", "CheMed123", 1, "2021-01-01T10:00:00+00:00", "Paracetamol 500mg", True, None,
     "2025-01-01T00:00:00.000001+00:00", '{"views":120,"forwards":3}'),
    ("d/lobelia4cosmetics.json", "lobelia4cosmetics", 1, "2024-01-07T01:30:00+03:00", "50% off", False, None,
     "2025-01-01T00:00:00.000001+00:00", '{"views":"45","forwards":null}'),
    ("d/tikvahpharma.json", "tikvahpharma", 2, "2024-01-07T12:00:00+00:00", "ሰላም 💊", None, None,
     "2025-01-01T00:00:00.000001+00:00", None),
    ("d/tikvahpharma.json", "tikvahpharma", 3, "2024-12-30T00:00:00+00:00", "", None, None,
     "2025-01-01T00:00:00.000001+00:00", "null"),
    ("d/other_shop.json", "other_shop", 4, None, None, None, None,
     "2025-01-01T00:00:00.000001+00:00", "{}"),
    ("d/x.json", None, 5, "2999-01-01T00:00:00+00:00", "save 50%", True, None,
     "2025-01-01T00:00:00.000001+00:00", "{}"),
    ("d/CheMed123.json", "CheMed123", None, "2024-01-07T12:00:00+00:00", "dropped", False, None,
     "2025-01-01T00:00:00.000001+00:00", "{}"),
]

CATALOG = [("CheMed123", "Medical", True, dt.datetime(2020, 1, 1)),
           ("lobelia4cosmetics", "Cosmetics", True, dt.datetime(2020, 1, 1)),
           ("tikvahpharma", "Pharmaceutical", True, dt.datetime(2020, 1, 1))]


@pytest.fixture(scope="module")
def star(spark):
    lake = spark.createDataFrame(LAKE_ROWS, LAKE_RECORD)
    raw = lake_to_raw(lake)
    stg = stage_messages(raw)
    catalog = spark.createDataFrame(CATALOG, CHANNEL_CATALOG)
    channels = marts.dim_channels(stg, catalog)
    dates = marts.dim_dates(stg)
    fact = marts.fct_messages(stg, channels, dates)
    return {"raw": raw, "stg": stg, "channels": channels, "dates": dates, "fact": fact, "catalog": catalog}


def test_staging(star):
    rows = {(r["channel_name"], r["message_id"]): r for r in star["stg"].collect()}
    assert len(rows) == 6
    lengths = [rows[k]["text_length"] for k in [("CheMed123", 1), ("lobelia4cosmetics", 1), ("tikvahpharma", 2),
                                                 ("tikvahpharma", 3), ("other_shop", 4), (None, 5)]]
    assert lengths == [17, 7, 5, 0, None, 8]
    lob = rows[("lobelia4cosmetics", 1)]
    assert lob["message_day"] == dt.datetime(2024, 1, 6) and lob["message_hour"] == 22
    assert lob["views"] == 45 and lob["forwards"] is None
    assert rows[("CheMed123", 1)]["views"] == 120 and rows[("CheMed123", 1)]["forwards"] == 3


def test_channel_dimension(star):
    got = [(r["channel_key"], r["channel_name"], r["channel_type"], r["total_posts"], r["total_images"])
           for r in star["channels"].orderBy("channel_key").collect()]
    assert got == [(1, "CheMed123", "Medical", 1, 1), (2, "lobelia4cosmetics", "Cosmetics", 1, 0),
                   (3, "other_shop", "Other", 1, None), (4, "tikvahpharma", "Pharmaceutical", 2, None),
                   (5, None, "Other", 1, 1)]


def test_date_dimension(star):
    got = [(r["date_key"], r["full_date"], r["week_of_year"], r["day_of_week"], r["day_name"], r["is_weekend"])
           for r in star["dates"].orderBy("date_key").collect()]
    assert got == [
        (1, dt.datetime(2021, 1, 1), 53, 5, "Friday   ", False),
        (2, dt.datetime(2024, 1, 6), 1, 6, "Saturday ", True),
        (3, dt.datetime(2024, 1, 7), 1, 0, "Sunday   ", True),
        (4, dt.datetime(2024, 12, 30), 1, 1, "Monday   ", False),
        (5, dt.datetime(2999, 1, 1), 1, 2, "Tuesday  ", False),
        (6, None, None, None, None, False)]
    months = {r["full_date"]: r["month_name"] for r in star["dates"].collect()}
    assert months[dt.datetime(2024, 1, 6)] == "January  "


def test_staging_ignores_session_time_zone(spark):
    lake = spark.createDataFrame(LAKE_ROWS, LAKE_RECORD)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = {(r["channel_name"], r["message_id"]): r for r in stage_messages(lake_to_raw(lake)).select(
            "channel_name", "message_id", F.unix_micros("message_date").alias("us"),
            F.col("message_day").cast("string").alias("day"), "message_hour").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    lob = rows[("lobelia4cosmetics", 1)]
    assert lob["us"] == 1704580200000000  # 2024-01-06T22:30:00Z
    assert lob["day"] == "2024-01-06 00:00:00" and lob["message_hour"] == 22
    assert rows[("CheMed123", 1)]["day"] == "2021-01-01 00:00:00"
